"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from starloom import plans
from starloom.operators.quality import enforce_checks
from starloom.plans.benchmark import bulk_load, comparison
from starloom.plans.bikes import loads as bike_loads
from starloom.plans.bikes import summaries as bike_summaries
from starloom.plans.cities import files as city_files
from starloom.plans.music import (
    event_files,
    keyed_load,
    lake_build,
    lookup_tables,
    plan_history,
    scheduled_load,
    staging,
    star_checks,
    warehouse_build,
)
from starloom.plans.posts import annotations, proper_nouns
from starloom.plans.reviews import columnar
from starloom.plans.sales import flat_orders, normalized, star
from starloom.plans.sales import reports as sales_reports
from starloom.plans.titles import loads as title_loads
from starloom.plans.titles import questions as title_questions
from starloom.plans.weblogs import parsing
from starloom.session import build_session
from starloom.sources import manifest
from starloom.sources.delimited import Dialect
from starloom.sources.warehouse import Warehouse
from starloom.streaming import hourly_plays, star_refresh
from starloom.streaming import staging as stream_staging

_MAX_DISPLAY_ROWS = 50


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions of every subject area's ``queries`` module, keyed by name."""
    reports = {}
    for package in pkgutil.iter_modules(plans.__path__):
        reports |= get_module_reports(
            importlib.import_module(f"{plans.__name__}.{package.name}.queries")
        )
    return reports


def get_module_reports(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query against a warehouse's tables."""
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    return warehouse.spark.sql(query)


JOBS = {
    "music-lake": lake_build.build_lake,
    "music-create-tables": warehouse_build.create_tables,
    "music-load-tables": warehouse_build.load_tables,
    "music-load-days": scheduled_load.load_days,
    "music-keyed-build": keyed_load.build_keyed_star,
    "music-keyed-resume": keyed_load.load_logs,
    "music-check-star": star_checks.check_star,
    "music-lookup-tables": lookup_tables.build_lookup_tables,
    "music-lookup-compact": lookup_tables.compact_lookup_tables,
    "music-plan-history": plan_history.update_history_from_files,
    "look-up-session-item": lookup_tables.session_item,
    "look-up-user-session": lookup_tables.user_session,
    "look-up-song-listeners": lookup_tables.song_listeners,
    "events-stage": staging.stage_events,
    "events-consolidate": event_files.consolidate_events,
    "events-export": event_files.export_events,
    "stream-stage-events": stream_staging.stage_new_events,
    "stream-hourly-plays": hourly_plays.update_hourly_plays,
    "stream-refresh-star": star_refresh.refresh_star_from_files,
    "titles-build": title_loads.build_wide_table,
    "titles-load": title_loads.load_wide_table,
    "titles-append": title_loads.append_daily,
    "titles-search": title_questions.search_stored,
    "titles-best-rated": title_questions.stored_best_rated,
    "titles-per-year": title_questions.stored_movies_per_year,
    "titles-by-genre": title_questions.stored_genre_report,
    "sales-star": star.build_star,
    "sales-reconcile": star.reconcile_stored,
    "sales-cells": sales_reports.revenue_cells,
    "sales-reports": sales_reports.revenue_reports,
    "sales-totals": sales_reports.revenue_totals,
    "sales-cube": star.store_revenue_cube,
    "sales-flatten": flat_orders.store_flat_orders,
    "sales-monthly-revenue": normalized.monthly_revenue_from_files,
    "benchmark-load": bulk_load.load_schemas,
    "benchmark-compare": comparison.time_layouts,
    "bikes-load": bike_loads.load_trips_and_stations,
    "bikes-backfill": bike_loads.backfill,
    "bikes-station-traffic": bike_summaries.rebuild_station_traffic,
    "bikes-trip-facts": bike_summaries.rebuild_trip_facts,
    "bikes-riders-and-fleet": bike_summaries.rebuild_rider_and_fleet_tables,
    "group-facts": bike_summaries.store_group_facts,
    "access-log-convert": parsing.convert_access_log,
    "cities-coordinates": city_files.split_coordinates,
    "csv-repartition": city_files.repartition_files,
    "reviews-convert": columnar.convert_reviews,
    "posts-train-tagger": proper_nouns.train_and_save_model,
    "posts-proper-nouns": proper_nouns.write_proper_noun_counts,
    "posts-own-model-nouns": proper_nouns.count_with_own_model,
    "posts-annotate": annotations.annotate_files,
    "posts-annotated-nouns": annotations.stored_proper_nouns,
    "manifest-files": manifest.file_manifest,
    "manifest-days": manifest.daily_manifest,
    "sql": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand per job and reports nested under ``report``."""
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    job_subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_command(job_subparsers, name, job)
    report_parser = job_subparsers.add_parser(
        "report", help="Answer a question from a folder of Parquet tables."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    for name, function in discover_reports().items():
        _add_command(report_subparsers, name, function).add_argument(
            "--enforcing",
            dest="as_gate",
            action="store_true",
            help="fail if a check failed",
        )
    return parser


def build_jobs_parser(
    program: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build an argument parser for another program's jobs, to be passed to :func:`main`."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and, if it returns a DataFrame, show or save the result."""
    option_values = vars(options)
    job_kwargs = {}
    for name, parameter in inspect.signature(options.job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif parameter.annotation is Warehouse:
            warehouse_args = (
                option_values[f"{name}_database"],
                option_values[f"{name}_buckets"],
            )
            job_kwargs[name] = Warehouse(spark, option_values[name], *warehouse_args)
        else:
            job_kwargs[name] = option_values[name]
    result = options.job(**job_kwargs)
    if not isinstance(result, DataFrame):
        return
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    if option_values.get("as_gate") and "passed" in result.columns:
        enforce_checks(result)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse command-line arguments and run the selected job in a new Spark session."""
    options = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    parameters = inspect.signature(options.job).parameters.values()
    needs_metastore = any(parameter.annotation is Warehouse for parameter in parameters)
    with build_session(
        f"starloom {options.job.__name__}", metastore=needs_metastore
    ) as spark:
        run(spark, options)


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(job=job)
    signature = inspect.signature(job)
    for parameter in signature.parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is Warehouse:
            command.add_argument(
                flag, required=True, metavar="LOCATION", help="the tables' folder"
            )
            command.add_argument(
                f"{flag}-database", metavar="NAME", help="their name in SQL"
            )
            command.add_argument(
                f"{flag}-buckets", metavar="N", type=int, help="for new tables"
            )
        elif parameter.annotation is not SparkSession:
            required = parameter.default is parameter.empty
            command.add_argument(
                flag,
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
                **_get_argument_options(parameter.annotation),
            )
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--save-to",
            metavar="LOCATION",
            help="write the whole result to a new Parquet folder",
        )
    return command


def _get_argument_options(annotation: object) -> dict:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if annotation is Dialect:
        return {"type": lambda text: Dialect(**json.loads(text)), "metavar": "JSON"}
    if get_origin(annotation) is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}
