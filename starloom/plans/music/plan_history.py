"""SCD Type 2 history of each user's subscription plan, with support for late-arriving plays.

A late play can split a version at any point, and the new validity ranges depend on the adjacent
plays. The required columns are therefore stored for every play, and each batch recomputes all
versions for the users it contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, lag, lead, row_number

from starloom.functions.text import is_filled
from starloom.operators.merges import insert_ignore
from starloom.operators.skew import repartition_for_skew_join
from starloom.plans.music.facts import extract_plays
from starloom.plans.music.inputs import read_events
from starloom.sources import paths
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

PLAN_OBSERVATIONS = TableSpec(
    "plan_sightings",
    "user_id STRING, level STRING, ts BIGINT, session_id BIGINT, iteminsession INT, file_date DATE",
    key=("session_id", "iteminsession", "file_date"),
)
PLAN_HISTORY = TableSpec(
    "plan_history",
    "user_id STRING, version INT, level STRING, valid_from BIGINT, valid_to BIGINT",
    key=("user_id", "version"),
    swapped=True,
)

_PLAY_ORDER = ("ts", *PLAN_OBSERVATIONS.key)
_MILLIS_PER_DAY = 86_400_000


def update_history(warehouse: Warehouse, events: DataFrame) -> None:
    """Update the plan history table with a batch of events.

    Updates are idempotent and batches may arrive in any order. If interrupted, the previous
    history remains readable; rerun the batch to recover.
    """
    observations = warehouse.create(PLAN_OBSERVATIONS)
    history = warehouse.create(PLAN_HISTORY)
    plays = extract_plays(events).filter(
        is_filled(col("user_id")) & is_filled(col("level"))
    )
    insert_ignore(observations, PLAN_OBSERVATIONS.conform(plays))
    affected_users = repartition_for_skew_join(plays.select("user_id").distinct())
    updated_versions = build_plan_versions(
        observations.read().join(affected_users, "user_id", "left_semi")
    )
    history.reload(
        history.read()
        .join(affected_users, "user_id", "left_anti")
        .unionByName(updated_versions)
    )


def update_history_from_files(warehouse: Warehouse, logs: str) -> None:
    """Update the subscription plan history table from daily JSON event files."""
    events = read_events(warehouse.spark, logs)
    update_history(warehouse, events.withColumn("file_date", paths.extract_file_date()))


def build_plan_versions(plays: DataFrame) -> DataFrame:
    """Build one version per run of a user's consecutive plays on the same plan.

    The current version has a null ``valid_to``. To limit skew, plays are first reduced to level
    changes within each day, so a user's window holds at most one row per day plus one per version.
    """
    daily_changes = _filter_level_changes(
        plays, "user_id", floor(col("ts") / _MILLIS_PER_DAY)
    )
    user_window = Window.partitionBy("user_id").orderBy(*_PLAY_ORDER)
    return _filter_level_changes(daily_changes, "user_id").select(
        "user_id",
        row_number().over(user_window).alias("version"),
        "level",
        col("ts").alias("valid_from"),
        lead("ts").over(user_window).alias("valid_to"),
    )


def _filter_level_changes(plays: DataFrame, *partition_by: Column | str) -> DataFrame:
    """Keep the first play in each group and any play whose level differs from the previous one."""
    previous_level = lag("level").over(
        Window.partitionBy(*partition_by).orderBy(*_PLAY_ORDER)
    )
    flagged = plays.withColumn("_same", previous_level.eqNullSafe(col("level")))
    return flagged.filter(~col("_same")).drop("_same")
