import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import starloom
from starloom import cli
from starloom.operators.quality import DataQualityError
from starloom.sources.delimited import Dialect
from tests.music_files import write_daily_events, write_sources
from tests.support import collect_sorted_rows, get_sample_data_dir


def parse(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in [*cli.JOBS, *(f"report {name}" for name in cli.discover_reports())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command.split(), "--help"])
        assert f"starloom {command}" in capsys.readouterr().out


def test_options_are_converted_to_parameter_types():
    options = parse("report ssb_drill --data-dir d --nations A B --month 1998-02-01")
    assert (options.nations, options.month) == (["A", "B"], date(1998, 2, 1))
    options = parse('events-stage --warehouse w --logs l --json-paths {"ts":"$.time"}')
    assert options.json_paths == {"ts": "$.time"}
    options = parse(
        'cities-coordinates --source s --output o --dialect {"single_line":true}'
    )
    assert options.dialect == Dialect(single_line=True)
    options = parse("posts-annotate --posts p --output o --load-model os:getcwd")
    assert options.load_model is os.getcwd
    options = parse(
        'sales-cells --warehouse w --axes day month --keep {"day":[1]} --top 3'
    )
    assert (options.axes, options.keep, options.top) == (
        ["day", "month"],
        {"day": [1]},
        3,
    )


def test_report_is_saved_or_printed_and_can_enforce_quality_checks(
    spark, tmp_path, capsys
):
    data_option = f"--data-dir {get_sample_data_dir('sf0.001')}"
    cli.run(
        spark, parse(f"report top_artists {data_option} --k 3 --save-to {tmp_path}/top")
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3
    with pytest.raises(DataQualityError, match="check_name=event"):
        cli.run(spark, parse(f"report check_unique_keys {data_option} --enforcing"))
    assert "repeated_keys" in capsys.readouterr().out


def test_stream_resumes_after_application_restart(spark, tmp_path):
    logs, songs = write_sources(tmp_path, days=[1])
    command = [
        sys.executable,
        "-m",
        "starloom",
        "stream-refresh-star",
        "--warehouse",
        "star",
    ]
    env = {
        **os.environ,
        "PYTHONPATH": str(Path(starloom.__file__).parents[1]),
        "JAVA_TOOL_OPTIONS": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    for day in (2, 4):
        write_daily_events(tmp_path, day)
        args = [*command, "--logs", logs, "--songs", songs]
        subprocess.run(args, cwd=tmp_path, env=env, check=True, timeout=300)
    plays_df = spark.read.parquet(f"{tmp_path}/star/songplays")
    assert collect_sorted_rows(plays_df.groupBy("batch_id").count()) == [(0, 4), (1, 2)]
