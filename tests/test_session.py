import os
import threading
from contextlib import ExitStack
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import uuid

from starloom.session import run_concurrently, using_settings
from starloom.sources.scratch import (
    cached,
    materialize,
    releasable,
    create_scratch_folder,
)
from tests.support import collect_sorted_rows


def test_steps_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)

    def run_step(result):
        barrier.wait()
        return result

    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "a",
        "b",
    ]


def test_step_error_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_settings_are_restored(spark):
    with using_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "starloom.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("starloom.unset", None) is None


def test_overlapping_contexts_keep_setting_until_last_exit(spark):
    first, second = (using_settings(spark, {"starloom.shared": "x"}) for _ in range(2))
    with ExitStack() as stack:
        stack.enter_context(first)
        with second:
            stack.close()
            assert spark.conf.get("starloom.shared") == "x"
    assert spark.conf.get("starloom.shared", None) is None


def test_materialize_writes_stable_rows_to_checkpoint_dir(spark):
    df = materialize(spark.range(10).select(uuid().alias("id")))
    assert collect_sorted_rows(df) == collect_sorted_rows(df)
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(urlparse(base_dir).path in file for file in df.inputFiles())


def test_release_deletes_only_files_materialized_in_context(spark):
    with releasable() as release:
        scoped_df = materialize(spark.range(3))
    unscoped_df = materialize(scoped_df)
    release()
    assert not any(
        os.path.exists(urlparse(file).path) for file in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session)


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(10)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk
