"""Scratch storage and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import paths

_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], object]]] = ContextVar("removals")


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = paths.join(_shared_folder(spark), f"starloom-{uuid.uuid4().hex}")
    file_system, path = paths.hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage and freezes nondeterministic values, such as partition IDs, that
    could change on recomputation. Later reads get column pruning and accurate size statistics.
    """
    folder = create_scratch_folder(rows.sparkSession)
    file_system, path = paths.hadoop_path(rows.sparkSession, folder)
    _CLEANUP_CALLBACKS.get([]).append(lambda: file_system.delete(path, True))
    location = paths.join(folder, "rows")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def releasable() -> Iterator[Callable[[], None]]:
    """Yield a function that deletes the data this thread materializes within the ``with`` block.

    Long-running jobs call it once the data is no longer needed, instead of keeping it until exit.
    """
    cleanup_callbacks = []

    def release() -> None:
        while cleanup_callbacks:
            cleanup_callbacks.pop()()

    token = _CLEANUP_CALLBACKS.set(cleanup_callbacks)
    try:
        yield release
    finally:
        _CLEANUP_CALLBACKS.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across actions in a ``with`` block, then unpersist them.

    The lineage is preserved, so partitions on a lost executor are recomputed.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()
