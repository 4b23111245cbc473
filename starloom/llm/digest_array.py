"""A large read-only lookup table shared in memory by all Python workers on a machine.

Spark writes the entries to Arrow files, sorted by the 64-bit xxHash of their keys. Each executor
fetches the files once, and its workers memory-map them. A lookup binary-searches the digests and
then compares the stored key, so a hash collision can never return the wrong entry.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from starloom.llm.arrays import expand_ranges
from starloom.llm.tasks import open_folder, ship_library, task_folder
from starloom.sources import paths
from starloom.sources.scratch import materialize

# The seed used by Spark's xxhash64 function.
_SEED = 42


class SizeLimitExceededError(ValueError):
    """Raised when the entries would exceed the per-executor disk limit."""


@dataclass(frozen=True)
class DigestArray:
    """The file names of a lookup table partitioned by ``digest mod parts``."""

    parts: int
    files: dict[int, str]

    @classmethod
    def build(
        cls, entries: DataFrame, max_bytes: int, part_bytes: int = 128 << 20
    ) -> "DigestArray":
        """Distribute rows of unique string ``key`` and ``value`` to current and future executors.

        Raises :class:`SizeLimitExceededError` if the total file size exceeds ``max_bytes``.
        """
        spark = entries.sparkSession
        ship_library(spark)
        folder = task_folder(spark)
        entries = materialize(
            entries.select(xxhash64("key").alias("digest"), "key", "value")
        )
        (key_bytes,) = entries.agg(F.sum(octet_length("key") + 8)).first()
        num_partitions = math.ceil((key_bytes or 1) / part_bytes)

        def write_partition(partition: pa.Table) -> pa.Table:
            sorted_entries = (
                partition.drop_columns("part").sort_by("digest").combine_chunks()
            )
            file_system, location = open_folder(folder)
            file_name = f"digests-{uuid.uuid4().hex}.arrow"
            with file_system.open_output_stream(f"{location}/{file_name}") as stream:
                with pa.ipc.new_file(stream, sorted_entries.schema) as writer:
                    writer.write_table(sorted_entries)
                size = stream.tell()
            return pa.table(
                {"part": partition["part"][:1], "name": [file_name], "size": [size]}
            )

        partitions = entries.withColumn(
            "part", pmod("digest", lit(num_partitions))
        ).groupBy("part")
        manifest = partitions.applyInArrow(
            write_partition, "part long, name string, size long"
        ).collect()
        if sum(file.size for file in manifest) > max_bytes:
            raise SizeLimitExceededError(
                f"The entries take more than {max_bytes} bytes on each executor"
            )
        for file in manifest:
            spark.sparkContext.addFile(paths.join(folder, file.name))
        return cls(num_partitions, {file.part: file.name for file in manifest})

    def look_up(self, keys: Sequence[str]) -> dict:
        """Return the entries for ``keys``, omitting missing keys. Call from within a task."""
        digests = [xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys]
        digests = np.array(digests, np.uint64).view(np.int64)
        key_array = pa.array(keys, pa.string())
        results = {}
        for partition_id, file_name in self.files.items():
            with pa.memory_map(SparkFiles.get(file_name)) as mapped_file:
                entries = pa.ipc.open_file(mapped_file).get_batch(0)
                key_indices = np.flatnonzero(digests % self.parts == partition_id)
                results |= lookup_entries(
                    entries, digests[key_indices], key_array.take(key_indices)
                )
        return results


def lookup_entries(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> dict:
    """Binary-search entries sorted by digest and return those whose key matches exactly."""
    stored_digests = entries["digest"].to_numpy()
    starts, stops = (
        np.searchsorted(stored_digests, digests, side) for side in ("left", "right")
    )
    key_indices, entry_indices = expand_ranges(starts, stops - starts)
    candidates = entries.take(entry_indices)
    matches = candidates.filter(pc.equal(candidates["key"], keys.take(key_indices)))
    return dict(zip(matches["key"].to_pylist(), matches["value"].to_pylist()))
