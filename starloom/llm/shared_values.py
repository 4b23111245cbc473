"""Large read-only values that one task writes to shared storage for many other tasks to read."""

import pickle
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starloom.llm.tasks import open_folder
from starloom.sources import paths

# Schema of the manifest row returned by :func:`write_value`.
MANIFEST_SCHEMA = "number long, folder string, name string, size long"

_PART_SCHEMA = pa.schema({"byte": pa.uint8()})


@dataclass(frozen=True)
class SharedValue:
    """Handle to a stored value: its id, path, size in bytes and whether executors have a copy."""

    number: int
    folder: str
    name: str
    size: int
    is_copied: bool = False

    @cached_property
    def value(self) -> Any:
        """Load the value in a task. Workers on a node share a local copy's arrays through mmap."""
        if self.is_copied:
            source = pa.memory_map(SparkFiles.get(self.name))
        else:
            file_system, location = open_folder(self.folder)
            source = file_system.open_input_file(f"{location}/{self.name}")
        with source:
            pickle_data, *buffers = (
                batch["byte"].to_numpy() for batch in pa.ipc.open_stream(source)
            )
        return pickle.loads(pickle_data, buffers=buffers)


def write_value(value: Any, value_id: int, folder: str) -> pa.Table:
    """Write a value from a task and return a row matching :data:`MANIFEST_SCHEMA`.

    A task retry writes a new file.
    """
    buffers = []
    pickle_data = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    file_system, location = open_folder(folder)
    name = f"value-{uuid.uuid4().hex}.arrow"
    with file_system.open_output_stream(f"{location}/{name}") as stream:
        with pa.ipc.new_stream(stream, _PART_SCHEMA) as writer:
            for part in (pickle_data, *(buffer.raw() for buffer in buffers)):
                writer.write_batch(
                    pa.record_batch([np.frombuffer(part, np.uint8)], _PART_SCHEMA)
                )
        size = stream.tell()
    return pa.Table.from_pylist(
        [{"number": value_id, "folder": folder, "name": name, "size": size}]
    )


def group_shared_values(
    manifest_df: DataFrame, max_copied_bytes: int
) -> list[Sequence[SharedValue]]:
    """Split stored values into groups that a task can load at once, returning at least one group.

    The leading values that fit within ``max_copied_bytes`` form one group and are copied to local
    disk on current and future executors. Each remaining value forms its own group and is read from
    shared storage.
    """
    values = [SharedValue(*row) for row in sorted(manifest_df.collect())]
    num_copied = sum(
        total <= max_copied_bytes
        for total in accumulate(value.size for value in values)
    )
    local_group = [replace(value, is_copied=True) for value in values[:num_copied]]
    for value in local_group:
        manifest_df.sparkSession.sparkContext.addFile(
            paths.join(value.folder, value.name)
        )
    remote_groups = [[value] for value in values[num_copied:]]
    return (
        [local_group, *remote_groups]
        if local_group or not remote_groups
        else remote_groups
    )
