"""Distribute the library to executors and give Python tasks access to shared storage."""

import io
import re
import uuid
import zipfile
from functools import lru_cache
from importlib import resources

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from starloom.sources import paths
from starloom.sources.scratch import create_scratch_folder


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Send the library's source to the executors, so it does not need to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [("starloom", resources.files("starloom"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    location = paths.join(
        create_scratch_folder(spark), f"starloom-{uuid.uuid4().hex}.zip"
    )
    file_system, path = paths.hadoop_path(spark, location)
    stream = file_system.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(location_uri(spark, location))


def task_folder(spark: SparkSession) -> str:
    """Create a directory in shared storage that tasks can write to via :func:`open_folder`."""
    return location_uri(spark, create_scratch_folder(spark))


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def location_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to the percent-encoded URI that :func:`open_folder` expects."""
    file_system, path = paths.hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()
