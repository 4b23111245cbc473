"""Split a large gzip file of delimited records into part files that Spark can read in parallel."""

import re
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession

from starloom.sources import paths
from starloom.sources.delimited import Dialect
from starloom.sources.executors import location_uri, open_folder, ship_library
from starloom.sources.gzip_stream import BlockCheckpoint, inflate, system_zlib
from starloom.sources.scratch import create_scratch_folder

# Each part requires a Spark job, so smaller splits are not worthwhile regardless of core count.
_MIN_SPLIT_BYTES = 16 << 20


class _SplitPoint(NamedTuple):
    """The start of a part: already decompressed ``text``, followed by the data at ``bookmark``."""

    text: bytes
    bookmark: BlockCheckpoint


@contextmanager
def gzip_parts(
    spark: SparkSession, location: str, dialect: Dialect
) -> Iterator[list[str]]:
    """Split a large gzip file and yield the part files' paths in order, deleting them on exit.

    Gzip must be decompressed from the start, so tasks run sequentially. Each resumes where the
    previous one stopped and reads at most ``spark.sql.files.maxPartitionBytes``, plus enough to
    finish a record and a compressed block. No index is needed, and any gzip encoder is supported.

    An empty list means ``location`` should be read directly: either it is not a single gzip file
    above that size, or (with a warning) PyArrow cannot access it or the zlib C library is missing.
    """
    scanner = _RecordBoundaryScanner(dialect)
    large_file = _find_large_gzip_file(spark, location)
    if not large_file:
        yield []
        return
    source, split_bytes = large_file
    folder = create_scratch_folder(spark)
    try:
        part_paths = []
        target_uri = location_uri(spark, folder)
        if _can_split(source, target_uri):
            ship_library(spark)
            write_part = partial(_write_part, source, split_bytes, scanner, target_uri)
            split_point = _SplitPoint(b"", BlockCheckpoint())
            while split_point:
                ((name, split_point),) = (
                    spark.sparkContext.parallelize([split_point], 1)
                    .map(write_part)
                    .collect()
                )
                part_paths.append(paths.join(folder, name))
        yield part_paths
    finally:
        file_system, path = paths.hadoop_path(spark, folder)
        file_system.delete(path, True)


class _RecordBoundaryScanner:
    """Distinguishes record terminators from line breaks inside quoted values.

    As in Spark's CSV reader, a quote opens a value only at its start and is literal anywhere else.
    """

    def __init__(self, dialect: Dialect):
        separators = dialect.delimiter + dialect.line_ending
        if dialect.header or len(separators.encode()) != 2:
            raise ValueError(
                "Cutting needs a one-byte delimiter and line ending, and no header"
            )
        literal_quote = f'[^{re.escape(separators)}]"'
        rest_of_value = '[^"]*(?:""[^"]*)*"(?=[^"])'
        balanced_quotes = f'[^"]*(?:"(?:(?<={literal_quote})|(?<!{literal_quote}){rest_of_value})[^"]*)*'
        self._closed = re.compile(balanced_quotes.encode())
        self._records = re.compile(
            f"(?:{balanced_quotes}{re.escape(dialect.line_ending)})?".encode()
        )

    def records_end(self, data: bytes) -> int:
        """Return the byte offset just past the last complete record in ``data``."""
        return self._records.match(data).end()

    def shorten(self, data: bytes) -> bytes:
        """Reduce ``data`` to at most two bytes that leave the parser in the same quoting state."""
        open_quote_offset = (
            self._closed.match(data).end() if b'"' in data else len(data)
        )
        if open_quote_offset == len(data):
            # Mask a trailing literal quote, which on its own would parse as an opening quote.
            return data[-1:].replace(b'"', b"\xff")
        return b'"' if data.count(b'"', open_quote_offset) % 2 else b'""'


def _find_large_gzip_file(spark: SparkSession, location: str) -> tuple[str, int] | None:
    """Return the URI and split size in bytes of a single gzip file too large for one task."""
    files = [unquote(uri) for uri in spark.read.text(location).inputFiles()]
    if len(files) != 1 or not files[0].endswith(".gz"):
        return None
    file_system, path = paths.hadoop_path(spark, files[0])
    file_size = file_system.getFileStatus(path).getLen()
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    max_partition_bytes = parse_byte_size(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    if file_size <= max_partition_bytes:
        return None
    bytes_per_core = file_size // spark.sparkContext.defaultParallelism + 1
    return location_uri(spark, files[0]), min(
        max_partition_bytes, max(bytes_per_core, _MIN_SPLIT_BYTES)
    )


def _can_split(source: str, folder: str) -> bool:
    try:
        system_zlib()
        for file_system, path in map(open_folder, (source, folder)):
            file_system.get_file_info(path)
    except (OSError, pa.ArrowException) as error:
        warnings.warn(f"One task has to read all of {source}: {error}", stacklevel=2)
        return False
    return True


def _write_part(
    source: str,
    share: int,
    quoting: _RecordBoundaryScanner,
    folder: str,
    start: _SplitPoint,
) -> tuple[str, _SplitPoint | None]:
    """Write a part file and return its name (unique per task attempt) and the next split point."""
    name = f"{uuid.uuid4().hex}.csv.zst"
    (source_fs, source_path), (scratch_fs, folder_path) = open_folder(
        source
    ), open_folder(folder)
    with (
        source_fs.open_input_file(source_path) as source_file,
        scratch_fs.open_output_stream(
            paths.join(folder_path, name), compression="zstd"
        ) as part_file,
    ):
        part_file.write(start.text)
        quote_state = quoting.shorten(start.text)
        for chunk, checkpoint in inflate(source_file, start.bookmark):
            if checkpoint and checkpoint.bit - start.bookmark.bit >= 8 * share:
                boundary = quoting.records_end(quote_state + chunk) - len(quote_state)
                if boundary > 0:
                    part_file.write(chunk[:boundary])
                    return name, _SplitPoint(chunk[boundary:], checkpoint)
            part_file.write(chunk)
            quote_state = quoting.shorten(quote_state + chunk)
    return name, None
