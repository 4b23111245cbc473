import gzip
import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from starloom.session import using_settings
from starloom.sources import gzip_parts as cutting
from starloom.sources import gzip_stream
from starloom.sources.delimited import Dialect, read_delimited
from starloom.sources.gzip_parts import gzip_parts
from starloom.sources.gzip_stream import BlockCheckpoint, inflate
from tests.support import collect_sorted_rows

PIPE_DIALECT = Dialect("|", header=False)
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "32k"}

# All records and files in this module, valid or corrupt, are synthetic test data.
FIELD_VALUES = [
    "",
    " é ",
    '""',
    '""""',
    '"a|b"',
    '"\n1|2|3\n"',
    '"a""\n""b"',
    '5" bolt',
    'x""',
    '"a"b"',
]


def records(count):
    rng = random.Random(1)
    pairs = (rng.choices(FIELD_VALUES, k=2) for _ in range(count))
    return "".join(f"{left}|{rng.random()}|{right}\n" for left, right in pairs).encode()


def in_members(text):
    return b"".join(
        gzip.compress(text[offset : offset + 5000])
        for offset in range(0, len(text) + 5000, 5000)
    )


COMPRESSORS = {
    "one member": gzip.compress,
    "stored blocks": lambda text: gzip.compress(text, compresslevel=0),
    "small members": in_members,
}


def decompress_from(compressed, checkpoint):
    return b"".join(
        text for text, _ in inflate(pa.BufferReader(compressed), checkpoint)
    )


@pytest.mark.parametrize("chunk", [999, 1 << 20])
@pytest.mark.parametrize("packing", COMPRESSORS)
def test_inflate_resumes_from_every_checkpoint(monkeypatch, packing, chunk):
    monkeypatch.setattr(gzip_stream, "_CHUNK", chunk)
    text = records(40_000)
    compressed = COMPRESSORS[packing](text)
    decompressed = b""
    num_checkpoints = 0
    for data, checkpoint in inflate(pa.BufferReader(compressed), BlockCheckpoint()):
        decompressed += data
        if checkpoint:
            num_checkpoints += 1
            assert decompressed + decompress_from(compressed, checkpoint) == text
    assert decompressed == text and num_checkpoints > 8


@pytest.mark.parametrize("chunk", [3, 1 << 20])
def test_multi_member_file_is_read_once(monkeypatch, chunk):
    monkeypatch.setattr(gzip_stream, "_CHUNK", chunk)
    text, chunks_read = records(2000), []

    class RecordingReader(pa.BufferReader):
        def read(self, size):
            chunks_read.append(super().read(size))
            return chunks_read[-1]

    compressed = in_members(text)
    assert (
        b"".join(
            data for data, _ in inflate(RecordingReader(compressed), BlockCheckpoint())
        )
        == text
    )
    assert sum(map(len, chunks_read)) == len(compressed)


@pytest.mark.parametrize(
    "damage",
    [
        lambda compressed: compressed[:-100],
        lambda compressed: compressed[:-1],
        lambda compressed: compressed[:-8] + bytes(4) + compressed[-4:],
        lambda compressed: compressed[:-100] + bytes(20) + compressed[-80:],
        lambda compressed: compressed + b"no further member",
    ],
    ids=["short block", "short trailer", "checksum", "block", "tail"],
)
def test_detects_corruption_when_resuming_from_checkpoint(damage):
    compressed = gzip.compress(records(20_000))
    checkpoints = [
        checkpoint
        for _, checkpoint in inflate(pa.BufferReader(compressed), BlockCheckpoint())
        if checkpoint
    ]
    with pytest.raises(OSError, match="Damaged gzip file"):
        decompress_from(damage(compressed), checkpoints[2])


def test_record_boundaries_are_independent_of_chunk_boundaries():
    scanner = cutting._RecordBoundaryScanner(PIPE_DIALECT)
    for record in (
        f"{left}|{right}\n".encode() for left in FIELD_VALUES for right in FIELD_VALUES
    ):
        for chunk_end in range(len(record)):
            text = scanner.shorten(record[:chunk_end]) + record[chunk_end:]
            assert scanner.records_end(text + record[:-1]) == len(text)
            assert scanner.records_end(text[:-1]) == 0


@pytest.mark.parametrize("packing", COMPRESSORS)
def test_each_task_reads_at_most_split_size_plus_one_block(tmp_path, packing):
    file = tmp_path / "all.gz"
    split_size = 50_000
    block_size = 66_000
    file.write_bytes(COMPRESSORS[packing](records(40_000)))
    split_point = cutting._SplitPoint(b"", BlockCheckpoint())
    offsets = []
    while split_point:
        offsets.append(split_point.bookmark.bit // 8)
        _, split_point = cutting._write_part(
            file.as_uri(),
            split_size,
            cutting._RecordBoundaryScanner(PIPE_DIALECT),
            tmp_path.as_uri(),
            split_point,
        )
    bytes_per_task = [
        end - start for start, end in pairwise([*offsets, file.stat().st_size])
    ]
    assert len(bytes_per_task) > 4 and max(bytes_per_task) < split_size + block_size


@pytest.mark.parametrize("packing", COMPRESSORS)
def test_split_preserves_all_records(spark, tmp_path, packing):
    text = records(20_000).removesuffix(b"\n")
    file = tmp_path / "100% of é+.gz"
    file.write_bytes(COMPRESSORS[packing](text))
    expected = collect_sorted_rows(
        read_delimited(spark, str(file), dialect=PIPE_DIALECT)
    )
    with (
        using_settings(spark, SMALL_PARTITION_CONF),
        gzip_parts(spark, str(file), PIPE_DIALECT) as parts,
    ):
        part_paths = [urlparse(part).path for part in parts]
        assert len(parts) > 3 and len(expected) == 20_000
        assert b"".join(pa.input_stream(part).read() for part in part_paths) == text
        assert (
            collect_sorted_rows(read_delimited(spark, parts, dialect=PIPE_DIALECT))
            == expected
        )
    assert file.exists() and not Path(part_paths[0]).parent.exists()


@pytest.mark.parametrize(("name", "count"), [("small.gz", 10), ("other.csv", 20_000)])
def test_only_large_gzip_files_are_split(spark, tmp_path, name, count):
    (tmp_path / name).write_bytes(gzip.compress(records(count)))
    with (
        using_settings(spark, SMALL_PARTITION_CONF),
        gzip_parts(spark, str(tmp_path), PIPE_DIALECT) as parts,
    ):
        assert parts == []


def test_file_accessible_only_to_spark_is_not_split(spark, tmp_path):
    (tmp_path / "all.gz").write_bytes(gzip.compress(records(20_000)))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.parts.link./in", tmp_path.as_uri()
    )
    with (
        using_settings(spark, SMALL_PARTITION_CONF),
        pytest.warns(UserWarning, match="One task has to read all of"),
        gzip_parts(spark, "viewfs://parts/in/all.gz", PIPE_DIALECT) as parts,
    ):
        assert parts == []
