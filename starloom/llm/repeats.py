"""Exact substring deduplication of long passages in a corpus.

A *window* is a substring of ``min_bytes`` bytes. It is a duplicate if and only if the suffix
starting at its offset shares a prefix of that length with an adjacent suffix in sorted order.
:mod:`starloom.llm.collection_bwt` builds that suffix index in shards of bounded size:

1. A window's *anchor* is its minimizer: the substring of a fixed shorter length with the smallest
   hash. Equal windows have equal anchors, and adjacent windows usually share one. The first pass
   shuffles only anchor hashes; windows whose anchor occurs once are unique and need no comparison.
2. The remaining passages are split into *pieces*, runs of windows that share a longer anchor, and
   the pieces are partitioned into shards by anchor. Oversized groups are split again using even
   longer anchors. Identical passages and pieces are collapsed into one row with a count.
3. Each shard indexes the distinct pieces that share an anchor and emits the unique windows: those
   with no match in the index whose piece occurs once. Each belongs to exactly one document, which
   avoids a join fan-out to the many documents containing a common passage.

Hashes only determine partitioning; duplicates are confirmed by comparing bytes.
"""

import tempfile
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from starloom.llm.arrays import HASH_MULTIPLIER, expand_ranges, rebatch_by_group
from starloom.llm.collection_bwt import build_index
from starloom.llm.documents import (
    ROW_KEY,
    join_findings,
    row_key_columns,
    get_temp_column_name,
)
from starloom.llm.grouping import partition_bounded_groups, store
from starloom.llm.tasks import ship_library
from starloom.sources.scratch import releasable

# Just under 2**16, so that an offset within a block and a 16-bit hash pack into 32 bits.
_WINDOWS_PER_BLOCK = 64_000
_PIECE_COLUMNS = ("before", "anchor", "after")
_DOCUMENT_RANGE_SCHEMA = "id_hash long, text_hash long, start long, stop long"

# A shard's index encodes each anchor as a non-byte sentinel followed by a three-byte id.
_ANCHOR_MARKER = 256
_LABEL_LENGTH = 4


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_pieces: int = 16_384,
    name: str = "repeats",
) -> DataFrame:
    """Add the byte ranges covered by duplicate substrings of at least ``min_bytes`` bytes.

    Column ``name`` lists the maximal ranges of the UTF-8 text in order, as ``start`` (0-based) and
    ``stop`` (exclusive). All occurrences are listed, including the first. They may overlap or be in
    the same document, but never span documents. Null, empty and short texts have no ranges, and
    long texts are not truncated. Duplicate rows count as repeats; ids may be null or non-unique.

    ``shard_pieces`` limits how many pieces a task indexes at once and does not affect the result.
    """
    if min_bytes < 1 or not 1 <= shard_pieces <= 1 << 24:
        raise ValueError("min_bytes must be positive, and shard_pieces from 1 to 2**24")
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select(
        *row_key_columns(), col("text").cast("binary").alias("bytes")
    )

    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=min_bytes),
        f"{_DOCUMENT_RANGE_SCHEMA}, anchor_hash long",
    )
    anchor_counts_df = _aggregate_duplicates(
        anchors.withColumn("copies", lit(1)), "anchor_hash"
    )

    def split_oversized(oversized_df: DataFrame, depth: int) -> DataFrame:
        split_df = _split_passages(
            _aggregate_duplicates(oversized_df, "bytes"), min_bytes, depth
        )
        return _aggregate_duplicates(
            split_df, "anchor_hash", "anchor_start", "anchor_length", "bytes"
        )

    with releasable() as release_intermediates:
        singletons_df = store(
            _merge_ranges(anchor_counts_df.filter(col("copies") == 1))
        )
        # Materialize the pieces: sharding reads them up to three times, and recomputing them costs
        # more than a scan.
        pieces = store(
            _split_passages(
                _find_candidate_passages(texts, singletons_df, min_bytes),
                min_bytes,
                depth=0,
            )
        )
        shards = _split_at_anchor(
            partition_bounded_groups(
                pieces, ["anchor_hash"], shard_pieces, split_oversized
            )
        )
    find_unique = partial(_find_unique_windows, window=min_bytes, size=shard_pieces)
    singleton_ranges_df = singletons_df.select(
        *ROW_KEY, inline(arrays_zip("start", "stop"))
    )
    unique_df = store(
        _merge_ranges(
            shards.mapInArrow(find_unique, _DOCUMENT_RANGE_SCHEMA).unionByName(
                singleton_ranges_df
            )
        )
    )
    release_intermediates()

    joined_df = join_findings(
        documents, unique_df.select(*ROW_KEY, struct("start", "stop").alias(name))
    )
    repeated_windows = _complement_ranges(
        col(name), octet_length("text") - (min_bytes - 1)
    )
    return joined_df.withColumn(name, repeated_windows).withColumn(
        name, _windows_to_byte_ranges(col(name), min_bytes)
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the ranges found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    A partially removed multi-byte character is dropped entirely. Null text stays null.
    """
    temp_column = get_temp_column_name(documents)
    repeats_df = find_repeats(documents, min_bytes, name=temp_column)
    retained_bytes = remove_byte_ranges(
        documents.sparkSession, col(temp_column), whole_characters=True
    )
    return repeats_df.withColumn("text", retained_bytes.cast("string")).drop(
        temp_column
    )


def remove_byte_ranges(
    spark: SparkSession, ranges: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside the sorted ``ranges``, or null if the text is null."""
    ship_library(spark)

    def remove_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
        if not spans:
            return text
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        parts = [text[start:stop] for start, stop in zip(starts, stops)]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        retained_bytes = (
            remove_spans(text.as_py(), spans)
            for text, spans in zip(texts, span_lists.to_pylist())
        )
        return pa.array(retained_bytes, pa.binary(), size=len(texts))

    return remove_spans_udf(col("text").cast("binary"), ranges)


def _aggregate_duplicates(rows: DataFrame, *content: str) -> DataFrame:
    """Sum ``copies`` by ``content``. The row key and offsets are valid only if ``copies`` is 1."""
    location_columns = [
        name for name in (*ROW_KEY, "start", "stop") if name in rows.columns
    ]
    return rows.groupBy(*content).agg(
        F.sum("copies").alias("copies"),
        *[F.min(name).alias(name) for name in location_columns],
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent disjoint ranges per document into sorted ``start`` and ``stop`` arrays."""
    starts = collect_list("start")
    stops = collect_list("stop")
    return ranges.groupBy(*ROW_KEY).agg(
        sort_array(array_except(starts, stops)).alias("start"),
        sort_array(array_except(stops, starts)).alias("stop"),
    )


def _complement_ranges(merged_ranges: Column, end: Column) -> Column:
    """Return the gaps in ``[0, end)`` not covered by ``merged_ranges``, which may be null."""
    starts = array_prepend(
        coalesce(merged_ranges["stop"], array()), lit(0).cast("long")
    )
    stops = array_append(coalesce(merged_ranges["start"], array()), end.cast("long"))
    return F.filter(
        zip_with(starts, stops, _range_struct), lambda gap: gap["start"] < gap["stop"]
    )


def _windows_to_byte_ranges(window_ranges: Column, window: int) -> Column:
    """Convert sorted ranges of window offsets to the maximal byte ranges they cover."""
    starts = window_ranges["start"]
    stops = transform(window_ranges["stop"], lambda stop: stop + (window - 1))
    gaps = zip_with(array_prepend(stops, lit(None).cast("long")), starts, _range_struct)
    nonempty_gaps = F.filter(
        gaps, lambda gap: coalesce(gap["start"] < gap["stop"], lit(True))
    )
    return zip_with(
        array_compact(nonempty_gaps["stop"]),
        array_compact(nonempty_gaps["start"]),
        _range_struct,
    )


def _range_struct(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _find_candidate_passages(
    texts: DataFrame, singletons_df: DataFrame, window: int
) -> DataFrame:
    """Return distinct passages covered by windows with a repeated anchor, and their ``copies``."""
    candidate_ranges = _complement_ranges(
        struct("start", "stop"), F.length("bytes") - (window - 1)
    )
    length = col("stop") - col("start") + (window - 1)
    passage = substr("bytes", col("start") + 1, length).alias("bytes")
    passages = (
        texts.join(singletons_df, list(ROW_KEY), "left")
        .select(*ROW_KEY, "bytes", inline(candidate_ranges))
        .select(*ROW_KEY, "start", passage, lit(1).alias("copies"))
    )
    return _aggregate_duplicates(passages, "bytes")


def _split_passages(passages: DataFrame, window: int, depth: int) -> DataFrame:
    """Split passages into pieces. Anchor length grows with ``depth``, up to the window size."""
    anchor_length = window - window // 4 ** (depth + 1)
    split_batches = partial(_list_pieces, window=window, anchor=anchor_length)
    schema = """
        id_hash long, text_hash long, start long, copies long, bytes binary, anchor_start int
    """
    pieces = passages.select(*ROW_KEY, "start", "copies", "bytes").mapInArrow(
        split_batches, schema
    )
    anchor_hash = xxhash64(substr("bytes", col("anchor_start") + 1, lit(anchor_length)))
    return pieces.withColumns(
        {"anchor_length": lit(anchor_length), "anchor_hash": anchor_hash}
    )


def _split_at_anchor(pieces: DataFrame) -> DataFrame:
    """Split each piece into its ``anchor`` and the bytes ``before`` and ``after`` it."""
    start = col("anchor_start")
    length = col("anchor_length")
    parts = {
        "before": substr("bytes", lit(1), start),
        "anchor": substr("bytes", start + 1, length),
        "after": substr("bytes", start + length + 1),
    }
    return pieces.withColumns(parts).drop("bytes", "anchor_start", "anchor_length")


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. Offsets are relative to the start of each run's row."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchor_starts: np.ndarray
    anchor_hashes: np.ndarray


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in _iter_anchor_runs(batch["bytes"], window, anchor=(window + 2) // 3):
            row_keys = batch.select(ROW_KEY).take(runs.rows).columns
            columns = [
                *row_keys,
                runs.starts,
                runs.stops,
                runs.anchor_hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "start", "stop", "anchor_hash"])


def _list_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield pieces deduplicated per block, since a run of one character gives a piece per byte."""
    for batch in batches:
        data, offsets = _get_binary_buffers(batch["bytes"])
        for runs in _iter_anchor_runs(batch["bytes"], window, anchor):
            bounds = offsets[runs.rows] + np.array(
                [runs.starts, runs.stops + window - 1]
            )
            pieces = _extract_byte_slices(data, *bounds).dictionary_encode()
            piece_ids = pieces.indices.to_numpy()
            first_indices = np.unique(piece_ids, return_index=True)[1]
            copies = np.bincount(
                piece_ids, batch["copies"].to_numpy()[runs.rows]
            ).astype(np.int64)

            columns = {
                name: batch[name].take(runs.rows[first_indices])
                for name in (*ROW_KEY, "start")
            }
            columns |= {
                "start": pc.add(columns["start"], runs.starts[first_indices]),
                "copies": copies,
            }
            anchor_starts = (runs.anchor_starts - runs.starts)[first_indices].astype(
                np.int32
            )
            columns |= {"bytes": pieces.dictionary, "anchor_start": anchor_starts}
            yield pa.record_batch(columns)


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Extract closely spaced byte ranges into a binary array."""
    min_start = starts.min(initial=len(data))
    buffer = data[min_start : stops.max(initial=0)].tobytes()
    ranges = zip((starts - min_start).tolist(), (stops - min_start).tolist())
    return pa.array([buffer[start:stop] for start, stop in ranges], pa.binary())


def _iter_anchor_runs(
    values: pa.Array, window: int, anchor: int
) -> Iterator[_AnchorRuns]:
    """Yield runs of windows that share an anchor, processing ``values`` in fixed-size blocks."""
    data, offsets = _get_binary_buffers(values)
    bases = np.array(
        [[HASH_MULTIPLIER], [pow(int(HASH_MULTIPLIER), -1, 1 << 64)]], np.uint64
    )
    powers, inverse_powers = np.cumprod(
        np.repeat(bases, _WINDOWS_PER_BLOCK + window, axis=1), axis=1
    )
    for block_start in range(offsets[0], offsets[-1] - window + 1, _WINDOWS_PER_BLOCK):
        block_stop = min(block_start + _WINDOWS_PER_BLOCK, offsets[-1] - window + 1)
        # Polynomial rolling hash: subtract prefix sums, then rescale by the inverse powers.
        prefix_sums = np.zeros(block_stop + window - block_start, np.uint64)
        prefix_sums[1:] = data[block_start : block_stop + window - 1]
        prefix_sums *= powers[: len(prefix_sums)]
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[anchor:] - prefix_sums[:-anchor]
        hashes *= inverse_powers[: len(hashes)]

        offset_bits = len(hashes).bit_length()
        minimizers = (hashes >> (32 + offset_bits)).astype(np.uint32) << offset_bits
        minimizers |= np.arange(len(hashes), dtype=np.uint32)
        for step in _doubling_steps(window - anchor + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, (block_start, block_stop)))]
            - block_start
        ] = True
        starts = np.flatnonzero(is_run_start) + block_start
        rows = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], block_stop), offsets[rows + 1] - window + 1
        )
        rows, starts, stops = (
            column[starts < stops] for column in (rows, starts, stops)
        )
        anchor_offsets = minimizers[starts - block_start].astype(np.int64) % (
            1 << offset_bits
        )
        base = offsets[rows]
        yield _AnchorRuns(
            rows,
            starts - base,
            stops - base,
            anchor_offsets + block_start - base,
            hashes[anchor_offsets],
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that compute a sliding-window reduction of size ``width`` by doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], window: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that occur once. Input pieces must be sorted by anchor."""
    for table, _ in rebatch_by_group(batches, ["anchor_hash"], size):
        aggregations = [
            ("copies", "sum"),
            *((name, "min") for name in (*ROW_KEY, "start")),
        ]
        deduplicated = table.group_by(
            list(_PIECE_COLUMNS), use_threads=False
        ).aggregate(aggregations)
        rename_map = {f"{name}_{function}": name for name, function in aggregations}
        (pieces,) = (
            deduplicated.rename_columns(rename_map).combine_chunks().to_batches()
        )
        lengths = sum(_lengths(pieces[name]) for name in _PIECE_COLUMNS)
        window_counts = np.where(
            pieces["copies"].to_numpy() == 1, lengths - window + 1, 0
        )
        is_unique = np.arange(window_counts.max()) < window_counts[:, None]

        labels = pieces["anchor"].dictionary_encode().indices.to_numpy()
        candidate_rows = np.flatnonzero(np.bincount(labels)[labels] > 1)
        if is_unique[candidate_rows].any():
            shard = pieces.take(candidate_rows), labels[candidate_rows]
            is_unique[candidate_rows] &= ~_flag_repeated_windows(
                *shard, window, window_counts.max()
            )

        rows, edges = np.nonzero(
            np.diff(is_unique, axis=1, prepend=False, append=False)
        )
        bounds = pieces["start"].to_numpy()[rows] + edges
        row_keys = pieces.select(ROW_KEY).take(rows[::2]).columns
        yield pa.record_batch(
            [*row_keys, bounds[::2], bounds[1::2]], [*ROW_KEY, "start", "stop"]
        )


def _flag_repeated_windows(
    pieces: pa.RecordBatch, labels: np.ndarray, window: int, count: int
) -> np.ndarray:
    """Index a shard and return a duplicate mask for the first ``count`` windows of each piece.

    Every window contains its piece's full anchor, so a short label can replace the anchor. This
    skips most indexing rounds, and two windows are equal if and only if their encoded forms are.
    """
    before, before_offsets = _get_binary_buffers(pieces["before"])
    after, after_offsets = _get_binary_buffers(pieces["after"])
    markers = np.full(len(labels), _ANCHOR_MARKER)
    encoded_labels = np.column_stack(
        [markers, labels >> 16, (labels >> 8) & 255, labels & 255]
    )
    symbol_buffer = np.concatenate(
        [encoded_labels.ravel().astype(np.uint16), before, after]
    )
    part_starts = np.column_stack(
        [
            encoded_labels.size + before_offsets[:-1],
            np.arange(0, encoded_labels.size, _LABEL_LENGTH),
            encoded_labels.size + len(before) + after_offsets[:-1],
        ]
    )
    part_lengths = np.column_stack(
        [
            np.diff(before_offsets),
            np.full(len(labels), _LABEL_LENGTH),
            np.diff(after_offsets),
        ]
    )

    longest_first = np.argsort(-part_lengths.sum(axis=1), kind="stable")
    part_starts = part_starts[longest_first]
    part_lengths = part_lengths[longest_first]
    symbols = symbol_buffer[expand_ranges(part_starts.ravel(), part_lengths.ravel())[1]]
    lengths = part_lengths.sum(axis=1)
    encoded_widths = window - _lengths(pieces["anchor"]) + _LABEL_LENGTH
    starts = np.cumsum(lengths) - lengths
    max_match_length = int(encoded_widths.max())
    # Use local disk: the index files are rewritten for every column and no other task reads them.
    with tempfile.TemporaryDirectory(prefix="starloom-") as temp_dir:
        index = build_index(
            symbols, starts, lengths, max_match_length, LocalFileSystem(), temp_dir
        )
    return (
        index.longest_matches(count)[np.argsort(longest_first)]
        >= encoded_widths[:, None]
    )


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data and offsets (including the end), treating nulls as empty."""
    values = values.fill_null(b"").cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    value_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data or b"", np.uint8), value_offsets


def _lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()
