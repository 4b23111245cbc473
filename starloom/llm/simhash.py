"""Near-duplicate document detection using SimHash fingerprints.

Fingerprints are deduplicated, then bucketed by subsets of their bits, using enough masks that any
two within the maximum Hamming distance share a bucket (Manku, Jain and Das Sarma, "Detecting
Near-Duplicates for Web Crawling", WWW 2007). Oversized buckets are split on their remaining bits
in the same way, so no edge is lost and no task receives an unbounded group. Within each bucket,
:mod:`starloom.llm.bit_slices` computes the distances, and each task emits a spanning forest of
the edges it found rather than every edge.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    explode_outer,
    isnull,
    lit,
    struct,
)

from starloom.llm.arrays import rebatch_by_group
from starloom.llm.bit_slices import to_bit_matrix, find_pairs_within_radius
from starloom.llm.documents import ROW_KEY, join_findings, row_key_columns
from starloom.llm.grouping import partition_bounded_groups, store
from starloom.llm.tasks import map_texts, ship_library
from starloom.operators.components import connected_components
from starloom.operators.skew import repartition_for_skew_join

_SEED = 42
_BUCKET_KEY = ("mask", "masked")
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash of a text by majority vote over XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms one shingle, and a text with none has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        stop = min(start + _SHINGLES_PER_BATCH, num_shingles)
        shingles = map(
            b" ".join, zip(*[words[start + i : stop + i] for i in range(width)])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += to_bit_matrix(hashes).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns one row per document with ``doc_id``, the row key, ``fingerprint``, ``component_id``
    and ``leads``.

    Documents are linked if their fingerprints (see :func:`fingerprint`, stored as signed integers)
    differ in at most ``max_distance`` bits. ``component_id`` is the smallest id in the connected
    component, and ``leads`` flags the document with that id as the group's representative. Null
    and empty texts have fingerprint 0 and are linked like any other; long texts are not truncated.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null. If
    different texts in a group share the smallest id, the text hash breaks the tie. Duplicate rows
    get identical results.

    ``bucket_rows`` caps the number of fingerprints compared per bucket and does not affect results.
    """
    if shingle_words < 1 or not 1 <= 2**max_distance <= bucket_rows:
        raise ValueError(
            "Need shingle_words >= 1 and 1 <= 2**max_distance <= bucket_rows"
        )

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        unsigned = np.array(
            [fingerprint(text, shingle_words) for text in texts], np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    fingerprint_col = map_texts(documents.sparkSession, compute_fingerprints, "long")
    fingerprints = store(
        documents.select(
            "doc_id", *row_key_columns(), fingerprint_col.alias("fingerprint")
        )
    )
    edges = link_similar_fingerprints(
        fingerprints.select("fingerprint"), max_distance, bucket_rows
    )
    components = connected_components(edges, "one", "other").toDF(
        "fingerprint", "group"
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    grouped = store(
        fingerprints.join(
            repartition_for_skew_join(components), "fingerprint", "left"
        ).withColumn("group", coalesce("group", "fingerprint"))
    )
    representatives = grouped.groupBy("group").agg(F.min(sort_key).alias("leader"))
    return grouped.join(repartition_for_skew_join(representatives), "group").select(
        "doc_id",
        *ROW_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("leader") == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one copy of each group's representative (see :func:`find_near_duplicate_groups`)."""
    representatives = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("leads")
    key_counts = store(representatives.groupBy(*ROW_KEY).count())
    unique_keys, duplicate_keys = (
        key_counts.filter(condition).select(*ROW_KEY)
        for condition in ("count = 1", "count > 1")
    )
    unique_rows = join_findings(documents, unique_keys, "inner")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = join_findings(documents, duplicate_keys, "inner")
    return unique_rows.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges ``(one, other)`` with the connectivity of all pairs within ``max_distance``."""
    ship_library(fingerprints.sparkSession)

    @arrow_udf("array<long>")
    def expand_masks(masks: pa.Array) -> pa.Array:
        expanded = [_expand_mask(mask, max_distance, 1) for mask in masks.to_pylist()]
        return pa.array(expanded, pa.list_(pa.int64()))

    def split_buckets(oversized: DataFrame, _depth: int) -> DataFrame:
        expanded = oversized.select(
            "fingerprint", explode_outer(expand_masks("mask")).alias("mask")
        )
        return _with_masked_fingerprint(expanded.distinct())

    initial_masks = lit(list(_expand_mask(0, max_distance, 3))).cast("array<long>")
    entries = fingerprints.distinct().select(
        "fingerprint", explode(initial_masks).alias("mask")
    )
    buckets = partition_bounded_groups(
        _with_masked_fingerprint(entries), _BUCKET_KEY, bucket_rows, split_buckets
    )
    return buckets.mapInArrow(
        partial(_link_within_buckets, max_distance=max_distance), "one long, other long"
    )


def _with_masked_fingerprint(entries: DataFrame) -> DataFrame:
    return entries.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


@cache
def _expand_mask(mask: int, max_distance: int, agreeing: int) -> tuple[int, ...]:
    """Return wider masks such that near-duplicates matching on ``mask`` match on at least one.

    The unmasked bits are assigned round-robin to ``max_distance + agreeing`` blocks, of which at
    most ``max_distance`` can contain a differing bit. Masks are signed to match Spark's integers.
    """
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -1 << 63)
        if not mask & bit
    ]
    num_blocks = max_distance + agreeing
    blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return tuple(mask + sum(selected) for selected in combinations(blocks, agreeing))


def _link_within_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and yield at most one edge per bucket entry."""
    for table, sizes in rebatch_by_group(batches, _BUCKET_KEY, 1 << 15):
        fingerprints = table["fingerprint"].to_numpy()[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        roots = np.arange(len(fingerprints))
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        for pairs in find_pairs_within_radius(
            fingerprints.view(np.uint64), bucket_ends, max_distance
        ):
            roots = _union_pairs(roots, np.array(pairs))
        leaves = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"one": fingerprints[leaves], "other": fingerprints[roots[leaves]]}
        )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets containing each pair, using union-find with full path compression."""
    while True:
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return roots
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
