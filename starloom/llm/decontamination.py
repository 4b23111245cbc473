"""Detect benchmark items in a training corpus, including edited or reworded copies.

The benchmark's n-grams serve as *seeds*. A first scan computes each seed's document frequency, and
a second joins passages to items on their seeds. Candidate pairs with a rare seed are aligned word
by word. Pairs with only common seeds are aligned too, unless an upper bound on their score rules
out a match. A document's matches therefore never depend on the other documents.

Matching never shuffles the corpus: items are hash-partitioned into blocks, tasks index the blocks,
and the indexes are distributed to the executors. Blocks that fit within ``max_copied_bytes`` share
one scan, and each remaining block needs its own. Neither size setting affects the results.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.documents import ROW_KEY, join_findings, row_key_columns
from starloom.llm.grouping import store
from starloom.llm.item_index import MatchCriteria, ItemIndex
from starloom.llm.shared_values import (
    MANIFEST_SCHEMA,
    SharedValue,
    group_shared_values,
    write_value,
)
from starloom.llm.tasks import map_texts, readable_text, ship_library, task_folder
from starloom.llm.texts import TokenizedTexts, strings, iter_text_batches

# Approximate amount of benchmark text indexed per task. The resulting index is roughly 100 MB.
BLOCK_CHARACTERS = 8_000_000
# Maximum disk space per executor for the indexes used in one scan.
MAX_BROADCAST_BYTES = 2 << 30

_MATCH_COLUMNS = ("item_id", "score", "similarity", "start", "stop")
_MATCH_SCHEMA = "item_id long, score long, similarity double, start long, stop long"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_characters: int = BLOCK_CHARACTERS,
    max_copied_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the best match, if any, per document and benchmark item (``item_id``, ``text``).

    Rows contain ``doc_id``, the row key, ``item_id``, ``score``, ``similarity``, and the passage's
    zero-based character offsets ``start`` and ``stop``. Ties go to the earliest passage. Null and
    empty texts on either side never match, and long texts are searched in full. IDs may be null.
    Duplicate documents and items are reported once.
    """
    index_groups = _build_seeded_indexes(
        documents, benchmark, criteria, block_characters, max_copied_bytes
    )
    match_dfs = [_find_index_matches(documents, indexes) for indexes in index_groups]
    sort_key = struct("similarity", "score", -col("start"), -col("stop"))
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", *ROW_KEY, "item_id")
        .agg(max_by(struct(*_MATCH_COLUMNS[1:]), sort_key).alias("best"))
        .select("doc_id", *ROW_KEY, "item_id", "best.*")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_characters: int = BLOCK_CHARACTERS,
    max_copied_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with a summary of its :func:`find_benchmark_matches` results.

    Adds ``contaminated``, ``n_items``, and the ``item_id`` and ``similarity`` of the closest match
    (null and 0 for a clean document). Ties go to the smallest item ID.
    """
    matches = find_benchmark_matches(
        documents, benchmark, criteria, block_characters, max_copied_bytes
    )
    sort_key = struct(-col("similarity"), "item_id")
    summary = matches.groupBy(*ROW_KEY).agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        min_by("item_id", sort_key).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    defaults = {"contaminated": False, "n_items": 0, "similarity": 0.0}
    return join_findings(documents, store(summary)).withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_characters: int = BLOCK_CHARACTERS,
    max_copied_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, leaving the rest unchanged.

    Runs as a filter. A join is only needed if the benchmark indexes exceed ``max_copied_bytes``.
    """
    first_group, *remaining_groups = _build_seeded_indexes(
        documents, benchmark, criteria, block_characters, max_copied_bytes
    )

    def is_clean(texts: list[str]) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for text_indices, _ in _copies(texts, first_group):
            clean_mask[text_indices] = False
        return pa.array(clean_mask)

    filtered_df = documents.filter(
        map_texts(documents.sparkSession, is_clean, "boolean")
    )
    if not remaining_groups:
        return filtered_df
    match_dfs = [
        _find_index_matches(documents, indexes).select(*ROW_KEY)
        for indexes in remaining_groups
    ]
    return join_findings(
        filtered_df, store(reduce(DataFrame.union, match_dfs).distinct()), "left_anti"
    )


def _build_seeded_indexes(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria,
    block_characters: int,
    max_copied_bytes: int,
) -> list[Sequence[SharedValue]]:
    """Build block indexes grouped by scan, marking common seeds by document frequency."""
    ship_library(documents.sparkSession)
    folder = task_folder(documents.sparkSession)
    frequency_threshold = max(criteria.common_share * documents.count(), 10)

    def write_ngrams(items: pa.Table) -> pa.Table:
        return write_value(
            ItemIndex(items, criteria).ngrams, items["block"][0].as_py(), folder
        )

    def write_seeded_index(items: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        index = ItemIndex(items, criteria)
        frequencies = np.zeros(len(index.ngrams), np.int64)
        frequencies[ngram_counts["ngram"].to_numpy()] = ngram_counts["count"].to_numpy()
        index.mark_common_seeds(frequencies, frequency_threshold)
        return write_value(index, items["block"][0].as_py(), folder)

    blocks = _assign_blocks(benchmark, block_characters).groupBy("block")
    frequency_dfs = [
        _count_document_frequencies(documents, ngram_sets, criteria.seed_words)
        for ngram_sets in group_shared_values(
            blocks.applyInArrow(write_ngrams, MANIFEST_SCHEMA), max_copied_bytes
        )
    ]
    cogrouped = blocks.cogroup(reduce(DataFrame.union, frequency_dfs).groupBy("block"))
    return group_shared_values(
        cogrouped.applyInArrow(write_seeded_index, MANIFEST_SCHEMA), max_copied_bytes
    )


def _assign_blocks(benchmark: DataFrame, block_characters: int) -> DataFrame:
    """Deduplicate items with non-null text and assign each to a ``block`` by hash."""
    items = benchmark.select(col("item_id").cast("long"), readable_text()).dropna(
        subset="text"
    )
    items = store(items.distinct())
    (total_characters,) = items.agg(F.sum(length("text") + 1)).first()
    num_blocks = math.ceil((total_characters or 1) / block_characters)
    return items.withColumn("block", pmod(xxhash64("item_id", "text"), lit(num_blocks)))


def _count_document_frequencies(
    documents: DataFrame, ngram_sets: Sequence[SharedValue], n: int
) -> DataFrame:
    """Return the document ``count`` per ``block`` and ``ngram``, omitting zero counts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {
            ngram_set.number: np.zeros(len(ngram_set.value), np.uint32)
            for ngram_set in ngram_sets
        }
        for batch in batches:
            for batch_slice in iter_text_batches(batch["text"]):
                words = TokenizedTexts(strings(batch["text"][batch_slice]))
                ngram_starts, hashes = words.ngrams(n)
                for ngram_set in ngram_sets:
                    positions, ngram_ids = ngram_set.value.find(hashes)
                    packed_pairs = np.unique(
                        words.text_of[ngram_starts[positions]] << 32 | ngram_ids
                    )
                    np.add.at(
                        totals[ngram_set.number],
                        packed_pairs & 0xFFFFFFFF,
                        np.uint32(1),
                    )
        for block, counts in totals.items():
            seen_ids = np.flatnonzero(counts)
            columns = [
                np.full(len(seen_ids), block),
                seen_ids,
                counts[seen_ids].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["block", "ngram", "count"])

    texts = documents.select(readable_text())
    partial_counts = texts.mapInArrow(
        count_partition, "block long, ngram long, count long"
    )
    return partial_counts.groupBy("block", "ngram").agg(F.sum("count").alias("count"))


def _copies(
    texts: list[str], indexes: Sequence[SharedValue]
) -> Iterator[tuple[np.ndarray, list]]:
    """Tokenize the texts once and yield their matches from every index."""
    words = TokenizedTexts(texts)
    for index in indexes:
        yield from index.value.copies_in(words)


def _find_index_matches(
    documents: DataFrame, indexes: Sequence[SharedValue]
) -> DataFrame:
    """Find matches for the indexed items. Overlapping passages may each produce a row."""
    key_names = ["doc_id", *ROW_KEY]

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_text_batches(batch["text"]):
                for text_indices, match_columns in _copies(
                    strings(batch["text"][batch_slice]), indexes
                ):
                    if len(text_indices):
                        key_columns = (
                            batch[batch_slice]
                            .select(key_names)
                            .take(text_indices)
                            .columns
                        )
                        yield pa.record_batch(
                            [*key_columns, *match_columns],
                            [*key_names, *_MATCH_COLUMNS],
                        )

    texts = documents.select(
        col("doc_id").cast("long"), *row_key_columns(), readable_text()
    )
    return store(
        texts.mapInArrow(
            search_partition,
            f"doc_id long, id_hash long, text_hash long, {_MATCH_SCHEMA}",
        )
    )
