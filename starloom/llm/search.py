"""Exact top-k search by inner product, over any number of queries and vectors.

Vectors are hash-partitioned into shards, each stored as a ball tree. Queries are hash-partitioned
into blocks, and each task searches one shard for one block. Shards are processed in batches of
increasing size. After each batch, every query's current k-th score becomes a lower bound that the
remaining shards use to prune tree nodes and filter results. Batches stop growing once the
replicated queries number twice the vectors, which bounds disk usage.
"""

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from starloom.llm.ball_tree import NO_SCORE, BallTree
from starloom.llm.grouping import store
from starloom.llm.tasks import ship_library

_SHARD_BATCH_GROWTH_FACTOR = 8
_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Inner products fit in 64 bits when both squared norms are below this limit.
_MAX_SQUARED_NORM = 9.2e18


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if that is not a valid long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. Shorter vectors are zero-padded. Rows are dropped if the id, the
    vector or a component is null, or if a score could overflow 64 bits. Identical rows are
    deduplicated; if different queries share an id, the first vector in sort order is used.

    The three ``*_rows`` settings bound per-task memory and work and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(candidates.sparkSession)
    candidates = _filter_valid_vectors(candidates)
    num_candidates, dim = candidates.agg(count("*"), F.max(size("vector"))).first()
    num_shards = max(math.ceil(num_candidates / shard_rows), 1)
    trees_df = store(_build_ball_trees(candidates, num_shards, dim, leaf_rows))

    queries_by_id = _filter_valid_vectors(queries).groupBy(
        col("vec_id").alias("query_id")
    )
    queries = store(queries_by_id.agg(F.min("vector").alias("vector")))
    num_queries = max(queries.count(), 1)
    num_blocks = math.ceil(num_queries / block_rows)

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        hit_columns = [np.zeros(0, np.int64)] * 3
        if len(tree) and len(block):
            ids = block["query_id"].to_numpy()
            vectors = _to_padded_matrix(block["vector"], dim)
            min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
            hit_columns = pickle.loads(tree["tree"][0].as_py()).search(
                ids, vectors, min_scores, k
            )
        return pa.table(list(hit_columns), ["query_id", "vec_id", "score"])

    top_k_df = None
    bounded_queries_df = queries.withColumn("floor", lit(None).cast("long"))
    for shard_batch in _iter_shard_batches(
        num_shards,
        widest=max(2 * num_candidates // num_queries, _SHARD_BATCH_GROWTH_FACTOR),
    ):
        replicated_trees_df = trees_df.filter(
            col("shard").between(shard_batch[0], shard_batch[-1])
        ).withColumn("block", _explode_range(range(num_blocks)))
        replicated_queries_df = bounded_queries_df.select(
            "*",
            _hash_partition_id(num_blocks, "query_id").alias("block"),
            _explode_range(shard_batch).alias("shard"),
        )
        cogrouped = replicated_trees_df.groupBy("shard", "block").cogroup(
            replicated_queries_df.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(search_shard, _HIT_SCHEMA)
        top_k_df = store(
            _rank_top_k(
                (
                    hits_df
                    if top_k_df is None
                    else hits_df.unionByName(top_k_df.drop("rank"))
                ),
                k,
            )
        )
        min_scores_df = top_k_df.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        bounded_queries_df = queries.join(min_scores_df, "query_id", "left")
    return top_k_df


def _iter_shard_batches(num_shards: int, widest: int) -> Iterator[range]:
    """Yield ranges of shard ids that grow in size from 1 up to ``widest``."""
    start = 0
    while start < num_shards:
        stop = min(
            max(start * _SHARD_BATCH_GROWTH_FACTOR, 1), start + widest, num_shards
        )
        yield range(start, stop)
        start = stop


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _build_ball_trees(
    candidates: DataFrame, num_shards: int, dim: int, leaf_rows: int
) -> DataFrame:
    """Return one row per non-empty shard, containing its serialized ``tree``."""

    def build_tree(shard: pa.Table) -> pa.Table:
        vectors = _to_padded_matrix(shard["vector"], dim)
        tree = BallTree.build(shard["vec_id"].to_numpy(), vectors, leaf_rows)
        return pa.table({"shard": shard["shard"][:1], "tree": [pickle.dumps(tree)]})

    sharded_df = candidates.distinct().withColumn(
        "shard", _hash_partition_id(num_shards, "vec_id", "vector")
    )
    return sharded_df.groupBy("shard").applyInArrow(
        build_tree, "shard long, tree binary"
    )


def _hash_partition_id(num_partitions: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(num_partitions))


def _explode_range(numbers: range) -> Column:
    return explode(
        sequence(lit(numbers[0]).cast("long"), lit(numbers[-1]).cast("long"))
    )


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim`` columns.

    Truncation does not affect scores, as the extra components would be multiplied by zero.
    """
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(dim, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dim]
