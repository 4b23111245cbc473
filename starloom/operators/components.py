"""Connected components for graphs of any size and diameter.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): large-star
and small-star steps rewire the edges until every component is a star around its smallest node.
The number of iterations is logarithmic in the longest chain, and the edge count never grows.
Between iterations, each task also merges the edges in its own partition.
"""

from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, stack, when

from starloom.operators.skew import repartition_for_skew_join
from starloom.sources import paths
from starloom.sources.scratch import create_scratch_folder

# A task merges at most this many Arrow batches at a time, by default a million edges.
_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Label every non-isolated ``node`` with the smallest node in its ``component``.

    Edges are undirected. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    scratch_dir = create_scratch_folder(spark)
    current_edges = edges.filter(col(source) != col(target)).select(
        greatest(source, target).alias("high"), least(source, target).alias("low")
    )
    current_edges = current_edges.distinct()
    for iteration in count():
        # Checkpoint to truncate the lineage, reading from one path while overwriting the other.
        checkpoint_path = paths.join(scratch_dir, f"links-{iteration % 2}")
        _merge_locally(current_edges).write.parquet(checkpoint_path, mode="overwrite")
        current_edges = spark.read.schema(current_edges.schema).parquet(checkpoint_path)
        nodes = _aggregate_neighbours(current_edges)
        is_centre = col("node") < col("smallest")
        is_leaf = col("smallest") == col("largest")
        if nodes.filter(~is_centre & ~is_leaf).isEmpty():
            return nodes.select("node", least("node", "smallest").alias("component"))
        current_edges = _small_star(_large_star(current_edges))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node with its ``smallest`` and ``largest`` neighbour."""
    symmetric_edges = edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "other")
    )
    return symmetric_edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.max("other").alias("largest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    centres = _aggregate_neighbours(edges).select(
        col("node").alias("low"), least("node", "smallest").alias("centre")
    )
    return _join_centres(edges, centres, "low").select(
        "high", col("centre").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    centres = edges.groupBy("high").agg(F.min("low").alias("centre"))
    new_high = when(col("low") == col("centre"), col("high")).otherwise(col("low"))
    return _join_centres(edges, centres, "high").select(
        new_high.alias("high"), col("centre").alias("low")
    )


def _join_centres(edges: DataFrame, centres: DataFrame, join_key: str) -> DataFrame:
    """Sort-merge join edges to centres, avoiding a broadcast as both sides grow with the graph."""
    return edges.join(repartition_for_skew_join(centres).hint("merge"), join_key)


def _merge_locally(edges: DataFrame) -> DataFrame:
    """Run union-find in each partition, replacing its edges with stars over the same nodes."""

    def merge_partition(batches):
        batches = iter(batches)
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            high, low = pa.Table.from_batches(chunk).columns
            nodes = pc.unique(pa.chunked_array(high.chunks + low.chunks)).sort()
            endpoints = np.array(
                [pc.index_in(column, nodes).to_numpy() for column in (high, low)]
            )
            roots = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
            )

    return edges.hint("rebalance", "low").mapInArrow(merge_partition, edges.schema)
