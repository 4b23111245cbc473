"""Product families, computed as connected components of the similar-product graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from starloom.functions.text import is_filled
from starloom.operators.components import connected_components
from starloom.operators.skew import repartition_for_skew_join


def product_families(reviews: DataFrame) -> DataFrame:
    """Return each reviewed or referenced product with its family's ID, size and review count.

    The family ID is the smallest product ID in the family. A product with no edges forms a
    singleton family. ``similar_product_ids`` must be an array column.
    """
    valid_reviews = reviews.filter(is_filled(col("product_id")))
    edges = valid_reviews.select(
        "product_id", explode("similar_product_ids").alias("similar")
    )
    components = connected_components(
        edges.filter(col("similar") != ""), "product_id", "similar"
    )
    members = (
        valid_reviews.groupBy("product_id")
        .agg(count("*").alias("reviews"))
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "full")
        .select(
            "product_id",
            coalesce("component", "product_id").alias("family_id"),
            coalesce("reviews", lit(0)).alias("reviews"),
        )
    )
    totals = members.groupBy("family_id").agg(
        count("*").alias("family_size"), F.sum("reviews").alias("family_reviews")
    )
    # There can be as many families as products, so use a sort-merge join instead of a broadcast.
    return members.join(
        repartition_for_skew_join(totals).hint("merge"), "family_id"
    ).select("product_id", "family_id", "family_size", "family_reviews")
