"""Reports over the ``product_reviews`` table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, col

from starloom.functions.text import braced_list
from starloom.operators.ranking import top_k
from starloom.plans.reviews.columnar import PRODUCT_REVIEWS
from starloom.plans.reviews.families import product_families
from starloom.sources.tables import read_table


def review_average_rating(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(1995, 1, 1),
    last_day: date = date(1998, 12, 31),
    k: int = 20,
) -> DataFrame:
    """Average ratings per product title over a date range and return the first ``k`` by title."""
    averages = (
        read_table(spark, data_dir, PRODUCT_REVIEWS)
        .filter(col("review_date").between(first_day, last_day))
        .groupBy("product_title")
        .agg(avg("review_rating").alias("average_rating"))
    )
    return top_k(averages, [asc_nulls_last("product_title")], k)


def review_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's family of similar products, with the family's size and review count."""
    reviews = read_table(spark, data_dir, PRODUCT_REVIEWS)
    similar_ids = braced_list(col("similar_product_ids"))
    return product_families(reviews.withColumn("similar_product_ids", similar_ids))
