"""Convert review CSV files into a single compressed columnar table."""

from collections.abc import Sequence

from pyspark.sql.functions import col

from starloom.functions.text import braced_list
from starloom.sources.delimited import Dialect, read_delimited
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

_SCALAR_COLUMNS = """
    customer_id STRING, review_date DATE, review_rating INT, review_votes INT,
    review_helpful_votes INT, product_id STRING, product_title STRING, product_sales_rank BIGINT,
    product_group STRING, product_category STRING, product_subcategory STRING
"""

# In the source data, similar_product_ids is a brace-delimited string such as {A,B}.
PRODUCT_REVIEWS = TableSpec(
    "product_reviews", f"{_SCALAR_COLUMNS}, similar_product_ids STRING"
)
REVIEWS = TableSpec("reviews", f"{_SCALAR_COLUMNS}, similar_product_ids ARRAY<STRING>")
REVIEW_CSV_DIALECT = Dialect(header=False)


def convert_reviews(warehouse: Warehouse, sources: Sequence[str]) -> None:
    """Recreate the reviews table from CSV files, parsing similar product IDs into an array."""
    warehouse.recreate(REVIEWS)
    append_reviews(warehouse, sources)


def append_reviews(warehouse: Warehouse, sources: Sequence[str]) -> None:
    """Append CSV files to the reviews table."""
    raw_reviews = read_delimited(
        warehouse.spark, list(sources), PRODUCT_REVIEWS.schema, REVIEW_CSV_DIALECT
    )
    parsed_reviews = raw_reviews.withColumn(
        "similar_product_ids", braced_list(col("similar_product_ids"))
    )
    warehouse.table(REVIEWS).append(parsed_reviews)
