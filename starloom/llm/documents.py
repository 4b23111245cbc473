"""Document row keys and helpers for joining operator results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

# IDs may be null or duplicated, so the join key uses hashes of both the ID and the text.
ROW_KEY = ("id_hash", "text_hash")


def row_key_columns() -> list[Column]:
    """Return the column expressions for a document's :data:`ROW_KEY`."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join findings to documents on :data:`ROW_KEY`, replacing columns of the same name."""
    result_columns = [name for name in findings.columns if name not in ROW_KEY]
    key_aliases = {name: get_temp_column_name(documents) + name for name in ROW_KEY}
    keyed_df = documents.drop(*result_columns).withColumns(
        dict(zip(key_aliases.values(), row_key_columns()))
    )
    joined_df = keyed_df.join(
        findings.withColumnsRenamed(key_aliases), list(key_aliases.values()), how
    )
    return joined_df.drop(*key_aliases.values())


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, returning ``doc_id``, ``text`` and ``label``.

    Null IDs and labels other than 0 and 1 are skipped. Rows are deduplicated by ID, keeping the
    highest label and the first text in sort order.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .distinct()
        .join(documents.select("doc_id"), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
    )


def with_prediction(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 at or above the threshold and 0 below it."""
    scored_df = documents.withColumn("score", score)
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def get_temp_column_name(documents: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, documents.columns)))
