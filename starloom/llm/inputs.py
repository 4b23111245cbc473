"""Read corpus tables and define the holdout split for each classifier.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starloom.sources import paths

# Maps each label to (number of folds, holdout fold).
_HOLDOUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2), "lang": (3, 1)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(paths.join(data_dir, f"{name}.parquet"))


def is_held_out(label: str) -> Column:
    """Return whether a row is in the holdout fold, by CRC-32 of ``doc_id``; false for null IDs."""
    num_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(holdout_fold)
