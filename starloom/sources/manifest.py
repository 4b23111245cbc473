"""Pre-load manifests of file sizes and record counts under an input prefix."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim

from starloom.sources import paths


def file_manifest(
    spark: SparkSession, prefix: str, name_pattern: str = "*"
) -> DataFrame:
    """Recursively list each file's path, size and number of non-blank lines."""
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": name_pattern}
    path = col("_metadata.file_path").alias("path")
    lines_df = spark.read.text(prefix, **read_options)
    counts_df = lines_df.groupBy(path).agg(
        count_if(trim("value") != "").alias("record_count")
    )
    sizes_df = spark.read.load(prefix, "binaryFile", **read_options).select(
        path, "length"
    )
    # Scans skip zero-byte files, which appear only in Spark's input file listing.
    file_paths = pa.array(
        [file.replace(":///", ":/", 1) for file in lines_df.inputFiles()], pa.string()
    )
    return (
        spark.createDataFrame(pa.table({"path": file_paths}))
        .join(sizes_df.withColumnRenamed("length", "bytes"), "path", "left")
        .join(counts_df, "path", "left")
        .fillna(0)
    )


def daily_manifest(
    spark: SparkSession, prefix: str, name_pattern: str = "*"
) -> DataFrame:
    """Aggregate record, file and byte counts by the date in each file's path."""
    return (
        file_manifest(spark, prefix, name_pattern)
        .groupBy(paths.extract_file_date("path").alias("file_date"))
        .agg(
            F.sum("record_count").alias("record_count"),
            count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
