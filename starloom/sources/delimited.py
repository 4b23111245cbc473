"""Readers and writers for CSV and TSV files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, struct, to_csv
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Dialect:
    """Format options for a set of delimited files.

    Quoting follows RFC 4180, so every character survives a round trip. However, nulls and empty
    strings are indistinguishable: both are read as null.

    Attributes:
        line_ending: Record terminator. Detected automatically if there is a header. Otherwise it
            must be specified, since the first line break might be inside a value.
        quote_all: Quote every field on write, not only those that need it.
        single_line: Assume that no value contains a line break. Files are splittable only in this
            case, since a task starting mid-file cannot tell whether it is inside a quoted value.
    """

    delimiter: str = ","
    header: bool = True
    line_ending: str = "\n"
    quote_all: bool = False
    compression: str = "none"
    single_line: bool = False


CSV = Dialect()

# Spark's default format would truncate timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_delimited(
    spark: SparkSession,
    location: str | Sequence[str],
    schema: StructType | None = None,
    dialect: Dialect = CSV,
    recursive: bool = False,
    path_in: str | None = None,
) -> DataFrame:
    """Read plain or compressed delimited files, failing on a malformed record or header mismatch.

    Without a ``schema``, column names come from the header and all columns are strings. Partition
    columns are discovered from ``column=value`` directories, unless ``recursive`` is set to read
    all files at any depth. ``path_in`` names an extra column for each row's source file path.

    Empty lines are skipped. Every other line is a record, even if it contains only whitespace or
    only nulls.
    """
    parser_options = {"sep": dialect.delimiter, "escape": '"', "mode": "FAILFAST"}
    file_options = {
        "lineSep": None if dialect.header else dialect.line_ending,
        "recursiveFileLookup": recursive,
    }
    df = spark.read.csv(
        location,
        schema=schema,
        header=dialect.header,
        multiLine=not dialect.single_line,
        enforceSchema=False,
        **parser_options,
        **file_options,
    )
    full_schema = df.schema
    path_columns = [col("_metadata.file_path").alias(path_in)] if path_in else []
    df = df.select("*", *path_columns)
    if not dialect.single_line:
        return df
    lines_df = spark.read.text(location, **file_options)
    partition_columns = lines_df.columns[1:]
    data_schema = StructType(
        [field for field in full_schema if field.name not in partition_columns]
    )
    if len(data_schema) > 1 and max(dialect.delimiter) > " ":
        return df
    # Recover whitespace-only records, which are valid here but skipped by Spark's single-line mode.
    whitespace_df = lines_df.filter(col("value").rlike(r"^[\x00-\x20]+\z"))
    record = from_csv("value", data_schema.toDDL(), parser_options)
    return df.unionByName(
        whitespace_df.select(inline(array(record)), *partition_columns, *path_columns)
    )


def write_delimited(
    df: DataFrame,
    location: str,
    dialect: Dialect = CSV,
    folders: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write UTF-8 files to a new location, partitioned by the columns in ``folders`` if given.

    With ``rebalance``, a shuffle reduces the number of files per partition directory. Otherwise,
    each task writes its own files.
    """
    if folders and rebalance:
        df = df.hint("rebalance", *folders)
    df.write.partitionBy(*folders).save(
        location,
        format="csv",
        mode="errorifexists",
        header=dialect.header,
        compression=dialect.compression,
        **_build_write_options(dialect, len(df.columns) - len(folders)),
    )


def format_records(df: DataFrame, dialect: Dialect = CSV) -> DataFrame:
    """Serialize each row as :func:`write_delimited` would, without the line ending.

    This lets records be formatted in parallel for a file with a single writer. No header is added.
    """
    options = _build_write_options(dialect, len(df.columns))
    return df.select(to_csv(struct("*"), options).alias("value"))


def _build_write_options(dialect: Dialect, num_columns: int) -> dict[str, str | bool]:
    return {
        "sep": dialect.delimiter,
        "lineSep": dialect.line_ending,
        # Quote single-column output so that a null is not written as an empty line.
        "quoteAll": dialect.quote_all or num_columns == 1,
        "timestampFormat": f"{_MICROSECOND_TIMESTAMP_FORMAT}XXX",
        "timestampNTZFormat": _MICROSECOND_TIMESTAMP_FORMAT,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def read_unquoted_tsv(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns from TSV files as strings, treating quotes as literal characters.

    Columns are resolved by header name, so the files may contain others as well. The read fails if
    their positions in any file's header differ from those in the first file.
    """
    df = spark.read.csv(location, sep="\t", header=True, quote="", enforceSchema=False)
    return df.select(*columns)
