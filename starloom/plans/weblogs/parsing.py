"""Parse raw log lines into typed columns. Malformed lines never fail the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    lit,
    regexp_replace,
    split,
    try_to_timestamp,
    when,
)

from starloom.functions.numbers import parse_digits
from starloom.sources.tables import TableSpec

ACCESS_LOG = TableSpec("access_log", "log_file STRING, log_line STRING")

# Common Log Format: host ident user [time] "method endpoint protocol" status size. The protocol and
# its leading whitespace form one optional group, which keeps matching linear on long endpoints.
_LOG_LINE_PATTERN = (
    r"(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "
    r'"(\S+) (\S+)(?:\s+(\S*))?" (\d{3}) (\S+)'
)
_TIME_PATTERN = r"\A\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+\-]\d{4}\z"
_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``log_line`` into nine typed columns, which are null for malformed lines.

    An invalid timestamp or size becomes null without invalidating the line. A size of ``-`` is 0.
    """
    # Extracting groups individually would run the regex nine times per line. Instead, rewrite the
    # line once as space-separated fields, with the timestamp last since only it has whitespace.
    delimited_fields = regexp_replace(
        "log_line", f"(?s)^(?:{_LOG_LINE_PATTERN})?.*", "$1 $2 $3 $5 $6 $7 $8 $9 $4"
    )
    # Emit the fields through a generator so they are not recomputed for each filter that uses them.
    fields_df = lines_df.select(
        "log_line", explode(array(split(delimited_fields, " ", 9))).alias("fields")
    )
    is_valid = coalesce(get("fields", 0) != "", lit(False))
    host, identd, user, method, endpoint, protocol, status_code, size, timestamp = (
        when(is_valid, get("fields", index)) for index in range(9)
    )
    return fields_df.select(
        "log_line",
        is_valid.alias("is_valid"),
        host.alias("host"),
        identd.alias("client_identd"),
        user.alias("user_id"),
        _parse_timestamp(timestamp).alias("date_time"),
        method.alias("method"),
        endpoint.alias("endpoint"),
        protocol.alias("protocol"),
        status_code.try_cast("int").alias("response_code"),
        when(size == "-", 0).otherwise(parse_digits(size)).alias("content_size"),
    )


def read_access_log(spark: SparkSession, logs: str) -> DataFrame:
    """Recursively read and parse the plain or gzipped log files under ``logs``."""
    return parse_lines(spark.read.text(logs, recursiveFileLookup=True).toDF("log_line"))


def convert_access_log(spark: SparkSession, logs: str, output: str) -> None:
    """Parse raw web-server log files into a new Parquet directory, flagging malformed lines."""
    read_access_log(spark, logs).write.parquet(output)


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(_TIME_PATTERN), try_to_timestamp(text, lit(_TIME_FORMAT)))
