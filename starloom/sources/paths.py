"""Path utilities for Hadoop-compatible file systems and date-partitioned layouts."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, regexp_replace

# Matches a date in a path: 2018/11/05, 2018-11-05 or year=2018/month=11/day=5.
_DATE_PATTERN = r"(?<![0-9])([0-9]{4})[/-](?:month=)?([0-9]{1,2})[/-](?:day=)?([0-9]{1,2})(?![0-9A-Za-z])"


def join(base_path: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([base_path.rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Convert a location to a fully qualified URI."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    file_system, path = hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return {entry.getPath().getName() for entry in entries}


def resolve_dated_paths(
    spark: SparkSession, template: str, dates: Iterable[date]
) -> dict[date, list[str]]:
    """Find each date's input from a template such as ``logs/{year}/{month:02d}/{day:02d}``.

    Dates for which nothing exists are left out.
    """
    paths_by_date = {
        day: glob_paths(
            spark, template.format(year=day.year, month=day.month, day=day.day)
        )
        for day in dates
    }
    return {day: locations for day, locations in paths_by_date.items() if locations}


def days_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def months_between(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of ``start`` through that of ``end``."""
    return [day for day in days_between(start.replace(day=1), end) if day.day == 1]


def extract_file_date(path_column: str = "_metadata.file_path") -> Column:
    """Extract the rightmost date from a path column, by default the row's source file path."""
    date_string = regexp_replace(path_column, f"^.*{_DATE_PATTERN}.*", "$1-$2-$3")
    return coalesce(
        date_string.try_cast("date"),
        raise_error(concat(lit("No date in the path "), path_column)),
    )
