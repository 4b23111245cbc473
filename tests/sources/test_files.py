import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from starloom.operators.inference import infer_column_types, read_with_inferred_schema
from starloom.session import using_settings
from starloom.sources import paths
from starloom.sources.delimited import (
    Dialect,
    format_records,
    read_delimited,
    read_unquoted_tsv,
    write_delimited,
)
from starloom.sources.json_lines import (
    read_fields_by_name,
    read_fields_by_path,
    position_in_file,
    read_json_tree,
)
from starloom.sources.manifest import daily_manifest, file_manifest
from tests.awkward_data import EDGE_CASE_TEXT
from tests.support import create_df, collect_sorted_rows, write_file


@pytest.mark.parametrize(
    "dialect",
    [
        Dialect(),
        Dialect(quote_all=True),
        Dialect("|", header=False, compression="gzip"),
    ],
    ids=["plain", "quoted", "gzip"],
)
def test_delimited_round_trip_preserves_special_characters(spark, tmp_path, dialect):
    timestamp = datetime(2018, 3, 11, 2, 30, 0, 123456)
    texts = [*EDGE_CASE_TEXT, "\r", '""', 'ends in \\"']
    schema = "first STRING, n INT, at TIMESTAMP_NTZ, last STRING"
    df = create_df(
        spark, schema, [(text, n, timestamp, text) for n, text in enumerate(texts)]
    )
    write_delimited(df, str(tmp_path / "out"), dialect)
    result_df = read_delimited(spark, str(tmp_path / "out"), df.schema, dialect)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(df.replace("", None))


@pytest.mark.parametrize(
    "names", [["first", "n", "at", "last"], ["first"]], ids=["many", "one"]
)
def test_format_records_matches_written_output(spark, tmp_path, names):
    dialect = Dialect("|", header=False)
    timestamp = datetime(2018, 3, 11, 2, 30, 0, 123456)
    texts = [
        *EDGE_CASE_TEXT,
        None,
        "",
        " padded ",
        "a|b",
        "\r",
        "two\nlines\n",
        '""',
        'ends in \\"',
    ]
    schema = "first STRING, n DOUBLE, at TIMESTAMP_NTZ, last STRING"
    df = create_df(
        spark, schema, [(text, n / 3, timestamp, text) for n, text in enumerate(texts)]
    )
    df = df.select(*names).coalesce(1)
    write_delimited(df, str(tmp_path / "out"), dialect)
    (output_file,) = (tmp_path / "out").glob("*.csv")
    records = format_records(df, dialect).collect()
    assert (
        "".join(f"{text}\n" for (text,) in records).encode() == output_file.read_bytes()
    )


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize(("delimiter", "width"), [(",", 2), ("\t", 2), (",", 1)])
def test_blank_records_are_preserved_in_small_and_large_files(
    spark, tmp_path, delimiter, width, single_line
):
    dialect = Dialect(delimiter, single_line=single_line)
    texts = [None, " ", 'say "hi", twice', *([] if single_line else ["two\n\nlines"])]
    schema = ", ".join(f"c{n} STRING" for n in range(width))
    for num_copies in (1, 300):
        path = str(tmp_path / str(num_copies))
        df = create_df(spark, schema, [(text,) * width for text in texts] * num_copies)
        write_delimited(df.coalesce(1), path, dialect)
        with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            result_df = read_delimited(spark, path, df.schema, dialect)
            assert collect_sorted_rows(result_df) == collect_sorted_rows(df)
            assert (result_df.rdd.getNumPartitions() > 2) == (
                single_line and num_copies > 1
            )


def test_single_line_read_fails_on_multiline_record(spark, tmp_path):
    path = write_file(tmp_path / "t.csv", "n,text", '1,"two', 'lines"')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, path, dialect=Dialect(single_line=True)).collect()


def test_write_delimited_fails_if_output_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(spark.range(1), str(tmp_path))


# The malformed records in this module are synthetic test data.
@pytest.mark.parametrize("lines", [["a,b", "1,x"], ["a,b", "1"], ["b,a", "1,2"]])
def test_read_fails_on_malformed_record_or_header(spark, tmp_path, lines):
    path = write_file(tmp_path / "bad.csv", *lines)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, path, StructType.fromDDL("a INT, b INT")).collect()


def test_windows_line_endings_are_detected(spark, tmp_path):
    path = write_file(tmp_path / "dos.csv", "a,b\r", "1,x\r")
    assert collect_sorted_rows(read_delimited(spark, path)) == [("1", "x")]


def test_tsv_read_treats_quotes_as_literals(spark, tmp_path):
    path = write_file(
        tmp_path / "t.tsv", "extra\tprimaryTitle\tyear", 'x\t"Unclosed\t1999'
    )
    assert collect_sorted_rows(
        read_unquoted_tsv(spark, path, ["year", "primarytitle"])
    ) == [("1999", '"Unclosed')]


def test_tsv_read_fails_on_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "1.tsv", "id\trating\tvotes", "t1\t6.5\t7")
    write_file(tmp_path / "2.tsv", "id\tvotes\trating", "t2\t7\t6.5")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_unquoted_tsv(spark, str(tmp_path), ["id", "rating"]).collect()


def test_types_are_inferred_from_all_files(spark, tmp_path):
    header = "whole;huge;fraction;day;moment;mixed;word;blank"
    write_file(tmp_path / "1.csv", header, "1;1;1;2018-01-01;2018-01-01;1;1d;")
    write_file(
        tmp_path / "2.csv",
        header,
        f"-2;{'9' * 20};2.50;;2018-01-01T10:00:00;2018-01-01;NaN;",
    )
    raw_df = read_with_inferred_schema(spark, str(tmp_path), Dialect(";"), as_text=True)
    assert {data_type for _, data_type in raw_df.dtypes} == {"string"}
    report = infer_column_types(raw_df).orderBy("position").collect()
    assert [(row.kind, row.data_type, row.filled_cells) for row in report] == [
        ("integer", "bigint", 2),
        ("integer", "decimal(38,0)", 2),
        ("number", "double", 2),
        ("time", "date", 1),
        ("time", "timestamp_ntz", 2),
        ("text", "string", 2),
        ("text", "string", 2),
        ("text", "string", 0),
    ]
    typed_df = read_with_inferred_schema(spark, str(tmp_path), Dialect(";"))
    assert typed_df.dtypes == [(row.column_name, row.data_type) for row in report]
    assert collect_sorted_rows(typed_df.select("whole", "fraction")) == [
        (-2, 2.5),
        (1, 1.0),
    ]


def test_reads_json_fields_by_name_and_by_path(spark, tmp_path):
    write_file(
        tmp_path / "a/b/1.json", '{"userId": "7", "geo": {"city": "X"}, "n": 1.5}', ""
    )
    write_file(tmp_path / "2.json", '{"USERID": "", "n": null}')
    write_file(tmp_path / "notes.txt", "not JSON")
    by_name_df = read_fields_by_name(spark, str(tmp_path), ["userid", "n"])
    assert collect_sorted_rows(by_name_df) == [("", None), ("7", "1.5")]
    by_path_df = read_fields_by_path(
        spark, str(tmp_path), {"user": "$.userId", "city": "$['geo']['city']"}
    )
    assert collect_sorted_rows(by_path_df) == [("7", "X"), (None, None)]


@pytest.mark.parametrize(
    "read",
    [
        lambda spark, path: read_json_tree(spark, path, "n INT"),
        lambda spark, path: read_fields_by_name(spark, path, ["n"]),
        lambda spark, path: read_fields_by_path(spark, path, {"n": "$.n"}),
    ],
    ids=["declared", "by name", "by path"],
)
def test_read_fails_on_malformed_json(spark, tmp_path, read):
    write_file(tmp_path / "cut.json", '{"n": 1}', '{"n": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read(spark, str(tmp_path)).collect()


def test_position_in_file_orders_lines_across_splits(spark, tmp_path):
    write_file(tmp_path / "long.json", *[f'{{"n": {n}}}' for n in range(500)])
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_json_tree(spark, str(tmp_path), "n INT").withColumn(
            "place", position_in_file()
        )
        assert [row.n for row in df.orderBy("place").collect()] == list(range(500))


@pytest.mark.parametrize(
    "path",
    [
        "s3a://bucket/2001-01-01/logs/2018/11/2018-11-05-events.json",
        "file:/logs/2018/11/05/events.json",
        "/logs/year=2018/month=11/day=5/part-00000-12345678-2020-1012-1111-000000000000.c000.json",
        "/logs/file_date=2018-11-05/part-00001.csv",
    ],
)
def test_extract_file_date_parses_supported_path_layouts(spark, path):
    dates_df = create_df(spark, "path STRING", [(path,)]).select(
        paths.extract_file_date("path")
    )
    assert collect_sorted_rows(dates_df) == [(date(2018, 11, 5),)]


def test_extract_file_date_fails_on_path_without_date(spark):
    with pytest.raises(Exception, match="No date in the path /logs/x.json"):
        create_df(spark, "path STRING", [("/logs/x.json",)]).select(
            paths.extract_file_date("path")
        ).collect()


def test_manifests_count_matching_files_only(spark, tmp_path):
    write_file(tmp_path / "2018/11/01/a.json", "{}", "{}")
    write_file(tmp_path / "2018/11/01/late/b.json", "{}", "")
    write_file(tmp_path / "2018/11/02/c.json", "{}")
    write_file(tmp_path / "2018/11/02/empty upload/e.json")
    write_file(tmp_path / "2018/11/02/done.marker", "ok")
    (tmp_path / "2018/11/02/d.json.gz").write_bytes(gzip.compress(b"{}\n"))
    manifest_df = file_manifest(spark, str(tmp_path), "*.json")
    assert [(path[-6:], *rest) for path, *rest in collect_sorted_rows(manifest_df)] == [
        ("a.json", 6, 2),
        ("b.json", 4, 1),
        ("c.json", 3, 1),
        ("e.json", 0, 0),
    ]
    assert collect_sorted_rows(daily_manifest(spark, str(tmp_path), "*.json")) == [
        (date(2018, 11, 1), 3, 2, 10),
        (date(2018, 11, 2), 1, 2, 3),
    ]


def test_json_readers_include_gzipped_json_files(spark, tmp_path):
    (tmp_path / "plain.json").write_text('{"id": "1"}\n')
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b'{"id": "2"}\n'))
    (tmp_path / "notes.txt.gz").write_bytes(gzip.compress(b"no record"))
    assert collect_sorted_rows(read_json_tree(spark, str(tmp_path), "id STRING")) == [
        ("1",),
        ("2",),
    ]
    assert collect_sorted_rows(read_fields_by_name(spark, str(tmp_path), ["id"])) == [
        ("1",),
        ("2",),
    ]
