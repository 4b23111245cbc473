"""Input tables with edge-case values that are still valid input.

All of the malformed text below is synthetic test data.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi"',
    '"open',
    "a,b",
    "a;b|c",
    "back\\",
    "\\N",
    "é🎶",
]
EDGE_CASE_TEXT = [
    *EDGE_CASE_CELLS,
    "two\nlines",
    "dos\r\nline",
    "tab\tbed",
    "#hash",
    "e\u0301",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "\\N",
    " 1999 ",
    "+7",
    "-3",
    "1.5",
    "8,5",
    "1e3",
    "x",
    "99999999999",
    "٣",
]
EDGE_CASE_LISTS = [
    None,
    "",
    "\\N",
    ",",
    "nx00000001,,nx00000001",
    " nx00000002",
    "nobody",
    "Thriller,",
]

_LOG_LINE_TEMPLATE = 'h.example - - [{}] "GET {}" 200 {}'
_NOON_TIMESTAMP = "01/Jul/2018:12:00:00 -0400"

# Values to inject per column. Other string columns get EDGE_CASE_TEXT (EDGE_CASE_CELLS in TSV
# tables), and all remaining columns get nulls.
EDGE_CASES_BY_COLUMN = {
    "userid": [None, "", " ", "guest", "007", "-5", "1" * 19, "12\n"],
    "ts": [-1, 0, 1541309400000, 1541313000000, 1546214400000, 1552185000999],
    "registration": [None, -1.5, 0.5, 1e30],
    "page": [None, "", "nextsong", "Home", "Home", "Submit Downgrade"],
    "year": [None, 0, -1, 1970, 1970],
    "startyear": EDGE_CASE_NUMBERS,
    "endyear": EDGE_CASE_NUMBERS,
    "runtimeminutes": EDGE_CASE_NUMBERS,
    "numvotes": EDGE_CASE_NUMBERS,
    "averagerating": [*EDGE_CASE_NUMBERS, "8", " 9.9", "8.", ".9", "-0.5"],
    "genres": EDGE_CASE_LISTS,
    "directors": EDGE_CASE_LISTS,
    "writers": EDGE_CASE_LISTS,
    "primarytitle": [
        *EDGE_CASE_CELLS,
        "🎶" * 201,
        "a DRUMEL Thavir b",
        "x" * 195 + "drumel thavir",
    ],
    "start_time": [
        datetime(2018, 3, 11, 2, 30, 0, 123456),
        datetime(2017, 12, 31, 23, 59, 59),
    ],
    "file_month": [date(2017, 12, 1), date(2019, 1, 1)],
    "birthyear": [None, 0, 1945, 1946, 2000, 2001],
    "log_line": [
        "",
        " ",
        "junk",
        _LOG_LINE_TEMPLATE.format(_NOON_TIMESTAMP, "/a b", "-"),
        _LOG_LINE_TEMPLATE.format(_NOON_TIMESTAMP, "/a b c", "1"),
        _LOG_LINE_TEMPLATE.format(_NOON_TIMESTAMP, '/q"uote', "9" * 19),
        _LOG_LINE_TEMPLATE.format("31/Feb/2018:12:00:00 +0530", "/", "12x"),
        _LOG_LINE_TEMPLATE.format(
            "01/jUL/2018:23:59:59 +0530", "/ HTTP/1.0", "9" * 18 + " more"
        ),
    ],
    "similar_product_ids": [
        None,
        "",
        "{",
        "}",
        "{}",
        "{,}",
        "{A, B}",
        "{A,A,B",
        "{a\nb}",
    ],
    "coords": [
        None,
        "",
        "()",
        "(1)",
        "( 1 2)",
        ")(1 2)",
        "x(+1. 2)(3 4)",
        "(1e3 -0.5 9)",
        "(1 2",
    ],
    "l_extendedprice": [
        None,
        0.0,
        -2.5,
        1.005,
        0.125,
        1e16,
        float("inf"),
        float("nan"),
    ],
    "l_shipdate": [
        None,
        datetime(1997, 4, 6, 2, 30, 0, 123456),
        datetime(2000, 12, 31, 23, 59),
    ],
    "l_orderkey": [-1],
    "l_partkey": [None, -1],
    "l_suppkey": [None, -1],
    "o_custkey": [None, -1],
    "o_orderdate": [None, datetime(1997, 12, 31, 23, 59, 59), datetime(1998, 1, 1)],
    "c_nationkey": [None, -1, 15, 16],
    "s_nationkey": [None, 15, 16],
    "data": [
        None,
        {"title": None},
        {"title": ""},
        {"title": " two  spaces ", "author": "a\nb"},
    ],
    "pos": [None, [], [None], [{"result": "NNP", "metadata": None}, {"result": None}]],
}

# Key columns and required columns, which are left unchanged.
_PRESERVED_COLUMNS = {
    *(
        "sessionid",
        "iteminsession",
        "file_date",
        "song_file",
        "line_no",
        "tconst",
        "nconst",
    ),
    *(
        "trip_id",
        "id",
        "log_file",
        "post_id",
        "o_orderkey",
        "c_custkey",
        "p_partkey",
        "s_suppkey",
    ),
}
_TSV_TABLES = ["title_basics", "title_crew", "name_basics", "title_ratings"]
_KEYED_TABLES = """
    song_catalog bike_stations city_points forum_posts orders customer part supplier
""".split()
_TABLES_WITH_DUPLICATES = [
    "activity_log",
    "bike_trips",
    "access_log",
    "product_reviews",
    "lineitem",
]
_EDGE_CASE_FRACTION = 0.1
_FILES_PER_TABLE = 3


def write_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the input tables, injecting edge cases into about 10% of the cells.

    In tables that allow duplicates, a third of the output rows are copies of a single row.
    """
    rng = random.Random(7)
    for name in [
        *_TSV_TABLES,
        *_KEYED_TABLES,
        *_TABLES_WITH_DUPLICATES,
        "nation",
        "region",
    ]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == "activity_log":
            rows_by_key = {
                (r["sessionid"], r["iteminsession"], r["file_date"]): r for r in rows
            }
            rows = sorted(
                rows_by_key.values(),
                key=lambda r: (r["page"] != "Home", not r["userid"]),
            )
        # Keep the first row valid so that its duplicates pass every join and filter.
        if name not in ("nation", "region"):
            text_values = EDGE_CASE_CELLS if name in _TSV_TABLES else EDGE_CASE_TEXT
            _inject_edge_cases(rows[1:], table.schema, text_values, rng)
        if name in _TABLES_WITH_DUPLICATES:
            rows += rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(_FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(
                rows[part::_FILES_PER_TABLE], table.schema
            )
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")


def _inject_edge_cases(
    rows: list[dict], schema: pa.Schema, text_values: list, rng: random.Random
) -> None:
    for field in schema:
        if field.name in _PRESERVED_COLUMNS:
            continue
        values = EDGE_CASES_BY_COLUMN.get(
            field.name, text_values if field.type == pa.string() else [None]
        )
        for row in rows:
            if rng.random() < _EDGE_CASE_FRACTION:
                row[field.name] = rng.choice(values)
