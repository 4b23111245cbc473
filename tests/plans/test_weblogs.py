import gzip
import random
import re
import time
from datetime import datetime

from starloom.plans.weblogs.parsing import convert_access_log, parse_lines
from tests.support import create_df, in_order, collect_sorted_rows, write_file

# All log lines in this module are synthetic test data.
SAMPLE_LOG_LINE = (
    'h.example - kim [01/Jul/2018:23:05:09 -0400] "GET /a.gif HTTP/1.0" 200 3000000000'
)
REFERENCE_LOG_PATTERN = re.compile(
    r'(\S+) (\S+) (\S+) \[[\w:/]+\s[+\-]\d{4}\] "(\S+) (\S+)\s*(\S*)" \d{3} \S+',
    re.ASCII,
)


def test_converts_plain_and_gzip_files(spark, tmp_path):
    write_file(tmp_path / "in/a.log", SAMPLE_LOG_LINE, "")
    (tmp_path / "in/b.log.gz").write_bytes(
        gzip.compress(SAMPLE_LOG_LINE.replace("01/", "32/").encode())
    )
    convert_access_log(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    parsed_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(
        parsed_df.select("is_valid", "date_time", "response_code", "content_size")
    ) == [
        (False, None, None, None),
        (True, datetime(2018, 7, 2, 3, 5, 9), 200, 3_000_000_000),
        (True, None, 200, 3_000_000_000),
    ]


def test_parser_matches_reference_regex_on_fuzzed_lines(spark):
    rng = random.Random(2)
    lines = []
    for _ in range(5000):
        line = SAMPLE_LOG_LINE
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(line) + 1)
            replacement = rng.choice(
                ["", " ", "\t", '"', '" 404 - ', "é", "\u2028", "$1", "\\"]
            )
            line = line[:start] + replacement + line[start + rng.choice([0, 1, 9]) :]
        lines.append(line)
    parsed_df = parse_lines(
        create_df(spark, "log_line STRING", [(line,) for line in lines])
    )
    fields = ["host", "client_identd", "user_id", "method", "endpoint", "protocol"]
    matches = zip(lines, map(REFERENCE_LOG_PATTERN.match, lines))
    expected = [
        (line, *(match.groups() if match else [None] * 6)) for line, match in matches
    ]
    assert collect_sorted_rows(parsed_df.select("log_line", *fields)) == in_order(
        expected
    )


def test_long_truncated_line_is_rejected_quickly(spark):
    line = SAMPLE_LOG_LINE.split("/a.gif")[0] + "/a" * 250_000
    start_time = time.monotonic()
    assert (
        not parse_lines(create_df(spark, "log_line STRING", [(line,)])).first().is_valid
    )
    assert time.monotonic() - start_time < 30
