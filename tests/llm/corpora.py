"""Small test corpora. All of the text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_sample_data_dir

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score predicted label lang_pred id_hash text_hash fingerprint component_id group leads count
    repeats bytes start stop copies contaminated n_items item_id similarity n_tokens weight exponent
    epoch epochs block blocks position draw turn source_hash document plan host path rule verdict
    rank query_id shard floor _ __
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha vo ni pel da"
) -> str:
    """Generate deterministic text from synthetic words, with twelve words per sentence."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "1984 ... ?!"),
    (5, "É"),
    (6, "Grüße aus İzmir \x00 東京タワー 🙂\u00a0ΟΔΟΣ " * 12),
    (7, generate_text(7, 60_000)),
    (8, generate_text(8, 50)),
    (8, generate_text(8, 50)),
    (8, generate_text(9, 50)),
    (None, generate_text(10, 50)),
    (None, None),
    (-(2**63), "x" * 700),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_df(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add any missing conflicting columns and one with a dotted name, all set to ``mine``."""
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in rows.columns
    ]
    return rows.select("*", *[lit("mine").alias(name) for name in names])


def assert_only_replaced(result_df: DataFrame, *names: str) -> None:
    """Assert that exactly the named conflicting columns changed and no column is duplicated."""
    assert len(result_df.columns) == len(set(result_df.columns))
    row = result_df.first().asDict()
    assert {
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if row[name] != "mine"
    } == set(names)


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read all rows of a sample table as dictionaries."""
    return pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet"
    ).to_pylist()
