"""Test every report against edge-case and empty input tables."""

import hashlib

import pytest

from starloom.cli import get_module_reports
from starloom.llm import queries
from tests.llm.corpora import EDGE_CASE_ROWS, with_clashing_columns
from tests.support import create_df

TABLES = {
    "documents": (
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
        [
            (doc_id, text, doc_id and "xx", None, None)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    ),
    "labels": (
        "doc_id BIGINT, quality INT, toxic INT",
        [(None, 1, 1), (1, None, None), (8, 1, 0)],
    ),
    "benchmark": ("item_id BIGINT, text STRING", [(None, None), (1, "")]),
    "embeddings": (
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
        [
            (0, [1.0]),
            (1, [-0.5]),
            (50, None),
            (100, [float("nan")]),
            (2, [None]),
            (None, [1.0]),
        ],
    ),
    "pages": ("page_id BIGINT, url STRING", [(1, None), (None, "")]),
}

# Per report: the expected row count and selected column values for ID 1, whose text or URL is null.
EXPECTED_RESULTS = {
    "quality_scores": (13, {"predicted": 1}),
    "toxicity_scores": (13, {"predicted": 0}),
    "simhash_groups": (13, {"fingerprint": "0" * 16, "component_id": 1}),
    "source_mix": (9, None),
    "nearest_vectors": (1, {"query_id": 0, "rank": 1, "score": -256 * 128}),
    "document_languages": (13, {"lang_pred": "und", "score": 0.0}),
    "url_verdicts": (2, {"host": "", "path": "", "rule": None, "verdict": "allow"}),
    "repeated_passages": (
        13,
        {
            "n_bytes": 0,
            "n_removed": 0,
            "n_spans": 0,
            "kept_sha256": hashlib.sha256().hexdigest(),
        },
    ),
    "benchmark_contamination": (
        13,
        {"contaminated": False, "n_items": 0, "item_id": None},
    ),
    "document_tokens": (13, {"n_bytes": 0, "n_tokens": 0, "over_limit": False}),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in TABLES.items():
        df = with_clashing_columns(create_df(spark, schema, rows))
        df.write.parquet(f"{root}/odd/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


@pytest.mark.parametrize("name", get_module_reports(queries))
def test_report_handles_edge_case_and_empty_tables(spark, folder, name):
    edge_case_df, empty_df = (
        getattr(queries, name)(spark, f"{folder}/{dataset}")
        for dataset in ("odd", "empty")
    )
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    expected_count, expected = EXPECTED_RESULTS[name]
    rows = edge_case_df.collect()
    (id_column,) = {"doc_id", "page_id", "vec_id"} & set(edge_case_df.columns)
    actual = [
        {column: row[column] for column in expected or ()}
        for row in rows
        if row[id_column] == 1
    ]
    assert (len(rows), actual) == (expected_count, [expected] if expected else [])
