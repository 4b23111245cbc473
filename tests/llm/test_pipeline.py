import pytest

import corpus_pipeline
from starloom.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Synthetic corpus that exercises every pipeline stage.
ITEM = generate_text(900, 20)
BOILERPLATE = generate_text(901, 60)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(100, 140)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 100)} you idiot, you moron" for n in range(200, 212)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: CLEAN_DOCS[101].upper().replace(" ", "\n")}
BOILERPLATE_DOCS = {
    n: f"{generate_text(n, 150)}{n % 10}{BOILERPLATE}" for n in (400, 401)
}
CONTAMINATED_DOCS = {500: f"{generate_text(500, 100)} {ITEM}"}
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | BOILERPLATE_DOCS | CONTAMINATED_DOCS
    ).items(),
]


def write_tables(spark, data_dir, rows):
    documents = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *list(TOXIC_DOCS)[:-2]]
    ]
    tables = {
        "documents": with_clashing_columns(create_df(spark, SCHEMA, documents)),
        "labels": create_df(spark, "doc_id BIGINT, toxic INT", labels),
        "benchmark": create_df(spark, "item_id BIGINT, text STRING", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, ROWS)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))}
        for df in stage_dfs
    ]
    empty_doc_ids = {1, 6, -(2**63)}
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        set(TOXIC_DOCS),
        {2, 3, *DUPLICATE_DOCS},
        set(),
        set(CONTAMINATED_DOCS),
        empty_doc_ids,
    ]
    output_by_id = {row.doc_id: row for row in stage_dfs[-1].collect()}
    assert all(output_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS.items())
    assert all(
        output_by_id[doc_id].text == text.removesuffix(BOILERPLATE)
        for doc_id, text in BOILERPLATE_DOCS.items()
    )
    assert all(row.n_chars == len(row.text) for row in output_by_id.values())


@pytest.mark.parametrize(
    "rows", [[], [(100, CLEAN_DOCS[100])]], ids=["no documents", "one"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    mix_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert collect_sorted_rows(mix_df.select("doc_id", "text")) == rows
