"""Five-stage pipeline that turns raw documents into a training mix.

``run(spark, sf_dir)`` reads ``documents``, ``labels`` and ``benchmark`` from a directory of Parquet
tables. Each stage's output is checkpointed under ``spark.checkpoint.dir``, so losing an executor
never causes an earlier stage to be recomputed.

All stages process the full text, accept nulls in any column, pass other columns through, and return
empty output for empty input. The second stage keeps one row from each set of duplicates. Only the
last stage adds columns, overwriting any existing columns with the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starloom import cli
from starloom.llm import decontamination, mixing, repeats, simhash, toxicity
from starloom.llm.grouping import store
from starloom.llm.inputs import is_held_out, read_corpus_table
from starloom.sources.scratch import releasable


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled documents and drop rows scoring 0.3 or higher. Null texts are kept."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out("toxic"))
    model = toxicity.train_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )
    return toxicity.drop_toxic(docs, model, threshold=0.3)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 200 bytes and recompute ``n_chars``.

    No rows are dropped. A fully removed text becomes empty and is never sampled into the mix.
    """
    deduped_docs = repeats.remove_repeats(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or edited benchmark item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input token count with tempered source weights, one row per sampled copy."""
    return mixing.mix_sources(docs, target_entropy=0.95, max_repeats=4.0)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order to build a training mix from the documents in a directory.

    Each stage's checkpoint is deleted once the next is written. The last one is kept until exit.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    release_previous = None
    for _, stage in STAGES:
        with releasable() as release:
            docs = store(stage(spark, docs, sf_dir))
        if release_previous:
            release_previous()
        release_previous = release
    return docs


if __name__ == "__main__":
    cli.main(parser=cli.build_jobs_parser("corpus_pipeline.py", {"run": run}))
