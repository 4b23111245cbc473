"""Queries that run each operator on a full table from a directory of Parquet tables.

The classifiers train on a fixed split of the documents and flag the rest as ``held_out``, so that
their accuracy can be evaluated from the output.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from starloom.llm import (
    decontamination,
    language,
    mixing,
    quality,
    repeats,
    search,
    simhash,
    toxicity,
)
from starloom.llm.inputs import is_held_out, read_corpus_table
from starloom.llm.token_counts import count_tokens, load_token_counter
from starloom.llm.url_filter import UrlRules, classify_urls

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 80% of the documents and score all of them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out("quality")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = quality.score_quality(
        documents, quality.train_quality_model(documents, labels)
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the documents and score all of them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out("toxic")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized, temperature-sampled mix with one row per use of a document."""
    mix_df = mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mix_df.select(
        "doc_id",
        "source",
        "n_tokens",
        "weight",
        "exponent",
        "epoch",
        "block",
        "position",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run top-k inner product search for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding"), 256).alias("vector")
    )
    return search.top_k_search(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and classify all of them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out("lang")
    model = language.train_language_model(documents.filter(~held_out))
    predictions_df = language.identify_language(documents, model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using :data:`URL_RULES`, allowing URLs that match no rule."""
    rules = pa.table({"rule": list(URL_RULES), "verdict": list(URL_RULES.values())})
    pages = read_corpus_table(spark, data_dir, "pages")
    classified_df = classify_urls(pages, UrlRules.build(spark.createDataFrame(rules)))
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report each document's duplicate byte and span counts and a digest of the remaining bytes."""
    repeats_df = repeats.find_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    )
    zero = lit(0).cast("long")
    num_removed = aggregate(
        "repeats", zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    retained_bytes = coalesce(
        repeats.remove_byte_ranges(spark, col("repeats")), lit(b"")
    )
    return repeats_df.select(
        "doc_id",
        coalesce(octet_length("text"), zero).alias("n_bytes"),
        num_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(retained_bytes, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = decontamination.flag_contaminated(documents, benchmark)
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "similarity"
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding ``limit`` tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(documents, load_token_counter(tokenizer)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )
