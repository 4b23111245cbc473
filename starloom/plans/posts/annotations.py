"""Annotate post titles with a user-supplied tagging model and persist them for later queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    posexplode,
    rtrim,
    split,
    struct,
    transform,
    zip_with,
)

from starloom.plans.posts.fields import read_posts
from starloom.plans.posts.proper_nouns import count_tagged_words
from starloom.plans.posts.tagging import ModelLoader, predict_tags

_TRAILING_PUNCTUATION = ".,:?"


def annotate(posts: DataFrame, load_model: ModelLoader) -> DataFrame:
    """Return each post's ID, title and author, plus an ordered ``pos`` array of words and tags.

    Titles are split on spaces, trailing punctuation is stripped, and empty tokens are dropped.
    """

    def build_annotation(word: Column, tag: Column) -> Column:
        return struct(tag.alias("result"), struct(word.alias("word")).alias("metadata"))

    tokens = split(coalesce("data.title", lit("")), " ")
    stripped_tokens = transform(
        tokens, lambda token: rtrim(token, lit(_TRAILING_PUNCTUATION))
    )
    words = array_remove(stripped_tokens, "")
    titles = posts.select("post_id", "data.title", "data.author", words.alias("pos"))
    tags = predict_tags(load_model, col("pos"))
    return titles.withColumn("pos", zip_with("pos", tags, build_annotation))


def annotate_files(
    spark: SparkSession, posts: str, load_model: ModelLoader, output: str
) -> None:
    """Annotate JSON posts with a custom tagging model and write them as new Parquet files.

    ``load_model`` is called once per task and returns a function that maps a title's words to
    tags, one per word.
    """
    annotate(read_posts(spark, posts), load_model).write.parquet(output)


def read_annotated_words(spark: SparkSession, annotations: str) -> DataFrame:
    """Read stored annotations as one row per word, with its post ID, 1-based position and tag."""
    words = spark.read.parquet(annotations).select(
        "post_id", posexplode("pos").alias("at", "it")
    )
    return words.select(
        "post_id",
        (col("at") + 1).alias("position"),
        "it.metadata.word",
        col("it.result").alias("tag"),
    )


def stored_proper_nouns(spark: SparkSession, annotations: str) -> DataFrame:
    """Count the proper nouns in stored annotations."""
    return count_tagged_words(spark.read.parquet(annotations))
