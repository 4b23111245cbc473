"""Proper-noun counts that show who and what the posts mention."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline

from starloom.operators.ranking import count_values
from starloom.plans.posts.fields import read_posts
from starloom.plans.posts.tagging import (
    ModelLoader,
    Tagger,
    make_model_tagger,
    make_python_tagger,
    train_model,
)

# The Penn Treebank tags of singular and plural proper nouns.
PROPER_NOUN_TAGS = ("NNP", "NNPS")


def count_tagged_words(
    posts: DataFrame,
    annotation_column: str = "pos",
    tags: Sequence[str] = PROPER_NOUN_TAGS,
) -> DataFrame:
    """Count occurrences of each word in ``annotation_column`` whose tag is in ``tags``."""
    matches = posts.select(inline(annotation_column)).filter(
        col("result").isin(list(tags))
    )
    return count_values(matches.select("metadata.word"), "word", "occurrences")


def count_tagged_words_in_files(
    spark: SparkSession,
    posts: str,
    tagger: Tagger,
    tags: Sequence[str] = PROPER_NOUN_TAGS,
) -> DataFrame:
    """Tag the titles in JSON post files and count the words whose tag is in ``tags``."""
    # Use a conditional count: a filter on the tag would be pushed down and tag every token twice.
    occurrences = count_if(col("tag").isin(list(tags))).alias("occurrences")
    counts = tagger(read_posts(spark, posts)).groupBy("word").agg(occurrences)
    return counts.filter(col("occurrences") > 0)


def count_with_own_model(
    spark: SparkSession, posts: str, load_model: ModelLoader
) -> DataFrame:
    """Count the proper nouns in JSON posts with any pretrained Python model.

    ``load_model`` is called once per task and returns a function that maps a title's tokens to
    tags, one per token.
    """
    return count_tagged_words_in_files(spark, posts, make_python_tagger(load_model))


def train_and_save_model(spark: SparkSession, posts: str, model: str) -> None:
    """Train a part-of-speech model on the annotated posts in JSON files and save it."""
    trained_model = train_model(read_posts(spark, posts))
    if trained_model is None:
        raise ValueError(f"No post under {posts} is annotated")
    trained_model.save(model)


def write_proper_noun_counts(
    spark: SparkSession, posts: str, model: str, output: str
) -> None:
    """Tag JSON posts with a saved model and write their proper-noun counts as new Parquet files."""
    count_tagged_words_in_files(
        spark, posts, make_model_tagger(PipelineModel.load(model))
    ).write.parquet(output)
