"""Text reports over the ``forum_posts`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, split

from starloom.operators.ranking import top_k_by_frequency
from starloom.plans.posts.fields import FORUM_POSTS, flatten
from starloom.plans.posts.proper_nouns import count_tagged_words
from starloom.plans.posts.tagging import make_model_tagger, train_model
from starloom.sources.tables import read_table


def post_preview(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the ID, title and author of up to ``limit`` arbitrary posts, avoiding a full scan."""
    field_paths = {"post_id": "post_id", "title": "data.title", "author": "data.author"}
    return flatten(read_table(spark, data_dir, FORUM_POSTS), field_paths).limit(limit)


def post_word_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent title tokens, split on single spaces and not normalized."""
    posts = read_table(spark, data_dir, FORUM_POSTS)
    words = posts.select(explode(split("data.title", " ")).alias("word"))
    return top_k_by_frequency(words, "word", "occurrences", k)


def post_tag_words(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Tag every token of every post with a model trained on the annotated posts.

    Posts whose ID is a multiple of ``hold_out_every`` are held out from training, so their labels
    can be used to evaluate the model's accuracy.
    """
    posts = read_table(spark, data_dir, FORUM_POSTS)
    model = train_model(posts.filter(col("post_id") % hold_out_every != 0))
    return make_model_tagger(model)(posts).drop("word")


def proper_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each proper noun in the annotated posts."""
    return count_tagged_words(read_table(spark, data_dir, FORUM_POSTS))
