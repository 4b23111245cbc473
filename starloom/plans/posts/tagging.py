"""Part-of-speech tagging for post titles.

A tagger takes posts and returns one row per token: ``post_id``, the 1-based ``position``, the
``token``, the ``word`` without surrounding punctuation, and the ``tag``.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrays_zip,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    pandas_udf,
    posexplode,
    regexp_extract,
    right,
    split,
    transform,
    when,
)

Tagger = Callable[[DataFrame], DataFrame]

# Called once per task; returns a function that maps a title's words to tags, one per word.
ModelLoader = Callable[[], Callable[[list[str]], Sequence[str]]]

_TAGGED_COLUMNS = ("post_id", "position", "token", "word", "tag")

# Feature hashing fixes the model size at 0.5 MB per tag regardless of vocabulary size. The model
# is sent to every executor, so tagging needs no shuffle.
_NUM_HASH_FEATURES = 1 << 16
_SMOOTHING = 0.01


def title_tokens() -> Column:
    """Split a post's title on spaces and drop empty tokens."""
    return array_remove(split("data.title", " "), "")


def train_model(posts: DataFrame) -> PipelineModel | None:
    """Train a naive Bayes tagger on the posts whose ``pos`` has one element per token.

    Training is count-based and therefore deterministic. Returns ``None`` if there are no labels.
    """
    labelled_posts = posts.where(array_size("pos") == array_size(title_tokens()))
    labels = labelled_posts.select(explode("pos.result")).dropna().distinct()
    tags = sorted(row[0] for row in labels.collect())
    if not tags:
        return None
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    label_indexer = StringIndexerModel.from_labels(
        tags, "known_tag", "label", handleInvalid="skip"
    )
    training_df = label_indexer.transform(
        _extract_token_features(labelled_posts, col("pos.result"))
    )
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
    )
    label_decoder = IndexToString(inputCol="prediction", outputCol="tag", labels=tags)
    return PipelineModel(
        [hashing_tf, classifier.fit(hashing_tf.transform(training_df)), label_decoder]
    )


def make_model_tagger(model: PipelineModel | None) -> Tagger:
    """Create a tagger from a :func:`train_model` result; all tags are null if it is ``None``."""
    return partial(_tag_with_model, model)


def make_python_tagger(load_model: ModelLoader) -> Tagger:
    """Create a tagger from any pretrained Python model."""

    def tag_posts(posts: DataFrame) -> DataFrame:
        posts_with_tokens = posts.where(array_size(title_tokens()) > 0)
        tokens = _extract_token_features(
            posts_with_tokens, predict_tags(load_model, title_tokens())
        )
        return tokens.withColumnRenamed("known_tag", "tag").select(*_TAGGED_COLUMNS)

    return tag_posts


def predict_tags(load_model: ModelLoader, words: Column) -> Column:
    """Tag an array of words with a Python model, failing the job if tag and word counts differ."""

    @pandas_udf("array<string>")
    def tag_titles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()

        def tag_title(title_words: Sequence[str]) -> list[str]:
            tags = list(model(list(title_words))) if len(title_words) else []
            if len(tags) != len(title_words):
                raise ValueError(
                    f"The model gave {len(tags)} tags for {len(title_words)} words"
                )
            return tags

        for titles in batches:
            yield titles.map(tag_title)

    return tag_titles(words)


def _tag_with_model(model: PipelineModel | None, posts: DataFrame) -> DataFrame:
    null_tag = lit(None).cast("string")
    tokens = _extract_token_features(posts, known_tags=array().cast("array<string>"))
    tagged = model.transform(tokens) if model else tokens.withColumn("tag", null_tag)
    return tagged.select(*_TAGGED_COLUMNS)


def _extract_token_features(posts: DataFrame, known_tags: Column) -> DataFrame:
    """Return one row per token, with part-of-speech features derived only from the title."""
    # Capitalization is a weak signal when all or none of a title's words are capitalized.
    initial_case_flags = [
        col("data.title").rlike(rf"(^| )\p{{{case}}}") for case in ("Lu", "Ll")
    ]
    titles = posts.select(
        "post_id",
        title_tokens().alias("token"),
        known_tags.alias("known_tag"),
        array(*initial_case_flags).cast("string").alias("style"),
    ).withColumn("word", transform("token", _strip_punctuation))
    word_count = array_size("word")
    padding = array(lit(" "))
    neighbours = [
        F.slice(concat(padding, "word"), 1, word_count).alias("before"),
        F.slice(concat("word", padding), 2, word_count).alias("after"),
    ]
    token_contexts = arrays_zip("token", "word", "known_tag", *neighbours)
    tokens = titles.select("post_id", "style", posexplode(token_contexts)).select(
        "post_id", "style", (col("pos") + 1).alias("position"), "col.*"
    )

    token = col("token")
    first_char_type = when(token.rlike(r"^\p{Lu}"), "capital").when(
        token.rlike(r"^\p{Nd}"), "digit"
    )
    features = {
        "shape": concat_ws(
            "/", first_char_type, "style", (col("position") == 1).cast("string")
        )
    }
    for name in ("word", "before", "after"):
        features[name] = lower(name)
        features[f"{name}_ending"] = right(lower(name), lit(2))
    feature_terms = [concat(lit(f"{name}="), value) for name, value in features.items()]
    return tokens.withColumn("clues", array(*feature_terms))


def _strip_punctuation(token: Column) -> Column:
    return regexp_extract(token, r"(?s)\P{P}(.*\P{P})?", 0)
