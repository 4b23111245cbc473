"""Document quality scoring using boosted trees on full-text statistical features."""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.boosting import BoostingConfig, Forest
from starloom.llm.documents import sample_labelled_documents, with_prediction
from starloom.llm.tasks import map_texts

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')

FEATURE_NAMES = (
    "bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 30_000,
    booster: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Collect features for up to ``max_rows`` labelled documents and fit trees on the driver.

    ``labels`` must contain ``doc_id`` and ``label_column``. See :func:`sample_labelled_documents`
    for how rows are selected. With no training rows, every score is 0.5.
    """

    def extract_feature_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            extract_document_features(texts).tolist(), pa.list_(pa.float64())
        )

    features = map_texts(documents.sparkSession, extract_feature_batch, "array<double>")
    sample_df = sample_labelled_documents(documents, labels, label_column, max_rows)
    table = (
        sample_df.select("doc_id", "label", features.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return booster.fit(feature_matrix, table["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: Forest, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` columns without a shuffle.

    Scores depend only on the full text, so duplicate rows get the same score and ids may be null.
    Null text is treated as empty. A score equal to the threshold predicts 1.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        return pa.array(model.predict(extract_document_features(texts)))

    return with_prediction(
        documents, map_texts(documents.sparkSession, score_batch, "double"), threshold
    )


def extract_document_features(texts: list[str]) -> np.ndarray:
    """Return one row per text in :data:`FEATURE_NAMES` order. No feature needs a word list."""
    encoded = [text.encode() for text in texts]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(data, "u1"), minlength=256) for data in encoded]
    )
    sizes = byte_counts.sum(axis=1, keepdims=True)
    byte_probs = byte_counts / sizes.clip(min=1)
    entropy = -(byte_probs * np.log2(np.where(byte_counts > 0, byte_probs, 1))).sum(
        axis=1
    )
    class_ratios = byte_counts @ _CLASS_MATRIX / sizes.clip(min=1)
    return np.column_stack(
        [sizes, entropy, class_ratios, list(map(_extract_word_features, encoded))]
    )


def _extract_word_features(text: bytes) -> tuple[float, ...]:
    words = text.lower().split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    return (
        len(words),
        sum(length * count for length, count in length_counts.items()) * per_word,
        max(length_counts, default=0),
        (length_counts[1] + length_counts[2] + length_counts[3]) * per_word,
        len(word_counts) * per_word,
        max(word_counts.values(), default=0) * per_word,
        sum(map(operator.eq, words, words[1:])) * per_word,
        len(words) * per_line,
        len(set(lines)) * per_line,
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) * per_line,
    )
