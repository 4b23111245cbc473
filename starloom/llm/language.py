"""Language identification with hyperdimensional vectors.

Each letter has a fixed random vector of +1 and -1. Three consecutive letters are *bound* into a
trigram vector by rotating each according to its position and multiplying them. A text's *profile*
bundles (sums) its trigram vectors, and a language's *prototype* bundles the profiles of its texts.
A text is assigned the language whose prototype has the highest cosine similarity (Joshi, Halseth
and Kanerva, "Language Geometry Using Random Indexing", QI 2016).

All sums are integer-valued, so results do not depend on how the rows are partitioned.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from starloom.llm.arrays import batch_by_size
from starloom.llm.tasks import map_texts, readable_text, ship_library
from starloom.llm.texts import to_lowercase_code_points, strings, iter_text_batches

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_BATCH = 512
_TEXTS_PER_BATCH = 128


@dataclass(frozen=True)
class ProfileSpace:
    """The space of random letter vectors. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

    def bundle(self, texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles for each group. Group IDs are zero-based.

        Each trigram is weighted by the square root of its count, rounded up, so that a frequently
        repeated phrase does not dominate the profile.
        """
        bundles = np.zeros((group_ids.max() + 1, self.dimensions))
        for batch_slice in batch_by_size(np.ones(len(texts), int), _TEXTS_PER_BATCH):
            trigrams, counts_by_text = _count_trigrams(texts[batch_slice])
            batch_groups, group_indices = np.unique(
                group_ids[batch_slice], return_inverse=True
            )
            weights = np.zeros((len(batch_groups), len(trigrams)), np.float32)
            for group_index, counts in zip(group_indices, counts_by_text):
                weights[group_index] += np.ceil(np.sqrt(counts, dtype=np.float32))
            sums = np.zeros((len(batch_groups), self.dimensions))
            for start in range(0, len(trigrams), _TRIGRAMS_PER_BATCH):
                trigram_slice = slice(start, start + _TRIGRAMS_PER_BATCH)
                sums += weights[:, trigram_slice] @ self.bind(trigrams[trigram_slice])
            bundles[batch_groups] += sums
        return bundles

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Encode each row of three code points as a vector. Set bits mean -1, so XOR multiplies."""
        letters, letter_indices = np.unique(trigrams, return_inverse=True)
        bits = np.array(
            [
                _generate_letter_vector(self, code_point)
                for code_point in letters.tolist()
            ]
        )
        first, second, third = letter_indices.reshape(-1, 3).T
        trigram_bits = (
            np.roll(bits, 2, axis=1)[first]
            ^ np.roll(bits, 1, axis=1)[second]
            ^ bits[third]
        )
        return (1 - 2 * np.unpackbits(trigram_bits, axis=1).view(np.int8)).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one row of ``prototypes`` per language, in alphabetical order."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's language and cosine similarity to its prototype, clipped to [0, 1]."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = self.space.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(profiles, axis=1)
        norm_products = np.outer(norms, np.linalg.norm(self.prototypes, axis=1)).clip(
            min=1
        )
        similarities = profiles @ self.prototypes.T / norm_products
        predictions = [
            self.languages[best_index] if norm else UNDETERMINED
            for best_index, norm in zip(similarities.argmax(axis=1), norms)
        ]
        return predictions, similarities.max(axis=1).clip(0, 1)


def train_language_model(
    documents: DataFrame,
    label_column: str = "lang",
    space: ProfileSpace = ProfileSpace(),
    max_languages: int = 2500,
) -> LanguageModel:
    """Train one prototype per value of ``label_column`` by summing its documents' profiles.

    Rows with a null label or no letters are ignored, and duplicate rows count each time. The
    prototypes are sent to every task, so exceeding ``max_languages`` raises ``ValueError``.
    """
    ship_library(documents.sparkSession)

    def bundle_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for batch_slice in iter_text_batches(batch["text"]):
                encoded_labels = batch["language"][batch_slice].dictionary_encode()
                sums = space.bundle(
                    strings(batch["text"][batch_slice]),
                    encoded_labels.indices.to_numpy(),
                )
                for language, vector in zip(
                    encoded_labels.dictionary.to_pylist(), sums
                ):
                    totals[language] = totals.get(language, 0) + vector
        for language, vector in totals.items():
            if vector.any():
                yield pa.record_batch(
                    {"language": [language], "vector": [vector.astype(np.int64)]}
                )

    components = (
        documents.select(
            col(label_column).cast("string").alias("language"), readable_text()
        )
        .dropna()
        .mapInArrow(bundle_partition, "language string, vector array<long>")
        .select("language", posexplode("vector"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("total"))
        .limit(max_languages * space.dimensions + 1)
        .toArrow()
        .sort_by([("language", "ascending"), ("pos", "ascending")])
    )
    if len(components) > max_languages * space.dimensions:
        raise ValueError(
            f"Column {label_column} has over {max_languages} values; raise max_languages"
        )
    prototypes = (
        components["total"].to_numpy().reshape(-1, space.dimensions).astype(float)
    )
    return LanguageModel(
        space, tuple(components["language"].unique().to_pylist()), prototypes
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, without a shuffle.

    Predictions depend only on a row's full text, so duplicates get the same result and other
    columns may be null. Texts that are null or have no letters get ``und`` and 0, as do all texts
    if the model has no languages. Ties are broken alphabetically.
    """

    def predict_batch(texts: list[str]) -> pa.Array:
        return pa.StructArray.from_arrays(model.predict(texts), ["language", "cosine"])

    prediction = map_texts(
        documents.sparkSession, predict_batch, "language string, cosine double"
    )
    output_columns = {
        "lang_pred": col("lang_pred")["language"],
        "score": col("lang_pred")["cosine"],
    }
    return documents.withColumn("lang_pred", prediction).withColumns(output_columns)


def _count_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the distinct trigrams in the texts and their counts per text.

    Each letter is the centre of one trigram. Code point 0 marks a word boundary.
    """
    code_points, boundaries = to_lowercase_code_points(texts, r"\p{L}")
    codes = code_points.astype(np.int64)
    codes = (
        (codes[:-2] << 2 * _CODE_POINT_BITS)
        | (codes[1:-1] << _CODE_POINT_BITS)
        | codes[2:]
    )
    letter_positions = np.flatnonzero(code_points[1:-1] != 0)
    encoded = pa.array(codes[letter_positions]).dictionary_encode()
    unique_codes = encoded.dictionary.to_numpy()
    ids_by_text = np.split(
        encoded.indices.to_numpy(),
        np.searchsorted(letter_positions, boundaries[1:-1] - 1),
    )
    trigrams = (
        unique_codes[:, None] >> (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
    ) & ((1 << _CODE_POINT_BITS) - 1)
    return trigrams, (
        np.bincount(trigram_ids, minlength=len(unique_codes))
        for trigram_ids in ids_by_text
    )


@lru_cache(maxsize=1 << 16)
def _generate_letter_vector(space: ProfileSpace, code_point: int) -> np.ndarray:
    random_bits = np.random.PCG64([space.seed, code_point]).random_raw(
        space.dimensions // 64
    )
    return random_bits.astype("<u8").view(np.uint8)
