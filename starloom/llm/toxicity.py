"""Toxicity scoring with mitigation of identity-term bias.

The classifier is a logistic regression over *terms*: words, word prefixes and bigrams. Weights are
non-negative, so friendly words cannot offset abuse. Labelled data tends to mention some groups
mostly in abusive text, so a plain classifier learns to treat their names as toxic. Training
therefore swaps the identity terms in every labelled sentence that has any, and penalises the
squared change in log-odds (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", AIES 2019).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starloom.llm.arrays import HashSet, expand_ranges, find_run_starts, sigmoid
from starloom.llm.documents import sample_labelled_documents, with_prediction
from starloom.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from starloom.llm.tasks import map_texts, readable_text, ship_library
from starloom.llm.texts import TokenizedTexts, strings, iter_text_batches
from starloom.sources.scratch import cached

_STEM_LENGTHS = (4, 5, 6, 7)
_CANDIDATES_PER_TERM = 64
_NOMINATIONS_PER_EXAMPLE = 12
_SHORT_TEXT_WORDS = 200
_PASSAGE_WORDS = 500

# Gradient descent iterations, light L1/L2 regularization, and the prior for the bias.
_TRAINING_ITERATIONS = 600
_L1, _L2 = 0.1, 0.05
_PRIOR_LOG_ODDS = -3.0


class _Cells(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], num_rows)

    def transposed(self) -> "_Cells":
        return _Cells(self.columns, self.rows, self.values)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per hashed term, plus a bias."""

    terms: HashSet
    weights: np.ndarray
    bias: float

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic, taken as the maximum over its passages.

        Long texts are split into equal-sized passages, so that length neither dilutes toxic
        content nor lets harmless words accumulate into a high score.
        """
        tokenized = TokenizedTexts(texts)
        word_counts = np.diff(tokenized.borders)
        passage_counts = -(-word_counts // _PASSAGE_WORDS)
        text_indices, passage_indices = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        starts = (
            tokenized.borders[text_indices]
            + passage_indices
            * word_counts[text_indices]
            // passage_counts[text_indices]
        )
        features = _build_term_matrix(
            tokenized, np.append(starts, tokenized.borders[-1]), self.terms
        )
        max_scores = np.zeros(len(texts))
        np.maximum.at(
            max_scores, text_indices, features.times(self.weights, len(text_indices))
        )
        return sigmoid(self.bias + max_scores)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 4096,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the classifier to at most ``max_rows`` labelled documents.

    Spark selects and counts at most ``max_terms`` terms; only those counts are collected to the
    driver. ``labels`` must contain ``doc_id`` and the column named by ``label``; see
    :func:`sample_labelled_documents` for which rows are used. Without toxic examples, every text
    scores low.

    Args:
        counterfactual_weight: The penalty for a swap that changes one sentence's log-odds by 1, in
            units of one document's log loss. Set to 0 to train a plain classifier.
        identity_terms: Groups of words that are swapped for each other.
    """
    ship_library(documents.sparkSession)
    sample = sample_labelled_documents(documents, labels, label, max_rows)
    with cached(sample.select("doc_id", "label", readable_text())) as examples:
        terms = _select_discriminative_terms(examples, max_terms)
        features, targets = _build_feature_matrix(examples, terms)
        penalty = _build_counterfactual_penalty(
            examples, terms, IdentitySwapper(identity_terms)
        )
    weighted_penalty = penalty._replace(values=penalty.values * counterfactual_weight)
    return ToxicityModel(
        terms,
        *_fit_logistic_regression(features, targets, weighted_penalty, len(terms)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` columns, without a shuffle.

    Each score depends only on the row's full text, so duplicates score the same and ids may be
    null. Null and empty texts get the model's lowest score. A score equal to the threshold
    predicts 1.
    """
    return with_prediction(
        documents, _toxicity_score_column(documents, model), threshold
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the documents for which :func:`score_toxicity` would predict 0, adding no columns."""
    return documents.filter(_toxicity_score_column(documents, model) < threshold)


def _toxicity_score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return map_texts(
        documents.sparkSession, lambda texts: pa.array(model.predict(texts)), "double"
    )


def _extract_terms(tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every unigram, bigram and prefix occurrence."""
    unigrams = np.arange(len(tokenized.hashes)), tokenized.hashes
    term_groups = [unigrams, tokenized.ngrams(2), *map(tokenized.stems, _STEM_LENGTHS)]
    return tuple(map(np.concatenate, zip(*term_groups)))


def _build_term_matrix(
    tokenized: TokenizedTexts, segment_offsets: np.ndarray, terms: HashSet
) -> _Cells:
    """Build a sparse segment-by-term matrix holding the square root of each term count.

    Mild length normalization is applied, since long segments contain more of every term by chance.
    """
    word_indices, hashes = _extract_terms(tokenized)
    match_indices, term_indices = terms.find(hashes)
    segment_indices = (
        np.searchsorted(segment_offsets, word_indices[match_indices], "right") - 1
    )
    packed_indices, counts = np.unique(
        segment_indices << 32 | term_indices, return_counts=True
    )
    rows, columns = np.divmod(packed_indices, 1 << 32)
    length_norms = (1 + np.diff(segment_offsets) / _SHORT_TEXT_WORDS) ** 0.25
    return _Cells(rows, columns, np.sqrt(counts) / length_norms[rows])


def _extract_features(texts: Sequence[str], terms: HashSet) -> _Cells:
    tokenized = TokenizedTexts(texts)
    return _build_term_matrix(tokenized, tokenized.borders, terms)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> HashSet:
    """Select the vocabulary from each toxic example's top terms by log-likelihood ratio.

    Ranking terms globally would let one heavily duplicated text dominate the vocabulary.
    """
    toxic, clean = (examples.filter(col("label") == label) for label in (1, 0))

    def extract_distinct_terms(texts: list[str]) -> np.ndarray:
        """Deduplicate terms per text, salting hashes with the text index to keep texts separate."""
        tokenized = TokenizedTexts(texts)
        word_indices, hashes = _extract_terms(tokenized)
        return hashes[
            np.unique(
                hashes + tokenized.text_of[word_indices].view(np.uint64),
                return_index=True,
            )[1]
        ]

    hashes, toxic_doc_freq = _count_top_hashes(
        toxic, extract_distinct_terms, _CANDIDATES_PER_TERM * max_terms
    )
    candidates = HashSet(hashes)

    def match_candidates(texts: list[str]) -> np.ndarray:
        return candidates.hashes[_extract_features(texts, candidates).columns]

    clean_hashes, counts = _count_top_hashes(clean, match_candidates, len(candidates))
    clean_doc_freq = np.bincount(
        candidates.find(clean_hashes)[1], counts, len(candidates)
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    scores = _likelihood_ratio(
        toxic_doc_freq, class_counts.get(1, 0), clean_doc_freq, class_counts.get(0, 0)
    )

    def select_top_terms(texts: list[str]) -> np.ndarray:
        rows, columns, _ = _extract_features(texts, candidates)
        columns = columns[np.lexsort((-scores[columns], rows))]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        return candidates.hashes[
            columns[(rank < _NOMINATIONS_PER_EXAMPLE) & (scores[columns] > 0)]
        ]

    return HashSet(_count_top_hashes(toxic, select_top_terms, max_terms)[0])


def _count_top_hashes(
    examples: DataFrame, extract_hashes: Callable[[list[str]], np.ndarray], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``limit`` most frequent hashes (minimum count 2) and counts, sorted by hash."""

    def count_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _iter_string_batches(batches):
            hashes, counts = np.unique(extract_hashes(texts), return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    totals = (
        examples.select("text")
        .mapInArrow(count_hashes, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= 2)
    )
    table = totals.orderBy(desc("count"), "hash").limit(limit).toArrow()
    hashes = table["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table["count"].to_numpy()[order]


def _likelihood_ratio(
    toxic_doc_freq: np.ndarray,
    num_toxic: int,
    clean_doc_freq: np.ndarray,
    num_clean: int,
) -> np.ndarray:
    """Return each term's log-likelihood ratio of per-class rates against a pooled rate.

    Terms that do not occur at a higher rate in toxic examples score 0.
    """

    def log_likelihood(hits: np.ndarray, total: int) -> np.ndarray:
        rate = ((hits + 1e-9) / (total + 2e-9)).clip(1e-12, 1 - 1e-12)
        return hits * np.log(rate) + (total - hits) * np.log1p(-rate)

    per_class = log_likelihood(toxic_doc_freq, num_toxic) + log_likelihood(
        clean_doc_freq, num_clean
    )
    pooled = log_likelihood(toxic_doc_freq + clean_doc_freq, num_toxic + num_clean)
    return np.where(
        toxic_doc_freq * num_clean > clean_doc_freq * num_toxic, per_class - pooled, 0
    )


def _build_feature_matrix(
    examples: DataFrame, terms: HashSet
) -> tuple[_Cells, np.ndarray]:
    """Collect the sparse feature matrix and labels, ordered by ``doc_id``."""

    def encode(texts: list[str]) -> pa.Array:
        rows, columns, values = _extract_features(texts, terms)
        fields = [columns.astype(np.int32), values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["term", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), entries
        )

    encoded = map_texts(
        examples.sparkSession, encode, "array<struct<term: int, value: float>>"
    )
    table = (
        examples.select("doc_id", "label", encoded.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    sparse_rows = table["cells"].combine_chunks()
    fields = (column.to_numpy() for column in sparse_rows.flatten().flatten())
    return (
        _Cells(sparse_rows.value_parent_indices().to_numpy(), *fields),
        table["label"].to_numpy(),
    )


def _build_counterfactual_penalty(
    examples: DataFrame, terms: HashSet, swapper: IdentitySwapper
) -> _Cells:
    """Build ``S`` such that ``w.T @ S @ w`` sums the squared log-odds changes of identity swaps."""

    def compute_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in _iter_string_batches(batches):
            sentences = [
                sentence
                for text in texts
                for pair in swapper.pairs(text)
                for sentence in pair
            ]
            rows, columns, values = _extract_features(sentences, terms)
            flat_indices, inverse = np.unique(
                rows // 2 * len(terms) + columns, return_inverse=True
            )
            deltas = np.bincount(inverse, np.where(rows % 2, values, -values)).astype(
                float
            )
            pair_indices, term_indices = np.divmod(
                flat_indices[deltas != 0], max(len(terms), 1)
            )
            deltas = deltas[deltas != 0]
            starts = find_run_starts(pair_indices)
            sizes = np.diff(starts, append=len(pair_indices))
            left, right = expand_ranges(
                np.repeat(starts, sizes), np.repeat(sizes, sizes)
            )
            entries = [
                term_indices[left],
                term_indices[right],
                deltas[left] * deltas[right],
            ]
            yield pa.record_batch(entries, ["one", "other", "product"])

    table = (
        examples.select("text")
        .mapInArrow(compute_outer_products, "one long, other long, product double")
        .groupBy("one", "other")
        .agg(F.sum(col("product").cast("decimal(28,9)")).cast("double"))
        .toArrow()
        .sort_by([("one", "ascending"), ("other", "ascending")])
    )
    return _Cells(*(column.to_numpy() for column in table.columns))


def _iter_string_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[str]]:
    for batch in batches:
        for batch_slice in iter_text_batches(batch["text"]):
            yield strings(batch["text"][batch_slice])


def _fit_logistic_regression(
    features: _Cells, labels: np.ndarray, penalty: _Cells, num_features: int
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus penalties by accelerated projected gradient descent.

    Each weight's step size is the inverse of a bound on its curvature, so there is no learning rate
    to tune. The bias is the last element of the parameter vector and is shrunk towards a low prior.
    """
    num_rows = len(labels)
    bias_column = _Cells(
        np.arange(num_rows), np.full(num_rows, num_features), np.ones(num_rows)
    )
    design = _Cells(*map(np.concatenate, zip(features, bias_column)))
    is_weight = np.arange(num_features + 1) < num_features
    prior = np.where(is_weight, 0, _PRIOR_LOG_ODDS)
    curvature = (
        design.transposed().times(
            design.times(np.ones(num_features + 1), num_rows), num_features + 1
        )
        / 4
        + 2 * np.bincount(penalty.rows, np.abs(penalty.values), num_features + 1)
        + _L2
    )
    params = lookahead = prior
    for step in range(_TRAINING_ITERATIONS):
        errors = sigmoid(design.times(lookahead, num_rows)) - labels
        gradient = (
            design.transposed().times(errors, num_features + 1)
            + 2 * penalty.times(lookahead, num_features + 1)
            + _L1 * is_weight
            + _L2 * (lookahead - prior)
        )
        updated = np.maximum(
            lookahead - gradient / curvature, np.where(is_weight, 0, -np.inf)
        )
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:num_features], float(params[num_features])
