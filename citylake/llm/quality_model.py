"""An interpretable quality classifier: an additive model with pairwise interactions.

A text's logit is a sum of table lookups, one per binned feature and one for each of a few feature
pairs. The tables are learned by cyclic gradient boosting, which fits shallow trees to one term at
a time so that correlated features share their contribution.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm import arrays
from citylake.llm.training import base_logit, sample_labelled_docs, sigmoid

_BYTE_CLASSES = {
    "capital_share": bytes(range(ord("A"), ord("Z") + 1)),
    "digit_share": b"0123456789",
    "symbol_share": b"#*$%&|<>=_~^{}[]\\",
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "line_break_share": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "distinct_phrase_share",
)

_MAIN_BINS, _PAIR_BINS = 64, 12
_LEARNING_RATE = 0.1
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class AdditiveTerm:
    """A lookup ``table`` over one or two of the ``FEATURES``, binned at ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @property
    def name(self) -> str:
        return " x ".join(FEATURES[feature] for feature in self.features)

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, feature_matrix[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[AdditiveTerm, ...]

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        return self.intercept + sum(
            term.table.take(term.cells(feature_matrix)) for term in self.terms
        )

    def scores(self, texts: list[bytes]) -> pa.Array:
        return pa.array(sigmoid(self.logits(extract_features(texts))))


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace a ``score`` column with each text's quality score, from 0 to 1.

    All features are 0 for a null or empty text, and texts are never truncated. Other columns are
    neither read nor changed, and empty input gives empty output.
    """
    return docs.withColumn(
        "score", arrays.map_texts(F.col("text"), model.scores, "double")
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    pairs: int = 4,
    cycles: int = 60,
) -> AdditiveModel:
    """Train on at most ``max_rows`` of the documents that ``labels`` marks 1 (good) or 0.

    Features are extracted in Spark; only the sample's features are collected to the driver. With
    no labels, the model scores every text 0.5.
    """

    def featurize(texts: list[bytes]) -> pa.Array:
        return arrays.to_list_array(
            pa.array(extract_features(texts).ravel()), [len(FEATURES)] * len(texts)
        )

    features = arrays.map_texts(F.col("text"), featurize, "array<double>").alias(
        "values"
    )
    sample = sample_labelled_docs(docs, labels, max_rows).select(
        "doc_id", "label", features
    )
    rows = sample.toArrow().sort_by("doc_id")
    feature_matrix = (
        rows["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, rows["label"].to_numpy(), pairs, cycles)


def extract_features(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    histograms = np.array(
        [np.bincount(np.frombuffer(text, "u1"), None, 256) for text in texts]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    words = arrays.TokenizedTexts(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)) / n_words

    def distinct_ngram_ratio(n: int) -> np.ndarray:
        sizes = [len(shingles) for shingles in words.shingle_sets(hashes, n)]
        return sizes / np.maximum(n_words - n + 1, 1)

    return np.column_stack(
        [
            *[
                histograms[:, list(byte_class)].sum(axis=1) / n_bytes
                for byte_class in _BYTE_CLASSES.values()
            ],
            words.counts,
            mean_per_text(words.lengths),
            mean_per_text(words.lengths <= 3),
            mean_per_text(words.lengths > 15),
            distinct_ngram_ratio(1),
            distinct_ngram_ratio(3),
        ]
    )


def fit_additive_model(
    feature_matrix: np.ndarray, labels: np.ndarray, pairs: int, cycles: int
) -> AdditiveModel:
    """Fit a main effect per feature, then the ``pairs`` interactions that best fit the residuals."""
    intercept = base_logit(labels, prior=0.5)
    logits = np.full(len(labels), intercept)
    columns = range(feature_matrix.shape[1])
    main_effects = [
        _init_term(feature_matrix, (column,), _MAIN_BINS) for column in columns
    ]
    _boost_terms(main_effects, feature_matrix, labels, logits, cycles)

    def interaction_strength(term: AdditiveTerm) -> float:
        residuals, hessians = _build_histograms(
            term, term.cells(feature_matrix), labels, logits
        )
        return float((_fit_tree(residuals, hessians, depth=2) * residuals).sum())

    candidates = [
        _init_term(feature_matrix, pair, _PAIR_BINS)
        for pair in combinations(columns, 2)
    ]
    interactions = sorted(candidates, key=interaction_strength, reverse=True)[:pairs]
    _boost_terms(interactions, feature_matrix, labels, logits, cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_term(
    feature_matrix: np.ndarray, features: tuple[int, ...], n_bins: int
) -> AdditiveTerm:
    edges = tuple(_edges(feature_matrix[:, feature], n_bins) for feature in features)
    return AdditiveTerm(
        features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
    )


def _edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each midway between two observed values."""
    distinct, counts = np.unique(column, return_counts=True)
    split_idx = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(column) / n_bins)
    )
    split_idx = split_idx[split_idx < len(distinct) - 1]
    return (distinct[split_idx] + distinct[split_idx + 1]) / 2


def _boost_terms(
    terms: Sequence[AdditiveTerm],
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    cycles: int,
) -> None:
    """Add one shallow tree to each term per cycle, updating its table and ``logits`` in place."""
    cells_by_term = [term.cells(feature_matrix) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            step = _LEARNING_RATE * _fit_tree(
                *_build_histograms(term, cells, labels, logits), depth=2
            )
            term.table[...] += step
            logits += step.take(cells)


def _build_histograms(
    term: AdditiveTerm, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals and Hessians of the log loss in each cell of ``term``."""
    probs = sigmoid(logits)
    row_stats = labels - probs, probs * (1 - probs)
    return [
        np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
        for stat in row_stats
    ]


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of at most ``depth`` levels and return the Newton step of each cell's leaf.

    For a feature pair, the first split is scored jointly with the best splits on the other axis,
    because a pure interaction is not visible in either feature alone.
    """
    best_gain = 1e-9 + _split_gain(residuals.sum(), hessians.sum())
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        sums = np.stack([np.moveaxis(hist, axis, 0) for hist in (residuals, hessians)])
        sums = sums.reshape(2, residuals.shape[axis], -1)
        cross_sums = sums if depth > 1 else sums.sum(axis=2, keepdims=True)
        sums = cross_sums.cumsum(axis=1).cumsum(axis=2)
        sides = sums[:, :-1], sums[:, -1:] - sums[:, :-1]
        gains = sum(
            (_split_gain(*side) + _split_gain(*(side[..., -1:] - side))).max(axis=1)
            for side in sides
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([int(gains.argmax()) + 1], axis)
    if best_split is None:
        return np.full(
            residuals.shape, residuals.sum() / (hessians.sum() + _L2_PENALTY)
        )
    children = zip(np.split(residuals, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _split_gain(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    return residuals**2 / (hessians + _L2_PENALTY)
