"""Toxicity classifier with counterfactual logit pairing to reduce identity-term bias.

Identity terms are overrepresented in abusive texts, so a naive classifier learns that the terms
themselves are toxic. To counter this, each labelled sentence containing an identity term is also
scored with the other terms of the same category substituted, and the squared logit difference is
added to the loss.

The model is a logistic regression on counts of selected words and word prefixes. Counts are divided
by the square root of the text length, so an isolated match in a long document has little effect.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm import arrays
from citylake.llm.training import base_logit, sample_labelled_docs, sigmoid
from citylake.sources.paths import stored

# Identity terms by category. Terms in the same tuple are interchangeable within a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "french",
        "german",
        "nigerian",
        "turkish",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_BYTES = (4, 6)
_PREFILTER_BITS = 20
_SENTENCE_END_PATTERN = re.compile(rb"[.!?\n]")
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_SPARSE_VECTOR_TYPE = "array<struct<feature: int, value: double>>"
_TRAINING_STEPS = 400
_LASSO, _RIDGE = 0.5, 0.1
# A word has weight 1 in a text of typical length. The smoothing term bounds it in very short texts.
_USUAL_WORDS, _ALLOWANCE = 200, 30


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: sorted feature hashes (``features``), their ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> pa.Array:
        text_indices, feature_indices, values = _build_feature_matrix(
            texts, self.features
        )
        weighted_sums = np.bincount(
            text_indices, self.weights[feature_indices] * values, len(texts)
        )
        return pa.array(sigmoid(self.bias + weighted_sums))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a toxicity ``score`` between 0 and 1 for each row's text.

    Null or empty texts are scored on the bias alone, and long texts are never truncated. No other
    column is read or modified, and empty input gives empty output.
    """
    return docs.withColumn(
        "score", arrays.map_texts(F.col("text"), model.scores, "double")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents that ``labels`` marks as 1 (toxic) or 0.

    Spark counts every word in the sample and selects those that are significantly more frequent in
    toxic texts. Only the per-text counts of those features are collected to the driver, so
    ``max_rows`` is the only size limit. A ``swap_penalty`` of 0 disables the counterfactual penalty.
    With no labels (for example, on empty input), every text scores 0.1.
    """
    sample = stored(sample_labelled_docs(docs, labels, max_rows))
    features = _select_features(sample)

    def vectorize(texts: list[bytes]) -> pa.Array:
        text_indices, feature_indices, values = _build_feature_matrix(texts, features)
        entries = pa.StructArray.from_arrays(
            [feature_indices.astype("i4"), values], ["feature", "value"]
        )
        return arrays.to_list_array(
            entries, np.bincount(text_indices, None, len(texts))
        )

    vector = arrays.map_texts(F.col("text"), vectorize, _SPARSE_VECTOR_TYPE)
    columns = "doc_id", "label", vector.alias("held")
    rows = sample.select(*columns).toArrow().sort_by("doc_id")
    swaps = _compute_swap_deltas(sample, features, identity_terms)
    counts = _SparseMatrix.of(rows["held"], len(features))
    deltas = _SparseMatrix.of(swaps["change"], len(features))
    penalties = swap_penalty * swaps["weight"].to_numpy()
    return ToxicityModel(
        features, *_fit_weights(counts, rows["label"].to_numpy(), deltas, penalties)
    )


class _SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, vectors: pa.ChunkedArray, n_columns: int) -> "_SparseMatrix":
        lists = vectors.combine_chunks()
        entries = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(
            pc.list_parent_indices(lists).to_numpy(), *entries, (len(lists), n_columns)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns] * self.values, self.shape[0])

    def transposed(self) -> "_SparseMatrix":
        return _SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def _tokenize(texts: list[bytes]) -> arrays.TokenizedTexts:
    return arrays.TokenizedTexts(
        [text.lower() for text in texts], arrays.ALPHANUMERIC_TABLE
    )


def _hash_features(words: arrays.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    word_text_indices = words.owners()
    prefixes = arrays.sliding_uint64_view(words.data)[words.starts]
    text_indices = [word_text_indices]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        longer_words = np.flatnonzero(words.lengths > size)
        text_indices.append(word_text_indices[longer_words])
        hashes.append(
            arrays.mix64(prefixes[longer_words] & arrays.LOW_BYTE_MASKS[size])
        )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _build_feature_matrix(
    texts: list[bytes], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-feature matrix as rows, columns and length-normalized counts."""
    words = _tokenize(texts)
    text_indices, hashes = _hash_features(words)
    mask = (1 << _PREFILTER_BITS) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[features & mask] = True
    candidates = np.flatnonzero(prefilter[hashes & mask])
    feature_indices = np.searchsorted(features, hashes[candidates]).clip(
        max=len(features) - 1
    )
    pairs = (text_indices[candidates] << 32 | feature_indices)[
        features[feature_indices] == hashes[candidates]
    ]
    pairs, counts = np.unique(pairs, return_counts=True)
    rows, columns = np.divmod(pairs, 1 << 32)
    return rows, columns, counts * _length_norm(words.counts)[rows]


def _length_norm(n_words):
    return np.sqrt((_USUAL_WORDS + _ALLOWANCE) / (n_words + _ALLOWANCE))


def _select_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that are significantly more frequent in toxic texts."""

    def extract_distinct_features(texts: list[bytes]) -> pa.Array:
        text_indices, hashes = _hash_features(_tokenize(texts))
        ends = np.cumsum(np.bincount(text_indices, None, len(texts)))
        hashes_by_text = np.split(
            hashes[np.argsort(text_indices, kind="stable")], ends[:-1]
        )
        feature_sets = [
            arrays.sorted_distinct(text_hashes) for text_hashes in hashes_by_text
        ]
        return arrays.to_list_array(
            pa.array(np.concatenate(feature_sets)), [len(x) for x in feature_sets]
        )

    n_toxic = F.count_if(F.col("label") == 1)
    n_clean = F.count_if(F.col("label") == 0)
    total_toxic, total_clean = sample.agg(n_toxic, n_clean).first()
    features = F.explode(
        arrays.map_texts(F.col("text"), extract_distinct_features, "array<long>")
    )
    cells = [
        count + 0.5
        for count in (n_toxic, total_clean - n_clean, n_clean, total_toxic - n_toxic)
    ]
    log_odds = F.log(cells[0] * cells[1] / (cells[2] * cells[3]))
    std_error = F.sqrt(sum(1 / cell for cell in cells))
    selected_df = (
        sample.select("label", features.alias("feature"))
        .groupBy("feature")
        .agg((log_odds - 2 * std_error).alias("least_log_odds"))
        .filter(F.col("least_log_odds") > 0.5)
    )
    return np.sort(selected_df.toArrow()["feature"].to_numpy())


def _compute_swap_deltas(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> pa.Table:
    """Return each distinct feature delta (``change``) from term swaps and its penalty ``weight``.

    A delta is -1 for removed features and 1 for added ones, so the term list bounds the number of
    distinct deltas. The weight applies to the squared logit difference and is averaged over the
    swaps of each mention.
    """
    categories = [
        [term.lower().encode() for term in category] for category in identity_terms
    ]
    substitutes = {
        term: sorted({*category} - {term})
        for category in categories
        for term in category
    }
    swap_type = f"array<struct<change: {_SPARSE_VECTOR_TYPE}, weight: double>>"
    swaps = arrays.map_texts(
        F.col("text"),
        partial(_generate_identity_swaps, features, substitutes),
        swap_type,
    )
    weight = F.round(F.sum("weight"), 6).alias("weight")
    totals = sample.select(F.inline(swaps)).groupBy("change").agg(weight)
    return totals.coalesce(1).sortWithinPartitions("change").toArrow()


def _generate_identity_swaps(
    features: np.ndarray, substitutes: dict, texts: list[bytes]
) -> pa.Array:
    term_indices, feature_indices, _ = _build_feature_matrix([*substitutes], features)
    term_features = {
        term: {*feature_indices[term_indices == i].tolist()}
        for i, term in enumerate(substitutes)
    }

    def iter_sentence_swaps(words: list[bytes]) -> Iterator[tuple]:
        for term in substitutes.keys() & words:
            scaled_count = words.count(term) * _length_norm(len(words))
            for substitute in substitutes[term]:
                if changed_features := sorted(
                    term_features[term] ^ term_features[substitute]
                ):
                    delta = [
                        (i, 1.0 if i in term_features[substitute] else -1.0)
                        for i in changed_features
                    ]
                    yield delta, scaled_count**2 / len(substitutes[term])

    def get_text_swaps(text: bytes) -> list[tuple]:
        sentences = map(
            _WORD_PATTERN.findall, _SENTENCE_END_PATTERN.split(text.lower())
        )
        return [swap for words in sentences for swap in iter_sentence_swaps(words)]

    vector_type = pa.list_(pa.struct({"feature": pa.int32(), "value": pa.float64()}))
    swap_type = pa.struct({"change": vector_type, "weight": pa.float64()})
    return pa.array([get_text_swaps(text) for text in texts], pa.list_(swap_type))


def _fit_weights(
    counts: _SparseMatrix,
    labels: np.ndarray,
    deltas: _SparseMatrix,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimize the log loss plus the swap and elastic net penalties using Adam.

    Weights are constrained to be non-negative so that no word can offset a toxic one.
    """
    initial_bias = base_logit(labels, prior=0.1)
    params = np.append(np.zeros(counts.shape[1]), initial_bias)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        errors = sigmoid(bias + counts.times(weights)) - labels
        swap_gradient = deltas.transposed().times(2 * penalties * deltas.times(weights))
        weight_gradient = (
            counts.transposed().times(errors)
            + swap_gradient
            + _LASSO
            + _RIDGE * weights
        )
        gradient = np.append(
            weight_gradient, errors.sum() + _RIDGE * (bias - initial_bias)
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= (
            0.3
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return params[:-1], float(params[-1])
