"""Shared classifier training helpers: fold assignment and bounded sampling of labelled data."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm.columns import text_or_empty


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and full ``text`` for at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 and 1 are ignored. The ids
    with the lowest hashes are sampled. Rows are deduplicated by id, keeping the highest label and
    the first text in sort order.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def base_logit(labels: np.ndarray, prior: float) -> float:
    """Return the log-odds of label 1, smoothed with one pseudo-observation of value ``prior``."""
    return float(
        np.log((labels.sum() + prior) / (len(labels) - labels.sum() + 1 - prior))
    )
