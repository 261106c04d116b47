"""Resample the sources of a corpus to match target mixture weights.

Each document is assigned a pseudo-random rank. A source is repeated for as many full epochs as fit
within its target, plus one partial epoch up to a cutoff rank. The cutoff is computed from histograms
of word counts by rank, so no source is ever sorted. The mix for a smaller budget is a subset of the
mix for any larger budget.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.columns import WORD_PATTERN, text_or_empty, salted_join_lookup
from citylake.operators.ranking import add_global_rank
from citylake.sources.paths import stored

DEFAULT_WEIGHT_CYCLE = (1, 2, 3)
MAX_EPOCHS = 3

_BUCKET_BITS = 12
_RANK_BITS = 3 * _BUCKET_BITS


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = DEFAULT_WEIGHT_CYCLE,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per document per sampled ``epoch`` (1-based).

    All input columns are preserved, except that an existing ``epoch`` column is overwritten. See
    ``plan_mix`` for the arguments and edge cases.
    """
    quotas = _compute_quotas(
        _compute_sizes_and_ranks(docs, seed), weights, share, max_epochs
    )

    def explode_epochs(quota: Column) -> dict[str, Column]:
        copies = F.when(
            text_or_empty().rlike(WORD_PATTERN),
            _num_copies(quota, _sampling_rank(seed)),
        )
        return {"epoch": F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))}

    return salted_join_lookup(docs, F.struct("source"), quotas, explode_epochs)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = DEFAULT_WEIGHT_CYCLE,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's word count (``size``), ``copies`` and total sampled words (``taken``).

    The budget is ``share`` times the corpus word count, allocated to sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed
    to the other sources by weight. A source's sampled word count is within half a document of its
    target.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources have weight
    0, or a sequence of weights assigned round-robin to the sources in sorted order. Null is treated
    as a regular source and sorts last. Documents without words are never sampled, and rows with the
    same ID and text are sampled together. The result is deterministic for a given ``seed``,
    regardless of partitioning. Only ``doc_id`` and ``source`` are retained from the input. Texts are
    counted and sampled in full regardless of length, and empty input produces empty output.
    """
    doc_stats = _compute_sizes_and_ranks(docs, seed)

    def build_plan_columns(quota: Column) -> dict[str, Column]:
        copies = F.when(F.col("size") > 0, _num_copies(quota, F.col("rank"))).otherwise(
            0
        )
        return {
            "source_size": quota["source_size"],
            "target": quota["target"],
            "taken": copies * F.col("size"),
            "copies": copies,
        }

    quotas = _compute_quotas(doc_stats, weights, share, max_epochs)
    return salted_join_lookup(
        doc_stats, F.struct("source"), quotas, build_plan_columns
    ).drop("rank")


def _sampling_rank(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - _RANK_BITS
    )


def _num_copies(quota: Column, rank: Column) -> Column:
    return quota["epochs"] + (rank < quota["cutoff"]).cast("int")


def _compute_sizes_and_ranks(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return stored(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_rank(seed).alias("rank"),
        )
    )


def _compute_quotas(
    doc_stats: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Express each source's target as full ``epochs`` plus a ``cutoff`` rank for a partial epoch."""
    doc_stats = doc_stats.select(F.struct("source").alias("key"), "size", "rank")
    sources = doc_stats.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(stored(_with_weights(sources, weights)), share, max_epochs)
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    targets = targets.withColumns(
        {"epochs": ((budget - budget % size) / size).cast("int"), "rest": budget % size}
    )
    cutoffs = _find_cutoff_ranks(doc_stats, targets.select("key", "rest"))
    return stored(targets.join(cutoffs, "key", "left").fillna({"cutoff": 0}))


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        valid_weights = weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
        source_weights = valid_weights.groupBy(F.struct("source").alias("key")).agg(
            F.max("weight").alias("weight")
        )
        return sources.join(source_weights, "key", "left").fillna({"weight": 0})
    weight_idx = ((F.col("rank_no") - 1) % len(weights)).cast("int")
    ranked_sources = add_global_rank(sources, [F.asc_nulls_last("key.source")])
    return ranked_sources.withColumn(
        "weight", F.get(F.lit(list(weights)), weight_idx)
    ).drop("rank_no")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The level (words per unit of weight) increases until uncapped sources use the remaining budget.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        if next_level <= level or math.isinf(next_level):
            target = F.when(
                weight > 0, F.least(cap.cast("double"), weight * next_level)
            )
            return sources.withColumn("target", target.otherwise(0.0))
        level = next_level


def _find_cutoff_ranks(doc_stats: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the rank below which each source's word count is closest to its remaining budget, ``rest``.

    The first histogram covers all ranks. Each subsequent one refines only the bucket in which the
    budget was exhausted, until a bucket holds a single rank.
    """

    def build_histogram(df: DataFrame, shift: int, *extra_group_cols: str) -> DataFrame:
        bucket = F.shiftright("rank", shift).alias("bucket")
        return df.groupBy("key", *extra_group_cols, bucket).agg(
            F.sum("size").alias("words")
        )

    coarsest_shift, *finer_shifts = range(_RANK_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS)
    boundary = _find_boundary_bucket(
        build_histogram(doc_stats, coarsest_shift).join(remainders, "key")
    )
    for shift in finer_shifts:
        parent_bucket = F.shiftright("rank", shift + _BUCKET_BITS)
        boundary_docs = doc_stats.withColumn("parent", parent_bucket).join(
            boundary.select("key", F.col("bucket").alias("parent"), "rest"),
            ["key", "parent"],
        )
        boundary = _find_boundary_bucket(build_histogram(boundary_docs, shift, "rest"))
    should_round_up = 2 * F.col("rest") > F.col("words")
    return boundary.select(
        "key", (F.col("bucket") + should_round_up.cast("int")).alias("cutoff")
    )


def _find_boundary_bucket(histogram: DataFrame) -> DataFrame:
    """Return each source's first bucket to exceed the budget, with the budget left for it as ``rest``."""
    cumulative_words = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
    with_remainder = histogram.withColumn(
        "rest", F.col("rest") - cumulative_words + F.col("words")
    )
    return with_remainder.filter(
        (F.col("rest") >= 0) & (F.col("rest") < F.col("words"))
    )
