"""Group rare spelling variants under frequent words at edit distance 1.

A single edit changes at most two of a word's letter counts, each by one. Words are therefore
blocked by length, with lengths n and n - 1 sharing a block. The Gram matrix of a block's letter
counts gives all pairwise squared distances, and only pairs with a squared distance of at most 2 are
compared letter by letter.

Oversized blocks are split in half by edit position. Words that differ only within a range of
positions share the prefix and suffix around it. Adding those to the blocking key partitions each
half into much smaller blocks, and every matching pair is still found in exactly one of them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm import arrays
from citylake.llm.columns import salted_join_lookup
from citylake.operators.frames import (
    explode_variants,
    union_tables,
    filter_not_null,
    with_columns_no_pushdown,
)
from citylake.runtime import get_shuffle_partitions
from citylake.sources.paths import release, stored, compute_and_store

MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5
BLOCK_WORDS = 1024

_LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CELLS_PER_BATCH = 1 << 17
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing only A-Z.

    Null texts produce no rows, long texts are never truncated, and duplicate rows are kept.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    # ``lower`` is much faster than ``translate`` but changes accented capitals, so use it only on ASCII.
    lowercased = F.when(
        F.octet_length("word") == F.length("word"), F.lower("word")
    ).otherwise(F.translate("word", _ASCII_UPPER, _ASCII_UPPER.lower()))
    return words.withColumn("word", lowercased)


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per ``word`` that has at least ``min_length`` code points and occurs
    ``n >= min_count`` times. ``n_near`` counts its neighbors among these words at edit distance 1
    (one inserted, deleted or substituted code point). The most frequent neighbor, with ties broken
    by code point order, becomes its ``form`` if that neighbor's count ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the result of following ``form``
    transitively. ``block_words`` limits the matrix sizes and does not affect the result.

    Each row of ``occurrences`` with a non-null word counts once. Other columns are ignored, and
    empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "With a ratio of 1 or less, two words could be each other's form."
        )

    def build_variant_groups() -> DataFrame:
        words = with_columns_no_pushdown(occurrences.select("word"), word=F.col("word"))
        long_words = words.filter(F.length("word") >= min_length)
        word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
        vocabulary = stored(word_counts.filter(F.col("n") >= min_count))
        forms = stored(
            _select_canonical_forms(find_near_pairs(vocabulary, block_words), min_ratio)
        )
        return (
            vocabulary.join(forms.hint("merge"), "word", "left")
            .join(_resolve_roots(forms).hint("merge"), "word", "left")
            .withColumns(
                {"root": F.coalesce("root", "word"), "n_near": F.zeroifnull("n_near")}
            )
            .select("word", "form", "root", "n", "n_near", "form_n")
        )

    return compute_and_store(build_variant_groups)


def find_near_pairs(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Return each pair of words at edit distance 1 once, given distinct (``word``, ``n``) rows."""
    word_length = F.length("word")
    # A block covers edit positions in [``low``, ``high``), relative to its words of full ``length``.
    entries = vocabulary.select(
        "word", "n", F.explode(F.array(word_length, word_length + 1)).alias("length")
    )
    entries = entries.withColumns({"low": F.lit(0), "high": F.col("length")})
    needs_split = (F.col("size") > block_words) & (F.col("high") - F.col("low") > 1)
    midpoint = F.shiftright(F.col("low") + F.col("high"), 1)
    halves = [
        {"low": F.col("low"), "high": midpoint},
        {"low": midpoint, "high": F.col("high")},
    ]

    finalized_dfs = []
    while not finalized_dfs or not entries.isEmpty():
        sized_entries = compute_and_store(_drop_singleton_blocks, entries)
        finalized_dfs.append(sized_entries.filter(~needs_split))
        entries = sized_entries.filter(needs_split).select(
            "word", "n", "length", explode_variants(halves)
        )
    return (
        union_tables(*finalized_dfs)
        .withColumn("block", _blocking_key())
        .repartition(get_shuffle_partitions(vocabulary.sparkSession), "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("word", "n")).alias("members"))
        .select("block.length", "block.low", "block.high", "members")
        .mapInArrow(_generate_block_pairs, _PAIR_SCHEMA)
    )


def _blocking_key() -> Column:
    prefix = F.left("word", "low")
    suffix = F.right("word", F.col("length") - F.col("high"))
    return F.struct(
        "length", "low", "high", prefix.alias("before"), suffix.alias("after")
    )


def _drop_singleton_blocks(entries: DataFrame) -> DataFrame:
    """Drop entries in singleton blocks and add the block ``size`` to the rest."""
    block_sizes = stored(
        entries.groupBy(_blocking_key().alias("key")).count().filter(F.col("count") > 1)
    )
    sized_entries = salted_join_lookup(
        entries, _blocking_key(), block_sizes, lambda block: {"size": block["count"]}
    )
    return filter_not_null(sized_entries, "size")


def _generate_block_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        offsets = arrays.counts_to_offsets(batch["members"].value_lengths().to_numpy())
        block_params = zip(*batch.drop_columns("members").to_pydict().values())
        pair_indices = (
            pairs + start
            for start, end, params in zip(offsets, offsets[1:], block_params)
            for pairs in _find_near_pairs_in_block(
                members.field("word")[start:end].to_pylist(), *params
            )
        )
        for chunk in arrays.iter_blocks(
            pair_indices, arrays.BLOCK_BYTES, lambda pairs: pairs.nbytes
        ):
            left_columns, right_columns = (
                members.take(indices).flatten() for indices in np.hstack(chunk)
            )
            yield pa.record_batch(
                [*left_columns, *right_columns], ["word", "n", "other", "other_n"]
            )


def _find_near_pairs_in_block(
    words: list[str], length: int, low: int, high: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of ``words`` at edit distance 1 that first differ in [``low``, ``high``)."""
    width = high - low
    order = np.argsort([len(word) < length for word in words], kind="stable")
    words, n_long = [words[i] for i in order], sum(
        len(word) == length for word in words
    )
    encoded_slices = "".join(word[low:high].ljust(width) for word in words).encode(
        "utf-32-le"
    )
    letters = np.frombuffer(encoded_slices, np.int32).reshape(-1, width) + 1
    letters[n_long:, -1] = 0
    # Deleting one of a doubled letter causes a mismatch only at the second position. If that
    # position is outside the range, the pair belongs to another block.
    doubled_at_boundary = np.array(
        [word[high - 1 : high] == word[high : high + 1] for word in words]
    )

    for left, right in _find_pairs_by_letter_counts(letters, n_long):
        mismatches = letters[left] != letters[right]
        first_mismatch = mismatches.argmax(axis=1)
        in_common_prefix = np.arange(width - 1) < first_mismatch[:, None]
        matches_after_shift = (
            in_common_prefix | (letters[left, 1:] == letters[right, :-1])
        ).all(axis=1)
        is_deletion = matches_after_shift & ~(
            doubled_at_boundary[left] & (first_mismatch == width - 1)
        )
        is_single_edit = np.where(
            right < n_long, mismatches.sum(axis=1) == 1, is_deletion
        )
        yield order[np.array([left[is_single_edit], right[is_single_edit]])]


def _find_pairs_by_letter_counts(
    letters: np.ndarray, n_long: int
) -> Iterator[np.ndarray]:
    """Yield candidate index pairs whose letter counts are within Euclidean distance sqrt(2).

    Each pair consists of one of the first ``n_long`` (full-length) words and any later word.
    """
    alphabet, letter_ids = np.unique(letters, return_inverse=True)
    flat_indices = (
        letter_ids.reshape(letters.shape)
        + len(alphabet) * np.arange(len(letters))[:, None]
    )
    counts = np.bincount(
        flat_indices.ravel(), letters.ravel() > 0, len(alphabet) * len(letters)
    )
    counts = counts.reshape(len(letters), -1)
    squared_norms = np.square(counts).sum(axis=1)

    rows_per_batch, pairs_per_batch = (
        max(_CELLS_PER_BATCH // size, 1) for size in letters.shape
    )
    for row_start in range(0, n_long, rows_per_batch):
        batch_rows = slice(row_start, min(row_start + rows_per_batch, n_long))
        squared_distances = (
            squared_norms[batch_rows, None]
            + squared_norms[row_start:]
            - 2 * (counts[batch_rows] @ counts[row_start:].T)
        )
        candidates = np.array(np.nonzero(squared_distances <= 2)) + row_start
        candidates = candidates[:, candidates[0] < candidates[1]]
        for start in range(0, candidates.shape[1], pairs_per_batch):
            yield candidates[:, start : start + pairs_per_batch]


def _select_canonical_forms(pairs: DataFrame, min_ratio: float) -> DataFrame:
    word, n, other, other_n = map(F.col, pairs.columns)
    both_directions = [
        {"word": word, "n": n, "other": other, "other_n": other_n},
        {"word": other, "n": other_n, "other": word, "other_n": n},
    ]
    most_frequent = F.min(
        F.struct(-other_n, other.alias("form"), other_n.alias("form_n"))
    )
    canonical_form = F.when(most_frequent["form_n"] >= min_ratio * n, most_frequent)
    return (
        pairs.select(explode_variants(both_directions))
        .groupBy("word", "n")
        .agg(F.count("*").alias("n_near"), canonical_form.alias("best"))
        .select("word", "n_near", "best.form", "best.form_n")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form``.

    Uses pointer jumping, so each iteration doubles the number of links followed.
    """
    links = stored(
        filter_not_null(forms, "form").select("word", F.col("form").alias("root"))
    )
    while True:
        joined_df = links.join(links.toDF("root", "next").hint("merge"), "root", "left")
        if filter_not_null(joined_df, "next").isEmpty():
            return links
        next_links = stored(
            joined_df.select("word", F.coalesce("next", "root").alias("root"))
        )
        release(links)
        links = next_links
