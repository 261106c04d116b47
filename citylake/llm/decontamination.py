"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in every shard. Words are compared by their token
ID in the benchmark vocabulary, never by hash, and the corpus is not shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm import arrays
from citylake.llm.columns import with_struct_fields
from citylake.sources.paths import stored

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_MIN_SHARD_BYTES = 2 << 20
_HITS_PER_BATCH = 1 << 20
_MATCHES_TYPE = (
    "array<struct<start: int, length: int, item_id: string, item_start: int>>"
)


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``matches`` column with each document's maximal exact matches against ``benchmark``.

    A word is a sequence of ASCII alphanumeric or non-ASCII characters; only A-Z are lowercased.
    A match covers at least ``window`` consecutive words of an item, or all of a shorter item, and
    cannot be extended. Each match has a ``start`` and ``length`` measured in document words, the
    ``item_id`` as a string, and its ``item_start``. Also adds ``n_words``, ``n_hit`` (the number of
    words covered by any match) and the sorted, deduplicated ``item_ids`` (at most one null).

    A null text has no words, and an item without words matches nothing. All rows are preserved,
    and the added columns overwrite existing columns of the same name. Texts are searched in full
    regardless of length, and empty input produces empty output.

    The benchmark is sent to the tasks in blocks of ``block_bytes``. Each block requires one pass
    over the corpus.
    """
    results = _search_benchmark(docs, benchmark, window, block_bytes)
    new_columns = {
        "n_words": F.col("n_words"),
        "n_hit": _count_covered_words(F.col("matches")),
        "item_ids": F.array_sort(F.array_distinct("matches.item_id")),
        "matches": F.col("matches"),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return results.select(row.alias("row")).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark matches, unchanged. See ``with_matches``."""
    results = _search_benchmark(docs, benchmark, window, block_bytes)
    return results.filter(F.size("matches") == 0).select("row.*")


def summarize_leaked_items(matched_docs: DataFrame) -> DataFrame:
    """Aggregate ``with_matches`` output into each leaked item's ``n_documents`` and longest match."""
    longest_match = F.min(
        F.struct((-F.col("length")).alias("order"), "doc_id", "start", "item_start")
    )
    return (
        matched_docs.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("length").alias("length"),
            longest_match.dropFields("order").alias("place"),
        )
        .select("item_id", "n_documents", "length", "place.*")
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its ``n_words`` and sorted ``matches`` across all blocks."""
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search = _BenchmarkSuffixIndex(items, window).search
        result_type = f"n_words long, found {_MATCHES_TYPE}"
        # Each shard is searched for the entire block, so scale the shard size with the block size.
        shard_bytes = max(_MIN_SHARD_BYTES, sum(len(item.text) for item in items) // 2)
        result = arrays.map_texts(F.col("row.text"), search, result_type, shard_bytes)
        # Materialize between blocks so that a task never holds more than one block in memory.
        df = with_struct_fields(stored(df) if block_idx else df, result)
        df = df.withColumn("matches", F.sort_array(F.concat("matches", "found"))).drop(
            "found"
        )
    return df


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield benchmark items in blocks, loading one at a time. Always yields at least one block."""
    items = benchmark.filter(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    blocks = arrays.iter_blocks(
        items.toLocalIterator(), block_bytes, lambda item: len(item.text)
    )
    yield next(blocks, [])
    yield from blocks


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - F.greatest(acc["end"], match["start"])
        return F.struct(end.alias("end"), (acc["words"] + newly_covered).alias("words"))

    initial = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(matches, initial, merge_interval, lambda acc: acc["words"])


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``tokens``, sorted by at least their first ``depth`` tokens.

    Uses prefix doubling, except that each round packs as many ranks as fit into the sort key.
    """
    ranks, prefix_len = tokens.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
        keys = ranks.copy()
        for shift in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_len *= ranks_per_key
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


class _BenchmarkSuffixIndex:
    """Token IDs for a block of benchmark items, with the sorted suffixes that start a window."""

    def __init__(self, items: Sequence, window: int):
        words = arrays.TokenizedTexts(
            [bytes(item.text).lower() for item in items], arrays.ALPHANUMERIC_TABLE
        )
        encoded = words.strings().dictionary_encode()
        self.window = window
        self.ids = pa.array([item.item_id for item in items], pa.string())
        self.vocabulary = encoded.dictionary
        self.tokens, self.firsts = words.spaced(encoded.indices.to_numpy() + 1, gap=1)
        # Shards use 0 for out-of-vocabulary words and text separators. Use -1 as the item separator
        # so that it matches neither.
        self.tokens[self.tokens == 0] = -1
        widths = np.minimum(words.counts, window)
        item_idx, offset = arrays.enumerate_groups(
            np.where(widths, words.counts - widths + 1, 0)
        )
        width_by_pos = np.zeros(len(self.tokens), np.int32)
        width_by_pos[self.firsts[item_idx] + offset] = widths[item_idx]
        suffix_array = build_suffix_array(self.tokens.clip(min=0), window)
        self.starts = suffix_array[width_by_pos[suffix_array] > 0]
        self.widths = width_by_pos[self.starts]

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the word count and matches for each text in a shard."""
        words = arrays.TokenizedTexts(
            [text.lower() for text in texts], arrays.ALPHANUMERIC_TABLE
        )
        vocab_idx = pc.index_in(words.strings(), value_set=self.vocabulary).fill_null(
            -1
        )
        tokens, text_offsets = words.spaced(vocab_idx.to_numpy() + 1, gap=1)
        suffix_array = build_suffix_array(tokens, self.window)
        shard_pos, benchmark_pos, length = self._longest_matches(
            tokens, suffix_array, *self._ranges(tokens, suffix_array)
        )

        text_idx = np.searchsorted(text_offsets, shard_pos, "right") - 1
        item_idx = np.searchsorted(self.firsts, benchmark_pos, "right") - 1
        fields = {
            "start": pa.array(shard_pos - text_offsets[text_idx], pa.int32()),
            "length": pa.array(length, pa.int32()),
            "item_id": self.ids.take(item_idx),
            "item_start": pa.array(benchmark_pos - self.firsts[item_idx], pa.int32()),
        }
        matches = pa.StructArray.from_arrays(fields.values(), list(fields))
        matches_by_text = arrays.to_list_array(
            matches, np.bincount(text_idx, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [words.counts, matches_by_text], ["n_words", "found"]
        )

    def _ranges(
        self, tokens: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``suffix_array`` range that matches each benchmark suffix's leading window.

        Ranges are narrowed one word at a time. Benchmark suffixes with a common prefix share a
        range, so its next words are fetched only once. Suffixes with an empty range are pruned.
        """
        lows = np.zeros_like(self.starts)
        highs = np.full_like(self.starts, len(suffix_array))
        active = np.arange(len(self.starts))
        radix = len(self.vocabulary) + 1
        for depth in range(self.window):
            low = lows[active]
            distinct = active[np.diff(low, prepend=-1) != 0]
            group_idx, offset = arrays.enumerate_groups(
                highs[distinct] - lows[distinct]
            )
            range_start = lows[distinct][group_idx]
            candidates = range_start + offset
            keys = range_start * radix + tokens[suffix_array[candidates] + depth]
            query_keys = low * radix + self.tokens[self.starts[active] + depth]
            first_hit = np.searchsorted(keys, query_keys)
            hit_count = np.searchsorted(keys, query_keys, "right") - first_hit
            low = candidates.take(first_hit, mode="clip")
            lows[active], highs[active] = low, low + hit_count
            active = active[(hit_count > 0) & (depth + 1 < self.widths[active])]
        return lows, highs

    def _longest_matches(
        self,
        tokens: np.ndarray,
        suffix_array: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> np.ndarray:
        """Return rows of shard positions, benchmark positions and lengths, sorted by shard position.

        Only window hits that start or end a maximal match are retained. Along each diagonal (a
        fixed offset between shard and benchmark positions), starts and ends then alternate.
        """
        match_starts, match_ends = [], []
        hit_counts = highs - lows
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(hit_counts) // _HITS_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(hit_counts)), split_points):
            group_idx, offset = arrays.enumerate_groups(hit_counts[batch])
            suffix_idx = batch[group_idx]
            starts = np.stack(
                [suffix_array[lows[suffix_idx] + offset], self.starts[suffix_idx]]
            )
            ends = starts + self.widths[suffix_idx]
            match_starts.append(
                starts[:, tokens[starts[0] - 1] != self.tokens[starts[1] - 1]]
            )
            match_ends.append(ends[:, tokens[ends[0]] != self.tokens[ends[1]]])

        def sort_by_diagonal(pair_batches: list[np.ndarray]) -> np.ndarray:
            pairs = np.hstack(pair_batches)
            return pairs[:, np.lexsort([pairs[0], pairs[0] - pairs[1]])]

        starts = sort_by_diagonal(match_starts)
        ends = sort_by_diagonal(match_ends)
        return np.vstack([starts, ends[0] - starts[0]])[:, np.argsort(starts[0])]
