"""Exact substring deduplication across documents, using seed-and-extend matching.

For every *window* of ``min_words`` words, winnowing selects the shorter n-gram with the minimum
hash as its *anchor*, so identical windows have identical anchors. Each anchor is joined only to its
earliest occurrence, which avoids an all-pairs join. Seeds that are consecutive in both documents
are chained, and the match is extended in both directions until the texts differ or an even earlier
document becomes the source.

If the earliest occurrence of an anchor contains a window, all occurrences of that window are
resolved. Otherwise none are, and they are all reseeded with longer anchors, ultimately the full
window. There are therefore no false negatives. Hashes are only used to find candidates, so there
are no false positives either.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylake.llm import arrays
from citylake.llm.columns import (
    document_key,
    join_lookup,
    with_struct_fields,
    salted_join_lookup,
)
from citylake.operators.frames import union_tables
from citylake.sources.paths import release, stored, compute_and_store

MIN_WORDS = 13
SEED_WORDS = 6

# Long texts are split into passages of this many windows.
_WINDOWS_PER_PASSAGE = 2048
# An anchor's role within its batch: unique, the first of several duplicates, or a later duplicate.
_ALONE, _HEAD, _FOLLOWER = range(3)

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "n_words": "int64",
        "n_removed": "int64",
        "spans": _SPANS_ARROW_TYPE,
        "kept_text": "binary",
    }
)
_REMOVAL_SCHEMA_PREFIX = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text"


def remove_copied_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and runs are matched against the original input. Adds or
    replaces ``n_words``, ``n_removed``, the maximal removed ``spans`` (``start`` and exclusive
    ``end``, as word offsets), the underlying ``matches`` with their ``source_id``, and
    ``kept_text`` (the remaining words joined by single spaces). ``seed_words`` affects performance
    but not what is removed.

    Null or blank texts have no words, and long texts are never truncated. Null ids sort last. Rows
    that share an id, including exact duplicates, are not deduplicated against each other, and each
    gets its own result. Other columns pass through, and empty input gives empty output.
    """
    matches = compute_and_store(
        _find_matches_by_document, docs, min_words, min(seed_words, min_words)
    )

    def remove_matches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for block in _split_batch(
                pa.record_batch([*columns], ["bytes", "matches"])
            ):
                yield _cut(min_words, block)

    def select_matches(lookup_row: Column) -> dict[str, Column]:
        return {"matches": F.coalesce(lookup_row["matches"], F.array())}

    matched_df = join_lookup(
        docs, document_key(), matches.hint("merge"), select_matches
    )
    result = F.arrow_udf(remove_matches, f"{_REMOVAL_SCHEMA_PREFIX} binary")(
        F.col("text").cast("binary"), "matches"
    )
    return with_struct_fields(
        matched_df, result.cast(f"struct<{_REMOVAL_SCHEMA_PREFIX} string>")
    )


def _find_matches_by_document(
    docs: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"), F.col("text").cast("binary").alias("bytes")
    )
    unresolved_df = _map_blocks(
        texts,
        partial(_extract_passages, min_words),
        ["key"],
        "start long, bytes binary",
    )
    match_dfs = []
    for width in sorted({seed_words, min_words}):
        # Materialize the generated ids so that recomputation after executor loss cannot change them.
        passages = stored(
            unresolved_df.withColumn("part", F.monotonically_increasing_id())
        )
        results = compute_and_store(_seed_and_extend, passages, min_words, width)
        release(passages)
        match_dfs.append(results.filter(F.isnull("bytes")))
        unresolved_df = results.filter(F.isnotnull("bytes")).select(
            "key", "start", "bytes"
        )
        if unresolved_df.isEmpty():
            break
    matches = F.sort_array(F.collect_set(F.struct("start", "end", "source_id")))
    return union_tables(*match_dfs).groupBy("key").agg(matches.alias("matches"))


def _seed_and_extend(passages: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return spans that match an earlier document, plus unresolved spans with their ``bytes``."""
    seeded_df = stored(_find_seeds(passages, min_words, seed_words)).join(
        passages.hint("merge"), "part"
    )
    output_ddl = "start long, bytes binary, partner long, partner_at long"
    chains = stored(
        _map_blocks(
            seeded_df, partial(_chain_seeds, min_words, seed_words), ["key"], output_ddl
        )
    )

    def select_source_columns(source: Column) -> dict[str, Column]:
        offset = F.greatest("partner_at", F.lit(0))
        doc_id = F.col("key.doc_id")
        length = F.col("partner_at") + F.octet_length("bytes") - offset
        return {
            "other": F.substring(source["bytes"], offset + 1, length),
            "source_id": source["doc_id"],
            "is_earlier": F.coalesce(
                source["doc_id"] < doc_id, source["doc_id"].isNotNull()
            ),
        }

    sources = passages.select(F.col("part").alias("key"), "key.doc_id", "bytes")
    candidates = salted_join_lookup(
        chains, F.col("partner"), sources.hint("merge"), select_source_columns
    )
    output_ddl = "start long, end long, bytes binary"
    return _map_blocks(
        candidates, partial(_extend_chains, min_words), ["key", "source_id"], output_ddl
    )


def _find_seeds(passages: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """For each ``part``, return its previously seen anchors and where each one first occurs.

    Only an anchor's first occurrence in each batch is ranked globally, and the result is then
    propagated to its duplicates in that batch. This limits skew: however frequent an anchor is, the
    global ranking receives at most one row for it per batch.
    """
    texts = passages.select("key.doc_id", "part", "bytes")
    anchor_fields = StructType.fromDDL("at int, anchor long, batch long, company byte")
    anchors = texts.mapInArrow(
        lambda batches: (
            _extract_anchors(min_words, seed_words, batch) for batch in batches
        ),
        StructType([*texts.drop("bytes").schema, *anchor_fields]),
    )
    position = F.struct("part", "at")
    is_batch_duplicate = F.col("company") == _FOLLOWER
    anchor_window = Window.partitionBy(
        "anchor", F.when(is_batch_duplicate, F.col("batch"))
    )
    earliest = F.first(position).over(
        anchor_window.orderBy(F.asc_nulls_last("doc_id"), "part", "at")
    )
    seed = F.struct(
        "at", F.col("leader.part").alias("partner"), F.col("leader.at").alias("theirs")
    )
    return (
        anchors.withColumn("leader", F.when(~is_batch_duplicate, earliest))
        .filter((F.col("company") != _ALONE) | (F.col("leader") != position))
        .repartition("batch")
        .withColumn(
            "leader", F.max("leader").over(Window.partitionBy("batch", "anchor"))
        )
        .filter(F.col("leader") != position)
        .groupBy("batch", "part")
        .agg(F.sort_array(F.collect_list(seed)).alias("seeds"))
        .drop("batch")
    )


def _map_blocks(
    df: DataFrame, func: Callable, passthrough_cols: list[str], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to blocks of rows, copying ``passthrough_cols`` from the input.

    ``func`` returns the input row index of each output row, followed by the ``output_ddl`` columns.
    """
    schema = StructType(
        [*df.select(passthrough_cols).schema, *StructType.fromDDL(output_ddl)]
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in _split_batch(batch)):
            row_indices, *columns = func(block)
            yield pa.record_batch(
                [*block.select(passthrough_cols).take(row_indices), *columns],
                schema.names,
            )

    return df.mapInArrow(process_batches, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    offset = 0
    sizes = pc.binary_length(batch["bytes"]).fill_null(0).to_pylist()
    for block in arrays.iter_blocks(sizes, arrays.BLOCK_BYTES, int):
        yield batch.slice(offset, len(block))
        offset += len(block)


class _WordWindows(arrays.TokenizedTexts):
    """Sliding word windows over tokenized texts. ``opens`` marks the words that start a window.

    Byte comparisons assume that each text has a single space before, between and after its words.
    """

    def __init__(self, texts: list[bytes], width: int):
        super().__init__(texts)
        self.width, self.owner = width, self.owners()
        self.number = np.arange(len(self.owner)) - self.bounds[self.owner]
        self.opens = self.number + width <= self.counts[self.owner]

    def byte_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of the space before each word, relative to its text."""
        return (
            self.starts[word_indices]
            - self.starts[word_indices - self.number[word_indices]]
        )

    def inside(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the given half-open ranges."""
        start_counts, end_counts = (
            np.bincount(bounds, None, len(self.owner) + 1) for bounds in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def run_hashes(self, width: int) -> np.ndarray:
        word_hashes = self.hashes()
        ngram_hashes = word_hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= arrays.HASH_MULTIPLIER
            ngram_hashes[:-shift] += word_hashes[shift:]
        return arrays.mix64(ngram_hashes)

    def first_equals(self) -> np.ndarray:
        """Return the index of each window's first occurrence within the same text."""
        first_occurrences = np.arange(len(self.owner))
        windows = np.flatnonzero(self.opens)
        keys = (self.run_hashes(self.width) + self.owner.astype(np.uint64))[windows]
        sorted_keys = np.sort(keys)
        duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        is_duplicate = pc.is_in(keys, duplicate_keys).to_numpy(zero_copy_only=False)
        _, first_indices, inverse = np.unique(
            keys[is_duplicate], return_index=True, return_inverse=True
        )
        first_occurrences[windows[is_duplicate]] = windows[is_duplicate][
            first_indices[inverse]
        ]
        return first_occurrences

    def winnowed(self, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all window indices, with the word index and hash of each window's anchor."""
        hashes = self.run_hashes(seed_words)
        packed_keys = hashes & ~arrays.LOW_BYTE_MASKS[4] | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = packed_keys.copy()
        for shift in range(1, self.width - seed_words + 1):
            np.minimum(min_keys[:-shift], packed_keys[shift:], out=min_keys[:-shift])
        windows = np.flatnonzero(self.opens)
        anchors = (min_keys[windows] & arrays.LOW_BYTE_MASKS[4]).astype(np.int64)
        return windows, anchors, hashes[anchors].view(np.int64)

    def stretches(
        self, windows: np.ndarray, *group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of consecutive ``windows`` with equal keys."""
        continues_run = np.diff(windows) == 1
        for key in (self.owner[windows], *group_keys):
            continues_run &= key[1:] == key[:-1]
        boundaries = np.flatnonzero(
            np.concatenate([[True], ~continues_run, [len(windows) > 0]])
        )
        return boundaries[:-1], boundaries[1:] - 1

    def excerpts(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> list[bytes]:
        """Return the bytes from the start of each first window to the end of its last window."""
        ends = (self.starts + self.lengths)[last_windows + self.width - 1] + 1
        return [
            self.data[start:end]
            for start, end in zip(
                (self.starts[first_windows] - 1).tolist(), ends.tolist()
            )
        ]


def _normalize_whitespace(docs: pa.RecordBatch) -> list[bytes]:
    texts = [
        b" %b " % (text or b"").translate(_WHITESPACE_TO_SPACE)
        for text in docs["bytes"].to_pylist()
    ]
    return [
        b" ".join([b"", *text.split(), b""]) if b"  " in text else text
        for text in texts
    ]


def _extract_passages(min_words: int, docs: pa.RecordBatch) -> tuple:
    """Split each text into whitespace-normalized passages containing each distinct window once.

    A periodic text therefore costs no more than its first period, however often it repeats.
    """
    words = _WordWindows(_normalize_whitespace(docs), min_words)
    windows = np.flatnonzero(
        words.opens & (words.first_equals() == np.arange(len(words.opens)))
    )
    first_windows, last_windows = words.stretches(
        windows, words.number[windows] // _WINDOWS_PER_PASSAGE
    )
    first_windows = windows[first_windows]
    last_windows = windows[last_windows]
    excerpts = pa.array(words.excerpts(first_windows, last_windows), pa.binary())
    return words.owner[first_windows], words.number[first_windows], excerpts


def _extract_anchors(
    min_words: int, seed_words: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    batch = batch.sort_by([("doc_id", "ascending"), ("part", "ascending")])
    block_anchors = []
    row_offset = 0
    for block in _split_batch(batch):
        words = _WordWindows(block["bytes"].to_pylist(), min_words)
        _, anchors, hashes = words.winnowed(seed_words)
        is_new = np.diff(anchors, prepend=-1) > 0
        anchors = anchors[is_new]
        block_anchors.append(
            (words.owner[anchors] + row_offset, words.byte_of(anchors), hashes[is_new])
        )
        row_offset += len(block)
    row_indices, byte_offsets, hashes = np.hstack(block_anchors)
    _, first_indices, counts = np.unique(hashes, return_index=True, return_counts=True)
    roles = np.full(len(hashes), _FOLLOWER, np.int8)
    roles[first_indices] = np.where(counts > 1, _HEAD, _ALONE)
    anchor_columns = (
        byte_offsets.astype(np.int32),
        hashes,
        pa.repeat(batch["part"][0], len(hashes)),
        roles,
    )
    columns = [*batch.select(["doc_id", "part"]).take(row_indices), *anchor_columns]
    return pa.record_batch(
        columns, ["doc_id", "part", "at", "anchor", "batch", "company"]
    )


def _chain_seeds(min_words: int, seed_words: int, passages: pa.RecordBatch) -> tuple:
    """Chain consecutive windows whose seeds share a source passage (``partner``) and diagonal."""
    words = _WordWindows(passages["bytes"].to_pylist(), min_words)
    windows, anchors, _ = words.winnowed(seed_words)
    offsets, source_parts, source_offsets = (
        field.to_numpy() for field in passages["seeds"].flatten().flatten()
    )
    seed_rows, _ = arrays.enumerate_groups(passages["seeds"].value_lengths().to_numpy())
    seed_keys = seed_rows << 32 | offsets
    anchor_keys = words.owner[anchors] << 32 | words.byte_of(anchors)
    seed_indices = np.searchsorted(seed_keys, anchor_keys).clip(max=len(seed_keys) - 1)
    has_seed = seed_keys[seed_indices] == anchor_keys
    windows = windows[has_seed]
    seed_indices = seed_indices[has_seed]

    source_parts = source_parts[seed_indices]
    diagonals = (source_offsets - offsets)[seed_indices]
    run_starts, run_ends = words.stretches(windows, source_parts, diagonals)
    first_windows = windows[run_starts]
    row_indices = words.owner[windows[run_starts]]
    starts = passages["start"].to_numpy()[row_indices] + words.number[first_windows]
    excerpts = pa.array(words.excerpts(first_windows, windows[run_ends]), pa.binary())
    return (
        row_indices,
        starts,
        excerpts,
        source_parts[run_starts],
        words.byte_of(first_windows) + diagonals[run_starts],
    )


def _extend_chains(min_words: int, chains: pa.RecordBatch) -> tuple:
    """Compare each chain with its source bytes and split it into matched and unresolved spans."""
    texts = chains["bytes"].to_pylist()
    words = _WordWindows(texts, min_words)
    left_pads = np.maximum(-chains["partner_at"].to_numpy(), 0).tolist()
    aligned_sources = [
        (b"\n" * left_pad + source).ljust(len(text), b"\n")
        for text, source, left_pad in zip(texts, chains["other"].to_pylist(), left_pads)
    ]
    source_bytes = np.frombuffer(b"\n".join([b"", *aligned_sources]), np.uint8)
    mismatches = np.flatnonzero(
        np.frombuffer(words.data, np.uint8, len(source_bytes)) != source_bytes
    )

    windows = np.flatnonzero(words.opens)
    byte_bounds = (
        words.starts[windows] - 1,
        (words.starts + words.lengths)[windows + min_words - 1] + 1,
    )
    is_copied = np.equal(*[np.searchsorted(mismatches, bound) for bound in byte_bounds])
    is_copied &= chains["is_earlier"].to_numpy(zero_copy_only=False)[
        words.owner[windows]
    ]

    run_starts, run_ends = words.stretches(windows, is_copied)
    first_windows = windows[run_starts]
    last_windows = windows[run_ends]
    row_indices = words.owner[first_windows]
    starts = chains["start"].to_numpy()[row_indices] + words.number[first_windows]
    unresolved = pa.array(
        words.excerpts(first_windows, last_windows),
        pa.binary(),
        mask=is_copied[run_starts],
    )
    return (
        row_indices,
        starts,
        starts + (last_windows - first_windows) + min_words,
        unresolved,
    )


def _cut(min_words: int, docs: pa.RecordBatch) -> pa.Array:
    """Remove the matched spans from each text.

    A window that repeats within a text is only searched once, but all its occurrences are removed.
    """
    texts = _normalize_whitespace(docs)
    match_counts = docs["matches"].value_lengths().to_numpy()
    words = _WordWindows(
        [text if count else b"" for text, count in zip(texts, match_counts)], min_words
    )
    starts, ends = (
        docs["matches"].flatten().field(name).to_numpy() for name in ("start", "end")
    )
    word_offsets = np.repeat(words.bounds[:-1], match_counts)
    is_copied = words.inside(word_offsets + starts, word_offsets + ends - min_words + 1)
    copied_windows = np.flatnonzero(is_copied[words.first_equals()])
    removed_words = np.flatnonzero(
        words.inside(copied_windows, copied_windows + min_words)
    )

    first_words, last_words = (
        removed_words[indices] for indices in words.stretches(removed_words)
    )
    word_ranges = words.number[first_words], words.number[last_words] + 1
    byte_ranges = (
        words.byte_of(first_words),
        words.byte_of(last_words) + words.lengths[last_words] + 1,
    )
    spans = [[] for _ in texts]
    split_points = [[0] for _ in texts]
    removals = np.transpose([words.owner[first_words], *word_ranges, *byte_ranges])
    for text_index, *span, byte_start, byte_end in removals.tolist():
        spans[text_index].append(tuple(span))
        split_points[text_index] += byte_start, byte_end

    def build_result(text: bytes, text_spans: list[tuple], offsets: list[int]) -> tuple:
        kept_text = b"".join(
            text[start:end] for start, end in zip_longest(offsets[::2], offsets[1::2])
        )
        return (
            text.count(b" ") - 1,
            sum(end - start for start, end in text_spans),
            text_spans,
            kept_text[1:-1],
        )

    return pa.array(
        [*map(build_result, texts, spans, split_points)], _REMOVAL_ARROW_TYPE
    )
