"""Exact substring deduplication using a sparse enhanced suffix array.

Indexing a suffix at every byte would make the index many times larger than the corpus. Instead,
each window of ``min_bytes`` bytes selects an anchor (its minimizer) based only on its content.
Identical windows select the same offset, so the suffixes at anchors suffice to find every repeat.

Consecutive windows that share an anchor form a *segment* (``piece_id``), and segments with the same
seed bytes at their anchors form a *bucket*. Spark sorts the suffixes in each bucket. A stack-based
scan then traverses the longest common prefix (LCP) interval tree and extends each interval to the
left until its members differ. The resulting matches are *tiles*: repeats clipped to their segments,
which together cover every repeated byte. Hashes only select candidates; every repeat is verified by
comparing bytes.

In a run of a single byte or a short period, nearly every window has its own anchor. A segment that
matches the bytes one period earlier is already known to be a repeat, so ``remove_repeats`` indexes
only the first period and the ends of such a run, and merges the rest into one *periodic range*.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citylake.functions.arrays import let
from citylake.llm import arrays
from citylake.llm.columns import document_key, text_or_empty, join_lookup
from citylake.operators.frames import union_tables
from citylake.operators.ranking import add_global_rank
from citylake.sources.paths import stored, compute_and_store

MIN_BYTES = 200
MAX_SEGMENTS_PER_BUCKET = 2000

_WINDOWS_PER_CHUNK = 1 << 14
_SAMPLED_BYTES = 256
_RANKS_PER_BLOCK = 32
_SEGMENT_KEY = ("bucket", "piece_id")
_ANCHOR_SCHEMA = (
    "start int, anchor int, end int, bucket long, lane int, seen_twice boolean"
)
_SCAN_SCHEMA = (
    "bucket long, piece_id long, tiles array<struct<tile: int, start: int, end: int>>"
)
_SUFFIX_ENTRY_FIELDS = (
    "rank: long, suffix: binary, before: binary, count: long, diverse_from: long"
)
_INTERVAL_SCHEMA = f"bucket long, length int, first long, last long, open struct<{_SUFFIX_ENTRY_FIELDS}>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_pieces: int = MAX_SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Duplicate rows count as repeats of each other. Adds ``n_bytes``, the maximal removed ``spans``
    (``start`` and exclusive ``end``), ``n_removed`` and the remaining bytes as ``kept``. A span can
    split a multi-byte character, so ``kept`` is binary; ``kept_text`` has invalid UTF-8 replaced.

    These columns overwrite any with the same name, and all others pass through. Null text is
    treated as empty, long texts are never truncated, and empty input gives empty output. Buckets
    with more than ``bucket_pieces`` distinct segments are split, which does not affect the result.
    """
    spans = compute_and_store(_find_repeated_spans, docs, min_bytes, bucket_pieces)
    return join_lookup(docs, document_key(), spans.hint("merge"), _remove_spans)


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_pieces: int
) -> DataFrame:
    shared_segments, periodic_ranges = _find_shared_segments(
        docs, min_bytes, merge_echoes=True
    )
    segments, segment_tiles = _build_repeat_index(
        shared_segments, min_bytes, bucket_pieces
    )
    # Every tile of a segment contains its anchor, so their union is one contiguous range.
    covered_ranges = segment_tiles.select(
        *_SEGMENT_KEY,
        F.array_min("tiles.start").alias("start"),
        F.array_max("tiles.end").alias("end"),
    )
    doc_offsets = [(F.col("at") + F.col(name)).alias(name) for name in ("start", "end")]
    ranges = union_tables(
        segments.join(stored(covered_ranges), list(_SEGMENT_KEY)), periodic_ranges
    ).select("key", *doc_offsets)
    return (
        _with_run_ids(ranges.distinct())
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_pieces: int = MAX_SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Return all occurrences (``doc_id``, byte ``start``) of maximal repeats of ``min_bytes`` or more.

    Each ``group_id`` lists every occurrence of one string of ``length`` bytes that cannot be extended
    on either side without losing an occurrence. Tiles provide the candidate start offsets. The full
    suffixes at those offsets are sorted and scanned for LCP intervals in slices of ``bucket_pieces``
    entries. Only the endpoints of intervals that touch a slice boundary are scanned again.

    Null texts, empty texts and empty input produce no rows. Each duplicate row counts as an
    occurrence. A long periodic run contains a repeat of every length, so its output is quadratic.
    """
    shared_segments, _ = _find_shared_segments(docs, min_bytes, merge_echoes=False)
    texts = docs.select(
        document_key().alias("key"), F.col("text").cast("binary").alias("bytes")
    )
    suffix = F.substring("bytes", F.col("start") + 1, F.col("end") - F.col("start"))
    occurrences = stored(
        _find_left_maximal_starts(
            *_build_repeat_index(shared_segments, min_bytes, bucket_pieces)
        )
        .join(texts.hint("merge"), "key")
        .select("key.doc_id", "start", "before", suffix.alias("suffix"))
        .withColumn("bucket", F.xxhash64(F.substring("suffix", 1, min_bytes)))
        .withColumn("entry", F.xxhash64("before", "suffix"))
    )
    suffix_counts = occurrences.groupBy("bucket", "suffix", "before", "entry").count()
    sort_prefix = "bucket", F.substring("suffix", 1, min_bytes + _SAMPLED_BYTES)
    entries = add_global_rank(
        suffix_counts, suffix_counts.columns, sort_prefix
    ).withColumnRenamed("rank_no", "rank")

    def scan_groups(rows: DataFrame, group_key: Column, scan_fn: Callable) -> DataFrame:
        keyed_df = rows.select(group_key.alias("bucket"), *_SuffixEntry._fields)
        sorted_df = keyed_df.repartition("bucket").sortWithinPartitions(
            "bucket", "rank"
        )
        return sorted_df.mapInArrow(
            *_make_bucket_scanner(scan_fn, min_bytes, _INTERVAL_SCHEMA)
        )

    slice_entries = entries.withColumn("diverse_from", F.lit(0))
    inner_intervals = stored(
        scan_groups(
            slice_entries, F.expr(f"rank DIV {bucket_pieces}"), _find_inner_intervals
        )
    )
    bucket = F.xxhash64(F.substring("suffix", 1, min_bytes))
    cross_slice_intervals = scan_groups(
        inner_intervals.where(F.isnull("length")).select("open.*"),
        bucket,
        _find_cross_slice_intervals,
    )
    # Force sort-merge joins: Spark would broadcast these tables based on their pre-explode file size.
    ranked_occurrences = occurrences.join(entries.hint("merge"), ["bucket", "entry"])
    # Bin the range join by rank block so its much larger output never has to be shuffled.
    rank_block, *block_bounds = (
        F.expr(f"{name} DIV {_RANKS_PER_BLOCK}") for name in ("rank", "first", "last")
    )
    return (
        cross_slice_intervals.unionByName(inner_intervals.where(F.isnotnull("length")))
        .select(
            "length",
            "first",
            "last",
            F.explode(F.sequence(*block_bounds)).alias("block"),
        )
        .join(ranked_occurrences.withColumn("block", rank_block).hint("merge"), "block")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .select(
            F.xxhash64("length", "first").alias("group_id"), "length", "doc_id", "start"
        )
    )


def _find_left_maximal_starts(
    segments: DataFrame, segment_tiles: DataFrame
) -> DataFrame:
    """Return the ``start`` of each left-maximal tile and the ``end`` of its enclosing span."""
    tiles = stored(
        segments.join(stored(segment_tiles).hint("merge"), list(_SEGMENT_KEY))
        .select("*", F.inline("tiles"))
        .select(
            *("key", "bucket", "tile"),
            _byte_before(F.col("start")).alias("before"),
            *[(F.col("at") + F.col(name)).alias(name) for name in ("start", "end")],
        )
    )
    is_left_maximal = (F.min("before") != F.max("before")) | (
        F.min("before") == F.lit(b"")
    )
    left_maximal_tiles = stored(
        tiles.groupBy("bucket", "tile")
        .agg(is_left_maximal.alias("differ"))
        .where("differ")
    )
    return (
        _with_run_ids(tiles.distinct())
        .withColumn("end", F.max("end").over(Window.partitionBy("key", "run")))
        .join(left_maximal_tiles.hint("merge"), ["bucket", "tile"], "left_semi")
        .select("key", "start", "end", "before")
        .distinct()
    )


class _SuffixEntry(NamedTuple):
    """A suffix array entry.

    An interval ending at this entry is left-maximal if its first rank is at most ``diverse_from``.
    """

    rank: int
    suffix: bytes
    before: bytes
    count: int
    diverse_from: int


def _find_inner_intervals(rows: Iterable[tuple], min_bytes: int) -> Iterator[tuple]:
    """Yield the repeats strictly inside a slice, then the endpoints of its boundary intervals."""
    entries = _build_suffix_entries(rows)
    slice_bounds = {0, len(entries) - 1}
    open_endpoints = set()
    for length, first, last in _find_long_intervals(entries, min_bytes):
        if slice_bounds & {first, last}:
            open_endpoints |= {first, last}
        elif entries[first].rank <= entries[last].diverse_from:
            yield length, entries[first].rank, entries[last].rank, None
    for i in slice_bounds | open_endpoints:
        # Reset the count of interior entries, whose duplicates were already reported as a repeat.
        yield None, None, None, (
            entries[i] if i in slice_bounds else entries[i]._replace(count=1)
        )


def _find_cross_slice_intervals(
    rows: Iterable[tuple], min_bytes: int
) -> Iterator[tuple]:
    entries = _build_suffix_entries(rows)
    for length, first, last in _find_long_intervals(entries, min_bytes):
        if entries[first].rank <= entries[last].diverse_from:
            yield length, entries[first].rank, entries[last].rank, None


def _build_suffix_entries(rows: Iterable[tuple]) -> list[_SuffixEntry]:
    entries = []
    for entry in map(_SuffixEntry._make, rows):
        diverse_from = entry.diverse_from if entry.before else entry.rank
        for previous in entries[-1:]:
            left_byte_differs = previous.before != entry.before
            diverse_from = max(
                diverse_from,
                previous.rank if left_byte_differs else previous.diverse_from,
            )
        entries.append(entry._replace(diverse_from=diverse_from))
    return entries


def _find_long_intervals(
    entries: list[_SuffixEntry], min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    intervals = lcp_intervals((entry.suffix, entry.count) for entry in entries)
    return (
        (length, first, end - 1)
        for length, first, end in intervals
        if length >= min_bytes
    )


def _build_repeat_index(
    shared_segments: DataFrame, min_bytes: int, bucket_pieces: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segment occurrences and the ``tiles`` of each distinct segment with a repeat."""
    segments = _split_large_buckets(stored(shared_segments), min_bytes, bucket_pieces)
    segment_tiles = (
        segments.groupBy(*_SEGMENT_KEY, "anchor", "bytes")
        .count()
        .repartition("bucket")
        .select(
            *_SEGMENT_KEY,
            "count",
            F.substring("bytes", 1, F.col("anchor")).alias("before"),
            F.substr("bytes", F.col("anchor") + 1).alias("suffix"),
        )
        .sortWithinPartitions("bucket", "suffix")
        .mapInArrow(*_make_bucket_scanner(_find_segment_tiles, min_bytes, _SCAN_SCHEMA))
    )
    return segments, segment_tiles


def _seed_bytes(min_bytes: int) -> int:
    """Return the number of bytes at an anchor that are hashed into its bucket key.

    A longer seed produces more anchors but fewer candidates to compare.
    """
    return max(min_bytes // 3, 1)


def _find_shared_segments(
    docs: DataFrame, min_bytes: int, merge_echoes: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the segments in non-singleton buckets, with their ``bytes``, and the periodic ranges.

    ``at`` is a byte offset into the document identified by ``key``. A segment starts at that offset,
    and its ``anchor`` is relative to it, as are a range's ``start`` and ``end``. ``before`` is the
    byte preceding a segment, and is empty at the start of a text.
    """
    n_bytes = F.octet_length("bytes")
    chunks = (
        docs.select(
            document_key().alias("key"), F.col("text").cast("binary").alias("bytes")
        )
        .where(n_bytes >= min_bytes)
        .withColumn(
            "at",
            F.explode(
                F.sequence(F.lit(0), n_bytes - min_bytes, F.lit(_WINDOWS_PER_CHUNK))
            ),
        )
        .withColumn(
            "before", F.substring("bytes", F.col("at"), F.least("at", F.lit(1)))
        )
        .withColumn(
            "bytes",
            F.substring("bytes", F.col("at") + 1, _WINDOWS_PER_CHUNK + min_bytes - 1),
        )
    )
    schema = StructType(
        [*chunks.select("key", "at").schema, *StructType.fromDDL(_ANCHOR_SCHEMA)]
    )
    salted_bucket_size = F.count("*").over(Window.partitionBy("bucket", "lane"))
    shared_ranges = stored(
        # Sort so that a retried task gets the same batches and assigns the same salts (``lane``).
        chunks.sortWithinPartitions("key", "at")
        .mapInArrow(partial(_sample_anchors, min_bytes, merge_echoes), schema)
        .withColumn("is_shared", F.col("seen_twice") | (salted_bucket_size > 1))
        .where("is_shared")
        .groupBy("key", "at")
        .agg(
            F.collect_set(F.struct("start", "anchor", "end", "bucket")).alias("ranges")
        )
    )
    ranges_with_bytes = shared_ranges.join(chunks.hint("merge"), ["key", "at"])
    segment_ranges = ranges_with_bytes.select(
        "*", F.inline(F.sort_array("ranges"))
    ).where("anchor >= 0")
    periodic_ranges = shared_ranges.select("key", "at", F.inline("ranges")).where(
        "anchor < 0"
    )
    return (
        _slice_segment(segment_ranges, F.col("start"), F.col("end"), F.col("bucket")),
        periodic_ranges,
    )


def _slice_segment(
    rows: DataFrame, start: Column, end: Column, bucket: Column
) -> DataFrame:
    return rows.select(
        "key",
        (F.col("at") + start).alias("at"),
        (F.col("anchor") - start).alias("anchor"),
        F.substring("bytes", start + 1, end - start).alias("bytes"),
        _byte_before(start).alias("before"),
        bucket.alias("bucket"),
    ).withColumn("piece_id", F.xxhash64("bytes"))


def _byte_before(start: Column) -> Column:
    return F.when(start > 0, F.substring("bytes", start, 1)).otherwise(F.col("before"))


def _sample_anchors(
    min_bytes: int, merge_echoes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segment ranges of each text chunk. Periodic ranges have a negative anchor.

    ``lane`` is a salt that keeps hot buckets from skewing a task. The first segment of each bucket
    in a batch gets salt 0 so that it can be matched across batches. The rest get distinct salts,
    since a bucket that appears twice in a batch is already known to be shared.
    """
    for batch in batches:
        texts = (value.as_py() for value in batch["bytes"])
        chunk_segments = [
            _merge_repeated_segments(text, segments) if merge_echoes else segments
            for block in arrays.iter_blocks(texts, arrays.BLOCK_BYTES)
            for text, segments in zip(block, _extract_hashed_segments(block, min_bytes))
        ]
        chunk_indices = np.repeat(
            np.arange(len(chunk_segments)),
            [segments.shape[1] for segments in chunk_segments],
        )
        *ranges, buckets = np.hstack(chunk_segments)
        _, first_indices, inverse, counts = np.unique(buckets, True, True, True)
        salts = np.arange(1, len(buckets) + 1)
        salts[first_indices] = 0
        range_columns = [values.astype(np.int32) for values in ranges]
        yield pa.record_batch(
            [*batch.select(["key", "at"]).take(chunk_indices).columns, *range_columns]
            + [
                buckets,
                salts.astype(np.int32),
                (counts[inverse] > 1) | (ranges[1] < 0),
            ],
            ["key", "at", "start", "anchor", "end", "bucket", "lane", "seen_twice"],
        )


def _extract_hashed_segments(texts: list[bytes], min_bytes: int) -> list[np.ndarray]:
    """Return one array per text, with rows for its segments' starts, anchors, ends and buckets."""
    segments_per_text = [_extract_minimizer_segments(text, min_bytes) for text in texts]
    counts = [segments.shape[1] for segments in segments_per_text]
    ranges = np.hstack(segments_per_text)
    anchors = ranges[1] + np.repeat(
        arrays.counts_to_offsets([len(text) for text in texts])[:-1], counts
    )
    seed_lengths = np.full(len(anchors), _seed_bytes(min_bytes))
    buckets = arrays.hash_ranges(
        b"".join([*texts, bytes(7)]), anchors, seed_lengths
    ).view(np.int64)
    return np.split(
        np.vstack([ranges, buckets]), arrays.counts_to_offsets(counts)[1:-1], axis=1
    )


def _merge_repeated_segments(text: bytes, segments: np.ndarray) -> np.ndarray:
    """Merge segments that match the bytes around their bucket's previous anchor into periodic ranges."""
    if len({*segments[3].tolist()}) == segments.shape[1]:
        return segments
    retained_segments = []
    repeated_ranges = []
    last_anchors = {}
    for start, anchor, end, bucket in segments.T.tolist():
        period, last_anchors[bucket] = anchor - last_anchors.get(bucket, anchor), anchor
        if (
            0 < period <= start
            and text[start:end] == text[start - period : end - period]
        ):
            repeated_ranges += (start - period, end - period), (start, end)
        else:
            retained_segments.append((start, anchor, end, bucket))
    merged_ranges = []
    for start, end in sorted(repeated_ranges):
        if merged_ranges and start <= merged_ranges[-1][2]:
            merged_ranges[-1][2] = max(merged_ranges[-1][2], end)
        else:
            merged_ranges.append([start, -1, end, start])
    return np.array(retained_segments + merged_ranges).T


def _extract_minimizer_segments(text: bytes, min_bytes: int) -> np.ndarray:
    """Return the starts, anchors and ends of the segments in ``text``.

    A window's anchor is the leftmost position with the minimum hash among those where a seed fits.
    """
    seed_length = _seed_bytes(min_bytes)
    ngrams = arrays.sliding_uint64_view(text + bytes(7))[: len(text) - seed_length + 1]
    minimizers = (
        ngrams & arrays.LOW_BYTE_MASKS[min(seed_length, 8)]
    ) * arrays.HASH_MULTIPLIER
    minimizers &= ~arrays.LOW_BYTE_MASKS[4]
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_bytes - seed_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    boundaries = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    anchors = (minimizers[boundaries[:-1]] & arrays.LOW_BYTE_MASKS[4]).astype(np.int64)
    return np.array([boundaries[:-1], anchors, boundaries[1:] + min_bytes - 1])


def _split_large_buckets(
    segments: DataFrame, min_bytes: int, bucket_pieces: int
) -> DataFrame:
    """Split oversized buckets, down to one distinct window per bucket if necessary."""
    finalized_dfs = []
    for max_windows in (math.isqrt(min_bytes), 1):
        bucket_sizes = (
            segments.select(*_SEGMENT_KEY).distinct().groupBy("bucket").count()
        )
        oversized_buckets = stored(
            bucket_sizes.where(F.col("count") > bucket_pieces).select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        finalized_dfs.append(segments.join(oversized_buckets, "bucket", "left_anti"))
        segments = stored(
            _split(
                segments.join(oversized_buckets, "bucket", "left_semi"),
                min_bytes,
                max_windows,
            )
        )
    return union_tables(*finalized_dfs, segments)


def _split(segments: DataFrame, min_bytes: int, max_windows: int) -> DataFrame:
    """Split segments into parts of at most ``max_windows`` windows, counting back from the anchor.

    Fewer windows have more bytes in common, and hashing those bytes gives a finer bucket key.
    """
    anchor = F.col("anchor")
    nearest_window = F.col("nearest")
    last_window = F.octet_length("bytes") - min_bytes
    parts = segments.withColumn(
        "nearest", F.explode(F.sequence(anchor, F.lit(0), F.lit(-max_windows)))
    )
    common_bytes = F.substring("bytes", nearest_window + 1, min_bytes - max_windows + 1)
    return _slice_segment(
        parts.where(nearest_window - max_windows < last_window),
        F.greatest(nearest_window - max_windows + 1, F.lit(0)),
        F.least(nearest_window, last_window) + min_bytes,
        F.xxhash64("bucket", anchor - nearest_window, common_bytes),
    )


def _make_bucket_scanner(
    scan_fn: Callable, min_bytes: int, schema: str
) -> tuple[Callable, str]:
    """Return ``mapInArrow`` arguments that apply ``scan_fn`` to the sorted rows of each bucket."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            (bucket, *result)
            for bucket, bucket_rows in groupby(rows, itemgetter(0))
            for result in scan_fn((row[1:] for row in bucket_rows), min_bytes)
        )
        for block in arrays.iter_blocks(results, arrays.BLOCK_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(block, row_type))

    return scan_partition, schema


def _find_segment_tiles(segments: Iterable[tuple], min_bytes: int) -> Iterator[tuple]:
    segment_ids, counts, left_contexts, suffixes = zip(*segments)
    tiles_per_segment = [[] for _ in segment_ids]
    repeats = find_maximal_repeats(left_contexts, suffixes, counts, min_bytes)
    for tile_id, (left_length, right_length, group) in enumerate(repeats):
        for member in group:
            anchor = len(left_contexts[member])
            tiles_per_segment[member].append(
                (tile_id, anchor - left_length, anchor + right_length)
            )
    return (
        (segment_id, tiles)
        for segment_id, tiles in zip(segment_ids, tiles_per_segment)
        if tiles
    )


def find_maximal_repeats(
    left_contexts: Sequence[bytes],
    suffixes: Sequence[bytes],
    counts: Sequence[int],
    min_bytes: int,
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the maximal repeats that span the anchors of the sorted ``suffixes``.

    Each result holds the length before the anchor, the length from the anchor onward, and the
    indices of all members. An LCP interval is already right-maximal, so it is extended to the left
    until its members differ there too. Members that keep matching form a smaller group with a
    longer repeat.
    """
    reversed_contexts = [context[::-1] for context in left_contexts]
    for right_length, start, end in lcp_intervals(zip(suffixes, counts)):
        members = [
            i
            for i in range(start, end)
            if len(reversed_contexts[i]) + right_length >= min_bytes
        ]
        members.sort(key=reversed_contexts.__getitem__)
        for left_length, low, high in lcp_intervals(
            [(reversed_contexts[i], counts[i]) for i in members]
        ):
            if left_length + right_length >= min_bytes:
                group = members[low:high]
                # A group that matches further to the right is reported by a deeper interval.
                if (
                    _common_prefix_length(suffixes[min(group)], suffixes[max(group)])
                    == right_length
                ):
                    yield left_length, right_length, group


def lcp_intervals(
    string_counts: Iterable[tuple[bytes, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals of sorted strings bottom-up, as (prefix length, start, exclusive end).

    A string with a count above one forms a full-length interval with its own duplicates.
    """
    stack = []
    for i, ((string, count), next_item) in enumerate(
        pairwise(chain(string_counts, [None]))
    ):
        if count > 1 and (not stack or stack[-1][0] < len(string)):
            stack.append((len(string), i))
        lcp = _common_prefix_length(string, next_item[0]) if next_item else -1
        start = i
        while stack and stack[-1][0] > lcp:
            length, start = stack.pop()
            yield length, start, i + 1
        if lcp > (stack[-1][0] if stack else -1):
            stack.append((lcp, start))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    if left == right:
        return len(left)
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return size - (diff_bits.bit_length() + 7) // 8


def _with_run_ids(ranges: DataFrame) -> DataFrame:
    """Assign the same ``run`` ID to adjacent or overlapping ranges within each document."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    return flagged_df.withColumn("run", F.count_if("opens").over(doc_window))


def _remove_spans(found: Column) -> dict[str, Column]:
    spans = F.coalesce(found["spans"], F.array())

    def concat_gaps(data: Column, removed_spans: Column) -> Column:
        starts = F.array_prepend(removed_spans["end"], 0)
        ends = F.array_append(removed_spans["start"], F.octet_length(data))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        return F.array_join(parts.cast("array<string>"), "")

    text_bytes = text_or_empty().cast("binary")
    remaining_text = let(
        text_bytes,
        lambda data: let(spans, lambda removed_spans: concat_gaps(data, removed_spans)),
    )
    zero = F.lit(0).cast("long")
    return {
        "n_bytes": F.octet_length(text_or_empty()).cast("long"),
        "spans": spans,
        "n_removed": F.aggregate(
            spans, zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
        "kept": remaining_text.cast("binary"),
        "kept_text": F.make_valid_utf8(remaining_text),
    }
