"""NumPy helpers for vectorized text processing on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Lookup tables that mark which byte values are word characters.
NON_SPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_TABLE = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

BLOCK_BYTES = 1 << 20
_ROW_BYTES = 256


def map_texts(
    text: Column,
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (value.as_py() or b"" for batch in batches for value in batch)
        return map(func, iter_blocks(texts, block_bytes))

    return F.arrow_udf(process_batches, result_type)(text.cast("binary"))


def iter_blocks(
    values: Iterable, block_bytes: int, size_fn: Callable = len
) -> Iterator[list]:
    """Batch ``values`` into lists, yielding each as soon as it reaches ``block_bytes``."""
    block, buffered_bytes = [], 0
    for value in values:
        block.append(value)
        buffered_bytes += size_fn(value) + _ROW_BYTES
        if buffered_bytes >= block_bytes:
            yield block
            block, buffered_bytes = [], 0
    if block:
        yield block


class TokenizedTexts:
    """A batch of texts tokenized into words, stored as byte ranges of a single buffer.

    Text ``i`` has ``counts[i]`` words, indexed from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_table: bytes = NON_SPACE_TABLE
    ):
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.lengths)

    def strings(self) -> pa.Array:
        if not len(self.starts):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def spaced(self, values: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word ``values`` padded with ``gap`` zeros after each text, and text offsets."""
        offsets = self.bounds + gap * np.arange(len(self.bounds))
        padded = np.zeros(offsets[-1], values.dtype)
        padded[np.arange(len(values)) + gap * self.owners()] = values
        return padded, offsets[:-1]

    def shingle_sets(self, hashes: np.ndarray, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles.

        A text with fewer words yields a single shingle; a text with no words yields none.
        """
        padded, offsets = self.spaced(hashes, width)
        shingles = padded[: len(padded) - width].copy()
        for shift in range(1, width):
            shingles *= HASH_MULTIPLIER
            shingles += padded[shift : shift + len(shingles)]
        shingles = mix64(shingles)
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return [
            sorted_distinct(shingles[start : start + count])
            for start, count in zip(offsets, counts)
        ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def to_list_array(values: pa.Array, counts: Sequence[int]) -> pa.Array:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of ``data`` with one little-endian uint64 at every byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range of ``data``, which must end with 7 padding bytes."""
    uint64_view = sliding_uint64_view(data)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    group_ids, positions = enumerate_groups(extra_chunk_counts)
    range_indices = long_indices[group_ids]
    chunk_offsets = 8 * (positions + 1)
    chunk_hashes = hash_chunks(
        starts[range_indices] + chunk_offsets, lengths[range_indices] - chunk_offsets
    )
    hashes[long_indices] += np.add.reduceat(
        chunk_hashes, counts_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes
