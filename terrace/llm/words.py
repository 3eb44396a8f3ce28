"""Vectorized word splitting and hashing on the UTF-8 bytes of an Arrow batch."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup tables that flag the bytes that can be part of a word.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

BATCH_BYTES = 1 << 20
BATCH_ROWS = 1 << 16

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the zero-based offsets and concatenated UTF-8 bytes of ``texts``."""
    offsets = _get_offsets(texts)
    data = texts.buffers()[2]
    raw = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    return offsets - offsets[0], raw


def from_utf8_buffers(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build a string array from offsets and bytes; the inverse of :func:`to_utf8_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def iter_text_batches(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, about ``size`` bytes each, to bound memory use.

    Nulls become empty strings. A text longer than ``size`` gets its own batch.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    offsets, start = _get_offsets(texts), 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
        )
        count = int(np.clip(rows_within_limit, 1, BATCH_ROWS))
        yield texts.slice(start, count)
        start += count


def text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, size: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``function`` to each batch from :func:`iter_text_batches`."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch) for batch in iter_text_batches(texts, size)]
        )

    return F.arrow_udf(apply, return_type)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def build_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive word hashes."""
    windows, window_size = hashes, 1
    # Each bit after the leading one doubles the window size, and a set bit adds one more word.
    for bit in f"{ngram_size:b}"[1:]:
        for suffix_hashes, suffix_size in [(windows, window_size), (hashes, 1)][
            : 1 + int(bit)
        ]:
            windows = windows[:-suffix_size] * np.uint64(
                pow(int(_GOLDEN_RATIO), suffix_size, 1 << 64)
            )
            windows += suffix_hashes[window_size:]
            window_size += suffix_size
    return mix64(windows)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``n`` contains words ``bounds[n]:bounds[n + 1]``."""

    data: bytes
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split non-null texts into runs of ``word_bytes``, lowercasing ASCII letters."""
        offsets, raw = to_utf8_buffers(texts)
        is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            raw.lower(),
            offsets,
            is_word_byte,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def as_strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        data = np.frombuffer(self.data, np.uint8)[self.inside]
        return from_utf8_buffers(counts_to_offsets(self.ends - self.starts), data)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``prefix_bytes`` bytes, to 64 bits using 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * _GOLDEN_RATIO
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        tail_blocks = mix64(tail_blocks + offsets.view(np.uint64) * _GOLDEN_RATIO)
        hashes[long_words] += np.add.reduceat(
            tail_blocks, counts_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)


def _get_offsets(texts: pa.Array) -> np.ndarray:
    dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)
    return offsets[texts.offset :].astype(np.int64)
