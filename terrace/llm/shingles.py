"""Word shingle sets and MinHash sketches for texts."""

import numpy as np
import pyarrow as pa

from terrace.llm.words import (
    Words,
    counts_to_offsets,
    mix64,
    concat_ranges,
    to_utf8_buffers,
    hash_ngrams,
)

SKETCH_TOKENS = 128

_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``width``-word shingles and the shingle count per text.

    Duplicates are kept. A text with at least one but fewer than ``width`` words yields one shingle.
    """
    words = Words.of(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    lengths = words.counts + padding
    counts = np.maximum(lengths - width + 1, 0)
    return (
        hash_ngrams(hashes, width)[
            concat_ranges(counts_to_offsets(lengths)[:-1], counts)
        ],
        counts,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, counts = shingles(texts, width)
    groups = [
        np.sort(group)
        for group in np.split(hashes.view(np.int64), counts_to_offsets(counts)[1:-1])
    ]
    return [
        np.delete(group, np.flatnonzero(group[1:] == group[:-1])) for group in groups
    ]


def compute_minhash_sketches(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's 16-bit MinHash tokens as bytes, which are empty for a text without words.

    Two texts match on a given token with probability equal to their Jaccard similarity.
    """
    hashes, counts = shingles(texts, width)
    hashes32 = hashes.astype(np.uint32)
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    min_hashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ],
        axis=1,
    )
    tokens = (min_hashes ^ min_hashes >> 16).astype(np.uint16)
    offsets = (counts_to_offsets(counts > 0) * 2 * SKETCH_TOKENS).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def unpack_sketches(packed: pa.Array) -> np.ndarray:
    """Unpack :func:`compute_minhash_sketches` output into a matrix, one row per non-empty sketch."""
    return np.frombuffer(to_utf8_buffers(packed)[1], np.uint16).reshape(
        -1, SKETCH_TOKENS
    )
