"""Find candidate shared passages with winnowed seeds and compare the excerpts around them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.chaining import (
    MATCH_WORDS,
    SCORE_TOLERANCE,
    Match,
    find_chained_passages,
    find_exact_matches,
    find_fuzzy_passages,
    find_passage_around_match,
)
from terrace.llm.words import (
    Words,
    build_list_array,
    concat_ranges,
    build_struct_array,
    hash_ngrams,
)

_POSITION_FIELDS = "word: int, low: int, high: int"
SEEDS_SCHEMA = f"array<struct<seed: long, {_POSITION_FIELDS}>>"
PASSAGES_SCHEMA = f"array<struct<{_POSITION_FIELDS}, length: int, source_word: int, identity: double>>"
COMPARISON_SCHEMA = f"own_windows {SEEDS_SCHEMA}, source_windows {SEEDS_SCHEMA}, passages {PASSAGES_SCHEMA}"


@dataclass(frozen=True)
class PassageRule:
    """Passage criteria: at least ``min_words`` words and a word identity of ``min_identity`` or more.

    Winnowing selects the minimum-hash n-gram among every ``stride`` consecutive n-grams of
    ``seed_words`` words as a seed. A window spans ``min_words`` words, and its minimum-hash n-gram
    is its seed. Edits may break all of these seeds, so the remaining text is searched using every
    n-gram of ``sure_words`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    stride: int = 20

    def __post_init__(self) -> None:
        if self.seed_words + self.stride - 1 > self.min_words:
            raise ValueError("a passage of min_words would not be sure to hold a seed")
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must be above 0 and at most 1")

    @property
    def margin(self) -> int:
        """Number of context words compared on each side of a seed."""
        return self.min_words + self.stride

    @property
    def longest_piece(self) -> int:
        """Maximum length of a passage containing no shorter one: two near misses plus a gap."""
        return int((2 * self.min_words - 1) / self.min_identity + SCORE_TOLERANCE)

    @property
    def most_edits(self) -> int:
        """Maximum number of edits in a passage of ``longest_piece`` words."""
        return self._edits(self.longest_piece)

    @cached_property
    def sure_words(self) -> int:
        """Largest n such that every passage shares an n-gram with its source, wherever edits fall."""
        return max(
            width
            for width in range(1, self.min_words + 1)
            if self.intact_runs(width) > 0
        )

    @property
    def reach(self) -> int:
        """Number of context words compared on each side of an n-gram of ``sure_words`` words."""
        return self.longest_piece - self.sure_words

    @cache
    def intact_runs(self, width: int, min_length: int = 0) -> int:
        """Return the minimum count of unedited ``width``-grams in passages of ``min_length`` or more words."""
        lengths = range(max(min_length, self.min_words), self.longest_piece + 1)
        return min(
            length - width + 1 - width * self._edits(length) for length in lengths
        )

    def _edits(self, length: int) -> int:
        return int((1 - self.min_identity) * length + SCORE_TOLERANCE)


def find_seeds(texts: pa.Array, rule: PassageRule) -> pa.Array:
    """Return each text's seeds with their start word index and byte range, including the margin."""
    words = Words.of(texts)
    ngrams = hash_ngrams(words.hashes(), rule.seed_words)
    window_counts = (words.counts - rule.seed_words - rule.stride + 2) * (
        words.counts >= rule.min_words
    )
    positions = _sliding_argmin(ngrams, rule.stride)[
        concat_ranges(words.bounds[:-1], window_counts)
    ]
    positions = positions[np.diff(positions, prepend=-1) != 0]
    row = np.searchsorted(words.bounds, positions, "right") - 1
    seed = ngrams[positions].view(np.int64)
    word = positions - words.bounds[row]

    # A continuously repeating n-gram is selected at every occurrence; keep only one per stride.
    is_first = np.diff(np.stack([seed, row, word // rule.stride]), prepend=-1).any(
        axis=0
    )
    seed = seed[is_first]
    row = row[is_first]
    word = word[is_first]
    start = np.maximum(word - rule.margin, 0)
    end = np.minimum(word + rule.seed_words + rule.margin, words.counts[row])
    spans = locate_spans(words, row, start, end) | {"word": word.astype(np.int32)}
    return build_list_array(row, len(texts), build_struct_array(seed=seed, **spans))


def compare_excerpts(
    texts: pa.Array, sources: pa.Array, seeds: pa.Array, rule: PassageRule
) -> pa.Array:
    """Return the aligned ``passages`` and the unresolved windows for each text and its source.

    A text window is unresolved if its seed is among the matched ``seeds`` but no passage fully
    covers it, so it may still match a third document. Source windows equal to one are returned too.
    """
    text_words = Words.of(texts)
    source_words = Words.of(sources)
    num_rows = len(texts)
    text_hashes = text_words.hashes()
    source_hashes = source_words.hashes()
    records = [
        (row, *passage)
        for row, matched in enumerate(
            _iter_exact_matches(text_words, text_hashes, source_words, source_hashes)
        )
        for passage in find_chained_passages(
            *matched, rule.min_words, rule.min_identity
        )
    ]
    passages, row, start, end = _to_passage_lists(text_words, records)

    is_covered = np.zeros(len(text_hashes), bool)
    is_covered[
        concat_ranges(text_words.bounds[row] + start, end - start - rule.min_words + 1)
    ] = True
    starts = _window_starts(text_words, rule.min_words)
    starts = starts[~is_covered[starts]]
    ngrams = hash_ngrams(text_hashes, rule.seed_words)
    rows = text_words.owners()[starts]
    window_seeds = ngrams[
        _sliding_argmin(ngrams, rule.min_words - rule.seed_words + 1)[starts]
    ].view(np.int64)
    # Add the row index so equal hashes from different rows do not match.
    seed_rows = np.repeat(np.arange(num_rows), seeds.value_lengths().to_numpy())
    is_unresolved = is_in(window_seeds + rows, seeds.flatten().to_numpy() + seed_rows)
    starts = starts[is_unresolved]
    rows = rows[is_unresolved]
    text_windows = hash_ngrams(text_hashes, rule.min_words).view(np.int64)[starts]

    source_starts = _window_starts(source_words, rule.min_words)
    source_windows = hash_ngrams(source_hashes, rule.min_words).view(np.int64)[
        source_starts
    ]
    is_match = is_in(
        source_windows + source_words.owners()[source_starts], text_windows + rows
    )
    return build_struct_array(
        own_windows=_to_seed_lists(text_words, starts, text_windows, rule.min_words),
        source_windows=_to_seed_lists(
            source_words,
            source_starts[is_match],
            source_windows[is_match],
            rule.min_words,
        ),
        passages=passages,
    )


def align_excerpts(
    texts: pa.Array, sources: pa.Array, anchors: pa.Array, rule: PassageRule
) -> pa.Array:
    """Find ``passages`` for each text and its source by chaining, then extending remaining anchors.

    An anchor holds the text and source start indices of a shared n-gram of ``sure_words`` words.
    """
    text_words = Words.of(texts)
    source_words = Words.of(sources)
    records = []
    hashes = (
        np.split(words.hashes(), words.bounds[1:-1])
        for words in (text_words, source_words)
    )
    thresholds = rule.min_words, rule.min_identity
    for row, (text, source, row_anchors) in enumerate(
        zip(*hashes, anchors.to_pylist())
    ):
        text = text.tolist()
        source = source.tolist()
        visited = set()
        passages = list(find_fuzzy_passages(text, source, *thresholds))
        row_anchors, boundary_anchors = sorted(row_anchors), []
        # A chain ends at its last exact match, but the passage may continue with edited words.
        for start, end, *_ in passages:
            contained = [
                anchor
                for anchor in row_anchors
                if start <= anchor[0] <= end - rule.sure_words
            ]
            boundary_anchors += contained[:1] + contained[-1:]
        for x, y in row_anchors:
            if [x, y] not in boundary_anchors:
                if any(
                    start <= x <= end - rule.sure_words for start, end, *_ in passages
                ):
                    continue
                visited.add((x, y))
                if (x - 1, y - 1) in visited:
                    continue
            match = Match(x, y, rule.sure_words)
            candidate = find_passage_around_match(
                text, source, match, *thresholds, rule.most_edits
            )
            if candidate and not any(
                p.start <= candidate.start and candidate.end <= p.end for p in passages
            ):
                passages.append(candidate)
        records += [(row, *passage) for passage in passages]
    return build_struct_array(passages=_to_passage_lists(text_words, records)[0])


def _iter_exact_matches(
    text_words: Words,
    text_hashes: np.ndarray,
    source_words: Words,
    source_hashes: np.ndarray,
) -> Iterator[tuple]:
    """Yield the word hashes of each text and its source, along with their exact matches.

    Pairs whose source contains each shared n-gram once are unambiguous, so they are matched in one
    vectorized step. The rest fall back to ``find_exact_matches``.
    """

    def index_ngrams(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = _window_starts(words, MATCH_WORDS)
        rows = words.owners()[starts]
        return (
            starts,
            rows,
            hash_ngrams(hashes, MATCH_WORDS).view(np.int64)[starts] + rows,
        )

    (x, rows, text_keys), (y, _, source_keys) = index_ngrams(
        text_words, text_hashes
    ), index_ngrams(source_words, source_hashes)
    source_idx = pc.index_in(text_keys, pa.array(source_keys)).fill_null(-1).to_numpy()
    x, rows, source_idx = (values[source_idx >= 0] for values in (x, rows, source_idx))
    y = y[source_idx]
    ambiguous_mask = np.zeros(len(text_words.counts), bool)
    ambiguous_mask[rows[is_duplicated(source_keys)[source_idx]]] = True
    match_starts = np.flatnonzero(
        (np.diff(x, prepend=-2) != 1) | (np.diff(y, prepend=-2) != 1)
    )
    lengths, rows = (
        np.diff(match_starts, append=len(x)) + MATCH_WORDS - 1,
        rows[match_starts],
    )
    diagonals = np.stack(
        [
            x[match_starts] - text_words.bounds[rows],
            y[match_starts] - source_words.bounds[rows],
            lengths,
        ],
        1,
    )
    bounds = (
        text_words.bounds,
        source_words.bounds,
        np.searchsorted(rows, np.arange(len(text_words.bounds))),
    )
    slices = (map(slice, offsets.tolist(), offsets[1:].tolist()) for offsets in bounds)
    for is_ambiguous, text_slice, source_slice, diagonal_slice in zip(
        ambiguous_mask.tolist(), *slices
    ):
        text = text_hashes.data[text_slice]
        source = source_hashes.data[source_slice]
        matches = []
        prev_end = 0
        if is_ambiguous:
            matches = find_exact_matches(text.tolist(), source.tolist())
        else:
            for start, source_start, length in diagonals[diagonal_slice].tolist():
                overlap = max(prev_end - start, 0)
                if length - overlap >= MATCH_WORDS:
                    matches.append(
                        Match(start + overlap, source_start + overlap, length - overlap)
                    )
                    prev_end = start + length
        yield text, source, matches


def _to_passage_lists(words: Words, records: list[tuple]) -> tuple:
    """Return each text's passage list, followed by the row, start and end of every passage."""
    *positions, identity = np.array(records, float).reshape(-1, 5).T
    row, start, end, source_word = (column.astype(np.int32) for column in positions)
    fields = dict(length=end - start, source_word=source_word, identity=identity)
    passages = build_struct_array(**locate_spans(words, row, start, end), **fields)
    return build_list_array(row, len(words.counts), passages), row, start, end


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, taking the first on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return (minima & 0xFFFFFFFF).view(np.int64)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` that are in ``value_set``."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the ``hashes`` that occur more than once."""
    # Packing the index into the low bits and sorting is much faster than an argsort.
    index_bits = len(hashes).bit_length()
    packed = np.sort(hashes >> index_bits << index_bits | np.arange(len(hashes)))
    candidates = packed[_equals_neighbour(packed >> index_bits)] & (1 << index_bits) - 1
    candidates = candidates[np.argsort(hashes[candidates], kind="stable")]
    mask = np.zeros(len(hashes), bool)
    mask[candidates] = _equals_neighbour(hashes[candidates])
    return mask


def _equals_neighbour(values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def _window_starts(words: Words, width: int) -> np.ndarray:
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))


def _to_seed_lists(
    words: Words, starts: np.ndarray, hashes: np.ndarray, width: int
) -> pa.Array:
    row = np.searchsorted(words.bounds, starts, "right") - 1
    word = starts - words.bounds[row]
    seeds = build_struct_array(
        seed=hashes, **locate_spans(words, row, word, word + width)
    )
    return build_list_array(row, len(words.counts), seeds)


def locate_spans(
    words: Words, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    """Return the start word and byte range of each word span ``[start, end)`` within its text."""
    low = words.starts[words.bounds[row] + start] - words.offsets[row]
    high = words.ends[words.bounds[row] + end - 1] - words.offsets[row]
    return dict(
        word=start.astype(np.int32),
        low=low.astype(np.int32),
        high=high.astype(np.int32),
    )
