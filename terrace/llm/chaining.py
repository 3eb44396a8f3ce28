"""Find fuzzy passages shared by two word sequences by collinear chaining of exact matches."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

MATCH_WORDS = 4
GAP_COST = 0.5
# Prevents floating-point error from rejecting a passage exactly at the minimum identity.
SCORE_TOLERANCE = 1e-9


class Match(NamedTuple):
    """An exact match of ``length`` words, at offset ``x`` in the text and ``y`` in the source."""

    x: int
    y: int
    length: int


class Passage(NamedTuple):
    """An aligned word span ``[start, end)`` of the text; ``identity`` is the unedited fraction."""

    start: int
    end: int
    source_start: int
    identity: float


class FenwickMax:
    """A Fenwick tree with logarithmic-time updates and prefix-maximum queries."""

    def __init__(self, size: int, default: tuple):
        self._tree = [default] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Include ``value`` in the prefix maximum at ``index`` and all later indices."""
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def best_up_to(self, index: int) -> tuple:
        """Return the maximum value at or before ``index``."""
        prefix_max, index = self._tree[0], index + 1
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index &= index - 1
        return prefix_max


def find_fuzzy_passages(
    text: Sequence, source: Sequence, min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Find passages of ``text`` aligned to ``source`` that meet the minimum length and identity."""
    return find_chained_passages(
        text, source, find_exact_matches(text, source), min_words, min_identity
    )


def find_chained_passages(
    text: Sequence,
    source: Sequence,
    matches: list[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Like :func:`find_fuzzy_passages`, with ``matches`` precomputed by :func:`find_exact_matches`.

    A chain below ``min_identity`` is split at its costliest gap to recover well-aligned parts.
    """
    if not matches or matches[-1].x + matches[-1].length - matches[0].x < min_words:
        return
    pending_chains = [
        (
            chain,
            [
                _count_gap_edits(text, source, prev_match, next_match)
                for prev_match, next_match in pairwise(chain)
            ],
        )
        for chain in build_chains(matches)
    ]
    while pending_chains:
        chain, gap_edits = pending_chains.pop()
        first, last = chain[0], chain[-1]
        length = last.x + last.length - first.x
        if length < min_words:
            continue
        identity = 1 - sum(gap_edits) / max(length, last.y + last.length - first.y)
        if identity >= min_identity:
            yield Passage(first.x, first.x + length, first.y, identity)
        else:
            split_at = gap_edits.index(max(gap_edits)) + 1
            pending_chains += [
                (chain[:split_at], gap_edits[: split_at - 1]),
                (chain[split_at:], gap_edits[split_at:]),
            ]


def find_passage_around_match(
    text: Sequence,
    source: Sequence,
    match: Match,
    min_words: int,
    min_identity: float,
    max_edits: int,
) -> Passage | None:
    """Return the best passage containing ``match``, with at most ``max_edits`` edits per side.

    The passage starts and ends on a matching word. Unlike a chain, it needs only one exact match.
    """
    x, y, length = match
    left = _find_extensions(text[:x][::-1], source[:y][::-1], max_edits)
    right = _find_extensions(text[x + length :], source[y + length :], max_edits)
    text_lengths, source_lengths, costs = (
        (left[:, None] + right + (length, length, 0)).reshape(-1, 3).T
    )
    identity = 1 - costs / np.maximum(text_lengths, source_lengths)
    candidates = np.flatnonzero(
        (text_lengths >= min_words) & (identity >= min_identity - SCORE_TOLERANCE)
    )
    if not len(candidates):
        return None
    best = candidates[
        np.lexsort(
            (
                -text_lengths[candidates],
                2 * costs[candidates] - text_lengths[candidates],
            )
        )[0]
    ]
    left_len, source_left_len, _ = left[best // len(right)].tolist()
    return Passage(
        x - left_len,
        x - left_len + int(text_lengths[best]),
        y - source_left_len,
        float(identity[best]),
    )


def find_exact_matches(text: Sequence, source: Sequence) -> list[Match]:
    """Find shared seeds of ``MATCH_WORDS`` words, left to right, and extend each until a mismatch.

    Matches don't overlap in the text. If a seed repeats in the source, both its first occurrence
    and the next one after the previous match are extended, and the longer match is kept.
    """
    if text == source:
        return [Match(0, 0, len(text))] if len(text) >= MATCH_WORDS else []
    seeds = list(_iter_seeds(source))
    last_offsets = dict(zip(seeds, count()))
    earlier_offsets = defaultdict(list)
    if len(last_offsets) < len(seeds):
        for y in sorted(set(range(len(seeds))).difference(last_offsets.values())):
            earlier_offsets[seeds[y]].append(y)
    matches = []
    prev_source_end = 0
    text_seeds = enumerate(_iter_seeds(text))
    for x, seed in text_seeds:
        if seed in last_offsets:
            offsets = earlier_offsets.get(seed, ())
            index = bisect_left(offsets, prev_source_end)
            match = _extend_match(
                text,
                source,
                x,
                offsets[index] if index < len(offsets) else last_offsets[seed],
            )
            if index:
                match = max(
                    match,
                    _extend_match(text, source, x, offsets[0]),
                    key=attrgetter("length"),
                )
            matches.append(match)
            prev_source_end = match.y + match.length
            next(islice(text_seeds, match.length - 2, None), None)
    return matches


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and its predecessor index (-1 if none).

    Offsets in a chain increase in both sequences. Each matched word scores 1, and each word skipped
    in either sequence costs ``GAP_COST``. This penalty separates into one term per gap endpoint, so
    the best predecessor is a prefix maximum over the source. ``matches`` must be in text order.
    """
    sentinel = (-float("inf"), -1)
    score_tree = FenwickMax(
        max((match.y + match.length for match in matches), default=0) + 1, sentinel
    )
    scores, predecessors = [], []
    for index, (x, y, length) in enumerate(matches):
        prefix_max, predecessor = score_tree.best_up_to(y)
        score_after_gap = prefix_max - GAP_COST * (x + y)
        scores.append(length + max(score_after_gap, 0))
        predecessors.append(predecessor if score_after_gap > 0 else -1)
        score_tree.offer(
            y + length, (scores[-1] + GAP_COST * (x + y + 2 * length), index)
        )
    return scores, predecessors


def build_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Group matches into chains, highest score first. Each match is used exactly once."""
    if len(matches) == 1:
        return [list(matches)]
    scores, predecessors = compute_chain_scores(matches)
    unused, chains = set(range(len(matches))), []
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Compute the word-level Levenshtein distance with the bit-vector algorithm of Myers (1999)."""
    word_masks = defaultdict(int)
    for index, word in enumerate(first):
        word_masks[word] |= 1 << index
    full_mask = (1 << len(first)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in second:
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def _iter_seeds(words: Sequence) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(MATCH_WORDS)))


def _extend_match(text: Sequence, source: Sequence, x: int, y: int) -> Match:
    length = MATCH_WORDS
    max_length = min(len(text) - x, len(source) - y)
    while length < max_length and text[x + length] == source[y + length]:
        length += 1
    return Match(x, y, length)


def _find_extensions(text: Sequence, source: Sequence, max_edits: int) -> np.ndarray:
    """Return both lengths and the edit distance of prefix pairs that are empty or end in a match.

    Tracks the furthest-reaching point on each diagonal per edit count, following Ukkonen (1985).
    """
    extensions = [(0, 0, 0)]
    text_len = len(text)
    source_len = len(source)
    # Diagonals below the main diagonal use negative indices, from the end of the list.
    furthest = [-1] + [-2] * (2 * max_edits + 2)
    for edits in range(max_edits + 1):
        min_diagonal = -min(edits, text_len)
        prev_x = furthest[min_diagonal - 1]
        upper_x = furthest[min_diagonal]
        for diagonal in range(min_diagonal, min(edits, source_len) + 1):
            lower_x = prev_x
            prev_x = upper_x
            upper_x = furthest[diagonal + 1]
            max_x = (
                text_len if text_len + diagonal <= source_len else source_len - diagonal
            )
            x = prev_x + 1 if prev_x > upper_x else upper_x + 1
            x = lower_x if lower_x > x else x
            while x < max_x and text[x] == source[x + diagonal]:
                x += 1
            furthest[diagonal] = x = x if x < max_x else max_x
            # The diagonal last stopped at a mismatch, so advancing one word can't end in a match.
            if x <= prev_x + 1:
                continue
            for i in range(max(prev_x, 0, -diagonal), x):
                if text[i] == source[i + diagonal]:
                    if i + 1 == max_x or text[i + 1] != source[i + 1 + diagonal]:
                        extensions.append((i + 1, i + 1 + diagonal, edits))
    return np.array(extensions)


def _count_gap_edits(
    text: Sequence, source: Sequence, prev_match: Match, next_match: Match
) -> int:
    text_gap = text[prev_match.x + prev_match.length : next_match.x]
    return edit_distance(
        text_gap, source[prev_match.y + prev_match.length : next_match.y]
    )
