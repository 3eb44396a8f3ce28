"""Candidate generation: select the earlier occurrences of a run (word n-gram) to align it with.

Every passage contains a segment of at most ``longest_piece`` words that is itself a passage, and an
edit only breaks the runs that it overlaps. Every filter here is a necessary condition for such a
segment, so none of them produces false negatives.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise, product, zip_longest

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from terrace.llm.seeds import PassageRule
from terrace.llm.words import counts_to_offsets, mix64, concat_ranges

BLOCK_ROWS = 2048
TILE_ROWS = 4096
UNINDEXED_ROWS = 8
FLAGGED_ROWS = 16
FILTER_ROWS = 8192
PRUNE_WORDS = 8

# A trigram index entry packs a hash slot and a row of its tile into 32 bits.
ROW_BITS = 11
# A hit packs one of 256 query rows, a row of the tile, and a share (trigram weight) into 32 bits.
SHARE_BITS = 13
SHARE_SCALE = (1 << SHARE_BITS) - 1
# A row looks up all but its most frequent trigrams, so a partner must match this many of the rest.
MIN_TRIGRAM_HITS = 3
# A row that exceeds either limit within one tile falls back to an incremental search.
MAX_HITS = 8192
MAX_CANDIDATES = 128

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Prevents float32 rounding from rejecting a segment that is exactly at the minimum identity.
_TOLERANCE = 1e-3

Pairs = tuple[np.ndarray, np.ndarray]


def iter_block_slices(count: int, size: int = BLOCK_ROWS) -> Iterator[slice]:
    """Split ``count`` rows into consecutive slices to bound memory usage."""
    return (slice(start, start + size) for start in range(0, count, size))


def may_be_rarest(
    counts: np.ndarray, positions: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return whether the run at each of ``positions`` can be a segment's rarest intact run.

    ``counts`` holds each run's frequency, or 0 if no earlier document contains it, and extends
    ``rule.reach`` beyond every position. Ties go to the first run.
    """
    windows = sliding_window_view(counts, rule.reach)
    is_candidate = np.zeros(len(positions), bool)
    needed = rule.intact_runs(rule.sure_words)
    for block in iter_block_slices(len(positions)):
        idx = positions[block]
        run_counts = counts[idx, None]
        sides = (windows[idx - rule.reach] > run_counts)[:, ::-1], windows[
            idx + 1
        ] >= run_counts
        has_enough_runs = 1 + sum(map(_count_true_per_row, sides)) >= needed
        min_edits = (
            _min_edits(side[has_enough_runs].T, rule.sure_words) for side in sides
        )
        is_candidate[block][has_enough_runs] = _within_edit_budget(
            *min_edits, rule.sure_words, rule
        )
    return is_candidate


def find_partners(
    contexts: np.ndarray,
    streak_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    max_partners: int,
    rule: PassageRule,
) -> Pairs:
    """Pair each row with the first ``max_partners`` rows in its ``[low, high)`` that may align.

    A row of ``contexts`` holds a code above 1 for each word of a run and for ``rule.reach`` words on
    either side, zero-padded outside the text. Overlapping runs of a repeated word share a streak ID.
    """
    bigrams = _encode_bigrams(contexts, rule)
    pair_keys = [np.zeros(0, np.int64)]
    partner_counts = np.zeros(len(low), np.int64)

    def search(get_candidates: Callable, low: np.ndarray, high: np.ndarray) -> Iterator:
        """Yield growing batches of candidate pairs for the rows that still need partners."""
        low, step = low.copy(), 1
        while len(
            rows := np.flatnonzero((low < high) & (partner_counts < max_partners))
        ):
            step = max(step, BLOCK_ROWS // 4 // len(rows))
            ends = np.minimum(low[rows] + step, high[rows])
            yield get_candidates(rows, low[rows], ends)
            low[rows], step = ends, min(2 * step, TILE_ROWS)

    is_singleton = np.bincount(streak_ids)[streak_ids] == 1
    needs_fallback, searches = is_singleton, []
    for ranked in (False, True):
        needs_fallback, candidates, *limits = _find_trigram_candidates(
            contexts, bigrams, low, high * needs_fallback, ranked, rule
        )
        searches.append(search(partial(_expand_candidate_pairs, candidates), *limits))
    get_bigram_candidates = partial(
        _generate_candidate_pairs, bigrams, needed=rule.intact_runs(2)
    )
    searches.append(search(get_bigram_candidates, low, high * needs_fallback))
    candidates, *limits = _find_streak_candidates(
        contexts, streak_ids, low, high * ~is_singleton, rule
    )
    streak_search = search(partial(_expand_candidate_pairs, candidates), *limits)
    # Aligning a few pairs takes as long as aligning hundreds, so advance the searches in lockstep.
    for streak_pairs, *ngram_pairs in zip_longest(
        streak_search, *searches, fillvalue=()
    ):
        for query, candidate in _batch_pairs(
            chain(
                streak_pairs,
                _filter_by_bigram_overlap(bigrams, chain(*ngram_pairs), rule),
            )
        ):
            texts, sources = (
                np.concatenate(_split_contexts(contexts[idx], rule))
                for idx in (query, candidate)
            )
            is_aligned = _within_edit_budget(
                *np.hsplit(_edits(texts, sources, rule)[0], 2), rule.sure_words, rule
            )
            pair_keys.append((query * len(low) + candidate)[is_aligned])
            np.add.at(partner_counts, query[is_aligned], 1)
    query, candidate = np.divmod(np.unique(np.concatenate(pair_keys)), len(low))
    within_limit = np.arange(len(query)) - np.searchsorted(query, query) < max_partners
    return query[within_limit], candidate[within_limit]


def _encode_bigrams(contexts: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Encode each bigram and its side. Padding becomes noise so texts don't match past their ends."""
    bigrams = np.empty_like(contexts[:, 1:])
    noise = mix64(np.arange(1 << 16, dtype=np.uint64)).astype(np.uint16)
    noise = sliding_window_view(noise, bigrams.shape[1])
    for block in iter_block_slices(len(bigrams), 512):
        codes = contexts[block, :-1] << 8 | contexts[block, 1:] & 255
        noise_idx = mix64(codes.sum(1, np.uint16).astype(np.uint64)) % len(noise)
        bigrams[block] = codes + noise[noise_idx] * (codes == 0)
        bigrams[block, rule.reach :] += _HASH_MULTIPLIER.astype(np.uint16)
    return bigrams


def _expand_candidate_pairs(
    options: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[Pairs]:
    for block in iter_block_slices(len(rows), 256):
        sizes = high[block] - low[block]
        yield np.repeat(rows[block], sizes), options[concat_ranges(low[block], sizes)]


def _find_trigram_candidates(
    contexts: np.ndarray,
    bigrams: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    ranked: bool,
    rule: PassageRule,
) -> tuple[np.ndarray, ...]:
    """Return a mask of rows needing a fallback, the other rows' candidates, and each list's bounds.

    Texts that share only one line have few other trigrams in common, so most pairs are never compared.
    If ``ranked``, a trigram's nth occurrence only matches other nth occurrences, which is slower.
    """
    n_rows = len(contexts)
    needed = rule.intact_runs(3)
    needs_fallback = (high - low <= UNINDEXED_ROWS) | (needed < MIN_TRIGRAM_HITS)
    sizes, starts = (
        np.zeros(1 << 32 - ROW_BITS, dtype) for dtype in (np.int16, np.int32)
    )
    is_queried = np.zeros(len(sizes), bool)
    is_after = (np.arange(contexts.shape[1] - 2) > rule.reach).astype(np.uint32)
    shares = _compute_trigram_shares(rule)
    # Ranking sorts a row's trigrams and loses their positions, so give each the maximum share.
    shares = np.full_like(shares, shares.max(initial=0)) if ranked else shares
    hit_labels = (
        np.arange(256, dtype=np.uint32)[:, None] << ROW_BITS + SHARE_BITS | shares
    )

    def hash_trigrams(rows: np.ndarray) -> np.ndarray:
        """Hash each trigram with its side and run to a slot, or to 0 outside the text."""
        row_bigrams = bigrams.take(rows, 0).astype(np.uint32)
        codes = row_bigrams[:, :-1] << 16 | row_bigrams[:, 1:]
        run_code = codes[:, rule.reach : rule.reach + rule.sure_words - 2].sum(
            1, dtype=np.uint64
        )
        codes += mix64(run_code).astype(np.uint32)[:, None]
        codes += is_after << 8
        codes *= _HASH_MULTIPLIER
        in_text = contexts.take(rows, 0)[:, 1:-1] > 0
        if ranked:
            codes = np.sort((codes | 1) * in_text)
            in_text = codes > 0
            positions = np.arange(codes.shape[1], dtype=np.uint32)
            codes += (
                positions - np.maximum.accumulate(positions * _is_group_start(codes), 1)
            ) * _HASH_MULTIPLIER
        codes >>= ROW_BITS
        codes[codes == 0] = 1
        codes *= in_text
        return codes

    def build_index_entries(rows: np.ndarray, only_queried: bool) -> np.ndarray:
        slots = hash_trigrams(rows)
        idx = np.flatnonzero(
            is_queried.take(slots, mode="wrap") if only_queried else slots > 0
        )
        tile_rows = (rows % (1 << ROW_BITS)).astype(np.uint32)
        return slots.take(idx) << ROW_BITS | tile_rows.take(idx // slots.shape[1])

    pair_keys = [np.zeros(0, np.int64)]
    for tile in iter_block_slices(n_rows, 1 << ROW_BITS):
        rows = np.flatnonzero(~needs_fallback & (low < tile.stop) & (high > tile.start))
        if not len(rows):
            continue
        tile_bounds = (
            bound[rows].clip(tile.start, tile.stop) - tile.start
            for bound in (low, high)
        )
        start_counts, end_counts = (
            np.bincount(bound, minlength=(1 << ROW_BITS) + 1) for bound in tile_bounds
        )
        sources = np.flatnonzero(np.cumsum(start_counts - end_counts))
        # A trigram whose only hit in the tile is the query row itself cannot yield a partner.
        is_source = np.zeros(n_rows, bool)
        is_source[tile.start + sources] = True
        # With few query rows, only index the trigrams that they look up.
        has_few_queries = 2 * len(rows) < len(sources)
        query_batches = (
            hash_trigrams(rows[block]) for block in iter_block_slices(len(rows), 256)
        )
        if has_few_queries:
            query_batches = list(query_batches)
            is_queried.fill(False)
            for query_slots in query_batches:
                is_queried[query_slots[query_slots > 0]] = True
        source_batches = (
            tile.start + sources[block]
            for block in iter_block_slices(len(sources), 256)
        )
        entries = np.sort(
            np.concatenate(
                [
                    build_index_entries(batch, has_few_queries)
                    for batch in source_batches
                ]
            )
        )
        entries = entries[_is_group_start(entries)]
        group_starts = np.flatnonzero(_is_group_start(entries >> ROW_BITS))
        used_slots = (entries[group_starts] >> ROW_BITS).astype(np.intp)
        sizes[used_slots], starts[used_slots] = (
            np.diff(group_starts, append=len(entries)),
            group_starts,
        )
        postings = (entries & (1 << ROW_BITS) - 1) << SHARE_BITS
        for block, query_slots in zip(iter_block_slices(len(rows), 256), query_batches):
            query = rows[block]
            hit_counts = sizes.take(query_slots).astype(np.int32)
            is_frequent = (
                hit_counts > np.sort(hit_counts)[:, MIN_TRIGRAM_HITS - needed - 1, None]
            )
            hit_counts *= ~is_frequent & (hit_counts > is_source[query, None])
            exceeds_max_hits = hit_counts.sum(1, np.int32) > MAX_HITS
            hit_counts[exceeds_max_hits] = 0
            idx = np.flatnonzero(hit_counts > 0)
            hit_counts = hit_counts.take(idx)
            hits = np.repeat(hit_labels.take(idx), hit_counts)
            hits |= postings.take(
                concat_ranges(starts.take(query_slots.take(idx)), hit_counts)
            )
            row, candidate, scores = _find_frequent_pairs(hits)
            candidate += tile.start
            scores += (is_frequent * shares).sum(1, np.uint32)[row]
            is_valid = (
                (scores >= SHARE_SCALE)
                & (low[query[row]] <= candidate)
                & (candidate < high[query[row]])
            )
            needs_fallback[query] = exceeds_max_hits | (
                np.bincount(row[is_valid], minlength=len(query)) > MAX_CANDIDATES
            )
            pair_keys.append(
                (query[row] * n_rows + candidate)[
                    is_valid & ~needs_fallback[query[row]]
                ]
            )
        sizes[used_slots] = 0
    query, candidates = np.divmod(np.sort(np.concatenate(pair_keys)), n_rows)
    bounds = np.searchsorted(query, np.arange(n_rows + 1))
    return (
        needs_fallback & (low < high),
        candidates,
        bounds[:-1],
        bounds[1:] * ~needs_fallback,
    )


def _compute_trigram_shares(rule: PassageRule) -> np.ndarray:
    """Return each context trigram's scaled share of the matches needed by a segment covering it."""
    end = rule.reach + rule.sure_words
    lengths = (
        max(pos + 3, end) - min(pos, rule.reach) for pos in range(end + rule.reach - 2)
    )
    needed = (
        max(rule.intact_runs(3, min(length, rule.longest_piece)), 1)
        for length in lengths
    )
    return np.array([math.ceil(SHARE_SCALE / count) for count in needed], np.uint32)


def _find_frequent_pairs(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both rows and the summed shares of each pair with at least ``MIN_TRIGRAM_HITS`` hits."""
    hits.sort()
    pairs = hits >> SHARE_BITS
    shifted = pairs[MIN_TRIGRAM_HITS - 1 :]
    idx = np.flatnonzero(shifted == pairs[: len(shifted)])
    group_starts = np.flatnonzero(_is_group_start(pairs[idx]))
    sizes = np.diff(group_starts, append=len(idx)) + MIN_TRIGRAM_HITS - 1
    cumulative_shares = counts_to_offsets(
        hits[concat_ranges(idx[group_starts], sizes)] & SHARE_SCALE
    )[counts_to_offsets(sizes)]
    return *np.divmod(
        pairs[idx[group_starts]].astype(np.int64), 1 << ROW_BITS
    ), np.diff(cumulative_shares)


def _count_true_per_row(flags: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return (
        flags.view(np.uint8).sum(1, np.min_scalar_type(flags.shape[1])).astype(np.int64)
    )


def _is_group_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(values.shape, bool)
    is_start[..., 1:] = values[..., 1:] != values[..., :-1]
    return is_start


def _find_streak_candidates(
    contexts: np.ndarray,
    streak_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of candidate rows, and each row's start and end offsets into it.

    Removing a word from both texts cannot increase their edit distance. Without the repeated word,
    all runs of a streak have the same context, so one comparison covers all run pairs of two streaks.
    """
    sizes = np.bincount(streak_ids)
    rows = np.flatnonzero(low < high)
    bounds, (start, end) = counts_to_offsets(sizes), np.tile(
        [[len(sizes)], [0]], len(sizes)
    )
    np.minimum.at(start, streak_ids[rows], streak_ids[low[rows]])
    np.maximum.at(end, streak_ids[rows], streak_ids[high[rows] - 1] + 1)
    sides = [
        side[idx]
        for side, idx in zip(
            _split_contexts(contexts, rule), (bounds[:-1], bounds[1:] - 1)
        )
    ]
    repeated_word = contexts[bounds[:-1], rule.reach, None]
    length = sizes + rule.sure_words - 1
    word_counts = np.zeros((len(sizes), 256), np.int32)
    is_present = np.zeros((2, len(sizes), 256), bool)
    coverage_deltas = np.bincount(start[end > 0], minlength=len(sizes) + 1)
    coverage_deltas -= np.bincount(end[end > 0], minlength=len(sizes) + 1)
    active = np.flatnonzero(np.cumsum(coverage_deltas)[:-1] + end)
    for (has_word, side), block in product(
        zip(is_present, sides), iter_block_slices(len(active))
    ):
        idx = active[block]
        flat_idx = (np.arange(len(idx))[:, None] << 8 | side[idx] & 255)[side[idx] > 0]
        has_word[idx] = side_counts = np.bincount(
            flat_idx, minlength=len(idx) << 8
        ).reshape(-1, 256)
        word_counts[idx] += side_counts
    is_present[:, active, repeated_word[active, 0] & 255] = True
    word_counts[active, repeated_word[active, 0] & 255] += length[active]

    def filter_by_word_overlap() -> Iterator[Pairs]:
        needed = rule.intact_runs(1)
        for query in np.flatnonzero(end):
            codes = np.flatnonzero(word_counts[query])
            overlap = np.minimum(
                word_counts[start[query] : end[query], codes], word_counts[query, codes]
            ).sum(1)
            matches = start[query] + np.flatnonzero(overlap >= needed)
            if len(matches):
                yield np.full(len(matches), query), matches

    def filter_by_nearby_words() -> Iterator[Pairs]:
        for query, candidate in _batch_pairs(filter_by_word_overlap()):
            shared_masks = (
                has_word.take(candidate << 8 | side[query].T & 255)
                for has_word, side in zip(is_present, sides)
            )
            min_edits = (
                np.where(side, _min_edits(side, 1), np.inf) for side in shared_masks
            )
            within_budget = _within_edit_budget(*min_edits, length[query], rule)
            yield query[within_budget], candidate[within_budget]

    def compute_edits(query: np.ndarray, candidate: np.ndarray) -> list[np.ndarray]:
        texts, sources = (
            np.concatenate([side[idx] for side in sides]) for idx in (query, candidate)
        )
        removed_word = repeated_word[np.tile(query, 2)]
        min_edits = _edits(
            _remove_word(texts, removed_word),
            _remove_word(sources, removed_word),
            rule,
            at_all=True,
        )
        min_edits = np.pad(min_edits, ((0, 0), (1, 0), (0, 0)))
        is_retained = (texts != removed_word).T
        return np.hsplit(
            min_edits[
                1 - is_retained, np.cumsum(is_retained, 0), np.arange(len(texts))
            ],
            2,
        )

    pair_keys = [np.zeros(0, np.int64)]
    for query, candidate in _batch_pairs(filter_by_nearby_words()):
        within_budget = _within_edit_budget(
            *compute_edits(query, candidate), length[query], rule
        )
        pair_keys.append(
            concat_ranges(
                query[within_budget] * len(streak_ids)
                + bounds[candidate[within_budget]],
                sizes[candidate[within_budget]],
            )
        )
    candidates = np.concatenate(pair_keys)
    limits = (
        np.searchsorted(candidates, streak_ids * len(streak_ids) + limit)
        for limit in (low, high)
    )
    return candidates % len(streak_ids), *limits


def _remove_word(sides: np.ndarray, word: np.ndarray) -> np.ndarray:
    order = np.argsort(sides == word, axis=1, kind="stable")
    return np.take_along_axis(sides * (sides != word), order, 1)


def _generate_candidate_pairs(
    bigrams: np.ndarray,
    rows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    needed: int,
) -> Iterator[Pairs]:
    """Pair each row with the rows in its range, pruning long ranges with an inverted bigram index."""
    is_short = high - low <= UNINDEXED_ROWS
    yield np.repeat(rows[is_short], (high - low)[is_short]), concat_ranges(
        low[is_short], (high - low)[is_short]
    )
    rows = rows[~is_short]
    low = low[~is_short]
    high = high[~is_short]
    for start in np.unique(low):
        query = rows[low == start]
        ends = high[low == start]
        tile = bigrams[start : ends.max()]
        postings = np.argsort(tile.ravel(), kind="stable") // tile.shape[1]
        sizes = np.bincount(tile.ravel(), minlength=1 << 16)
        bounds = counts_to_offsets(sizes)
        # Count frequent bigrams with a matrix product, which is faster than scanning their postings.
        is_frequent = sizes > 4 + len(tile) // 32
        column = np.cumsum(is_frequent) * is_frequent
        sizes = sizes * ~is_frequent
        incidence = np.zeros((is_frequent.sum() + 1, len(tile)), np.float32)
        incidence[column[tile], np.arange(len(tile))[:, None]] = is_frequent[tile]
        for block in iter_block_slices(len(query), 32 * TILE_ROWS // len(tile)):
            query_bigrams = bigrams[query[block]]
            posting_sizes = sizes[query_bigrams]
            frequent_counts = np.zeros((len(query_bigrams), len(incidence)), np.float32)
            np.add.at(
                frequent_counts,
                (np.arange(len(query_bigrams))[:, None], column[query_bigrams]),
                np.float32(1),
            )
            flat_idx = np.repeat(
                np.arange(len(query_bigrams)) * len(tile), posting_sizes.sum(1)
            )
            flat_idx += postings[
                concat_ranges(bounds[query_bigrams.ravel()], posting_sizes.ravel())
            ]
            overlap = np.bincount(
                flat_idx, minlength=len(query_bigrams) * len(tile)
            ).reshape(len(query_bigrams), -1)
            row, candidate = np.nonzero(overlap >= needed - frequent_counts @ incidence)
            in_range = start + candidate < ends[block][row]
            yield query[block][row[in_range]], start + candidate[in_range]


def _filter_by_bigram_overlap(
    bigrams: np.ndarray, pairs: Iterator[Pairs], rule: PassageRule
) -> Iterator[Pairs]:
    """Keep the pairs whose candidate row contains enough of the bigrams near the query row's run."""
    needed = rule.intact_runs(2)
    right_start = rule.reach + rule.sure_words - 1
    has_bigram = np.zeros(FLAGGED_ROWS << 16, bool)
    for batch in _batch_pairs(pairs, FILTER_ROWS):
        # Sort by candidate so its bigrams are flagged once for all the rows that look them up.
        query, candidate = batch[:, np.argsort(batch[1], kind="stable")]
        bounds = np.append(
            np.flatnonzero(is_start := _is_group_start(candidate)), len(candidate)
        )
        offsets = ((np.cumsum(is_start) - 1) % FLAGGED_ROWS << 16).astype(np.uint32)[
            :, None
        ]
        is_shared = np.empty((len(query), bigrams.shape[1]), bool)
        for block in iter_block_slices(len(bounds) - 1, FLAGGED_ROWS):
            *group_starts, end = bounds[block.start : block.stop + 1].tolist()
            slots = (
                (bigrams.take(candidate[group_starts], 0) + offsets[group_starts])
                .astype(np.intp)
                .ravel()
            )
            has_bigram[slots] = True
            for start in range(group_starts[0], end, 256):
                chunk = slice(start, min(start + 256, end))
                has_bigram.take(
                    bigrams.take(query[chunk], 0) + offsets[chunk],
                    out=is_shared[chunk],
                    mode="wrap",
                )
            has_bigram[slots] = False
        is_valid = _count_true_per_row(is_shared) >= needed
        sides = (
            is_shared[is_valid, rule.reach - 1 :: -1],
            is_shared[is_valid, right_start:],
        )
        min_edits = (_min_edits(side.T, 2) for side in sides)
        is_valid[is_valid] = _within_edit_budget(*min_edits, rule.sure_words, rule)
        yield query[is_valid], candidate[is_valid]


def _batch_pairs(
    pairs: Iterator[Pairs], size: int = BLOCK_ROWS
) -> Iterator[np.ndarray]:
    buffer = np.zeros((2, 0), np.int64)
    for chunk in pairs:
        buffer = np.concatenate([buffer, chunk], axis=1)
        while buffer.shape[1] >= size:
            yield buffer[:, :size]
            buffer = buffer[:, size:]
    if buffer.size:
        yield buffer


def _split_contexts(contexts: np.ndarray, rule: PassageRule) -> Pairs:
    """Return the words before and after each run, both ordered outward from the run."""
    return (
        contexts[:, rule.reach - 1 :: -1],
        contexts[:, rule.reach + rule.sure_words :],
    )


def _edits(
    texts: np.ndarray, sources: np.ndarray, rule: PassageRule, at_all: bool = False
) -> np.ndarray:
    """Compute the minimum edit distance for each text prefix, requiring its last word to match.

    With ``at_all``, also return the minimum without that requirement. A word found only in the
    source also lengthens the segment, so it costs less than one edit. The cost matrix is filled by
    antidiagonals, whose cells are independent of each other.
    """
    max_edits, cost_scale = rule.most_edits, 5
    cutoff = cost_scale * (max_edits + 1)
    dtype = np.min_scalar_type(cutoff + 2 * cost_scale * (PRUNE_WORDS + 1))
    skip_cost, edit_cost = (
        np.array(cost, dtype)
        for cost in (int(rule.min_identity * cost_scale), cost_scale)
    )
    length = texts.shape[1]
    active = np.arange(len(texts))
    texts = texts.T.copy()
    reversed_sources = np.ones((length + max_edits, len(active)), sources.dtype)
    reversed_sources[max_edits:] = (sources + (sources == 0)).T[::-1]
    # Row ``x`` of ``costs`` covers ``x`` words of the text and ``antidiag - x`` of the source.
    prev2, prev, costs = np.full((3, length + 2, len(active)), cutoff, dtype)
    min_costs, result = np.full((2, 1 + at_all, length + 1, len(active)), cutoff, dtype)
    prev[0], columns = 0, slice(None)
    for antidiag in range(1, 2 * length + max_edits + 1):
        low = max((antidiag - max_edits + 1) // 2, 0)
        high = min((antidiag + max_edits) // 2, antidiag, length) + 1
        np.add(prev[low:high], skip_cost, out=costs[low:high])
        costs[low - 1], low = cutoff, max(low, 1)
        cells = costs[low:high]
        np.minimum(cells, prev[low - 1 : high - 1] + edit_cost, out=cells)
        end = min(high, antidiag)
        shift = len(reversed_sources) - antidiag
        is_mismatch = (
            texts[low - 1 : end - 1] != reversed_sources[shift + low : shift + end]
        )
        mismatch_bits = np.negative(is_mismatch.view(np.uint8), dtype=dtype)
        diagonal = prev2[low - 1 : end - 1]
        inner = costs[low:end]
        match_costs = min_costs[0, low:end]
        np.minimum(match_costs, diagonal | mismatch_bits, out=match_costs)
        np.minimum(inner, diagonal + (mismatch_bits & edit_cost), out=inner)
        if at_all:
            np.minimum(min_costs[1, low:high], cells, out=min_costs[1, low:high])
        prev2, prev, costs = prev, costs, prev2
        if antidiag % (2 * PRUNE_WORDS) == 0:
            recent = prev2[low - 1 : high], prev[low - 1 : high]
            for table in recent:
                np.minimum(table, np.full_like(table, cutoff), out=table)
            # Costs never decrease, so prune the pairs that have reached the cutoff.
            remaining = np.flatnonzero(np.minimum(*recent).min(0) < cutoff)
            if not len(remaining):
                break
            if 3 * len(remaining) <= len(active):
                result[:, :high, columns] = min_costs[:, :high]
                columns = active = active[remaining]
                tables = texts, reversed_sources, prev2, prev, costs, min_costs
                texts, reversed_sources, prev2, prev, costs, min_costs = (
                    t.take(remaining, -1) for t in tables
                )
    result[:, :high, columns] = min_costs[:, :high]
    return np.where(
        result[:, 1:] < cutoff, result[:, 1:] / np.float32(cost_scale), np.inf
    )


def _accumulate_in_place(ufunc: np.ufunc, table: np.ndarray) -> np.ndarray:
    """Compute ``ufunc.accumulate`` along axis 0 in place. Operating on whole rows is much faster."""
    for prev_row, row in pairwise(table):
        ufunc(prev_row, row, out=row)
    return table


def _min_edits(is_intact: np.ndarray, width: int) -> np.ndarray:
    """Return a running lower bound on edits down each column, from its broken ``width``-word runs."""
    broken = (
        (~is_intact)
        .view(np.uint8)
        .astype(np.min_scalar_type(len(is_intact)), order="C")
    )
    return _accumulate_in_place(np.add, broken) / np.float32(width)


def _within_edit_budget(
    left: np.ndarray,
    right: np.ndarray,
    anchor_length: np.ndarray | int,
    rule: PassageRule,
) -> np.ndarray:
    """Check per column whether the cumulative edits on each side of the anchor allow a valid segment."""
    lengths, max_edit_rate = np.arange(len(left) + 1)[:, None], 1 - rule.min_identity
    left_slack, right_slack = slack = np.zeros(
        (2, len(lengths), left.shape[1]), np.float32
    )
    for side, edits in zip(slack, (left, right)):
        np.subtract(
            (max_edit_rate * lengths[1:]).astype(np.float32), edits, out=side[1:]
        )
    # Once one side reaches ``min_words``, the other side can have any length.
    if len(lengths) > rule.min_words:
        slack[:, rule.min_words] = slack[:, rule.min_words :].max(1)
        lengths, left_slack, right_slack = (
            table[: rule.min_words + 1] for table in (lengths, left_slack, right_slack)
        )
    _accumulate_in_place(np.maximum, right_slack[::-1])
    min_right_length = np.maximum(rule.min_words - anchor_length - lengths, 0)
    left_slack += (
        np.take_along_axis(right_slack, min_right_length, 0)
        if np.ndim(anchor_length)
        else right_slack[min_right_length[:, 0]]
    )
    return left_slack.max(0) + max_edit_rate * anchor_length >= -_TOLERANCE
