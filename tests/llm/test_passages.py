"""Test match chaining against brute force and passage deduplication on synthetic documents."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from terrace.llm import partners, runs, workspace
from terrace.llm.chaining import (
    GAP_COST,
    Match,
    compute_chain_scores,
    edit_distance,
    find_fuzzy_passages,
)
from terrace.llm.passages import remove_repeated_passages
from terrace.llm.seeds import PassageRule, compare_excerpts
from terrace.sources.parquet import write_new
from tests.llm.made_up_texts import DOCS_SCHEMA, generate_words

SHORT_SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


@given(SHORT_SEQUENCES, SHORT_SEQUENCES)
def test_edit_distance_matches_full_dp_table(first, second):
    row = list(range(len(second) + 1))
    for x, word in enumerate(first, start=1):
        prev_row, row = row, [x]
        for y, other in enumerate(second):
            row.append(
                min(prev_row[y] + (word != other), prev_row[y + 1] + 1, row[y] + 1)
            )
    assert edit_distance(first, second) == row[-1]


@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 60), st.integers(1, 12))))
def test_chain_scores_match_brute_force(match_specs):
    matches, x = [], 0
    for gap, y, length in match_specs:
        matches.append(Match(x + gap, y, length))
        x += gap + length
    best_scores = []
    for current in matches:
        candidate_scores = [
            score
            - GAP_COST * (current.x + current.y - prev.x - prev.y - 2 * prev.length)
            for score, prev in zip(best_scores, matches)
            if prev.y + prev.length <= current.y
        ]
        best_scores.append(current.length + max([0, *candidate_scores]))
    assert compute_chain_scores(matches)[0] == best_scores


def test_finds_high_identity_segment_in_poorly_aligned_chain():
    source = list(range(300))
    text = [word if word < 60 or word % 6 > 1 else -1 for word in source]
    (passage,) = find_fuzzy_passages(text, source, min_words=50, min_identity=0.9)
    assert passage.start == 0 and passage.end >= 60 and passage.identity >= 0.9


def test_removes_duplicate_passages_from_all_but_first_document(frame):
    rng = random.Random(2)
    shared = generate_words(rng, 120)
    unique = [[f"{i}{w}" for w in generate_words(rng, 200)] for i in range(9)]
    fuzzy = [*shared[:30], "new", *shared[30:60], *shared[62:90], "other", *shared[91:]]
    texts = {
        1: unique[1] + shared + unique[0],
        2: unique[2] + [word.replace("a", "A") for word in shared] + ["énd"],
        3: fuzzy + unique[3],
        4: unique[4] + shared[:49],
        5: shared[:50] + unique[5] + shared[:50],
        6: unique[6] + unique[6],
        7: ["echo"] * 80,
        8: unique[8] + ["echo"] * 60,
        None: shared,
    }
    docs = frame(
        DOCS_SCHEMA, *[(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    actual = {row.doc_id: row for row in remove_repeated_passages(docs).collect()}
    expected = texts | {
        2: [*unique[2], "énd"],
        3: unique[3],
        5: unique[5],
        8: unique[8],
        None: [],
    }
    assert {doc_id: row.text.split() for doc_id, row in actual.items()} == expected
    assert all(
        row.n_removed_words == len(texts[doc_id]) - len(expected[doc_id])
        for doc_id, row in actual.items()
    )
    assert {doc_id for doc_id, row in actual.items() if not row.has_repeat} == {4, 6}
    assert list(map(tuple, actual[3].passages)) == [
        (0, 119, 1, 200, pytest.approx(1 - 4 / 120))
    ]


def test_removes_every_word_of_exact_duplicate_passages(frame):
    rng = random.Random(3)
    passages = [generate_words(rng, rng.randint(50, 90)) for _ in range(25)]
    texts = [
        generate_words(rng, rng.randint(0, 300))
        + rng.choice(passages)
        + generate_words(rng, rng.randint(0, 30))
        for _ in range(80)
    ]
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    seen = set()
    for words, row in zip(texts, cleaned.orderBy("doc_id").collect(), strict=True):
        windows = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        duplicate_positions = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(50)
        }
        assert {
            i for span in row.passages for i in range(span.start, span.end)
        } == duplicate_positions
        seen.update(windows)


def _copy_with_edits(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, deletions or insertions."""
    positions = set(rng.sample(range(len(words)), num_edits))
    replacements = {
        i: rng.choice([[f"edit{i}"], [], [f"edit{i}", words[i]]]) for i in positions
    }
    return [
        new_word
        for i, word in enumerate(words)
        for new_word in replacements.get(i, [word])
    ]


def _has_matching_passage(text: list[str], source: list[str]) -> bool:
    """Check by brute force whether a span of 50+ words with matching endpoints has at least 80% identity."""
    anchors = [
        (x, y)
        for x, word in enumerate(text)
        for y, other in enumerate(source)
        if word == other
    ]
    return any(
        5 * edit_distance(text[x : u + 1], source[y : v + 1]) <= max(u - x, v - y) + 1
        for x, y in anchors
        for u, v in anchors
        if u - x >= 49 and v > y
    )


def test_fuzzy_passage_detection_matches_brute_force(frame):
    rng, texts = random.Random(6), []
    for length, edit_percent, _ in product(
        (50, 55, 60, 80, 100), (5, 10, 15, 20, 25), range(8)
    ):
        passage = generate_words(rng, length)
        for words in (
            passage,
            _copy_with_edits(rng, passage, length * edit_percent // 100),
        ):
            texts.append(
                generate_words(rng, rng.randint(0, 30))
                + words
                + generate_words(rng, 10)
            )
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    expected = {
        i
        for i in range(1, len(texts), 2)
        if _has_matching_passage(texts[i], texts[i - 1])
    }
    assert 100 < len(expected) < 200
    assert {
        row.doc_id for row in cleaned.filter("n_removed_words > 0").collect()
    } == expected


def test_detects_passages_with_evenly_spaced_edits(frame):
    rng, texts = random.Random(7), []
    for edit_interval, length in product((5, 6, 8), (59, 119, 599)):
        # Synthetic data: a copy with no eight consecutive words left unchanged.
        passage = generate_words(rng, length)
        texts += [
            passage,
            [
                word if i % edit_interval else "edit"
                for i, word in enumerate(passage, 1)
            ],
        ]
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    actual = [
        (row.has_repeat, row.text.split())
        for row in cleaned.orderBy("doc_id").collect()
    ]
    assert actual == [(True, [] if i % 2 else words) for i, words in enumerate(texts)]


def test_guaranteed_exact_match_length_is_derived_from_min_length_and_identity():
    rules = [PassageRule(min_identity=identity) for identity in (0.7, 0.8, 0.9, 1.0)]
    assert [rule.sure_words for rule in rules] == [3, 4, 8, 50]


def test_detects_passage_whose_seeds_first_occur_in_snippets(frame):
    passage = generate_words(random.Random(4), 70)
    texts = [
        passage[:45] + ["a"] * 9,
        ["b"] * 9 + passage[25:],
        ["c", *passage, "c"],
        ["d", *passage, "d"],
    ]
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    (row,) = cleaned.filter("n_removed_words > 0").collect()
    assert (row.doc_id, row.text, tuple(row.passages[0])) == (
        3,
        "d  d",
        (1, 71, 2, 1, 1.0),
    )


def test_detects_edited_passage_whose_seeds_first_occur_in_snippets(frame):
    # Synthetic data: snippets just below the minimum length, and a copy with one word changed.
    passage = [
        f"{word}{i}" for i, word in enumerate(generate_words(random.Random(4), 70))
    ]
    snippets = [
        [f"own{i}", *passage[start : start + 49]]
        for i, start in enumerate([0, 10, 21] * 2)
    ]
    texts = [*snippets, passage, [*passage[:35], "changed", *passage[36:]]]
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    first, second = cleaned.filter("has_repeat").orderBy("doc_id").collect()
    assert (first.doc_id, first.n_removed_words, second.text) == (6, 0, "")
    assert list(map(tuple, second.passages)) == [(0, 70, 6, 0, pytest.approx(69 / 70))]


def test_removed_passage_can_be_source_of_later_duplicate(frame):
    # Synthetic data: each text is an edited copy of the previous one, diverging from the first.
    first = generate_words(random.Random(8), 77)
    second = [
        f"b{i}" if i % 8 == 6 and i > 40 else word for i, word in enumerate(first)
    ]
    third = [
        f"c{i}" if i % 8 in (3, 4, 5) and 40 < i < 76 else w
        for i, w in enumerate(second)
    ]
    texts = map(" ".join, (first, second, third))
    rows = (
        remove_repeated_passages(frame(DOCS_SCHEMA, *enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed_words for row in rows] == [0, 77, 77]


def test_repetitive_documents_share_no_window_after_deduplication(frame):
    rng = random.Random(5)
    rule = PassageRule(min_words=10, seed_words=3, stride=4)
    texts = [rng.choices("aab", k=rng.randint(0, 60)) for _ in range(60)]
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts))), rule
    )
    window_doc_counts = Counter()
    for words, row in zip(texts, cleaned.orderBy("doc_id").collect(), strict=True):
        for span in row.passages:
            words[span.start : span.end] = "-" * (span.end - span.start)
        window_doc_counts.update(
            {"".join(words[start : start + 10]) for start in range(len(words) - 9)}
        )
    assert {
        count for window, count in window_doc_counts.items() if "-" not in window
    } == {1}


def test_contexts_larger_than_input_are_shuffled_in_batches(frame, monkeypatch):
    # Synthetic data: pairs of texts that share at most four consecutive words.
    rng, texts, row_counts = random.Random(9), [], []
    for _ in range(6):
        passage = generate_words(rng, 59)
        edited = [word if i % 5 else "edit" for i, word in enumerate(passage, 1)]
        texts += [generate_words(rng, 30) + passage, edited + generate_words(rng, 30)]

    def write_and_count(df, path):
        written = write_new(df, path)
        if {"tried", "origin"} <= set(df.columns):
            row_counts.append(written.count())
        return written

    monkeypatch.setattr(workspace, "write_new", write_and_count)
    monkeypatch.setattr(runs, "LEAST_SWEEP_BYTES", 1, raising=False)
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    assert [row.n_removed_words for row in cleaned.orderBy("doc_id").collect()] == [
        0,
        59,
    ] * 6
    assert max(row_counts) < sum(row_counts) / 2


def test_detects_passage_containing_line_shared_by_thousands_of_documents(frame):
    # Synthetic data: apart from the common line, no copy shares four consecutive words with its source.
    rng = random.Random(10)
    common_line = generate_words(rng, 13)
    texts = [common_line + generate_words(rng, 40) for _ in range(2500)]
    source_ids = [20, 2047, 2048, 2499]
    for suffix in [texts[source_id][len(common_line) :] for source_id in source_ids]:
        texts.append(
            common_line + [word if i % 4 else "edit" for i, word in enumerate(suffix)]
        )
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    modified_rows = cleaned.filter("n_removed_words > 0").orderBy("doc_id").collect()
    assert [(row.text, row.passages[0].source_id) for row in modified_rows] == [
        ("", i) for i in source_ids
    ]


@pytest.fixture
def stored(monkeypatch):
    """Record the optimized plan, columns and row count of each table the operator materializes."""
    tables = []

    def write_and_record(df, path):
        written = write_new(df, path)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        tables.append((plan, set(df.columns), written.count()))
        return written

    monkeypatch.setattr(workspace, "write_new", write_and_record)
    return tables


def test_aligns_excerpts_once_and_materializes_only_repeated_seeds(frame, stored):
    # Synthetic data: one exact copy and one edited copy among unrelated texts.
    rng = random.Random(11)
    verbatim = generate_words(rng, 60)
    passage = generate_words(rng, 59)
    edited = [word if i % 5 else "edit" for i, word in enumerate(passage, 1)]
    texts = [
        verbatim,
        verbatim,
        passage,
        edited,
        *(generate_words(rng, 200) for _ in range(100)),
    ]
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    assert {row.doc_id for row in cleaned.filter("text = ''").collect()} == {1, 3}
    assert max(plan.count("ArrowEvalPython [compare(") for plan, _, _ in stored) == 1
    assert (
        0
        < max(
            row_count for _, columns, row_count in stored if columns >= {"seed", "low"}
        )
        < 30
    )


def test_shared_runs_are_materialized_in_bulk_and_rare_seeds_skip_join(frame, stored):
    # Synthetic data: a text, its ten-word lines in reverse order, and a copy of its prefix.
    rng = random.Random(14)
    lines = [generate_words(rng, 10) for _ in range(400)]
    texts = [sum(lines, []), sum(lines[::-1], []), sum(lines[:6], [])]
    cleaned = remove_repeated_passages(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    assert [row.n_removed_words for row in cleaned.orderBy("doc_id").collect()] == [
        0,
        0,
        60,
    ]
    assert (
        0
        < sum(row_count for _, columns, row_count in stored if "count" in columns)
        < len(lines)
    )
    assert (
        next(
            row_count
            for _, columns, row_count in stored
            if columns == {"seed", "first"}
        )
        == 0
    )


def test_hot_seed_is_paired_with_first_occurrence_in_another_partition(frame):
    passage = " ".join(generate_words(random.Random(15), 60))
    skewed_docs = frame(DOCS_SCHEMA, *[(i, passage) for i in range(1, 20)]).coalesce(1)
    cleaned = remove_repeated_passages(
        skewed_docs.union(frame(DOCS_SCHEMA, (0, passage), (None, passage)))
    )
    source_ids = {
        row.doc_id: [span.source_id for span in row.passages]
        for row in cleaned.collect()
    }
    assert source_ids == {0: [], None: [0]} | {i: [0] for i in range(1, 20)}


@pytest.mark.parametrize("vocabulary", [2, 4, 8, 1000])
def test_batched_excerpt_comparison_matches_per_pair_results(vocabulary):
    rng = random.Random(16)
    rule = PassageRule(min_words=10, seed_words=3, stride=4)
    words = [f"w{i}" for i in range(vocabulary)]
    sources = [rng.choices(words, k=rng.randint(0, 60)) for _ in range(300)]
    texts = [
        _copy_with_edits(rng, original, rng.randint(0, len(original) // 4))
        for original in sources
    ]
    excerpts = (pa.array(map(" ".join, side)) for side in (texts, sources))
    actual = compare_excerpts(*excerpts, pa.array([[0]] * len(texts)), rule).field(
        "passages"
    )
    for text, source, passages in zip(texts, sources, actual.to_pylist(), strict=True):
        assert list(
            find_fuzzy_passages(text, source, rule.min_words, rule.min_identity)
        ) == [
            (
                span["word"],
                span["word"] + span["length"],
                span["source_word"],
                span["identity"],
            )
            for span in passages
        ]


def test_duplicate_rows_with_string_ids_count_as_one_document_across_partitions(frame):
    passage = " ".join(generate_words(random.Random(12), 60))
    rows = [("b", passage), (None, passage), ("a", passage)] * 3
    cleaned = remove_repeated_passages(
        frame("doc_id string, text string", *rows).repartition(9)
    )
    actual = Counter(
        (row.doc_id, row.text, len(row.passages)) for row in cleaned.collect()
    )
    assert actual == {("a", passage, 0): 3, ("b", "", 1): 3, (None, "", 1): 3}


@pytest.mark.parametrize("identity", [0.6, 0.8, 0.98])
def test_prefix_edit_distances_match_full_dp_table(identity):
    rng = np.random.default_rng(13)
    rule = PassageRule(min_identity=identity)
    texts = rng.integers(2, 30, (12, rule.reach), np.uint16)
    shifted = np.stack([np.roll(text, i % 5 - 2) for i, text in enumerate(texts)])
    sources = shifted * (
        rng.random(texts.shape) >= np.linspace(0, 1, len(texts))[:, None]
    )
    actual = partners._edits(texts, sources, rule, at_all=True)
    skip_cost = int(5 * identity)
    max_edits = rule.most_edits
    for i, (text, source) in enumerate(zip(texts.tolist(), sources.tolist())):
        row = [
            y * skip_cost if y <= max_edits else np.inf for y in range(len(source) + 1)
        ]
        expected = []
        for x, word in enumerate(text, start=1):
            prev_row, row = row, [5 * x if x <= max_edits else np.inf]
            for y, other in enumerate(source):
                cost = min(
                    prev_row[y] + 5 * (word != other),
                    prev_row[y + 1] + 5,
                    row[y] + skip_cost,
                )
                row.append(cost if abs(y + 1 - x) <= max_edits else np.inf)
            match_costs = [
                cost for cost, other in zip(prev_row, source) if other == word
            ]
            expected.append((min(match_costs, default=np.inf) / 5, min(row) / 5))
        expected = np.array(expected).T
        np.testing.assert_allclose(
            actual[..., i], np.where(expected < max_edits + 1, expected, np.inf)
        )


def test_rejects_seeds_too_sparse_for_min_passage_length():
    with pytest.raises(ValueError):
        PassageRule(min_words=20)
