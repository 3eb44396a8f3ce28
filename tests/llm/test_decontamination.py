"""Test suffix array search against brute force and benchmark overlaps against SQL, on synthetic data."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from terrace.llm import queries, queries_sql
from terrace.llm.decontamination import OverlapRule, find_overlaps, remove_contaminated
from terrace.llm.suffix_array import SuffixArray
from tests.llm.made_up_texts import DOCS_SCHEMA, generate_words
from tests.support import assert_same_rows, run_duckdb_sql

ITEMS_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 2])),
    st.lists(st.integers(1, 2), min_size=1),
)
def test_suffix_array_search_finds_all_matches_of_every_length(tokens, pattern):
    index = SuffixArray(np.array([*tokens, 0]))
    matches = {
        (start, length, position)
        for length, *ranges in index.search(
            np.array([*pattern, -2]), np.arange(len(pattern))
        )
        for start, low, high in zip(*ranges)
        for position in index.order[low:high]
    }
    assert matches == {
        (start, length, position)
        for start in range(len(pattern))
        for length in range(1, len(pattern) - start + 1)
        for position in range(len(tokens))
        if tokens[position : position + length] == pattern[start : start + length]
    }


def test_reports_match_offsets_and_removes_documents_at_five_percent_overlap(frame):
    item_words = generate_words(random.Random(7), 30)
    texts = [
        ["other"] * 3 + item_words[5:25] + ["other"],
        item_words[:12],
        item_words[12:24],
        item_words[:13] + ["filler"] * 247,
        item_words[:13] + ["filler"] * 248,
    ]
    docs = frame(DOCS_SCHEMA, *enumerate(map(", ".join, texts)))
    benchmark = frame(ITEMS_SCHEMA, (7, " ".join(item_words).replace("a", "A")))
    matches = dict(find_overlaps(docs, benchmark).select("doc_id", "matches").collect())
    assert [list(map(tuple, matches[i])) for i in range(3)] == [
        [(3, 20, "7", 5)],
        [],
        [],
    ]
    assert_same_rows(
        remove_contaminated(docs, benchmark), docs.filter("doc_id IN (1, 2, 4)")
    )


def test_overlaps_are_independent_of_shard_and_block_size(frame):
    rng = random.Random(8)

    def generate_text(max_words):
        return " ".join(rng.choices("abc", k=rng.randint(0, max_words)))

    docs = frame(DOCS_SCHEMA, *[(i, generate_text(40)) for i in range(40)])
    benchmark = frame(
        ITEMS_SCHEMA, *[(i % 9 or None, generate_text(9)) for i in range(14)]
    )
    rules = OverlapRule(window=5), OverlapRule(window=5, shard_bytes=50, block_bytes=60)
    assert_same_rows(
        *(find_overlaps(docs, benchmark, rule).drop("matches") for rule in rules)
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
def test_benchmark_overlap_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_duckdb_sql(queries_sql.BENCHMARK_OVERLAP_SQL, data_dir)
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
    assert any(expected["contaminated"].to_pylist())
