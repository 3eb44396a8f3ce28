"""Test boilerplate line removal and text statistics on synthetic pages."""

import re

import pytest

from terrace.llm import queries, queries_sql
from terrace.llm.boilerplate import BoilerplateThresholds, remove_frequent_lines
from terrace.llm.text_stats import STAT_COLUMNS, with_text_stats
from tests.llm.made_up_texts import DOCS_SCHEMA, DOCS_WITH_SOURCE_SCHEMA
from tests.support import assert_same_rows, get_physical_plan, run_duckdb_sql

STRICT_LIMITS = BoilerplateThresholds(always_allowed=2, min_kept_letters=5)


def test_removes_lines_by_per_host_document_frequency(frame):
    rows = [
        (1, "Page 1 of 9\nthe first story is long\n\n42", "a"),
        (2, "a second story told at length\npage 2 of 9!\nPAGE  3 OF 9", "a"),
        (3, "Page 4 of 9\ntiny", "a"),
        (4, "Page 5 of 9\nPage 6 of 9\nPage 7 of 9\n42", "b"),
        *[(5, "Page 8 of 9\n42", "b")] * 3,
        *[(doc_id, "menu", None) for doc_id in (6, 7, None)],
    ]
    cleaned = remove_frequent_lines(
        frame(DOCS_WITH_SOURCE_SCHEMA, *rows), limits=STRICT_LIMITS
    )
    assert_same_rows(
        cleaned,
        [
            (1, "the first story is long\n\n42", "a", 1, False),
            (2, "a second story told at length", "a", 2, False),
            (3, "tiny", "a", 1, True),
            *[(*row, 0, False) for row in rows[3:7]],
            *[(doc_id, "", None, 1, True) for doc_id in (6, 7, None)],
        ],
    )


@pytest.mark.parametrize(
    "limits, removed",
    [(BoilerplateThresholds(0.1), 0), (BoilerplateThresholds(0.1, 3, 9), 10)],
)
def test_frequency_threshold_scales_with_host_size_up_to_cap(frame, limits, removed):
    docs = frame(
        DOCS_WITH_SOURCE_SCHEMA,
        *[(i, "footer" if i < 10 else "x" * i, "a") for i in range(100)]
    )
    cleaned = remove_frequent_lines(docs, limits=limits)
    assert cleaned.where("n_removed_lines > 0").count() == removed


def test_overlapping_repeats_count_each_word_once(frame):
    docs = frame(
        DOCS_SCHEMA,
        (1, "a a a a"),
        (2, "a b c <é> a b c\n \n \nA b c\nA b c"),
        (3, None),
    )
    stats = with_text_stats(docs).select("doc_id", *STAT_COLUMNS)
    assert_same_rows(
        stats, [(1, 4, 4, 0, 0, 4), (2, 13, 15, 2, 1, 12), (3, 0, 0, 0, 0, 0)]
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
def test_line_quality_matches_reference_sql_without_python_udfs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = queries.line_quality(spark, data_dir)
    assert_same_rows(actual, run_duckdb_sql(queries_sql.LINE_QUALITY_SQL, data_dir))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(actual))
