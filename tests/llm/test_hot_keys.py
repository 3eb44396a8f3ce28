"""Test skew handling when one source, row, text, line or word dominates a synthetic corpus."""

import random

import pytest
from pyspark.sql import functions as F

from terrace.llm.boilerplate import remove_frequent_lines
from terrace.llm.chosen_path import ChosenPath
from terrace.llm.exact_links import TilingConfig
from terrace.llm.likelihood import score_likelihood
from terrace.llm.near_duplicates import JaccardJoin, duplicate_classes
from terrace.llm.queries import build_training_mix
from terrace.session import settings
from tests.llm.made_up_texts import (
    DOCS_WITH_SOURCE_SCHEMA,
    replace_random_words,
    generate_words,
)
from tests.support import AT_SCALE_CONF, LARGE_JOIN_CONF, assert_same_rows

SMALL_TASK_JOIN = JaccardJoin(
    search=ChosenPath(task_limit=20), tiling=TilingConfig(texts=20)
)

OPERATORS = {
    "boilerplate": remove_frequent_lines,
    "mixing": lambda docs: build_training_mix(docs).accounts(),
    "near_duplicates": lambda docs: duplicate_classes(docs, SMALL_TASK_JOIN),
}

# These results are written directly from a join on the hot key, with one file per join task.
JOIN_OPERATORS = {
    "mixing": lambda docs: build_training_mix(docs).members,
    "near_duplicates": duplicate_classes,
}


@pytest.fixture(scope="module")
def docs(frame):
    rng = random.Random(21)
    duplicate, original, passage = (generate_words(rng, 120) for _ in range(3))
    menu = [f"\n{word}" for word in generate_words(rng, 30)]
    texts = [duplicate] * 40 + [
        replace_random_words(rng, original, 1) for _ in range(40)
    ]
    texts += [generate_words(rng, 100) + passage + menu for _ in range(40)]
    rows = [
        (i, " ".join(words), "hot" if i % 4 else None) for i, words in enumerate(texts)
    ]
    return frame(DOCS_WITH_SOURCE_SCHEMA, *rows).repartition(8, "doc_id")


@pytest.fixture
def crowds(spark, monkeypatch):
    """Record, for each join in the test, the maximum output row count per join key and partition."""
    dataframe_cls = type(spark.range(0))
    max_row_counts = []
    original_join = dataframe_cls.join

    def join_and_record_skew(df, other, on, how=None):
        joined = original_join(df, other, on, how)
        join_keys = (
            [on] if isinstance(on, str) else [key for key in on if key != "_salt"]
        )
        task_counts = joined.groupBy(*join_keys, F.spark_partition_id()).agg(
            F.count("*").alias("rows")
        )
        max_row_counts.append(task_counts.agg(F.max("rows")).first()[0] or 0)
        return joined

    monkeypatch.setattr(dataframe_cls, "join", join_and_record_skew)
    with settings(
        spark,
        AT_SCALE_CONF | LARGE_JOIN_CONF | {"spark.sql.files.minPartitionNum": "8"},
    ):
        yield max_row_counts


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_salting_does_not_change_results(spark, docs, operator):
    unsalted = operator(docs).toArrow()
    with settings(spark, AT_SCALE_CONF | LARGE_JOIN_CONF):
        assert_same_rows(operator(docs), unsalted)


@pytest.mark.parametrize("joined", JOIN_OPERATORS.values(), ids=JOIN_OPERATORS)
def test_duplicates_from_one_source_are_spread_across_tasks(spark, joined):
    duplicates = spark.range(0, 800, 1, 8).selectExpr(
        "id AS doc_id", "'a b' AS text", "'a' AS source"
    )
    with settings(
        spark,
        AT_SCALE_CONF | LARGE_JOIN_CONF | {"spark.sql.files.minPartitionNum": "8"},
    ):
        task_counts = joined(duplicates).groupBy(F.input_file_name()).count()
        assert task_counts.agg(F.max("count")).first()[0] <= 500


def test_join_on_frequent_long_word_is_spread_across_tasks(spark, crowds, subwords):
    docs = spark.range(0, 800, 1, 8).selectExpr(
        "id AS doc_id", "repeat('long', 10) AS text"
    )
    scored = score_likelihood(docs, subwords, iterations=0)
    assert scored.filter("n_tokens = 2 AND n_known = 2").count() == 800
    assert 0 < max(crowds) < 800


def test_join_on_duplicate_rows_is_spread_across_tasks(spark, crowds):
    columns = (
        "7L AS doc_id",
        "'a b' AS text",
        "'a' AS source",
        "'mine' AS _salt",
        "-1 AS epoch",
    )
    duplicates = spark.range(0, 800, 1, 8).selectExpr(*columns)
    mix = build_training_mix(duplicates).documents(duplicates)
    assert mix.columns == [*duplicates.columns, "position"]
    assert (
        mix.filter("_salt = 'mine' AND epoch > 0").select("position").distinct().count()
        == 1200
    )
    assert 0 < max(crowds) < 1200
