"""Test source mixing against reference queueing and budget allocation, on synthetic documents."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from terrace.llm import queries
from terrace.llm.mixing import mix_sources
from terrace.session import settings
from tests.llm.made_up_texts import DOCS_WITH_SOURCE_SCHEMA
from tests.support import AT_SCALE_CONF, assert_same_rows, count_shuffles

SOURCES = ["", "B", "a", "a1", "é", "😀", None]
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def docs(frame):
    rng = random.Random(6)
    sources = rng.choices(SOURCES, weights=[1, 2, 12, 6, 1, 3, 4], k=700)
    rows = [
        (i, "w " * rng.randint(0, MAX_DOC_LENGTH), source)
        for i, source in enumerate(sources)
    ]
    return frame(DOCS_WITH_SOURCE_SCHEMA, *rows)


@pytest.fixture(scope="module")
def mix(docs):
    return queries.build_training_mix(docs)


def reference_source_allocations(sizes):
    weights, capped = dict(zip(SOURCES, cycle([5, 2, 1]))), {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        budget_per_weight = (
            1.5 * sizes.total() - sum(capped.values())
        ) / uncapped_weight
        targets = {
            source: weight * budget_per_weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 2 * size
            for source, size in sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_sampled_sizes_are_close_to_redistributed_targets(mix):
    rows = mix.accounts().collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_source_allocations(sizes)
    assert (
        len(rows) == 700
        and 0 <= 1.5 * sizes.total() - sampled_sizes.total() < MAX_DOC_LENGTH
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        assert abs(sampled_sizes[row.source] - row.target) <= 2 * MAX_DOC_LENGTH


def test_documents_are_ordered_by_virtual_finish_time(mix):
    targets = mix.members.select("row", "target", "flow.source")
    queue = mix.queue.join(targets, "row").orderBy("position").collect()
    cumulative_sizes = Counter()
    for entry in queue:
        cumulative_sizes[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            cumulative_sizes[entry.source] / entry.target
        )
    assert [entry.finish for entry in queue] == sorted(entry.finish for entry in queue)
    assert [entry.position for entry in queue] == [
        0,
        *accumulate(e.size for e in queue[:-1]),
    ]
    a1_order = [
        (entry.epoch, entry.document.page.doc_id)
        for entry in queue
        if entry.source == "a1"
    ]
    assert [epoch for epoch, _ in a1_order] == sorted(
        epoch for epoch, _ in a1_order
    ) and a1_order != sorted(a1_order)


def test_mix_matches_reported_usage_regardless_of_partitioning(spark, docs, mix):
    with settings(spark, AT_SCALE_CONF):
        repartitioned_mix = queries.build_training_mix(docs.repartition(3)).documents(
            docs
        )
        assert count_shuffles(repartitioned_mix) == 2
    assert_same_rows(repartitioned_mix, mix.documents(docs))
    expected_counts = (
        mix.accounts()
        .filter("taken > 0")
        .selectExpr("doc_id", "taken DIV size AS count")
    )
    assert_same_rows(repartitioned_mix.groupBy("doc_id").count(), expected_counts)


def test_counts_duplicate_rows_and_skips_sources_with_zero_or_missing_weight(frame):
    docs = frame(
        DOCS_WITH_SOURCE_SCHEMA,
        *[(1, "a b", "kept")] * 3,
        (2, "c d", "zero"),
        (3, "e f", "unlisted")
    )
    weights = frame(
        "source string, weight int", ("kept", 1), ("kept", None), ("zero", 0)
    )
    allocations = (
        mix_sources(docs, weights, budget=5.0)
        .accounts()
        .select("doc_id", "target", "taken")
    )
    assert_same_rows(allocations, [*[(1, 6.0, 2)] * 3, (2, 0.0, 0), (3, 0.0, 0)])
