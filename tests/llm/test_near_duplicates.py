"""Test the Jaccard join against a brute-force all-pairs comparison of synthetic documents."""

import random

import pytest
from pyspark.sql import functions as F

from terrace.llm.chosen_path import ChosenPath
from terrace.llm.components import connected_components
from terrace.llm.exact_links import TilingConfig
from terrace.llm.near_duplicates import (
    JaccardJoin,
    duplicate_classes,
    remove_near_duplicates,
)
from terrace.llm.workspace import workspace
from tests.llm.made_up_texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import assert_same_rows

JOINS = {
    "whole": JaccardJoin(),
    "split_in_tasks": JaccardJoin(
        search=ChosenPath(bucket_limit=3), tiling=TilingConfig(texts=9)
    ),
    "split_by_shuffles": JaccardJoin(
        search=ChosenPath(task_limit=6), tiling=TilingConfig(shingles=900)
    ),
}


def brute_force_duplicate_clusters(texts):
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in map(words_of, texts)
    ]
    adjacency = [
        {
            j
            for j, other in enumerate(shingle_sets)
            if 5 * len(shingles & other) >= 4 * len(shingles | other) > 0
        }
        - {i}
        for i, shingles in enumerate(shingle_sets)
    ]
    cluster_ids = list(range(len(texts)))
    for _ in texts:
        cluster_ids = [
            min(cluster_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, cluster_ids[i], len(neighbors)) for i, neighbors in enumerate(adjacency)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate copies with varying edits, an edit chain, templated texts, exact duplicates and edge cases."""
    rng = random.Random(9)
    original = generate_words(rng, 200)
    template = generate_words(rng, 60)
    chain = [generate_words(rng, 150)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    corpus = [
        replace_random_words(rng, original, rng.choice([0, 1, 1, 2, 3, 5, 8]))
        for _ in range(70)
    ]
    corpus += chain + [template + generate_words(rng, 25) for _ in range(30)]
    corpus += [generate_words(rng, rng.randint(1, 80)) for _ in range(30)]
    corpus = [
        *map(" ".join, corpus),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "again " * 7,
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("join", JOINS.values(), ids=JOINS)
def test_clusters_and_link_counts_match_brute_force(frame, texts, join):
    clusters = duplicate_classes(frame(DOCS_SCHEMA, *enumerate(texts)), join)
    assert_same_rows(
        clusters.select("doc_id", "class_id", "n_links"),
        brute_force_duplicate_clusters(texts),
    )


@pytest.mark.parametrize("recall, least", [(0.9, 0.88), (0.999, 0.995)])
def test_meets_target_recall_for_pairs_at_similarity_threshold(frame, recall, least):
    rng, texts = random.Random(10), []
    for _ in range(1000):
        words = generate_words(rng, 54)
        texts += [" ".join(words), " ".join(words[:44])]
    join = JaccardJoin(search=ChosenPath(0.8, recall))
    clusters = duplicate_classes(frame(DOCS_SCHEMA, *enumerate(texts)), join)
    assert least <= clusters.agg(F.avg("n_links")).first()[0] <= 1


def test_keeps_one_row_per_cluster(frame):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (7, "a b"),
        (5, "other"),
        (8, ""),
        (9, ""),
    ]
    assert_same_rows(
        remove_near_duplicates(frame(DOCS_SCHEMA, *rows)), [rows[1], *rows[4:]]
    )


def test_path_and_star_graphs_each_form_one_connected_component(spark, frame):
    path = random.Random(11).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((950, node) for node in range(900, 950)),
        (500, 500),
    ]
    with workspace(spark, "test") as store:
        components = connected_components(frame("a bigint, b bigint", *edges), store)
        assert_same_rows(
            components,
            [(node, 0) for node in path] + [(node, 900) for node in range(900, 951)],
        )
