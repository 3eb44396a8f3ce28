"""Test the toxicity classifier chain on synthetic texts with fake insults and on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.llm import queries
from terrace.llm.linear import SparseMatrix
from terrace.llm.toxicity import (
    ChainTrainingConfig,
    fit_chain,
    sample_labelled_examples,
    predict_out_of_fold,
    with_categories,
)
from terrace.plans.inputs import read_input
from tests.llm.made_up_texts import DOCS_SCHEMA, generate_words
from tests.support import assert_same_rows, get_data_dir

CATEGORIES = ["rude", "menacing", "toxic"]


@pytest.fixture(scope="module")
def labelled(frame):
    rng, rows = random.Random(4), []
    for doc_id in range(900):
        is_rude = rng.random() < 0.2
        is_menacing = rng.random() < 0.15
        words = (
            generate_words(rng, 80)
            + ["Grumpf!"] * 3 * is_rude
            + ["zonk"] * 2 * is_menacing
        )
        text = " ".join(rng.sample(words, len(words)))
        rows.append(
            (doc_id, text, int(is_rude), int(is_menacing), int(is_rude or is_menacing))
        )
    return frame(f"{DOCS_SCHEMA}, rude int, menacing int, toxic int", *rows)


def test_chain_learns_each_category_and_uses_earlier_predictions(labelled):
    chain = fit_chain(labelled.filter("doc_id < 600"), CATEGORIES)
    is_misclassified = " OR ".join(
        f"int(p_{name} >= 0.5) != {name}" for name in CATEGORIES
    )
    assert (
        chain.score(labelled.filter("doc_id >= 600")).filter(is_misclassified).count()
        <= 3
    )
    *_, rude_weight, menacing_weight, _ = chain.links["toxic"].weights
    assert rude_weight > 0.5 and menacing_weight > 0.5


def test_out_of_fold_predictions_do_not_leak_labels():
    row_ids = np.arange(40)
    features = SparseMatrix(row_ids, row_ids // 20, np.ones(40), (40, 2))
    labels, fold_ids = row_ids < 20, row_ids % 4
    flipped_labels = np.where(fold_ids == 0, ~labels, labels)
    probs, flipped_probs = (
        predict_out_of_fold(features, [], y, fold_ids, ChainTrainingConfig())
        for y in (labels, flipped_labels)
    )
    assert (probs == flipped_probs)[fold_ids == 0].all() and (probs != flipped_probs)[
        fold_ids != 0
    ].all()


@pytest.mark.parametrize("bound", [dict(max_examples=0), dict(max_bytes=10)])
def test_flags_nothing_when_sample_limits_exclude_all_examples(labelled, bound):
    chain = fit_chain(labelled, CATEGORIES, ChainTrainingConfig(**bound))
    assert chain.score(labelled).agg(F.max("p_toxic")).first()[0] < 1e-9


def test_lexicon_categorizes_only_toxic_documents(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        (1, "GRUMPF, you"),
        (2, "grumpf"),
        (3, None),
        (4, "zonk"),
        (None, "zonk"),
    )
    labels_df = frame(
        "doc_id bigint, toxic int", (1, 1), (2, 0), (3, 1), (4, None), (None, 1)
    )
    lexicon = {"rude": ["grumpf"], "menacing": ["zonk"]}
    categorized_df = with_categories(
        sample_labelled_examples(docs_df, labels_df), lexicon
    )
    flags_df = categorized_df.select("doc_id", *CATEGORIES)
    assert_same_rows(flags_df, [(1, 1, 0, 1), (2, 0, 0, 0), (3, 0, 0, 1)])


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    labels_df = read_input(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01
