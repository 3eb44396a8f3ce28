"""Test the positive-unlabelled (PU) quality classifier on synthetic texts."""

import random

import numpy as np
import pytest

from terrace.llm import queries
from terrace.llm.quality import estimate_prior, fit_quality, minimize_risk
from terrace.plans.inputs import read_input
from tests.llm.made_up_texts import DOCS_SCHEMA, generate_words, generate_sentences
from tests.support import assert_same_rows, count_shuffles

TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:5] for _ in range(20)),
)


@pytest.fixture(scope="module")
def corpus(frame):
    """Build a corpus of 700 prose documents (IDs below 700) and 300 low-quality documents."""
    rng = random.Random(1)
    texts = [generate_sentences(rng, rng.randint(30, 200)) for _ in range(700)]
    texts += [
        rng.choice(TEXT_CORRUPTIONS)(generate_words(rng, 100)) for _ in range(300)
    ]
    return frame(DOCS_SCHEMA, *enumerate(texts))


def test_rejects_low_quality_documents_without_negative_labels(corpus):
    model = fit_quality(corpus, corpus.filter("doc_id < 250"))
    assert model.prior == pytest.approx(0.7, abs=0.05)
    predictions_df = model.score(corpus).select("doc_id", "predicted")
    assert_same_rows(
        predictions_df, [(doc_id, int(doc_id < 700)) for doc_id in range(1000)]
    )
    assert_same_rows(model.keep_good(corpus), corpus.filter("doc_id < 700"))
    assert count_shuffles(predictions_df) == 0


def test_keeps_all_documents_in_clean_corpus(corpus):
    clean_df = corpus.filter("doc_id < 700")
    assert (
        fit_quality(clean_df, clean_df.filter("doc_id < 250"))
        .keep_good(clean_df)
        .count()
        == 700
    )


def test_keeps_all_documents_without_positive_examples(corpus, frame):
    model = fit_quality(corpus, frame("doc_id bigint", (None,), (-1,)))
    assert model.keep_good(corpus).count() == 1000


@pytest.mark.parametrize("prior", [0.2, 0.9])
def test_recovers_prior_from_overlapping_classes(prior):
    pos_dist = np.tile([0.6, 0.3, 0.1, 0.0], 2)
    neg_dist = np.tile([0.0, 0.1, 0.3, 0.6], 2)
    features = np.tile(np.eye(4), (2, 1))
    fold_ids = np.repeat([0, 1], 4)
    unlabelled = 50_000 * (prior * pos_dist + (1 - prior) * neg_dist)
    assert estimate_prior(
        features, 20_000 * pos_dist, unlabelled, fold_ids
    ) == pytest.approx(prior, abs=0.02)


def test_negative_class_risk_is_clamped_at_zero():
    features = np.array([[1.0, 1.0], [1.0, 0.0]])
    positive = np.array([10, 0])
    unlabelled = np.array([50, 50])
    prior = 0.7
    weights = minimize_risk(features, positive, unlabelled, prior, penalty=0)
    negative_loss_weights = unlabelled / 100 - prior * positive / 10
    assert negative_loss_weights @ np.logaddexp(0, features @ weights) == pytest.approx(
        0, abs=0.02
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_tables):
    docs_df, labels_df = (
        read_input(spark, sample_tables, name) for name in ("documents", "labels")
    )
    scored_df = (
        queries.quality_scores(spark, sample_tables)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert scored_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97

    flip_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    flipped_df = labels_df.selectExpr("doc_id", flip_expr)
    models = [
        queries.train_quality_model(docs_df, df) for df in (labels_df, flipped_df)
    ]
    assert (models[0].weights == models[1].weights).all()
