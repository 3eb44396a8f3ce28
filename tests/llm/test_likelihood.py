"""Test the lattice against brute-force segmentation and document scores against reference sums."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.llm import queries
from terrace.llm.lattice import Lattice, Vocabulary
from terrace.llm.likelihood import score_likelihood
from terrace.plans.inputs import read_input
from tests.llm.made_up_texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_sentences,
    words_of,
)
from tests.support import assert_same_rows

TINY_VOCABULARY = Vocabulary.of(
    {
        piece.encode(): i + 1
        for i, piece in enumerate([" ", "a", "b", " a", "ab", "bab", "é", "aé"])
    }
)


def enumerate_segmentations(text_bytes):
    if not text_bytes:
        yield ()
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if text_bytes.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text_bytes[len(piece) :])
            )


def reference_unigram_scores(rows, is_training_doc):
    tokenized = [(doc_id, [*words_of(text), ""]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if is_training_doc(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


@given(st.lists(st.text("abéz", max_size=5), min_size=1, max_size=4))
def test_forward_backward_matches_brute_force_segmentation(words):
    marginals = []
    expected_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    for count, word in enumerate(words, start=1):
        segmentations = enumerate_segmentations(f" {word}".encode())
        path_probs = {
            path: TINY_VOCABULARY.probabilities[list(path)].prod()
            for path in segmentations
        }
        marginals.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            np.add.at(expected_counts, list(path), count * probability / marginals[-1])
    lattice = Lattice(pa.array(words), TINY_VOCABULARY)
    log_probs = np.log(TINY_VOCABULARY.probabilities)
    assert lattice.log_marginals(log_probs) == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(log_probs, np.arange(len(words)) + 1) == pytest.approx(
        expected_counts
    )


def test_document_score_is_log_marginal_likelihood_of_full_text(frame):
    docs = frame(DOCS_SCHEMA, (1, "Ab  bab\naé"), (2, ""))
    scores = dict(
        score_likelihood(docs, TINY_VOCABULARY, iterations=0)
        .select("doc_id", "score")
        .collect()
    )
    piece_probs = TINY_VOCABULARY.probabilities * (1 - 10 ** scores[2])
    marginal = sum(
        piece_probs[list(path)].prod()
        for path in enumerate_segmentations(" ab bab aé".encode())
    )
    assert scores[1] == pytest.approx(math.log10(marginal) + scores[2])


def test_scores_match_for_broadcast_and_joined_words(frame):
    rng = random.Random(5)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_sentences(rng, 60) for _ in range(30))])
    )
    docs = frame(DOCS_SCHEMA, *rows)
    is_training_doc = F.col("doc_id") % 3 > 0
    broadcast, joined = (
        score_likelihood(docs, TINY_VOCABULARY, is_training_doc, 1, limit)
        for limit in (10**6, 0)
    )
    assert_same_rows(broadcast, joined)
    assert_same_rows(
        joined.drop("score"), reference_unigram_scores(rows, lambda doc_id: doc_id % 3)
    )


def test_training_improves_held_out_likelihood(spark, sample_tables, subwords):
    docs = read_input(spark, sample_tables, "documents")
    trained = queries.document_likelihood(spark, sample_tables)
    rows = docs.select("doc_id", "text").collect()
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1
    )
    assert_same_rows(trained.drop("held_out", "score"), expected)

    untrained = score_likelihood(docs, subwords, iterations=0).selectExpr(
        "doc_id", "score AS raw"
    )
    sums = (
        trained.filter("held_out")
        .join(untrained, "doc_id")
        .groupBy()
        .sum("score", "raw")
        .first()
    )
    assert 0.8 * sums[1] < sums[0] < 0
