"""Test Arrow word tokenization and the logistic regression solver against reference results."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from terrace.llm.linear import SparseMatrix, fit_logistic, sigmoid
from terrace.llm.words import ALPHANUMERIC, Words, iter_text_batches
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(st.none() | st.text("abAB é😀\n\x00.", max_size=40), min_size=1)


@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_batched_tokenization_matches_reference(texts, arrow_type):
    actual = []
    for batch in iter_text_batches(pa.array(texts, arrow_type), size=30):
        words = Words.of(batch)
        tokens = words.as_strings().to_pylist()
        actual += [tokens[start:end] for start, end in pairwise(words.bounds)]
    assert actual == [words_of(text) for text in texts]


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    long_words = [
        "".join(letter * 8 for letter in letters) for letters in ("abc", "acb", "abcd")
    ]
    words = Words.of(
        next(iter_text_batches(pa.array([*texts, *long_words, *EDGE_CASE_TEXTS])))
    )
    tokens = words.as_strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_alphanumeric_tokenization_splits_on_punctuation():
    words = Words.of(pa.array(["It's A_b, é1!"]), ALPHANUMERIC)
    assert words.as_strings().to_pylist() == ["it", "s", "a", "b", "é1"]


def test_logistic_regression_recovers_weights_from_soft_labels():
    dense_features = np.random.default_rng(0).normal(size=(200, 4))
    soft_labels = sigmoid(dense_features @ [2.0, -1.0, 0.0, 0.5])
    sparse_features = SparseMatrix(*np.zeros((3, 0), int), (200, 0)).beside(
        dense_features
    )
    for features in (dense_features, sparse_features):
        weights = fit_logistic(features, soft_labels, 1 - soft_labels, penalty=1e-9)
        assert weights == pytest.approx([2.0, -1.0, 0.0, 0.5], abs=0.01)
