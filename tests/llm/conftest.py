"""Shared fixtures for the corpus operator tests."""

import os

import pytest
from hypothesis import HealthCheck, settings

from terrace.llm.lattice import Vocabulary
from terrace.llm.queries import SUBWORD_MODEL_FILE, TOKENIZER_FILE
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, write_corpus

# Disable Hypothesis timing checks: Spark runs on the same machine, so timings are unreliable.
settings.register_profile(
    "beside_spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def subwords() -> Vocabulary:
    return Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], SUBWORD_MODEL_FILE)
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    items = [(10, "ONE!"), (9, "one"), (9, "one"), (2, "again " * 20)]
    items += [(3, None), (4, "?"), (5, "éclair")]
    labels = [(3, 1, 0), (3, 1, 0), (4, 1, None), (8, None, 1), (None, 1, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), list(enumerate(EDGE_CASE_TEXTS)), labels, items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])
