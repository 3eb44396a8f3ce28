"""Test every operator on nulls, duplicates, edge-case text, column name collisions and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from terrace.llm import queries
from terrace.llm.boilerplate import remove_frequent_lines
from terrace.llm.decontamination import remove_contaminated
from terrace.llm.likelihood import score_likelihood
from terrace.llm.near_duplicates import remove_near_duplicates
from terrace.llm.passages import remove_repeated_passages
from terrace.llm.pii import redact_personal_data
from terrace.llm.quality import fit_quality
from terrace.llm.text_stats import with_text_stats
from terrace.llm.token_counts import with_token_counts
from terrace.llm.toxicity import fit_chain, sample_labelled_examples
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, DOCS_WITH_SOURCE_SCHEMA

ROWS = [
    *[(i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)],
    (None, None, None),
    (None, "no id", "b"),
    *[(20, "twice the same row", None)] * 2,
    (21, "one id", "b"),
    (21, "for two texts", "b"),
    (-(2**63), " ".join(f"w{i}" for i in range(100_000)), "b"),
]

# Column names that the operators use internally, plus names that need quoting.
EXTRA_COLUMNS = """document key Key_ found computed use row size flow host lines cell trusted trains word
    count value node group sketch fingerprint seed first draw targets order a.b `""".split()

# Operator name -> (operator, expected output row count for ``ROWS``).
OPERATORS = {
    "quality": (lambda docs, inputs: fit_quality(docs, inputs.labels).score(docs), 17),
    "passages": (lambda docs, _: remove_repeated_passages(docs), 17),
    "toxicity": (
        lambda docs, inputs: fit_chain(
            sample_labelled_examples(docs, inputs.labels), ["toxic"]
        ).score(docs),
        17,
    ),
    "likelihood": (lambda docs, inputs: score_likelihood(docs, inputs.subwords), 16),
    "boilerplate": (lambda docs, _: remove_frequent_lines(with_text_stats(docs)), 17),
    "mixing": (lambda docs, _: queries.build_training_mix(docs).documents(docs), None),
    "decontamination": (
        lambda docs, inputs: remove_contaminated(docs, inputs.benchmark),
        15,
    ),
    "tokens": (lambda docs, inputs: with_token_counts(docs, inputs.tokenizer_file), 17),
    "near_duplicates": (lambda docs, _: remove_near_duplicates(docs), 16),
    "personal_data": (lambda docs, _: redact_personal_data(docs), 17),
}


@pytest.fixture(scope="module")
def results(frame, subwords, tokenizer_file):
    """Run the operators concurrently on edge-case and empty input, and yield their futures by name."""
    labels = frame(
        "doc_id bigint, toxic int", (None, 1), (0, 0), (3, 1), (3, 0), (21, None)
    )
    benchmark = frame(
        "item_id bigint, text string", (None, "the same"), (1, None), (1, "")
    )
    docs = frame(DOCS_WITH_SOURCE_SCHEMA, *ROWS).withColumns(
        {name: F.lit("mine") for name in [*EXTRA_COLUMNS, "score"]}
    )

    def run_operator(name, predicate):
        tables = dict(
            labels=labels.filter(predicate), benchmark=benchmark.filter(predicate)
        )
        inputs = SimpleNamespace(
            **tables, subwords=subwords, tokenizer_file=tokenizer_file
        )
        return OPERATORS[name][0](docs.filter(predicate), inputs).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [
                pool.submit(run_operator, name, predicate)
                for predicate in ("true", "false")
            ]
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_input_columns(results, name):
    table = results[name][0].result()
    expected_count = OPERATORS[name][1]
    assert len(table) == expected_count if expected_count else len(table) > 0
    assert len(set(table.column_names)) == len(table.column_names)
    added_columns = set(table.column_names) - {"doc_id", "text", "source"}
    assert not [column for column in added_columns if table[column].null_count]
    if name != "likelihood":
        assert all(
            set(table[column].to_pylist()) == {"mine"} for column in EXTRA_COLUMNS
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_columns(results, name):
    non_empty, empty = (future.result() for future in results[name])
    assert (len(empty), empty.column_names) == (0, non_empty.column_names)
