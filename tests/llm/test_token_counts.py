"""Test token counts against the output of ``Tokenizer.encode``."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terrace.llm import queries
from terrace.llm.token_counts import (
    TokenCounter,
    find_single_token_strings,
    with_token_counts,
)
from terrace.plans.inputs import read_input
from tests.llm.made_up_texts import DOCS_SCHEMA
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!?'<|sStaé1²😀",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_edge_case_token_counts_match_tokenizer(tokenizer):
    counter = TokenCounter(tokenizer.to_str(), find_single_token_strings(tokenizer))

    @settings(max_examples=500, deadline=None)
    @given(st.lists(TEXTS, min_size=1))
    def assert_counts_match(texts):
        expected = [len(tokenizer.encode(text)) for text in texts]
        assert counter.count(pa.array(texts)).to_pylist() == expected

    assert_counts_match()


def test_vocab_entry_unreachable_by_merges_is_not_single_token(
    frame, tokenizer_file, tmp_path
):
    config = json.loads(Path(tokenizer_file).read_text()) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {
            token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
        },
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    (path := tmp_path / "tiny.json").write_text(json.dumps(config))
    assert find_single_token_strings(Tokenizer.from_file(str(path))) == {
        "a",
        "b",
        "c",
        "bc",
        "ab",
    }
    counts_df = with_token_counts(frame(DOCS_SCHEMA, (1, "abc"), (2, "ab")), str(path))
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), [(1, 2), (2, 1)])


def test_rejects_non_byte_level_tokenizer(frame, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(
            frame(DOCS_SCHEMA), str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
        )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
def test_document_token_counts_match_tokenizer(spark, request, tables, tokenizer):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for row in read_input(spark, data_dir, "documents").collect():
        n_tokens = len(tokenizer.encode(row.text or "", add_special_tokens=False))
        expected.append(
            (row.doc_id, len((row.text or "").encode()), n_tokens, n_tokens > 1024)
        )
    assert_same_rows(queries.token_counts(spark, data_dir), expected)
