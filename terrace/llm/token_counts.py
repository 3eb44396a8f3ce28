"""Exact token counts for a byte-level BPE tokenizer, without encoding every word.

Before any text is read, the BPE merges are applied to each vocabulary string to find those that
encode to a single token. A pre-token in that set counts as 1 with a lookup. Only the remaining
pre-tokens go through BPE, and each task caches its counts.
"""

import json
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrace.llm.documents import text_or_empty
from terrace.llm.words import (
    counts_to_offsets,
    iter_text_batches,
    from_utf8_buffers,
    to_utf8_buffers,
)

_BATCH_BYTES = 4 << 20
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 64

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as exactly their own token.

    Being in the vocabulary isn't enough: a higher-priority merge may make the token unreachable.
    """
    return frozenset(
        piece
        for piece, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in tokenizer.model.tokenize(piece)] == [token_id]
    )


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``n_bytes`` and ``n_tokens`` columns, computed over each full text.

    Counts match the ``tokenizers`` library with no special tokens added, truncation or padding;
    a special token inside a text counts as one. Null and empty texts count as zero. Every row is
    counted, including duplicates. Executors don't need access to ``tokenizer_file``.

    Raises ``ValueError`` unless the file holds a plain byte-level BPE tokenizer.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    single_token_strings = find_single_token_strings(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_token_strings)
    )

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*tokenizer_broadcast.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    counter.count(batch)
                    for batch in iter_text_batches(texts, _BATCH_BYTES)
                ]
            )

    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(F.col("text"))}
    )


class TokenCounter(dict):
    """A per-task cache of token counts by chunk: the text between two guaranteed token boundaries.

    A chunk is usually a word. Each distinct chunk in a batch is looked up once. Cache misses go
    through the tokenizer's own pre-tokenizer, so character classes match the library's exactly.
    """

    def __init__(self, tokenizer_json: str, single_token_strings: frozenset[str]):
        super().__init__()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._split_at_added = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._proven = single_token_strings
        ambiguous_bytes = {
            *range(33),
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        }
        self._solid = bytes(set(range(256)) - ambiguous_bytes)
        self._stops = bytes(set(b".,;:!?") - set("".join(added_tokens).encode()))

    def __missing__(self, chunk: str) -> int:
        parts = self._split_at_added(chunk)
        count = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._pre_tokenize(part):
                count += 1 if pre_token in self._proven else len(self._merge(pre_token))
        if len(self) >= _MAX_CACHED_CHUNKS:
            self.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = count
        return count

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        offsets, raw = to_utf8_buffers(texts)
        chunk_offsets = self._cuts(offsets, raw)
        chunks = from_utf8_buffers(chunk_offsets, raw).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.__getitem__, distinct_chunks), np.int64, len(distinct_chunks)
        )
        cumulative_counts = counts_to_offsets(counts[chunks.indices.to_numpy()])
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(chunk_offsets, offsets)])
        )

    def _cuts(self, offsets: np.ndarray, raw: bytes) -> np.ndarray:
        """Find guaranteed pre-token starts: a run's last space, and punctuation after a letter."""

        def byte_mask(members: bytes) -> np.ndarray:
            return np.frombuffer(
                raw.translate(bytes(byte in members for byte in range(256))), bool
            )

        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[:-2] = (
            byte_mask(string.whitespace.encode())[:-1] & byte_mask(self._solid)[1:]
        )
        is_boundary[1:-1] |= (
            byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(self._stops)[1:]
        )
        # The lookahead from a text's last byte reads the next text, so it can't imply a boundary.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not model.get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )
