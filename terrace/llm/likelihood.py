"""Score document likelihood under a unigram subword language model (Kudo, 2018).

A text is a sequence of subword pieces followed by an end-of-sequence (EOS) token. Its probability
is the sum over all segmentations into pieces from an existing vocabulary. Pieces never cross word
boundaries, so the sum factorizes over words and each distinct word needs only one lattice per pass.

Piece probabilities are initialized from the vocabulary's scores and fitted to the training word
counts by expectation-maximization (EM). The set of pieces stays fixed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.documents import DOCUMENT_KEY_COLUMN, select_keyed_texts
from terrace.llm.lattice import Lattice, Vocabulary
from terrace.llm.words import (
    Words,
    build_list_array,
    iter_text_batches,
    build_struct_array,
    text_udf,
)
from terrace.llm.workspace import Store, workspace
from terrace.operators.skew import salted_join
from terrace.sources.scratch import materialize

_TEXT_BYTES = 8 << 20
_LATTICE_BYTES = 256 << 10
_COMMON_WORD_BYTES = 32

# Strength of the vocabulary prior, as a total pseudocount of training pieces.
_PRIOR_PIECES = 1000.0

_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    train_filter: Column | None = None,
    iterations: int = 2,
    max_broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``score``, the text's log10 probability.

    The model is trained on the rows matching ``train_filter`` (all rows by default). With 0
    ``iterations``, the pieces keep the vocabulary's scores. Text is split on ASCII whitespace and
    only A-Z are lowercased. A document's tokens are its words plus one EOS token. ``n_tokens`` is
    the document's token count, ``n_known`` is how many of those were seen in training, and
    ``train_tokens`` is the total training token count. ``base_score`` is a baseline log10
    probability from a word unigram model with add-0.5 smoothing.

    The ``max_broadcast_words`` most frequent short words are broadcast; this limit does not affect
    the results. The rest use a salted join, because long words such as an address in a footer can
    also be frequent enough to cause skew.

    A null or empty text consists of just the EOS token. Duplicate rows all count in training but
    are deduplicated in the output. Distinct texts that share an id, or have a null id, each get a
    row. Other columns are ignored.
    """
    is_train = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    with workspace(docs.sparkSession, "likelihood") as store:
        word_counts = store(
            _count_tokens(docs.select("text", is_train.alias("trains")))
        )
        count = F.col("count")
        is_eos = F.col("word") == ""
        totals = word_counts.agg(
            F.sum(count), F.count_if(count > 0), F.sum(F.when(is_eos, count))
        )
        n_tokens, n_distinct, n_eos = (total or 0 for total in totals.first())

        expected_counts = (n_tokens - n_eos) * vocabulary.probabilities
        piece_log_probs, eos_log_prob = _estimate_log_probabilities(
            vocabulary, expected_counts, n_eos
        )
        for _ in range(iterations):
            expected_counts = _compute_expected_counts(
                word_counts.filter((count > 0) & ~is_eos), vocabulary, piece_log_probs
            )
            piece_log_probs, eos_log_prob = _estimate_log_probabilities(
                vocabulary, expected_counts, n_eos
            )

        def compute_log_marginals(words: pa.Array) -> pa.Array:
            return pa.array(Lattice(words, vocabulary).log_marginals(piece_log_probs))

        word_log_prob = text_udf(compute_log_marginals, "double", _LATTICE_BYTES)(
            F.col("word")
        )
        score_columns = {
            "n_known": (count > 0).cast("double"),
            "base_score": F.log10((count + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))),
            "score": F.when(is_eos, eos_log_prob).otherwise(word_log_prob)
            / math.log(10),
        }
        doc_scores = _sum_by_document(
            docs,
            store(word_counts.withColumns(score_columns)),
            max_broadcast_words,
            store,
        )
        result = doc_scores.select(
            f"{DOCUMENT_KEY_COLUMN}.doc_id",
            "n_tokens",
            F.col("n_known").cast("long"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
        return materialize(result, "likelihood")


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each ``word``'s training ``count`` and corpus ``total``. The empty string is EOS."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_train in (True, False):
                subset = batch["text"].filter(pc.equal(batch["trains"], is_train))
                for text_batch in iter_text_batches(subset, _TEXT_BYTES):
                    words, totals = (
                        Words.of(text_batch).as_strings().value_counts().flatten()
                    )
                    words = pa.concat_arrays([words, pa.array([""])])
                    totals = np.append(totals.to_numpy(), len(text_batch))
                    yield pa.record_batch(
                        dict(word=words, count=totals * is_train, total=totals)
                    )

    partial_counts = texts.mapInArrow(
        count_partition, "word string, count long, total long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")
    )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, piece_log_probs: np.ndarray
) -> np.ndarray:
    """Collect the expected count of each vocabulary piece to the driver (E-step)."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(len(piece_log_probs))
        for batch in batches:
            remaining_counts = batch["count"].to_numpy()
            for words in iter_text_batches(batch["word"], _LATTICE_BYTES):
                current_counts, remaining_counts = np.split(
                    remaining_counts, [len(words)]
                )
                partition_counts += Lattice(words, vocabulary).expected_uses(
                    piece_log_probs, current_counts
                )
        nonzero_ids = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"piece": nonzero_ids, "uses": partition_counts[nonzero_ids]}
        )

    partial_counts = word_counts.select("word", "count").mapInArrow(
        aggregate_partition, "piece long, uses double"
    )
    piece_ids, expected_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(
        piece_ids.to_numpy(), expected_counts.to_numpy(), len(piece_log_probs)
    )


def _estimate_log_probabilities(
    vocabulary: Vocabulary, expected_counts: np.ndarray, n_eos: int
) -> tuple[np.ndarray, float]:
    """Estimate the natural log probabilities of the pieces and the EOS token (M-step)."""
    piece_counts = expected_counts + _PRIOR_PIECES * vocabulary.probabilities
    eos_count = n_eos + 1
    total = piece_counts.sum() + eos_count
    return np.log(piece_counts / total), math.log(eos_count / total)


def _sum_by_document(
    docs: DataFrame, word_scores: DataFrame, max_broadcast_words: int, store: Store
) -> DataFrame:
    """Sum the ``_SUM_COLUMNS`` of ``word_scores`` over each document's tokens."""
    common_words = (
        word_scores.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
        .orderBy(F.col("word") != "", F.desc("total"), "word")
        .limit(max_broadcast_words + 1)
        .select("word", *_SUM_COLUMNS)
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        common_words.toArrow().combine_chunks()
    )

    def sum_common_word_scores(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        lookup = broadcast_lookup.value
        word_strings = words.as_strings()
        doc_indices = words.owners()
        lookup_indices = (
            pc.index_in(word_strings, lookup["word"]).fill_null(-1).to_numpy()
        )
        is_rare, sums = lookup_indices < 0, {}
        for name in _SUM_COLUMNS:
            # Index 0 is the EOS token. Rare words have index -1, which selects the appended 0.
            values = np.append(lookup[name].to_numpy(), 0)
            sums[name] = values[0] + np.bincount(
                doc_indices, values[lookup_indices], len(texts)
            )
        rare_word_lists = build_list_array(
            doc_indices[is_rare], len(texts), word_strings.filter(is_rare)
        )
        return build_struct_array(
            n_tokens=words.counts + 1, **sums, rare=rare_word_lists
        )

    schema = "n_tokens long, n_known double, base_score double, score double, rare array<string>"
    sums_col = text_udf(sum_common_word_scores, schema, _TEXT_BYTES)(
        F.col("text")
    ).alias("sums")
    partial_sums = store(
        select_keyed_texts(docs)
        .select(DOCUMENT_KEY_COLUMN, sums_col)
        .dropDuplicates([DOCUMENT_KEY_COLUMN])
    )
    broadcast_lookup.destroy()
    rare_words = partial_sums.select(
        DOCUMENT_KEY_COLUMN, F.explode("sums.rare").alias("word")
    )
    return (
        partial_sums.select(DOCUMENT_KEY_COLUMN, "sums.*")
        .unionByName(
            salted_join(rare_words, word_scores, ["word"], "inner"),
            allowMissingColumns=True,
        )
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in ("n_tokens", *_SUM_COLUMNS)])
    )
