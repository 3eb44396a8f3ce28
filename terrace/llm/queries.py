"""Queries that run each operator with production settings on the tables in a directory.

The input tables are ``documents`` (doc_id, text, source, etc.), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text). Models are trained on a subset of the document folds so that they
can be evaluated on the rows marked ``held_out``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.boilerplate import remove_frequent_lines
from terrace.llm.decontamination import find_overlaps
from terrace.llm.lattice import Vocabulary
from terrace.llm.likelihood import score_likelihood
from terrace.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from terrace.llm.near_duplicates import duplicate_classes
from terrace.llm.passages import remove_repeated_passages
from terrace.llm.pii import find_personal_data
from terrace.llm.quality import QualityModel, fit_quality
from terrace.llm.text_stats import STAT_COLUMNS, with_text_stats
from terrace.llm.token_counts import with_token_counts
from terrace.llm.toxicity import (
    LEXICON,
    fit_chain,
    sample_labelled_examples,
    with_categories,
)
from terrace.plans.inputs import read_input

TOKENIZER_FILE = "byte_bpe_50k.json"
SUBWORD_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the classifier with high-quality documents outside the held-out fold as positives."""
    return fit_quality(
        docs, labels.filter((F.col("quality") == 1) & ~_is_held_out_label())
    )


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix by ``SOURCE_WEIGHTS`` with 1.5x the corpus word count and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label."""
    docs = read_input(spark, data_dir, "documents")
    scored_df = train_quality_model(docs, read_input(spark, data_dir, "labels")).score(
        docs
    )
    return scored_df.select(
        "doc_id", _is_held_out_label().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report their source documents."""
    deduplicated_df = remove_repeated_passages(read_input(spark, data_dir, "documents"))
    source_ids = F.sort_array(F.array_distinct("passages.source_id")).alias(
        "source_doc_ids"
    )
    return deduplicated_df.select(
        "doc_id", "has_repeat", "n_removed_words", source_ids, "passages", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, predicted label and per-category probabilities."""
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels").filter(~_is_held_out_label())
    examples = with_categories(
        sample_labelled_examples(docs, labels.select("doc_id", "toxic"))
    )
    scored_df = fit_chain(examples, [*LEXICON, "toxic"]).score(docs)
    return scored_df.select(
        "doc_id",
        _is_held_out_label().alias("held_out"),
        F.col("p_toxic").alias("score"),
        (F.col("p_toxic") >= 0.5).alias("toxic"),
        *[f"p_{category}" for category in LEXICON],
    )


def document_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under both the subword lattice and a word model."""
    is_held_out = _in_fold(1, of=5)
    vocabulary = Vocabulary.load(
        _resolve_tokenizer_path(tokenizer_dir, SUBWORD_MODEL_FILE)
    )
    scored_df = score_likelihood(
        read_input(spark, data_dir, "documents"), vocabulary, ~is_held_out
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as ``kept`` if it passes the length, repetition and boilerplate checks."""
    stats_df = remove_frequent_lines(
        with_text_stats(read_input(spark, data_dir, "documents"))
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    passes_checks = ~base_failed & ~F.col("depleted")
    flag_columns = [base_failed.alias("base_failed"), passes_checks.alias("kept")]
    return stats_df.select(
        "doc_id", *STAT_COLUMNS, *flag_columns, "n_removed_lines", "depleted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix and the target for its source."""
    return build_training_mix(read_input(spark, data_dir, "documents")).accounts()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap metrics and contamination flag."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_input(spark, data_dir, "documents")
    counts_df = with_token_counts(
        docs, _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters_df = duplicate_classes(read_input(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "n_links")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_held_out_label() -> Column:
    return _in_fold(2, of=4)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
