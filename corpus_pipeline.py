"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.decontamination import remove_contaminated
from terrace.llm.near_duplicates import remove_near_duplicates
from terrace.llm.pii import redact_personal_data
from terrace.llm.queries import train_quality_model, build_training_mix
from terrace.llm.workspace import workspace
from terrace.plans.inputs import read_input
from terrace.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier; keep all if there are no trusted documents.

    Null text is treated as empty, and duplicate rows get the same prediction.
    """
    return train_quality_model(docs, read_input(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest ``doc_id`` in each near-duplicate cluster.

    Null and empty texts never match as near duplicates and are kept.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, along with all their duplicates.

    Null and empty texts are kept.
    """
    return remove_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present. No rows are dropped.

    Null text stays null and keeps its original ``n_chars``.
    """
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with ``epoch`` and ``position``.

    A null source is treated as its own source. Null and empty texts have no words and are excluded.
    """
    return build_training_mix(docs).documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each stage's output."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_input(spark, sf_dir, "documents")
    with workspace(spark, "corpus-stages") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
