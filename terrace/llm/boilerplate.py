"""Remove boilerplate lines shared by many documents of a host, using only built-in functions.

Menus, footers and notices are detected by document frequency. Only line hashes are shuffled for
counting. Counts use partial aggregation and joins are salted to handle skew, so even a host or
line that makes up a third of the corpus is never processed by a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote
from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    let,
    text_or_empty,
    join_document_results,
)
from terrace.llm.workspace import Store, workspace
from terrace.operators.skew import salted_join
from terrace.sources.scratch import materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing frequent lines and flagging documents as depleted.

    A line is removed if it occurs in more than ``host_share`` of its host's documents, with that
    limit clamped between ``always_allowed`` and ``never_above``. A document with removed lines is
    depleted if less than ``min_kept_share`` of its letters, or under ``min_kept_letters``, remain.
    """

    host_share: float = 0.005
    always_allowed: int = 3
    never_above: int = 1000
    min_kept_share: float = 0.5
    min_kept_letters: int = 100


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove frequent lines from ``text`` and add ``n_removed_lines`` and ``depleted`` columns.

    Lines are normalized to lowercase letters, so dates, counters and whitespace are ignored;
    lines without letters are always kept. Null is treated as a regular host. Duplicate rows
    count as one document and are all returned. Null or empty text is left unchanged and is not
    flagged as depleted. The new columns replace any existing columns of the same name.
    """
    join_key = F.struct(
        F.xxhash64(quote(host)).alias("host"), document_key().alias("page")
    )
    pages_df = docs.select(
        join_key.alias(DOCUMENT_KEY_COLUMN), _hash_lines(text_or_empty()).alias("lines")
    )
    with workspace(docs.sparkSession, "lines") as store:
        pages_df = store(pages_df.dropDuplicates([DOCUMENT_KEY_COLUMN]))
        frequent_lines_df = store(_find_frequent_lines(pages_df, limits, store))
        removals_df = materialize(
            _find_lines_to_remove(pages_df, frequent_lines_df, limits), "frequent-lines"
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        cleaned_text = _remove_lines(F.col("text"), removal["removed"])
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(cleaned_text),
            "n_removed_lines": F.coalesce(
                F.array_size(removal["removed"]), F.lit(0)
            ).cast("long"),
            "depleted": F.coalesce(removal["depleted"], F.lit(False)),
        }

    return join_document_results(docs, removals_df, build_output_columns, join_key)


def _hash_lines(text: Column) -> Column:
    normalized_text = F.regexp_replace(F.lower(text), r"[^\p{L}\n]+", "")
    return F.transform(
        F.split(normalized_text, "\n"),
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"), F.length(line).alias("letters")
        ),
    )


def _find_frequent_lines(
    pages_df: DataFrame, limits: BoilerplateThresholds, store: Store
) -> DataFrame:
    host = F.col(DOCUMENT_KEY_COLUMN)["host"].alias("host")
    host_limit = F.count("*") * limits.host_share
    host_limits_df = pages_df.groupBy(host).agg(
        F.least(host_limit, F.lit(limits.never_above)).alias("allowed")
    )
    line_hashes = F.filter("lines", lambda line: line["letters"] > 0)["hash"]
    candidates_df = store(
        pages_df.select(host, F.explode(F.array_distinct(line_hashes)).alias("hash"))
        .groupBy("host", "hash")
        .count()
        .filter(F.col("count") > limits.always_allowed)
    )
    joined_df = salted_join(candidates_df, host_limits_df, ["host"], "inner")
    return joined_df.filter(F.col("count") > F.col("allowed")).select("host", "hash")


def _find_lines_to_remove(
    pages_df: DataFrame, frequent_lines_df: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the line indices to remove and the ``depleted`` flag for each affected document."""
    total_letters = F.aggregate(
        "lines.letters", F.lit(0), lambda acc, letter_count: acc + letter_count
    )
    lines_df = (
        pages_df.withColumn("total", total_letters)
        .select(
            DOCUMENT_KEY_COLUMN, "total", F.posexplode("lines").alias("number", "line")
        )
        .select(
            DOCUMENT_KEY_COLUMN,
            "total",
            "number",
            f"{DOCUMENT_KEY_COLUMN}.host",
            "line.*",
        )
    )
    remaining_letters = F.col("total") - F.sum("letters")
    min_letters = F.greatest(
        F.col("total") * limits.min_kept_share, F.lit(limits.min_kept_letters)
    )
    removed_indices = F.sort_array(F.collect_list("number"))
    return (
        salted_join(
            lines_df, frequent_lines_df, ["host", "hash"], "left_semi", hashed=True
        )
        .groupBy(DOCUMENT_KEY_COLUMN, "total")
        .agg(
            removed_indices.alias("removed"),
            (remaining_letters < min_letters).alias("depleted"),
        )
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    """Return ``text`` without the lines at ``removed_indices``, which must be sorted."""

    def slice_retained_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(removed_indices, -1)
        upper_bounds = F.array_append(removed_indices, F.size(lines))
        return F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )

    return F.array_join(F.flatten(let(F.split(text, "\n"), slice_retained_lines)), "\n")
