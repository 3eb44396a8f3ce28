"""Checks and statistics on a collected change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.names import quote, quote_all, sql_string_literal
from terrace.operators import feed
from terrace.operators.feed import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)
from terrace.operators.skew import salted_join
from terrace.operators.validation import true_condition_names


def audit_feed(
    initial_snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Detect missing or inconsistent feed rows, returning one row per change and ``problem``.

    Each change is validated against the other changes to its key in the same commit, and against
    the key's state before that commit. Each key's window partition has one row per commit.
    """
    commit_keys = [*keys, COMMIT_VERSION]
    change_type = F.col(CHANGE_TYPE)
    row = F.struct(*quote_all(initial_snapshot.columns))
    state = F.struct(F.when(change_type != DELETE, row).alias("row"))
    commits = changes.groupBy(*commit_keys).agg(
        F.max_by(state, F.when(change_type != PREIMAGE, F.col(CHANGE_ID))).alias(
            "_state"
        ),
        F.count_if(change_type == PREIMAGE).alias("_preimages"),
        F.count_if(change_type == POSTIMAGE).alias("_postimages"),
    )
    initial_states = initial_snapshot.select(
        *keys, F.struct(row.alias("row")).alias("_state")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(COMMIT_VERSION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    commit_context = (
        commits.unionByName(initial_states, allowMissingColumns=True)
        .withColumn(
            "_prior", F.last("_state", ignorenulls=True).over(preceding_window)["row"]
        )
        .filter(F.isnotnull(COMMIT_VERSION))
        .drop("_state")
    )
    prior_row = F.col("_prior")
    problems = {
        "unknown_type": change_type.isNull() | ~change_type.isin(*feed.CHANGE_TYPES),
        "no_preimage": (change_type == POSTIMAGE) & (F.col("_preimages") == 0),
        "no_postimage": (change_type == PREIMAGE) & (F.col("_postimages") == 0),
        "already_present": (change_type == INSERT) & prior_row.isNotNull(),
        "not_present": change_type.isin(POSTIMAGE, DELETE) & prior_row.isNull(),
        "stale_image": change_type.isin(PREIMAGE, DELETE) & (prior_row != row),
    }
    return (
        salted_join(changes, commit_context, commit_keys)
        .select(
            CHANGE_ID,
            F.explode(true_condition_names(problems)).alias("problem"),
            *commit_keys,
        )
        .distinct()
    )


def count_column_changes(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count ``updates`` per commit and column, and how many changed, cleared or filled it."""
    count_exprs = []
    for name in columns:
        old = f"before.{quote(name)}"
        new = f"after.{quote(name)}"
        count_exprs.append(f"""struct(
            {sql_string_literal(name)} AS column_name,
            count(*) AS updates,
            count_if({old} IS DISTINCT FROM {new}) AS changed,
            count_if({old} IS NOT NULL AND {new} IS NULL) AS cleared,
            count_if({old} IS NULL AND {new} IS NOT NULL) AS filled
        )""")
    return (
        feed.pair_updates(changes, keys, columns)
        .groupBy(COMMIT_VERSION)
        .agg(F.expr(f"array({', '.join(count_exprs)}) AS _counts"))
        .select(COMMIT_VERSION, F.inline("_counts"))
    )
