"""Single-pass profiling statistics for any number of columns."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from terrace.functions.names import quote, quote_all, sql_string_literal
from terrace.functions.numbers import finite_or_null, is_finite
from terrace.operators.schema import numeric_columns
from terrace.sources.records import from_records

# {raw} is the unfiltered column and {value} has excluded values set to null. Constant columns get
# a standard deviation of exactly 0, which merging partial aggregates does not guarantee.
STATISTICS = {
    "null_count": "count(*) - count({raw})",
    "nonfinite_count": "count({raw}) - count({finite})",
    "value_count": "count({value})",
    "mean": "avg({value})",
    "stddev": """CASE
        WHEN count({value}) < 2 THEN NULL
        WHEN greatest(max({value}), -min({value})) = double('inf') THEN double('nan')
        WHEN min({value}) = max({value}) THEN 0
        ELSE stddev_samp({value})
    END""",
    "min_value": "min({value})",
    "max_value": "max({value})",
}


def profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    statistics: Sequence[str] = tuple(STATISTICS),
    *,
    by: Sequence[str] = (),
    finite_only: bool = False,
) -> DataFrame:
    """Return one row of ``statistics`` per ``column_name``, and per group if ``by`` is given.

    Profiles all numeric columns by default. Nulls and NaNs are ignored independently for each
    column; ``finite_only`` also excludes infinities.
    """
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        raise ValueError("there is no numeric column to profile")
    aggregate = _profile_aggregate(columns, statistics, finite_only).alias("_profile")
    return (
        df.groupBy(*quote_all(by))
        .agg(aggregate)
        .select(*quote_all(by), F.inline("_profile"))
    )


def observe_profile(
    df: DataFrame, columns: Sequence[str], statistics: Sequence[str]
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Return an observed ``df`` and a function that gets its :func:`profile` after it is written.

    Statistics are collected during the write, so no extra scan is needed. Each task sends the
    whole aggregate and its values to the driver, about 10 kB per column. Small partitions are
    therefore rebalanced first, so the task count scales with data size rather than file count.
    """
    spark = df.sparkSession
    observation = Observation()
    aggregate = _profile_aggregate(columns, statistics, finite_only=False).alias(
        "profile"
    )
    empty_profile_df = profile(df.limit(0), columns, statistics)

    def get_profile() -> DataFrame:
        records = observation.get.get("profile")
        return (
            from_records(spark, records, empty_profile_df.schema.toDDL())
            if records
            else empty_profile_df
        )

    rebalanced_df = df.withColumn("_task", F.spark_partition_id()).hint(
        "rebalance", "_task"
    )
    return rebalanced_df.drop("_task").observe(observation, aggregate), get_profile


def get_most_dispersed_column(
    profile_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the column with the largest ``stddev``, breaking ties by position in ``columns``."""
    position = F.array_position(F.lit(list(columns)), F.col("column_name"))
    valid_df = profile_df.filter("stddev IS NOT NULL AND NOT isnan(stddev)")
    return (
        valid_df.orderBy(F.desc("stddev"), position)
        .limit(1)
        .select("column_name", "stddev")
    )


def get_global_min_max(profile_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum value across all profiled columns."""
    return profile_df.selectExpr(
        "min(min_value) AS min_value", "max(max_value) AS max_value"
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` (double), keeping ``id_columns``."""
    stack_args = ", ".join(
        f"{sql_string_literal(name)}, double({quote(name)})" for name in columns
    )
    stack_sql = f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    return df.selectExpr(*quote_all(id_columns), stack_sql)


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`unpivot_columns` and keep only the finite values."""
    return unpivot_columns(df, columns, id_columns).filter(is_finite(F.col("value")))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    The result is null if there are fewer than two such rows or either column is constant in them.
    """
    index_pairs = combinations(range(len(columns)), 2)
    pairs_sql = f"inline(array({', '.join(f'struct({i} AS i, {j} AS j)' for i, j in index_pairs)}))"
    values = F.array(
        *[finite_or_null(F.col(name).cast("double")) for name in quote_all(columns)]
    )
    # A null placeholder row ensures that every pair appears, even for empty input.
    placeholder_df = df.sparkSession.range(1).select(F.lit(None).cast("array<double>"))
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    column_names = F.lit(list(columns))
    return (
        df.select(values.alias("v"))
        .union(placeholder_df)
        .selectExpr("v", pairs_sql)
        .selectExpr(
            "i", "j", "nvl2(v[j], v[i], NULL) AS a", "nvl2(v[i], v[j], NULL) AS b"
        )
        .groupBy("i", "j")
        .agg(
            F.count("a").alias("pair_count"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .select(
            F.get(column_names, F.col("i")).alias("column_a"),
            F.get(column_names, F.col("j")).alias("column_b"),
            "pair_count",
            "correlation",
        )
    )


def _profile_aggregate(
    columns: Sequence[str], statistics: Sequence[str], finite_only: bool
) -> Column:
    """Build an aggregate expression that returns an array with one statistics struct per column."""
    structs = []
    for name in columns:
        raw = f"double({quote(name)})"
        template_args = {
            "raw": raw,
            "finite": f"IF(abs({raw}) < double('inf'), {raw}, NULL)",
        }
        template_args["value"] = (
            template_args["finite"] if finite_only else f"nanvl({raw}, NULL)"
        )
        stats_sql = ", ".join(
            f"{STATISTICS[s].format(**template_args)} AS {s}" for s in statistics
        )
        structs.append(
            f"struct({sql_string_literal(name)} AS column_name, {stats_sql})"
        )
    return F.expr(f"array({', '.join(structs)})")
