"""Ordinary least squares for any number of groups, in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote_all, sql_string_literal

# A predictor is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_by_group(
    df: DataFrame, group_cols: Sequence[str], target: str, predictors: Sequence[str]
) -> DataFrame:
    """Return ``coefficient`` and ``row_count`` per group and ``term`` (intercept or predictor).

    Only rows with a finite target and predictors are used. Coefficients are null if the solution
    isn't unique. They are solved by Gaussian elimination in column expressions on each group's
    covariance matrix, which is more numerically stable than using raw sums of squares.
    """
    columns = [f"double({name})" for name in quote_all([*predictors, target])]
    n_predictors = len(predictors)
    upper_triangle = list(combinations_with_replacement(range(n_predictors + 1), 2))
    predictors_vary = " AND ".join(
        f"min({column}) < max({column})" for column in columns[:n_predictors]
    )
    fit_df = (
        df.filter(" AND ".join(f"abs({column}) < double('inf')" for column in columns))
        .groupBy(*quote_all(group_cols))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"{predictors_vary} AS solvable"),
            *[F.expr(f"avg({column}) AS mean_{i}") for i, column in enumerate(columns)],
            *[
                F.expr(f"covar_pop({columns[i]}, {columns[j]}) AS c_{i}_{j}")
                for i, j in upper_triangle
            ],
        )
        .selectExpr("*", *[f"c_{k}_{k} AS variance_{k}" for k in range(n_predictors)])
    )
    for k in range(n_predictors):
        eliminated = {
            f"c_{i}_{j}": F.expr(
                f"c_{i}_{j} - try_divide(c_{k}_{i} * c_{k}_{j}, c_{k}_{k})"
            )
            for i, j in upper_triangle
            if i > k
        }
        solvable = F.expr(
            f"solvable AND c_{k}_{k} > {_COLLINEARITY_TOLERANCE} * variance_{k}"
        )
        fit_df = fit_df.withColumns({**eliminated, "solvable": solvable})
    for k in reversed(range(n_predictors)):
        solved_terms = "".join(
            f" - c_{k}_{j} * slope_{j}" for j in range(k + 1, n_predictors)
        )
        fit_df = fit_df.withColumn(
            f"slope_{k}",
            F.expr(f"try_divide(c_{k}_{n_predictors}{solved_terms}, c_{k}_{k})"),
        )
    intercept = f"mean_{n_predictors}" + "".join(
        f" - slope_{k} * mean_{k}" for k in range(n_predictors)
    )
    slopes = ", ".join(
        f"{sql_string_literal(name)}, slope_{k}" for k, name in enumerate(predictors)
    )
    terms = f"stack({n_predictors + 1}, 'intercept', {intercept}, {slopes}) AS (term, coefficient)"
    return fit_df.selectExpr("*", terms).selectExpr(
        *quote_all(group_cols),
        "term",
        "IF(solvable, coefficient, NULL) AS coefficient",
        "row_count",
    )
