"""Estimate a column from predictors that may be missing, skewed or contain extreme outliers.

The model is additive: a piecewise linear function of each log-scaled predictor, fitted with MLlib's
linear regression using the normal equations. Training takes a small, fixed number of passes with no
sampling. Floating-point sums vary slightly with row order, so the parameters are rounded to make
the model reproducible for the same rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote, quote_all
from terrace.functions.numbers import is_finite
from terrace.operators.profile import profile

# Linear spline basis with knots at -1, 0 and 1. The placeholder s is a predictor's z-score,
# clipped to +/- _MAX_Z_SCORE.
_BASIS_TEMPLATES = ("{s}", "abs({s} + 1)", "abs({s})", "abs({s} - 1)")
_MAX_Z_SCORE = 4
_RIDGE_PENALTY = 1e-3
_SCALE_DIGITS = 8
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class _LogScale:
    """Mean and standard deviation of a column's asinh, a log-like transform valid for all reals."""

    column: str
    mean: float
    deviation: float

    def score(self) -> str:
        """Return SQL for the clipped z-score. Missing values are imputed with the mean."""
        asinh_sql = f"asinh(coalesce({quote(self.column)}, double('nan')))"
        z_score_sql = (
            f"nanvl(({asinh_sql} - {self.mean!r}D) * {1 / self.deviation!r}D, 0)"
        )
        return f"least(greatest({z_score_sql}, {-_MAX_Z_SCORE}), {_MAX_Z_SCORE})"

    def value_at(self, z_score: float) -> float:
        """Convert ``z_score`` back to the column's original scale."""
        return math.sinh(min(max(self.mean + z_score * self.deviation, -300), 300))


@dataclass(frozen=True)
class Estimator:
    """A fitted model whose estimates are finite for any predictor values."""

    scales: Sequence[_LogScale]
    weights: Sequence[float]
    intercept: float

    def estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the estimate to ``df`` as ``output_col``."""
        terms = [
            f"{w!r}D * {basis}" for w, basis in zip(self.weights, _pieces(self.scales))
        ]
        prediction = F.expr(" + ".join([f"{self.intercept!r}D", *terms])).alias(
            output_col
        )
        return _with_z_scores(df, self.scales).select(
            *quote_all(df.columns), prediction
        )


def fit(
    df: DataFrame, target: str, predictors: Sequence[str], default: float = 0.0
) -> Estimator:
    """Fit a model on rows with a finite ``target``. If there are none, it predicts ``default``."""
    training_df = df.filter(is_finite(F.col(quote(target))))
    asinh_df = training_df.selectExpr(
        *[f"asinh({c}) AS {c}" for c in quote_all([target, *predictors])]
    )
    stats = profile(asinh_df, statistics=["mean", "stddev"], finite_only=True).collect()
    (_, mean, stddev), *predictor_stats = stats
    scales = [_build_rounded_scale(*row) for row in predictor_stats if row.stddev]
    if not stddev or not scales:
        return Estimator((), (), default if mean is None else math.sinh(mean))

    # Clip the target so that a few outliers can't dominate the fit, then scale it.
    target_scale = _build_rounded_scale(target, mean, stddev)
    lower, centre, one_stddev_above, upper = map(
        target_scale.value_at, (-_MAX_Z_SCORE, 0, 1, _MAX_Z_SCORE)
    )
    scale_factor = one_stddev_above - centre or 1.0
    clipped = F.least(F.greatest(F.col(quote(target)), F.lit(lower)), F.lit(upper))
    examples = _with_z_scores(training_df, scales).select(
        ((clipped - centre) / scale_factor).alias("label"),
        array_to_vector(F.expr(f"array({', '.join(_pieces(scales))})")).alias(
            "features"
        ),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS) * scale_factor
        for weight in (model.intercept, *model.coefficients)
    )
    return Estimator(scales, weights, centre + intercept)


def _build_rounded_scale(column: str, mean: float, stddev: float) -> _LogScale:
    return _LogScale(column, *(float(f"{x:.{_SCALE_DIGITS}g}") for x in (mean, stddev)))


def _with_z_scores(df: DataFrame, scales: Sequence[_LogScale]) -> DataFrame:
    return df.selectExpr(
        "*", *[f"{s.score()} AS _score_{i}" for i, s in enumerate(scales)]
    )


def _pieces(scales: Sequence[_LogScale]) -> list[str]:
    return [
        template.format(s=f"_score_{i}")
        for i in range(len(scales))
        for template in _BASIS_TEMPLATES
    ]
