"""Linear regression with mean imputation, fitted in two aggregation passes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import finite, named
from tallymill.operators.features import require_columns

# Linear combinations of standardized features with variance below this are treated as constant.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LeastSquaresModel:
    """An intercept and per-feature weights, with the means used to impute missing values."""

    features: tuple[str, ...]
    means: np.ndarray
    weights: np.ndarray
    intercept: float | None

    def prediction(self) -> Column:
        """Return the prediction as an expression over the features. Null if there were no training rows."""
        terms = zip(self.features, self.means.tolist(), self.weights.tolist())
        return sum(
            (
                F.coalesce(_number(name), F.lit(mean)) * weight
                for name, mean, weight in terms
            ),
            F.lit(self.intercept).cast("double"),
        )


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str]
) -> LeastSquaresModel:
    """Fit ordinary least squares on all rows with a finite target.

    Null, NaN and infinite feature values are imputed with the mean of the finite values, or 0 if
    there are none. Collinear features share their weight, and constant features get zero weight.
    """
    require_columns(df, [target, *features])
    numeric_cols = [
        _number(name).alias(f"x{i}") for i, name in enumerate([target, *features])
    ]
    train_df = df.select(*numeric_cols).dropna(subset="x0")
    # Clamp each mean to [min, max] so that a constant column is centered to exactly zero.
    mean_exprs = (
        f"least(greatest(avg({x}), min({x})), max({x}))" for x in train_df.columns
    )
    means = np.array(train_df.selectExpr(*mean_exprs).first(), float)
    if np.isnan(means[0]):
        return LeastSquaresModel(tuple(features), *np.zeros((2, len(features))), None)

    means = np.nan_to_num(means)
    centered_df = train_df.withColumns(
        {
            x: F.zeroifnull(F.col(x) - mean)
            for x, mean in zip(train_df.columns, means.tolist())
        }
    )
    gram = np.zeros((len(means), len(means)))
    upper_indices = np.triu_indices(len(means))
    sums = centered_df.selectExpr(
        *(f"sum(x{i} * x{j})" for i, j in zip(*upper_indices))
    ).first()
    gram[upper_indices] = gram[upper_indices[::-1]] = tuple(sums)

    scales = np.sqrt(gram.diagonal()[1:])
    scales[scales == 0] = 1
    inverse = np.linalg.pinv(
        gram[1:, 1:] / np.outer(scales, scales), _RANK_TOLERANCE, True
    )
    weights = inverse @ (gram[0, 1:] / scales) / scales
    return LeastSquaresModel(
        tuple(features), means[1:], weights, float(means[0] - weights @ means[1:])
    )


def evaluate_regression(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row of ``n, rmse, r_squared`` over the rows with a finite label and prediction.

    Undefined metrics are null.
    """
    valid_df = df.select(
        _number(label_col).alias("truth"), _number(prediction_col).alias("predicted")
    ).dropna()
    mse = F.avg((F.col("truth") - F.col("predicted")) ** 2)
    return valid_df.agg(
        F.count("*").alias("n"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop("truth"))).alias("r_squared"),
    )


def _number(name: str) -> Column:
    return finite(named(name).cast("double"))
