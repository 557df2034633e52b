"""Hypothesis tests, trend lines and confidence intervals computed from aggregated moments."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.distributions import f_p_value, t_critical, t_p_value
from tallymill.functions.parsing import finite, named

# Correlations above this are indistinguishable from 1 in double precision.
_PERFECT_CORRELATION = 1 - 1e-14
# A residual sum of squares below this fraction of the sum of squared values is rounding error.
_NEGLIGIBLE_ERROR = 1e-12


def paired_t_test(
    df: DataFrame, first_col: str, second_col: str, alpha: float
) -> DataFrame:
    """Run a two-tailed paired t-test on ``second_col - first_col``, using complete pairs only.

    Returns one row. Statistics that are undefined due to too few pairs or zero variance are null.
    """
    difference = finite(named(second_col)) - finite(named(first_col))
    num_pairs = F.col("pairs")
    t = F.col("t")
    dof = F.col("df")
    return (
        df.agg(
            F.count(difference).alias("pairs"),
            F.avg(difference).alias("mean_diff"),
            F.stddev_samp(difference).alias("sd_diff"),
        )
        .withColumn(
            "t", F.try_divide(F.col("mean_diff") * F.sqrt(num_pairs), "sd_diff")
        )
        .withColumn("df", F.when(num_pairs > 1, num_pairs - 1))
        .withColumns(
            {"p_value": t_p_value(t, dof), "t_critical": t_critical(alpha, dof)}
        )
        .withColumn("reject_null", F.abs(t) > F.col("t_critical"))
    )


def block_anova(
    df: DataFrame, block: str, treatment: str, outcome: str, treatments: Sequence
) -> DataFrame:
    """Run an ANOVA F-test for differences between ``treatments`` in a complete block design.

    A cell is the mean finite outcome for one block and treatment. Blocks with missing cells are
    excluded. Returns one row: ``blocks, incomplete_blocks, ss_treatment, ss_block, ss_error,
    df_error, f, p_value``. With fewer than two complete blocks only the counts are populated, and
    ``f`` is null if the residual error is negligible.
    """
    if len(set(treatments)) != len(treatments) or len(treatments) < 2:
        raise ValueError("The test needs at least two treatments, each listed once")
    k = len(treatments)
    n = F.count("mean")
    value = finite(named(outcome))
    means = [F.avg(F.when(named(treatment) == level, value)) for level in treatments]
    cells = [F.col("cells")[i] for i in range(k)]
    # An incomplete block has a null mean, which excludes it from every aggregate.
    deviations = [cell - F.col("mean") for cell in cells]
    stats = {
        "ss_treatment": n * sum(F.avg(deviation) ** 2 for deviation in deviations),
        "ss_block": k * n * F.var_pop("mean"),
        "ss_error": n * sum(map(F.var_pop, deviations)),
        "df_error": (k - 1) * (n - 1),
        "squares": F.sum(sum(cell * cell for cell in cells)),
    }
    ss_error = F.col("ss_error")
    dof = F.col("df_error")
    f_stat = F.col("ss_treatment") / (k - 1) / (ss_error / dof)
    return (
        df.groupBy(named(block).alias("block"))
        .agg(F.array(*means).alias("cells"))
        .withColumn("mean", sum(cells) / k)
        .agg(
            n.alias("blocks"),
            (F.count("*") - n).alias("incomplete_blocks"),
            *(F.when(n > 1, stat).alias(name) for name, stat in stats.items()),
        )
        .withColumn(
            "f", F.when(ss_error > _NEGLIGIBLE_ERROR * F.col("squares"), f_stat)
        )
        .withColumn("p_value", f_p_value(F.col("f"), k - 1, dof))
        .drop("squares")
    )


def pearson_tests(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], confidence: float = 0.95
) -> DataFrame:
    """Compute Pearson's r, its t-test and Fisher's confidence interval for each column pair.

    All pairs are computed in one scan, each over the rows where both values are finite. With
    fewer than three rows or a constant column, every statistic except ``n`` is null.
    """
    pair_stats = []
    for x_column, y_column in column_pairs:
        x = finite(named(x_column))
        y = finite(named(y_column))
        pair_stats.append(
            F.struct(
                F.lit(x_column).alias("x_column"),
                F.lit(y_column).alias("y_column"),
                F.regr_count(y, x).alias("n"),
                F.try_divide(
                    F.regr_sxy(y, x),
                    F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x)),
                ).alias("r"),
            )
        )
    n, r, dof = F.col("n"), F.col("r"), F.col("df")
    is_imperfect = F.abs(r) < _PERFECT_CORRELATION
    margin = F.when(
        is_imperfect & (n > 3),
        NormalDist().inv_cdf(0.5 + confidence / 2) / F.sqrt(n - 3),
    )
    return (
        df.agg(F.array(*pair_stats).alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn(
            "r", F.when(n < 3, None).when(is_imperfect, r).otherwise(F.signum(r))
        )
        .withColumn("df", F.when(r.isNotNull(), n - 2))
        .withColumn("t", r * F.sqrt(F.try_divide(dof, 1 - r * r)))
        .withColumns(
            {
                "p_value": F.when(~is_imperfect, 0.0).otherwise(
                    t_p_value(F.col("t"), dof)
                ),
                "ci_low": F.tanh(F.atanh(r) - margin),
                "ci_high": F.tanh(F.atanh(r) + margin),
            }
        )
    )


def fit_linear_trends(
    df: DataFrame,
    groups: Sequence[str],
    x: str,
    y: str,
    points: int = 100,
    confidence: float = 0.95,
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group, with a confidence band.

    Each line is evaluated at evenly spaced points over its group's range of ``x``. Groups with
    fewer than three rows or a constant ``x`` are dropped.
    """
    xs, ys, n = F.col("_x"), F.col("_y"), F.col("n")
    ss_error = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    fits = (
        df.select(*groups, finite(x).cast("double").alias("_x"), finite(y).alias("_y"))
        .dropna(subset=["_x", "_y"])
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n"),
            F.min(xs).alias("least"),
            F.max(xs).alias("greatest"),
            F.avg(xs).alias("center"),
            F.regr_slope(ys, xs).alias("slope"),
            F.regr_intercept(ys, xs).alias("intercept"),
            F.regr_sxx(ys, xs).alias("sxx"),
            F.regr_sxy(ys, xs).alias("sxy"),
            F.regr_syy(ys, xs).alias("syy"),
        )
        .where((n > 2) & (F.col("least") < F.col("greatest")))
        .withColumn(
            "error", t_critical(1 - confidence, n - 2) * F.sqrt(ss_error / (n - 2))
        )
    )
    grid_x = F.col("least") + (F.col("greatest") - F.col("least")) * F.col("point") / (
        points - 1
    )
    fitted = F.col("intercept") + F.col("slope") * grid_x
    margin = F.col("error") * F.sqrt(
        1 / n + (grid_x - F.col("center")) ** 2 / F.col("sxx")
    )
    return fits.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    ).select(
        *groups,
        "point",
        grid_x.alias(x),
        "n",
        "slope",
        "intercept",
        fitted.alias("fitted"),
        (fitted - margin).alias("band_low"),
        (fitted + margin).alias("band_high"),
    )


def with_bootstrap_intervals(
    rates_df: DataFrame,
    groups: Sequence[str],
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Add percentile bootstrap bounds ``ci_low`` and ``ci_high`` from ``n`` and ``rate``.

    The success count in a resample of n binary outcomes is binomial, so sampling it directly is
    equivalent to resampling the rows, at a cost independent of the row count.
    """
    tail_prob = (1 - confidence) / 2

    @F.pandas_udf("low double, high double")
    def compute_bounds(
        sizes: pd.Series, rates: pd.Series, seeds: pd.Series
    ) -> pd.DataFrame:
        bounds = []
        for n, rate, group_seed in zip(sizes, rates, seeds):
            successes = (
                np.random.default_rng(group_seed).binomial(n, rate, resamples)
                if n
                else [math.nan]
            )
            bounds.append(
                np.quantile(successes, [tail_prob, 1 - tail_prob]) / max(n, 1)
            )
        return pd.DataFrame(bounds, columns=["low", "high"])

    seed_expr = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *groups), 1)
    return rates_df.withColumn(
        "_limits", compute_bounds("n", "rate", seed_expr)
    ).select(
        *rates_df.columns,
        F.least("_limits.low", "rate").alias("ci_low"),
        F.greatest("_limits.high", "rate").alias("ci_high"),
    )
