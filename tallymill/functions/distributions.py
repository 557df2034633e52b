"""Student's t and Fisher's F distribution functions, intended for aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apache Commons Math ships with Spark.
_BETA_CLASS = "org.apache.commons.math3.special.Beta"
# Above this cap the distribution has converged and the incomplete beta function loses precision.
_MAX_DEGREES_OF_FREEDOM = 1e8
_SMALLEST_P_VALUE = 1e-300
_FRACTION_BITS = 50


def _upper_tail(f_stat: Column, numerator_dof: int, denominator_dof: Column) -> Column:
    denominator_dof = F.least(
        denominator_dof.cast("double"), F.lit(_MAX_DEGREES_OF_FREEDOM)
    )
    x = denominator_dof / (denominator_dof + numerator_dof * f_stat)
    beta_args = x, denominator_dof / 2, F.lit(numerator_dof / 2)
    return F.reflect(F.lit(_BETA_CLASS), F.lit("regularizedBeta"), *beta_args).cast(
        "double"
    )


def f_p_value(f_stat: Column, numerator_dof: int, denominator_dof: Column) -> Column:
    """Return the upper-tail p-value of an F statistic. Values below 1e-300 are returned as 0."""
    p_value = _upper_tail(f_stat, numerator_dof, denominator_dof)
    return F.when(
        f_stat.isNotNull() & (denominator_dof > 0),
        F.when(p_value < _SMALLEST_P_VALUE, 0.0).otherwise(p_value),
    )


def t_p_value(t_stat: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic. Values below 1e-300 are returned as 0."""
    return f_p_value(t_stat * t_stat, 1, dof)


def t_critical(alpha: float, dof: Column) -> Column:
    """Find the positive two-sided critical value at ``alpha`` by bisection on ``t / (1 + t)``."""

    def fraction_to_t(fraction: Column) -> Column:
        return fraction / (1 - fraction)

    def bisect_step(fraction: Column, bit: Column) -> Column:
        midpoint = fraction + F.pow(0.5, bit)
        p_value = _upper_tail(fraction_to_t(midpoint) ** 2, 1, dof)
        return F.when(p_value > alpha, midpoint).otherwise(fraction)

    bits = F.sequence(F.lit(1), F.lit(_FRACTION_BITS))
    return F.when(dof > 0, F.aggregate(bits, F.lit(0.0), bisect_step, fraction_to_t))
