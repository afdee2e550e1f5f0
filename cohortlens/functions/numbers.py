"""Rounding, ratios, bucketing and statistics that behave the same with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

# Sums of doubles depend on row order from about the 13th decimal place of a score onwards.
_PRECISION_DECIMALS = 11
FLOAT_TOLERANCE = 10.0**-_PRECISION_DECIMALS


def round_float_error(value: Column) -> Column:
    """Round a computed score to remove floating-point summation error."""
    return F.round(value, _PRECISION_DECIMALS)


def round_half_up(value: Column, decimals: int = 2) -> Column:
    """Round half up as for a decimal, so 1.025 gives 1.03 regardless of summation order."""
    return F.round(round_float_error(value), decimals)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if that is 0."""
    return try_divide(numerator * 100.0, denominator)


def published_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage of two counts, rounded half up to 14 decimals as in the warehouse."""
    decimal_percent = try_divide(
        numerator.cast("bigint") * lit(Decimal("100.0")), denominator.cast("bigint")
    )
    return F.round(decimal_percent, 14).cast("double")


def band(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Bucket `value`: return the label of the first bound it is below, or else the last label."""
    if len(labels) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError("Bands need rising bounds and one more label than bounds")
    cases = [when(value < bound, label) for bound, label in zip(bounds, labels)]
    return coalesce(*cases, when(value.isNotNull(), labels[-1]))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, for operations that compare doubles by their binary representation."""
    return value + 0.0


def has_variance(column: str) -> Column:
    """Aggregate: whether the group's values differ by more than the floating-point tolerance."""
    return F.max(column) - F.min(column) > FLOAT_TOLERANCE


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate: Pearson correlation of two non-null columns; null if either is constant."""
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        has_variance(x_col) & has_variance(y_col),
        try_divide(covar_pop(x_col, y_col), stddev_product),
    )


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score interval bounds in percent, exact at 0 and 100."""
    centre = successes + z * z / 2
    margin = z * sqrt(
        successes.cast("double") * (trials - successes) / trials + z * z / 4
    )
    return (
        when(successes == 0, 0.0).otherwise(percent(centre - margin, trials + z * z)),
        when(successes == trials, 100.0).otherwise(
            percent(centre + margin, trials + z * z)
        ),
    )
