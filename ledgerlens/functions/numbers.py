"""Numeric expressions for monetary amounts, scores and time intervals."""

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, log10, rint, signum, when, zeroifnull

MONEY_TYPE = "decimal(38,4)"
# Cap on each amount in a sum. Ten billion capped amounts still fit in ``MONEY_TYPE``.
MAX_AMOUNT = 1e24

_MONEY_SCALE_FACTOR = 10_000
_PLACE_VALUES = (2**54, 2**27, 1)
# Below this amount, a double is precise to more than four decimal places.
_SMALL_AMOUNT_LIMIT = 1e10
# Scales up by slightly more than the relative error of multiplying two doubles.
_ROUNDING_CORRECTION = 1 + 1e-15
_SECONDS_PER_DAY = 86_400


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def round_money(amount: Column) -> Column:
    """Round ``amount`` half up to four decimal places, returning a double.

    Ties still round up when floating-point error leaves them slightly below the midpoint.
    """
    rounded = (
        rint(amount * _MONEY_SCALE_FACTOR * _ROUNDING_CORRECTION) / _MONEY_SCALE_FACTOR
    )
    return when(F.abs(amount) < _SMALL_AMOUNT_LIMIT, rounded).otherwise(
        F.round(amount, 4)
    )


def sum_money(amount: Column) -> Column:
    """Sum doubles with four decimal places into an exact decimal, independent of row order.

    Each amount is split losslessly into three integer limbs and a fraction in ten-thousandths.
    These are summed separately and combined as decimals, which is about twice as fast as summing
    decimals. Null and NaN count as 0. Magnitudes, including infinity, are capped at ``MAX_AMOUNT``.
    """
    signed_cap = when(~isnan(amount), signum(amount) * MAX_AMOUNT)
    clipped = when(F.abs(amount) <= MAX_AMOUNT, amount).otherwise(signed_cap)
    int_sum, high_part = lit(0), lit(0.0)
    for weight in _PLACE_VALUES:
        rounded = rint(clipped * (1 / weight))
        limb_sum = F.sum((rounded - high_part * (1 / weight)).cast("bigint"))
        int_sum = int_sum + limb_sum * lit(Decimal(weight))
        high_part = rounded * float(weight)
    frac_sum = F.sum(rint((clipped - high_part) * _MONEY_SCALE_FACTOR).cast("bigint"))
    return zeroifnull(
        int_sum.cast(MONEY_TYPE) + frac_sum * lit(Decimal(1) / _MONEY_SCALE_FACTOR)
    )


def safe_log10(value: Column) -> Column:
    """Return the base-10 logarithm, clipping the input to at least machine epsilon."""
    epsilon = sys.float_info.epsilon
    return log10(when(value < epsilon, epsilon).otherwise(value))


def clip(value: Column, upper: float, lower: float | None = None) -> Column:
    """Clip ``value`` to the given bounds, returning a double. Nulls are preserved."""
    clipped = when(value > upper, upper)
    if lower is not None:
        clipped = clipped.when(value < lower, lower)
    return clipped.otherwise(value.cast("double"))


def multiply_exact(count: Column, fraction: float) -> Column:
    """Multiply ``count`` by ``fraction`` in decimal arithmetic, so 97% of 300 is exactly 291."""
    return count * lit(Decimal(str(fraction)))


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 24-hour days between two timezone-naive timestamps."""
    # ``timestampdiff`` would shift timestamps that fall in a DST gap of the session time zone.
    return (end - start).cast("decimal(18,6)").cast("double") / _SECONDS_PER_DAY
