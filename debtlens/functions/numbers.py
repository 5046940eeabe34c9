"""Numeric expressions: amount parsing, scaling and safe ratios.

Amounts are held as ``decimal(24,4)`` so that sums are exact and do not
depend on partitioning; double is used only for the derived billions.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(24,4)"
SUM_TYPE = "decimal(38,4)"
FACT_BILLIONS_TYPE = "decimal(20,8)"
BILLION = 1_000_000_000

# A plain decimal number: optional sign, ASCII digits with an optional point,
# and an optional exponent. Anything else ('..', 'NA', 'inf', '1,250,000',
# '1d', ...) is not an amount.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(text: Column) -> Column:
    """The amount a trimmed text cell holds, or null when it holds none.

    Values that do not fit ``decimal(24,4)`` become null as well; more than four
    decimals round half up.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE))


def to_billions(amount: Column) -> Column:
    """Amount in billions as a double."""
    return amount.cast("double") / F.lit(float(BILLION))


def to_fact_billions(amount: Column) -> Column:
    """Amount in billions rounded half up to 8 decimals, as ``decimal(20,8)``."""
    return F.round(amount / F.lit(BILLION), 8).cast(FACT_BILLIONS_TYPE)


def as_sum(amount_sum: Column) -> Column:
    """Widen a sum of amounts to the published ``decimal(38,4)``."""
    return amount_sum.cast(SUM_TYPE)


def mean_of(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a row count, as a double (null for no rows)."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def percent_of(part: Column, whole: Column, scale: int = 4) -> Column:
    """``part / whole * 100`` rounded half up (away from zero), as a double; null
    when ``whole`` is zero or null.

    The last digit is decided from the exact remainder, so a quotient that lies
    just below a half never rounds up.
    """
    scaled = F.abs(part.cast("decimal(28,4)")) * F.lit(10 ** (scale + 2)).cast(f"decimal({scale + 3},0)")
    size = F.when(whole != 0, F.abs(whole.cast(SUM_TYPE)))
    rest = scaled % size
    steps = F.round((scaled - rest) / size, 0) + F.when(rest >= size - rest, 1).otherwise(0)
    return F.signum(part) * F.signum(whole) * steps.cast("double") / F.lit(float(10**scale))


def exceeds_share(part: Column, whole: Column, share: float) -> Column:
    """Whether ``part / whole`` is strictly above ``share``, decided exactly in
    decimal arithmetic; null when ``whole`` is zero or null."""
    bound = Fraction(str(share))
    left, right = part * F.lit(bound.denominator), whole * F.lit(bound.numerator)
    return F.when(whole > 0, left > right).when(whole < 0, left < right)
