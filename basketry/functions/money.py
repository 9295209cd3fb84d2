"""Money and rounding expressions.

Amounts travel as binary floats (as producers send them) and become exact
decimals before any warehouse sum, so no result depends on how rows are
partitioned.  A double is first rounded half-up to 6 places, then to the
target scale: 0.145 * 3 (0.43499999...) loads as 0.44.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Double to decimal(precision, scale) through 6 places, half-up.

    NaN, infinities and values too large for the type give null.
    """
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c).try_cast("decimal(38,6)").try_cast(
        f"decimal({precision},{scale})")


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round a double half-up on its 6-place decimal value; result double."""
    return F.round(c.try_cast("decimal(38,6)"), scale).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as an unrounded double; null when den is 0 or either null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


EXACT = "decimal(38,10)"


# Amounts from here on (no real price) are summed as doubles, since they
# would overflow the exact type.
LARGE = 1e18


def exact_part(c: Column) -> Column:
    """A double as an exact decimal to add up; null from ``LARGE`` on."""
    return F.when(F.abs(c) < LARGE, c).cast(EXACT)


def large_part(c: Column) -> Column:
    """What :func:`exact_part` leaves out: doubles from ``LARGE`` on, else null."""
    return F.when(F.abs(c) >= LARGE, c)


def exact_sum(c: Column) -> Column:
    """Sum of doubles made exact: each value is taken to 10 places and the
    decimal total converted back once, so the result does not depend on
    the order rows are added in (nor on partitioning).  Amounts too large
    for that are added as doubles."""
    exact, large = F.sum(exact_part(c)).cast("double"), F.sum(large_part(c))
    return F.coalesce(exact + large, exact, large)
