"""Exact money arithmetic and ratios.

Money is decimal end to end. Ratios are computed on integers with round-half-up integer
division, so a percentage is rounded exactly once, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schemas import MONEY


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit_price rounded half to even to 2 places; NULL if either is NULL."""
    return F.bround(quantity * unit_price, 2).cast(MONEY)


def money(col: Column) -> Column:
    """Round a decimal amount half away from zero to 2 places and hand it out as a double."""
    return F.round(col, 2).cast("double")


def to_cents(col: Column) -> Column:
    """An amount with at most two decimals as a whole number of hundredths."""
    return (col * 100).cast("decimal(38,0)")


def round_half_up_div(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number, for integral inputs.

    Uses only integer division, sign × ((2|n| + |d|) div 2|d|), so nothing is rounded
    twice. NULL when den is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, magnitude * sign)


def percent(num: Column, den: Column) -> Column:
    """100 × num / den rounded half away from zero to 2 places, as a double.

    ``num`` and ``den`` must be integral (counts, or amounts passed through ``to_cents``).
    NULL when ``den`` is 0 or NULL.
    """
    hundredths = round_half_up_div(num.cast("decimal(38,0)") * 10000, den)
    return (hundredths.cast("decimal(38,0)") / 100).cast("decimal(38,2)").cast("double")
