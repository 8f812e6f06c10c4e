"""Exact decimal arithmetic for money, shares and means.

Money stays decimal from the scan to the result.  Quotients are computed on
operands narrowed to precision 20 with their scale kept, so Spark's decimal
division keeps 20 fractional digits and the final ``round`` (half away from
zero on decimals) rounds the exact value once, never a value already rounded
to six places.  Division by zero or by NULL gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def to_decimal(col: Column, scale: int = 2, precision: int = 38) -> Column:
    return col.cast(DecimalType(precision, scale))


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and widen it to ``decimal(38, places)``."""
    return F.round(col, places).cast(DecimalType(38, places))


def ratio(num: Column, den: Column, places: int = 2, num_scale: int = 2, den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL when ``den`` is 0 or NULL."""
    n = num.cast(DecimalType(20, num_scale))
    d = den.cast(DecimalType(20, den_scale))
    return F.round(F.try_divide(n, d), places).cast(DecimalType(38, places))


def percent(num: Column, den: Column, places: int = 2, num_scale: int = 2, den_scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    return ratio(num * F.lit(100), den, places, num_scale, den_scale)


def mean_of(col: Column, places: int = 2, scale: int = 2) -> Column:
    """Aggregate: exact mean of a decimal or integer column, NULLs skipped, rounded once."""
    return ratio(F.sum(col), F.count(col), places, num_scale=scale, den_scale=0)
