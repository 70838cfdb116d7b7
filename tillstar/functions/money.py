"""Money: amounts in cents precision, money text, and exact rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MONEY


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """A double amount as a decimal in cents, rounded half-up; null if it does not fit.

    Spark converts the double through its shortest decimal text, so 1.005 becomes
    1.01 rather than the 1.00 that its binary value would suggest.
    """
    return _col(col).try_cast(dtype)


def format_money(col: Column | str) -> Column:
    """Money text: ``1000.0`` -> ``1,000.00``, ``-1234.5`` -> ``-1,234.50``.

    The amount is rounded half-up to cents first, then grouped by thousands.
    """
    return F.format_number(to_money(col, "decimal(38,2)"), 2)


# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_money(col: Column | str) -> Column:
    """Money text back to ``decimal(18,2)``: commas removed; anything not a plain number is null."""
    bare = F.regexp_replace(_col(col), ",", "")
    return F.when(bare.rlike(PLAIN_DECIMAL), bare.try_cast(MONEY))


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half-up (away from zero) to ``scale`` places.

    ``total`` is an exact sum (an integer, or a decimal with at most ``scale``
    places, such as a sum of money).  The division is done on integers with
    Spark's ``div``, so there is no intermediate rounding: 199 ones and one two
    average to exactly 1.01.  A zero count gives null.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(units) * 2 + n, n * 2)
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})"))
