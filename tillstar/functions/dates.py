"""Dates: calendar parts, Sunday-first weekdays, and the stock system's date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_parts(col: Column | str) -> dict[str, Column]:
    """Year, month and day of month of a date."""
    c = _col(col)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}


def day_of_week(col: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(col)) - 1


# The date texts the stock system writes: form name, exact shape, Spark pattern.
DATE_FORMS: tuple[tuple[str, str, str], ...] = (
    ("iso", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    ("dmy_slash", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    ("dmy_dash", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
)
_FORMS = {name: (shape, pattern) for name, shape, pattern in DATE_FORMS}


def _parse_form(c: Column, form: str) -> Column:
    shape, pattern = _FORMS[form]
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def parse_stock_date(col: Column | str, forms: tuple[str, ...] = ("iso", "dmy_slash", "dmy_dash")) -> Column:
    """Parse text written exactly in one of ``forms`` into a date; anything else is null.

    Exact means two-digit day and month, four-digit year, no surrounding white
    space and a real calendar day, so ``31/02/2021`` and ``5/3/2021`` are null.
    """
    c = _col(col)
    return F.coalesce(*[_parse_form(c, f) for f in forms])


def date_form(col: Column | str) -> Column:
    """Which form a date text is written in: iso, dmy_slash, dmy_dash, null or invalid."""
    c = _col(col)
    out = F.when(c.isNull(), F.lit("null"))
    for name, _, _ in DATE_FORMS:
        out = out.when(_parse_form(c, name).isNotNull(), F.lit(name))
    return out.otherwise(F.lit("invalid"))


def normalize_date_text(col: Column | str, out_pattern: str = "dd-MM-yyyy") -> Column:
    """Rewrite exact ``yyyy-MM-dd`` or ``dd/MM/yyyy`` text as ``out_pattern``; keep other text as is."""
    c = _col(col)
    parsed = parse_stock_date(c, ("iso", "dmy_slash"))
    return F.coalesce(F.date_format(parsed, out_pattern), c)
