"""Text: discount percentages, company-name suffixes, loose comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def parse_percent(col: Column | str) -> Column:
    """Discount text to an integer percent.

    Every ``%`` is removed and surrounding white space trimmed; what remains must
    be an optional minus sign and digits.  ``15`` and ``15%`` give 15, ``-5%``
    gives -5; ``7.5%``, ``n/a``, empty text and null give null.  No range check.
    """
    bare = strip_space(F.regexp_replace(_col(col), "%", ""))
    return F.when(bare.rlike(r"^-?[0-9]+$"), bare.try_cast("int"))


def ensure_suffix(col: Column | str, suffix: str = "Co.") -> Column:
    """Append a space and ``suffix`` unless the text already ends with it (case-sensitive).

    ``Acme`` -> ``Acme Co.``; ``Acme Co.`` stays; ``Acme Ltd`` -> ``Acme Ltd Co.``;
    null stays null.  Idempotent.
    """
    c = _col(col)
    return F.when(c.endswith(suffix), c).otherwise(F.concat(c, F.lit(" " + suffix)))


def loose_text(col: Column | str) -> Column:
    """Comparison key that ignores surrounding white space and letter case (Unicode-aware)."""
    return F.lower(strip_space(col))
