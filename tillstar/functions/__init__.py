"""Column expressions: each takes and returns a ``Column`` built from Spark's own functions."""

from tillstar.functions.dates import (
    DATE_FORMS,
    date_form,
    date_parts,
    day_of_week,
    normalize_date_text,
    parse_stock_date,
)
from tillstar.functions.money import format_money, mean_half_up, parse_money, to_money
from tillstar.functions.text import ensure_suffix, loose_text, parse_percent

__all__ = [
    "DATE_FORMS", "date_form", "date_parts", "day_of_week", "normalize_date_text",
    "parse_stock_date", "format_money", "mean_half_up", "parse_money", "to_money",
    "ensure_suffix", "loose_text", "parse_percent",
]
