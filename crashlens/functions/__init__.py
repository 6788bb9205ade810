"""Scalar column functions: text parsing and exactly rounded rates."""

from crashlens.functions.parsing import (
    calendar_date,
    calendar_date_is_malformed,
    decimal_comma,
    decimal_comma_is_malformed,
    leading_integer,
    leading_integer_is_malformed,
)
from crashlens.functions.rates import exact_mean, exact_percent, exact_ratio

__all__ = [
    "calendar_date",
    "calendar_date_is_malformed",
    "decimal_comma",
    "decimal_comma_is_malformed",
    "exact_mean",
    "exact_percent",
    "exact_ratio",
    "leading_integer",
    "leading_integer_is_malformed",
]
