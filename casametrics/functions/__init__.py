"""Column-level building blocks (parsing, month keys, safe arithmetic, rounding)."""

from casametrics.functions.expressions import (
    flag,
    month_label,
    month_start,
    null_tokens,
    parse_date_text,
    parse_number_text,
    round_half_even,
    safe_divide,
    whole_days_between,
)

__all__ = [
    "flag",
    "month_label",
    "month_start",
    "null_tokens",
    "parse_date_text",
    "parse_number_text",
    "round_half_even",
    "safe_divide",
    "whole_days_between",
]
