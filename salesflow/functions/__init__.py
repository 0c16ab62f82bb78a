"""Column expressions shared by the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from salesflow.functions.dates import is_local_datetime, month_label, parse_local_datetime, seconds_between
from salesflow.functions.numbers import (
    line_total,
    money,
    percent,
    round_half_up_div,
    to_cents,
)
from salesflow.functions.text import full_match, null_if_token, starts_with, strip_whitespace

__all__ = [
    "full_match", "is_local_datetime", "line_total", "money", "month_label", "null_if_token",
    "parse_local_datetime", "percent", "round_half_up_div", "seconds_between", "starts_with", "strip_whitespace", "to_cents",
]
