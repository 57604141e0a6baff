"""Column expressions used by the operators and packs."""

from tablewright.functions.dates import (
    add_days,
    age_days,
    calendar_parts,
    date_of,
    days_between,
    elapsed,
    epoch_seconds_of_date,
    format_date,
    from_epoch,
    month_start,
    month_start_date,
    parse_date,
    parse_timestamp,
    whole_seconds,
)
from tablewright.functions.numbers import exact_total, guarded_ratio, int_from_text, ratio, rounded_mean_of_integers
from tablewright.functions.text import band, default, label, trim_spaces

__all__ = [
    "add_days",
    "age_days",
    "band",
    "calendar_parts",
    "date_of",
    "days_between",
    "default",
    "elapsed",
    "epoch_seconds_of_date",
    "exact_total",
    "format_date",
    "from_epoch",
    "guarded_ratio",
    "int_from_text",
    "label",
    "month_start",
    "month_start_date",
    "parse_date",
    "parse_timestamp",
    "ratio",
    "rounded_mean_of_integers",
    "trim_spaces",
    "whole_seconds",
]
