"""Table operators: lazy functions from DataFrames to a DataFrame, usable with ``df.transform``."""

from tablewright.operators.aggregate import (
    approx_distinct_count_by,
    count_by,
    count_where,
    distinct_count_by,
    distinct_values,
    having,
    mean_by,
    rate_by,
    stats,
    summarize,
    total_by,
    trend,
)
from tablewright.operators.clean import conform, fill, keep_matching, require
from tablewright.operators.results import first_dict, first_tuple, first_value
from tablewright.operators.topk import best_group, top_groups, top_rows

__all__ = [
    "approx_distinct_count_by",
    "best_group",
    "conform",
    "count_by",
    "count_where",
    "distinct_count_by",
    "distinct_values",
    "fill",
    "first_dict",
    "first_tuple",
    "first_value",
    "having",
    "keep_matching",
    "mean_by",
    "rate_by",
    "require",
    "stats",
    "summarize",
    "top_groups",
    "top_rows",
    "total_by",
    "trend",
]
