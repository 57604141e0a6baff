"""DuckDB fragments shared by the reference SQL of the packs.

Each pack states, next to its jobs, the SQL that describes what the job returns over the same
tables; the test suite runs it in DuckDB and compares.  These helpers spell the shared parsing
rules the same way everywhere.
"""

from __future__ import annotations


def sql_date(c: str) -> str:
    """Exact ``yyyy-MM-dd`` text naming a real day, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


def sql_timestamp(c: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` naming a real instant, else NULL."""
    pat = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (
        f"(CASE WHEN regexp_full_match({c}, '{pat}') "
        f"THEN TRY_STRPTIME(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"
    )


def sql_int_text(c: str) -> str:
    """Integer part of trimmed decimal text, else NULL."""
    t = f"trim({c}, ' ')"
    pat = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    return f"(CASE WHEN regexp_full_match({t}, '{pat}') THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END)"


def sql_hours(end: str, start: str) -> str:
    """Whole-second difference in fractional hours, floored at zero, NULL-preserving."""
    d = f"(date_diff('second', date_trunc('second', {start}), date_trunc('second', {end})) / 3600.0)"
    return f"(CASE WHEN {d} < 0 THEN 0.0 ELSE {d} END)"
