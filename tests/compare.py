"""Compare a Spark result with DuckDB running the reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "txn_lines usage_events subscribers rate_plans settlements merchants observations patients "
    "impressions campaigns delivery_trips kyc_customers customer supplier part orders lineitem "
    "events nation region crew_payments field_inspections players plan_changes"
).split()


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def _round_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "f", round(x, 4)))
        elif x is None:
            out.append((True, "", 0))
        else:
            out.append((False, type(x).__name__, x))
    return tuple(out)


def assert_same(df: DataFrame, source_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark result equals the DuckDB result (as a multiset unless ``ordered``)."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=_round_key)
        expected = sorted(expected, key=_round_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row {i} differs: {g} vs {e}"
    return len(got)
