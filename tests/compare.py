"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("drive_stats", "drive_health", "snapshot_lines", "archive_files", "file_listing",
          "manufacturer_rules", "report_periods")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    """True when both row lists hold the same rows (as multisets unless
    ``ordered``), doubles compared with a relative tolerance."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: _key([_norm(x) for x in r]))
        b = sorted(b, key=lambda r: _key([_norm(x) for x in r]))
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i} widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i}: {x} vs {y}"
                    continue
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"row {i}: {x} vs {y}"
            elif _norm(u) != _norm(v):
                return False, f"row {i}: {x} vs {y}"
    return True, ""
