"""Order-insensitive comparison of Spark results with DuckDB results."""

import math
import os

import duckdb

TABLES = ("feature_snapshots", "predictions", "importance_log", "round_metrics", "candidate_scores")


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-9) -> None:
    left = normalized([tuple(r) for r in spark_rows])
    right = normalized(duck_rows)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"{a} against {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{a} against {b}"
            else:
                assert x == y, f"{a} against {b}"
