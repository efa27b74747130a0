"""Comparison helpers: run reference SQL in DuckDB and compare with Spark results."""

import math
import os

import duckdb

TABLES = ("aqi_archives", "resp_lines", "cardio_lines", "forest_runs", "model_scores", "cv_results",
          "documents", "embeddings", "benchmark")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_query(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_match(spark_df, expected_cols, expected_rows, digits=6, ordered=False):
    """Compare a Spark result with expected rows on columns, count and values."""
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (got_cols, expected_cols)
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        assert _close(g, e, digits), f"{g} != {e}"


def _close(a, b, digits):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 10 ** (-digits + 1) * max(1.0, abs(a), abs(b))
    return a == b


def oracle_check(spark_df, tables_dir, sql, digits=6, ordered=False):
    cols, rows = duck_query(tables_dir, sql)
    rows_match(spark_df, cols, rows, digits=digits, ordered=ordered)
