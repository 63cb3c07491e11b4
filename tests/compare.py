"""Compare a Spark result with the rows DuckDB returns for expected-rows SQL as multisets of rows."""

import math

import duckdb
import pandas as pd

TABLES = ["telemetry", "places", "wire_messages", "csv_landings"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(records):
    rows = [tuple(_norm(x) for x in r) for r in records]

    def key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)
    return sorted(rows, key=key)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql, rel=1e-9):
    got = _rows([tuple(r) for r in spark_df.collect()])
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert list(spark_df.columns) == names, f"{spark_df.columns} != {names}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b, rel), f"{g} != {w}"
