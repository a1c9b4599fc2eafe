"""Comparison of a Spark result with DuckDB running expected-result SQL over the same Parquet files."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ("user_behavior", "web_log_lines", "market_events", "ad_clicks", "login_log", "order_log",
          "receipt_log", "sensor_readings", "word_lines", "documents")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame, columns) -> pd.DataFrame:
    out = df[list(columns)].copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None) if getattr(out[c].dt, "tz", None) is None \
                else out[c].dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = out[c].astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(_plain)
    out = out.astype({c: "object" for c in out.columns})
    out = out.where(pd.notna(out), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))
                           ).reset_index(drop=True)


def _plain(v):
    import datetime
    import numpy as np
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo is None else pd.Timestamp(v).tz_convert(None)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_nested(x) for x in v])
    if isinstance(v, dict) or hasattr(v, "asDict"):
        return repr(_nested(v))
    return v


def _nested(v):
    import datetime
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(_nested(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_nested(x) for x in v)
    if isinstance(v, datetime.datetime):
        return str(pd.Timestamp(v).tz_localize(None) if v.tzinfo is None else pd.Timestamp(v).tz_convert(None))
    return v


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalise(got, got.columns), normalise(want, want.columns)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    diff = (g != w) & ~(g.isna() & w.isna())
    if diff.any().any():
        bad = diff.any(axis=1).idxmax()
        raise AssertionError(f"first difference at sorted row {bad}:\n{g.iloc[bad]}\n{w.iloc[bad]}")
    return len(g)
