"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import decimal

import duckdb
import numpy as np
import pandas as pd

from ledgerlens.sources.tables import SCHEMAS, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(sorted(map(str, v)))
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def frame(rows) -> pd.DataFrame:
    return pd.DataFrame([{k: _norm(v) for k, v in r.asDict().items()} for r in rows])


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-6):
    got = frame(spark_df.collect())
    exp = expected.copy()
    for c in exp.columns:
        exp[c] = exp[c].map(_norm)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if len(got) == 0:
        return
    assert sorted(got.columns) == sorted(exp.columns), (sorted(got.columns), sorted(exp.columns))
    for k in key:
        got[k] = got[k].map(lambda v: "<null>" if v is None or (isinstance(v, float) and np.isnan(v)) else v)
        exp[k] = exp[k].map(lambda v: "<null>" if v is None or (isinstance(v, float) and np.isnan(v)) else v)
    m = got.merge(exp, on=key, how="outer", suffixes=("_got", "_exp"), indicator=True)
    missing = m[m["_merge"] != "both"]
    assert missing.empty, f"keys differ:\n{missing.head(10)}"
    for c in got.columns:
        if c in key:
            continue
        a, b = m[f"{c}_got"], m[f"{c}_exp"]
        for x, y, i in zip(a, b, range(len(m))):
            xn = x is None or (isinstance(x, float) and np.isnan(x))
            yn = y is None or (isinstance(y, float) and np.isnan(y))
            if xn or yn:
                assert xn and yn, f"{c} null mismatch at {m.iloc[i][key].to_dict()}: {x} vs {y}"
            elif isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
                assert abs(x - y) <= abs_ + rel * abs(y), f"{c} at {m.iloc[i][key].to_dict()}: {x} vs {y}"
            else:
                assert x == y, f"{c} at {m.iloc[i][key].to_dict()}: {x!r} vs {y!r}"
