"""Comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64").item()
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else v.astype("datetime64[us]").astype("int64").item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    pdf = df.select(*columns).toPandas()
    return rows_of(pdf, columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    pdf = con.sql(sql).df()
    return rows_of(pdf, columns)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], columns, json_cols=()):
    idx = [list(columns).index(c) for c in json_cols]

    def fix(rows):
        res = []
        for r in rows:
            r = list(r)
            for i in idx:
                if r[i] is not None:
                    r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
            res.append(tuple(r))
        return sorted(res, key=_key)

    g, w = fix(got), fix(want)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"rows differ: got {len(g)}, want {len(w)}\ncolumns={list(columns)}\nonly in result: {only_g}\nonly expected: {only_w}"
        )
