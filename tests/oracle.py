"""Helpers to compare Spark results with DuckDB SQL over the same Parquet tables."""

import json
import math
from decimal import Decimal
import os

import duckdb
import pandas as pd

TABLES = ("feed_sources", "source_updates", "batch_manifests", "batch_records", "record_drops", "incident_state")


def duck(root):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, str)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _json_text(v):
    """JSON text in one canonical form: equal JSON compares equal whatever its formatting."""
    if v is None or v is pd.NA:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=True)
    except (TypeError, ValueError):
        return v


def rows(pdf, columns, json_columns=("payload",)):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        values = [_json_text(x) if c in json_columns else x for c, x in zip(columns, rec)]
        out.append(tuple(str(_norm(x)) for x in values))
    return sorted(out)


def assert_same(spark_df, sql, root, columns=None):
    columns = columns or spark_df.columns
    got = spark_df.toPandas()
    want = duck(root).sql(sql).df()
    for f in spark_df.schema.fields:
        if f.dataType.typeName() == "date" and f.name in columns:
            got[f.name] = pd.to_datetime(got[f.name]).dt.strftime("%Y-%m-%d")
            want[f.name] = pd.to_datetime(want[f.name]).dt.strftime("%Y-%m-%d")
    a, b = rows(got, columns), rows(want, columns)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
