"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

TABLES = ["requests", "patches", "users", "products", "clinics", "crm_ids", "content_types",
          "clinic_emr_settings", "emr_vendors", "lab_orders", "kits", "samples"]


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _cell(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) > 0:
        return tuple(_cell(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_cell(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    out = [tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    return rows_of(con.sql(sql).df(), columns)
