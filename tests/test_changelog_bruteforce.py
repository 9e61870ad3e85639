"""Change-log queries on the sf0.01 patches against a plain Python JSON parse.

Python's ``json`` keeps the last of repeated keys, as the jobs do.
"""

from __future__ import annotations

import json

import pandas as pd

from ordecho import queries as Q
from tests.compare import rows_of, spark_rows


def _docs(spark, root):
    out = []
    for p in spark.read.parquet(f"{root}/patches.parquet").select(
            "id", "order_request_id", "created_at", "data").collect():
        try:
            doc = json.loads(p["data"]) if p["data"] is not None else None
        except ValueError:
            doc = None
        out.append((p, doc))
    return out


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    return "number"


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _get(obj, *path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return None
        obj = obj[key]
    return obj


def test_patch_validation_matches_python(spark, sf001, scratch):
    want = []
    for p, doc in _docs(spark, sf001):
        valid = isinstance(doc, dict)
        op = doc.get("order_product") if valid else None
        kind = _kind(op["sub_products"]) if isinstance(op, dict) and "sub_products" in op else None
        ext, status = (doc.get("external_identifiers"), doc.get("status")) if valid else (None, None)
        want.append((p["id"], p["order_request_id"], valid, kind, valid and "specimen" in doc,
                     isinstance(ext, dict) and "raw_panel_code" in ext,
                     isinstance(status, dict) and "display_name" in status))
    _, got = spark_rows(Q.patch_json_validation(spark, sf001, quarantine=f"{scratch}/q"))
    assert got == sorted(want, key=repr)


def test_current_fields_match_python(spark, sf001):
    mentions = {}
    for p, doc in _docs(spark, sf001):
        if not isinstance(doc, dict):
            continue
        found = []
        if "specimen" in doc:
            found.append(("specimen", _text(_get(doc, "specimen", "barcode")),
                          _text(_get(doc, "specimen", "collection_date"))))
        ext, status = doc.get("external_identifiers"), doc.get("status")
        if isinstance(ext, dict) and "raw_panel_code" in ext:
            found.append(("raw_panel_code", _text(ext["raw_panel_code"]), None))
        if isinstance(status, dict) and "display_name" in status:
            found.append(("status", _text(status["display_name"]), None))
        for field, value, value2 in found:
            mentions.setdefault((p["order_request_id"], field), []).append(
                (p["id"], p["created_at"], value, value2))
    want = []
    for (rid, field), rows in mentions.items():
        newest = max(r[1] for r in rows)
        want += [(rid, field, pid, ts, v, v2) for pid, ts, v, v2 in rows if ts == newest]
    got_df = Q.request_current_fields(spark, sf001)
    _, got = spark_rows(got_df)
    assert got == rows_of(pd.DataFrame(want, columns=got_df.columns), got_df.columns)
