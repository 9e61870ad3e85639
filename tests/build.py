"""Small hand-built source tables for the golden cases.

All names, ids, e-mails, CRM ids and JSON documents here are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
import json

from ordecho.sources.tables import SCHEMAS, FrameTables

PANEL = "drug_response_panel"
TRANSFER = "/sales/transfer-kits/"
PRODUCTS = [(1, PANEL, "Panel"), (2, "carrier", "Carrier"), (3, "prenatal", "Prenatal")]
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """'MM-DD HH:MM' in 2024, or a full 'YYYY-MM-DD HH:MM[:SS]', as a UTC time."""
    if len(text) <= 11:
        text = "2024-" + text
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def request(id_, first, last, created, dob=dt.date(1980, 1, 1), product=2, clinic=None, barcode=None,
            flow="emr", uuid=None):
    return {"id": id_, "uuid": uuid or f"u-{id_}", "patient_first_name": first, "patient_last_name": last,
            "patient_dob": dob, "product_id": product, "clinic_id": clinic, "created_at": ts(created),
            "accession_id": f"A{id_}", "requisition_number": f"R{id_}", "barcode": barcode, "order_flow": flow}


def patch(id_, request_id, created, data, author=None, endpoint="/orders/"):
    text = data if isinstance(data, str) or data is None else json.dumps(data)
    return {"id": id_, "order_request_id": request_id, "created_at": ts(created), "created_by_id": author,
            "created_by_endpoint": endpoint, "data": text}


def sub_products_doc(*tests):
    """A patch document listing tests: each item is 'NAME' or 'NAME:STATUS'."""
    items = []
    for t in tests:
        name, _, status = t.partition(":")
        items.append({"test_offering_name": name, **({"test_status": status} if status else {})})
    return {"order_product": {"sub_products": items}}


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) if isinstance(r, dict) else r
                                  for r in rows], schema)


def tables(spark, **rows) -> FrameTables:
    """FrameTables with the given rows per table; products default to the three test products."""
    rows.setdefault("products", PRODUCTS)
    rows.setdefault("content_types", [(11, "healthcare", "clinic"), (12, "healthcare", "provider")])
    return FrameTables(spark, {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})
