"""The raw report of 2024-02-15 at sf0.01, rebuilt in pandas from its parts.

Rows multiply by matching lab orders and tied newest patches; positions follow
(product, lower last name, lower first name, newest first, id).
"""

from __future__ import annotations

import pandas as pd

from ordecho import queries as Q
from tests.compare import rows_of


def _pdf(df):
    return df.toPandas()


def test_duplicate_report_is_its_parts(spark, sf001):
    got = _pdf(Q.duplicate_report(spark, sf001))
    refined = _pdf(Q.refined_duplicates(spark, sf001))[["id"]]
    requests = _pdf(spark.read.parquet(f"{sf001}/requests.parquet"))
    clinics = _pdf(spark.read.parquet(f"{sf001}/clinics.parquet")).rename(columns={
        "id": "clinic_id", "external_id": "clinic_external_id", "name": "clinic_name",
        "emr_enabled_on": "clinic_emr_enabled_on"})
    products = _pdf(spark.read.parquet(f"{sf001}/products.parquet")).rename(
        columns={"id": "product_id", "name": "product_name"})[["product_id", "product_name"]]
    orders = _pdf(spark.read.parquet(f"{sf001}/lab_orders.parquet"))[["id", "order_request_uuid"]].rename(
        columns={"id": "_order", "order_request_uuid": "uuid"})
    info = _pdf(Q.request_patch_info(spark, sf001)).rename(columns={"order_request_id": "id"})
    crm = _pdf(Q.clinic_crm_ids(spark, sf001))
    vendors = _pdf(Q.clinic_vendors(spark, sf001))
    volume = _pdf(Q.clinic_barcode_volume(spark, sf001)).rename(
        columns={"order_request_id": "id", "barcode_count": "clinic_barcode_volume"})
    samples = _pdf(Q.order_sample_count(spark, sf001)).rename(
        columns={"order_request_id": "id", "sample_count": "order_sample_count"})
    spec = _pdf(Q.latest_specimen(spark, sf001)).drop(columns="patch_id").rename(columns={"order_request_id": "id"})
    panel = _pdf(Q.latest_panel_code(spark, sf001)).drop(columns="patch_id").rename(
        columns={"order_request_id": "id"})
    status = _pdf(Q.latest_status(spark, sf001)).drop(columns="patch_id").rename(columns={"order_request_id": "id"})

    want = (refined.merge(requests, on="id").merge(products, on="product_id", how="left")
            .merge(clinics, on="clinic_id", how="left").merge(crm, on="clinic_id", how="left")
            .merge(vendors, on="clinic_id", how="left").merge(volume, on="id", how="left")
            .merge(info, on="id", how="left").merge(samples, on="id", how="left")
            .merge(orders, on="uuid", how="left").merge(spec, on="id", how="left")
            .merge(panel, on="id", how="left").merge(status, on="id", how="left"))
    want["tkpc"] = want["tkpc_ct"].fillna(0).astype("int64")
    want["converted"] = want["_order"].notna()
    columns = [c for c in got.columns if c != "position"]
    assert rows_of(got, columns) == rows_of(want, columns)

    ordered = got.sort_values("position")
    assert list(ordered["position"]) == list(range(1, len(got) + 1))
    keys = list(zip(ordered["product_id"], ordered["patient_last_name"].str.lower(),
                    ordered["patient_first_name"].str.lower(), -ordered["created_at"].astype("int64"),
                    ordered["id"]))
    assert keys == sorted(keys)
    assert len(pd.unique(got["id"])) == len(refined)
