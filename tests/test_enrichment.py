"""Golden cases of the enrichment lookups (all values are made up)."""

from __future__ import annotations

import datetime as dt
import random
import re

from ordecho.plans import enrichment as EN
from ordecho.plans import report as RP
from tests.build import request, tables

D = dt.date(2024, 2, 15)


def test_barcode_volume_counts_null_once(spark):
    rows = [request(1, "A", "B", "02-10 09:00", clinic=7, barcode="B1"),
            request(2, "C", "D", "02-11 09:00", clinic=7, barcode="B1"),
            request(3, "E", "F", "02-12 09:00", clinic=7, barcode=None),
            request(4, "G", "H", "02-13 09:00", clinic=7, barcode=None),
            request(5, "", "H", "02-13 09:00", clinic=7, barcode="B9"),
            request(6, "I", "J", "01-16 00:00", clinic=7, barcode="B8")]
    got = EN.daily_barcode_volume(tables(spark, requests=rows).requests, [D]).collect()
    assert [(r["clinic_id"], r["barcode_volume"], r["named_requests"]) for r in got] == [(7, 2, 4)]


def test_barcode_volume_of_many_dates_equals_a_plain_count(spark):
    rng, midnight = random.Random(7), dt.time(0, 0)
    rows = [request(i, "A", "B", f"{rng.choice(['01', '02', '03'])}-{rng.randint(1, 28):02d} {rng.choice(['00:00', '09:30'])}",
                    clinic=rng.choice([7, 8]), barcode=rng.choice([None, "B1", "B2", "B3", "B4"])) for i in range(60)]
    dates = [dt.date(2024, 1, 20) + dt.timedelta(days=i) for i in range(60)]
    want = {}
    for day in dates:
        for row in rows:
            at = row["created_at"]
            age = (day - at.date()).days
            if 0 <= age <= (29 if at.time() == midnight else 30):
                want.setdefault((day, row["clinic_id"]), []).append(row["barcode"])
    got = EN.daily_barcode_volume(tables(spark, requests=rows).requests, dates).collect()
    assert {(r["report_date"], r["clinic_id"]): (r["barcode_volume"], r["named_requests"]) for r in got} == {
        key: (len(set(barcodes)), len(barcodes)) for key, barcodes in want.items()}


def test_barcodes_are_not_repeated_per_date(spark):
    rows = [request(1, "A", "B", "02-10 09:00", clinic=7, barcode="B1")]
    volume = EN.daily_barcode_volume(tables(spark, requests=rows).requests, [D, D + dt.timedelta(days=1)])
    after_spread = volume._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[0]
    assert not re.search(r"\bbarcode#", after_spread)


def test_requests_are_repeated_per_date_after_all_joins(spark):
    rows = [request(i, "A", "B", f"02-{13 + i} 09:00", clinic=7) for i in (1, 2, 3)]
    t = tables(spark, requests=rows, clinics=[(7, "E7", "North", None)])
    report = RP.report_rows(t, [D, D + dt.timedelta(days=1)])
    assert sorted((r["report_date"].day, r["id"], r["clinic_barcode_volume"]) for r in report.collect()) == [
        (15, 1, 1), (15, 2, 1), (16, 1, 1), (16, 2, 1), (16, 3, 1)]
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[0]


def test_sample_chain(spark):
    t = tables(spark, lab_orders=[(10, "u-1", None, None), (11, "u-2", None, None), (12, "u-2", None, None),
                                  (13, "u-3", None, None)],
               kits=[(20, 13, None), (21, 13, None)],
               samples=[(30, 20, None, None), (31, 20, None, None)])
    got = {r["uuid"]: (r["orders"], r["sample_count"]) for r in EN.order_chains(t.lab_orders, t.kits, t.samples)
           .collect()}
    assert got == {"u-1": (1, 1), "u-2": (2, 2), "u-3": (1, 3)}


def test_crm_ids_distinct_sorted_and_typed(spark):
    t = tables(spark, clinics=[(7, "E7", "North", None)],
               crm_ids=[(7, 11, "X2"), (7, 11, "X1"), (7, 11, "X1"), (7, 12, "Y"), (7, 11, None), (8, 11, "Z")])
    ids = spark.createDataFrame([(7,), (8,), (None,)], "clinic_id bigint")
    got = [tuple(r) for r in EN.clinic_crm_ids(ids, t.clinics, t.crm_ids, t.content_types).collect()]
    assert got == [(7, "X1,X2")]


def test_vendors_distinct_exact_names(spark):
    t = tables(spark, clinic_emr_settings=[(7, 1), (7, 2), (7, 3), (7, 77), (7, 1)],
               emr_vendors=[(1, "Orvale EHR"), (2, "Orvale EHR "), (3, "Orvale EHR")])
    ids = spark.createDataFrame([(7,)], "clinic_id bigint")
    got = [tuple(r) for r in EN.clinic_vendors(ids, t.clinic_emr_settings, t.emr_vendors).collect()]
    assert got == [(7, "Orvale EHR,Orvale EHR ")]


def test_report_rows_multiply_by_orders_and_keep_missing_clinic(spark):
    reqs = [request(1, "Ann", "Lee", "02-10 09:00", clinic=None, uuid="u-1"),
            request(2, "Ann", "Lee", "02-15 10:00", clinic=7, uuid="u-2", barcode="B1")]
    t = tables(spark, requests=reqs, clinics=[(7, "E7", "North", dt.date(2021, 1, 1))],
               lab_orders=[(10, "u-2", None, None), (11, "u-2", None, None), (12, "U-1", None, None)])
    rows = RP.report_rows(t, [D]).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    assert len(by_id[1]) == 1 and len(by_id[2]) == 2
    one = by_id[1][0]
    assert one["clinic_name"] is None and one["clinic_barcode_volume"] is None and one["converted"] is False
    assert one["order_sample_count"] is None and one["tkpc"] == 0
    two = by_id[2][0]
    assert two["converted"] is True and two["order_sample_count"] == 2 and two["clinic_name"] == "North"
    assert two["clinic_barcode_volume"] == 1

