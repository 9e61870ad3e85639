"""Laws that tie the queries together, checked on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordecho import queries as Q
from ordecho.sources import report_store as RS
from tests.compare import spark_rows

D = dt.date(2024, 2, 15)


def _ids(df, col="id"):
    return {r[0] for r in df.select(col).collect()}


def test_passes_nest(spark, sf001):
    recent = _ids(Q.recent_named_requests(spark, sf001))
    first = _ids(Q.candidate_duplicates(spark, sf001))
    final = _ids(Q.refined_duplicates(spark, sf001))
    assert final <= first <= recent
    assert final


def test_groups_cover_the_refined_duplicates(spark, sf001):
    refined = {r["id"]: r["sp_ct"] for r in Q.refined_duplicates(spark, sf001).collect()}
    groups = Q.duplicate_groups(spark, sf001).collect()
    members = [m for g in groups for m in g["member_ids"]]
    assert sorted(members) == sorted(refined)
    for g in groups:
        assert g["group_id"] == min(g["member_ids"])
        assert all(refined[m] == g["group_size"] for m in g["member_ids"])


@pytest.mark.parametrize("field,query,value", [
    ("specimen", Q.latest_specimen, "specimen_barcode"),
    ("raw_panel_code", Q.latest_panel_code, "raw_panel_code"),
    ("status", Q.latest_status, "status")])
def test_latest_fields_agree_with_current_fields(spark, sf001, field, query, value):
    refined = Q.refined_duplicates(spark, sf001).select(F.col("id").alias("order_request_id"))
    current = (Q.request_current_fields(spark, sf001).where(F.col("field") == field)
               .join(refined, "order_request_id", "left_semi")
               .select("order_request_id", "patch_id", F.col("value").alias(value)))
    got = query(spark, sf001).select("order_request_id", "patch_id", value)
    assert spark_rows(got) == spark_rows(current)


def test_barcode_volume_agrees_with_daily_volume(spark, sf001):
    per_request = Q.clinic_barcode_volume(spark, sf001)
    clinics = Q.refined_duplicates(spark, sf001).join(
        spark.read.parquet(f"{sf001}/requests.parquet").select("id", "clinic_id"), "id")
    daily = Q.clinic_daily_barcode_volume(spark, sf001, D, D)
    want = (clinics.join(daily, "clinic_id")
            .select(F.col("id").alias("order_request_id"), F.col("barcode_volume").alias("barcode_count")))
    assert spark_rows(per_request) == spark_rows(want)


def test_reorder_counts_add_up(spark, sf001):
    total = Q.reorder_gap_distribution(spark, sf001).agg(F.sum("reorders")).first()[0]
    sizes = Q.identity_group_sizes(spark, sf001)
    named, identities = sizes.agg(F.sum("requests")).first()[0], sizes.count()
    assert total == named - identities


def test_author_activity_adds_up(spark, sf001):
    total = Q.author_patch_activity(spark, sf001).agg(F.sum("patches")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/patches.parquet").count()


def test_approximate_barcode_volume_within_bounds(spark, sf001):
    exact = Q.clinic_daily_barcode_volume(spark, sf001)
    approx = Q.clinic_barcode_volume_approx(spark, sf001)
    rows = exact.join(approx, ["report_date", "clinic_id"], "full").collect()
    assert rows
    for r in rows:
        assert r["named_requests"] is not None and r["approx_barcode_volume"] is not None
        bound = 1 if r["barcode_volume"] < 20 else 0.05 * r["barcode_volume"]
        assert abs(r["approx_barcode_volume"] - r["barcode_volume"]) <= bound


def test_gap_quantiles_within_rank_tolerance(spark, sf001):
    from ordecho.plans import identity as ID

    prev = ID.previous_request(spark.read.parquet(f"{sf001}/requests.parquet"))
    gaps = {}
    for r in prev.where(F.col("prev_id").isNotNull()).select("product_id", "gap_exact_days").collect():
        gaps.setdefault(r[0], []).append(r[1])
    for r in Q.reorder_gap_quantiles_approx(spark, sf001).collect():
        values = sorted(gaps[r["product_id"]])
        n = len(values)
        assert r["reorders"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"]), (0.99, r["p99_days"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate is not one of the gaps"
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_stored_daily_report_is_format_plus_highlights(spark, sf001, scratch):
    stored = Q.daily_duplicate_report(spark, sf001, output=f"{scratch}/store")
    formatted = Q.format_report(spark, sf001)
    colors = Q.row_highlights(spark, sf001).drop("id")
    want = formatted.join(colors, "position").withColumn("report_date", F.lit(D))
    first_run = spark_rows(stored)
    assert first_run == spark_rows(want.select(*stored.columns))
    # A rerun replaces the partition: one copy, same rows.
    again = Q.daily_duplicate_report(spark, sf001, output=f"{scratch}/store")
    assert spark_rows(again) == first_run


def test_month_rows_equal_daily_rows(spark, sf001, scratch):
    month = Q.monthly_duplicate_report(spark, sf001, output=f"{scratch}/month")
    for day in (dt.date(2024, 2, 15), dt.date(2024, 2, 3)):
        daily = Q.daily_duplicate_report(spark, sf001, day.year, day.month, day.day, output=f"{scratch}/d{day}")
        assert spark_rows(month.where(F.col("report_date") == day)) == spark_rows(daily)
    assert {r[0] for r in month.select("report_date").distinct().collect()} <= set(
        RS.month_report_dates(2024, 2, dt.date(2024, 3, 5)))


def test_empty_result_clears_a_stored_date(spark, scratch):
    store = f"{scratch}/store"
    schema = "report_date date, position int, id string"
    rows = spark.createDataFrame([(D, 1, "a"), (D, 2, "b"), (dt.date(2024, 2, 16), 1, "c")], schema)
    RS.write_dates(rows, store, [D, dt.date(2024, 2, 16)])
    RS.write_dates(spark.createDataFrame([], schema), store, [D])
    back = RS.read_dates(spark, store, rows.schema)
    assert sorted(tuple(r) for r in back.collect()) == [(dt.date(2024, 2, 16), 1, "c")]


def test_backfill_resumes_without_redoing_dates(spark, sf0001, scratch):
    store = f"{scratch}/store"
    first, last = dt.date(2024, 2, 10), dt.date(2024, 2, 14)
    part = Q.report_range_backfill(spark, sf0001, first, dt.date(2024, 2, 11), output=store, run_id="r1",
                                   chunk_days=1)
    assert RS.completed_dates(spark, store, "r1") == {dt.date(2024, 2, 10), dt.date(2024, 2, 11)}
    full = Q.report_range_backfill(spark, sf0001, first, last, output=store, run_id="r1", chunk_days=2)
    assert RS.completed_dates(spark, store, "r1") == {first + dt.timedelta(days=i) for i in range(5)}
    fresh = Q.report_range_backfill(spark, sf0001, first, last, output=f"{scratch}/fresh")
    assert spark_rows(full) == spark_rows(fresh)
    assert spark_rows(part) == spark_rows(fresh.where(F.col("report_date") <= dt.date(2024, 2, 11)))


def test_extract_round_trip(spark, sf001, scratch):
    got = Q.request_table_extract(spark, sf001, output=f"{scratch}/requests")
    assert spark_rows(got) == spark_rows(spark.read.parquet(f"{sf001}/requests.parquet"))
    got = Q.patch_table_extract(spark, sf001, output=f"{scratch}/patches")
    assert spark_rows(got) == spark_rows(spark.read.parquet(f"{sf001}/patches.parquet"))


def test_extract_rejects_a_wrong_schema(spark, sf001, scratch):
    from ordecho.sources.extract import snapshot
    from ordecho.sources.tables import SchemaMismatch

    bad = spark.read.parquet(f"{sf001}/requests.parquet").drop("barcode")
    with pytest.raises(SchemaMismatch):
        snapshot(bad, "requests", f"{scratch}/x")
    bad = spark.read.parquet(f"{sf001}/requests.parquet").withColumn("clinic_id", F.col("clinic_id").cast("string"))
    with pytest.raises(SchemaMismatch):
        snapshot(bad, "requests", f"{scratch}/y")


def test_request_profile_composes_the_per_request_queries(spark, sf001):
    from ordecho.plans import changelog as CL

    profile = Q.request_profile(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/requests.parquet")
    current = Q.request_current_fields(spark, sf001)
    newest = current.groupBy("order_request_id", "field").agg(F.max("patch_id").alias("patch_id"))
    fields = current.join(newest, ["order_request_id", "field", "patch_id"]).groupBy(
        F.col("order_request_id").alias("id")).pivot("field", ["status", "specimen", "raw_panel_code"]).agg(
        F.first("value")).withColumnRenamed("specimen", "specimen_barcode")
    tests = CL.latest_tests(CL.parsed_patches(spark.read.parquet(f"{sf001}/patches.parquet"))).withColumnRenamed(
        "order_request_id", "id")
    authors = Q.first_patch_author(spark, sf001).select(F.col("order_request_id").alias("id"),
                                                        F.col("email").alias("first_author_email"))
    products = spark.read.parquet(f"{sf001}/products.parquet").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    clinics = spark.read.parquet(f"{sf001}/clinics.parquet").select(
        F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
    want = (requests.select("id", "product_id", "clinic_id", "created_at")
            .join(products, "product_id", "left").join(clinics, "clinic_id", "left")
            .join(Q.kit_transfer_counts(spark, sf001).select("id", "transfer_patches"), "id", "left")
            .join(authors, "id", "left").join(tests, "id", "left").join(fields, "id", "left")
            .join(Q.request_conversion(spark, sf001).select("id", "converted", "orders"), "id", "left"))
    assert spark_rows(profile) == spark_rows(want.select(*profile.columns))



def test_normalized_identity_groups(spark):
    import unicodedata

    from ordecho.plans.identity import normalized_identity_groups
    from tests.build import request, tables

    # Made-up patients: one spelled four ways (NFC, NFD, upper case with a blank, plain), one
    # spelled the same way twice, and one whose spellings differ by case only.
    rows = [request(1, "José", "Díaz", "02-01 09:00"),
            request(2, unicodedata.normalize("NFD", "José"), "Díaz", "02-02 09:00"),
            request(3, "JOSE ", "DIAZ", "02-03 09:00"), request(4, "jose", "diaz", "02-04 09:00"),
            request(5, "Ann", "Lee", "02-05 09:00"), request(6, "Ann", "Lee", "02-06 09:00"),
            request(7, "Bo", "Ma", "02-07 09:00"), request(8, "BO", "MA", "02-08 09:00")]
    got = [(r["first_name"], r["last_name"], r["exact_keys"], r["requests"])
           for r in normalized_identity_groups(tables(spark, requests=rows).requests).collect()]
    assert got == [("jose", "diaz", 4, 4)]


def test_stored_partition_files_hold_rows_in_position_order(spark, sf001, scratch):
    import glob

    import pyarrow.parquet as pq

    store = f"{scratch}/store"
    Q.monthly_duplicate_report(spark, sf001, output=store)
    for folder in glob.glob(f"{store}/report_date=*"):
        files = sorted(glob.glob(f"{folder}/part-*.parquet"))
        positions = [p for f in files for p in pq.read_table(f, columns=["position"]).column(0).to_pylist()]
        assert positions == list(range(1, len(positions) + 1)), folder


def test_catch_up_reruns_changed_dates_then_advances_the_watermark(spark, scratch):
    from ordecho.plans import report as RP
    from tests.build import request, tables

    store, mark = f"{scratch}/store", f"{scratch}/watermark"
    first, last = dt.date(2024, 2, 1), dt.date(2024, 2, 29)
    old = [request(1, "Ann", "Lee", "02-10 09:00"), request(2, "Ann", "Lee", "02-12 09:00")]
    t = tables(spark, requests=old)
    done = RP.catch_up(t, store, mark, first, last)
    assert done[0] == dt.date(2024, 2, 10) and done[-1] == dt.date(2024, 2, 29)
    assert RP.stored_watermark(spark, mark) == 2
    assert RP.catch_up(t, store, mark, first, last) == []
    # A late, backdated request (higher id, earlier time) reruns only the dates whose window holds it.
    t2 = tables(spark, requests=old + [request(3, "Ann", "Lee", "02-11 00:00")])
    assert RP.catch_up(t2, store, mark, first, last) == [dt.date(2024, 2, 11) + dt.timedelta(days=i)
                                                        for i in range(19)]
    assert RP.stored_watermark(spark, mark) == 3
    stored = RS.read_dates(spark, store, RP.DISPLAY_SCHEMA, [dt.date(2024, 2, 12)])
    assert stored.count() == 3


def test_weekly_trend_adds_up_to_the_period_rates(spark, sf001):
    rates = {r["clinic_id"]: (r["named_requests"], r["reported_requests"])
             for r in Q.clinic_duplicate_rates(spark, sf001).collect()}
    weekly = Q.clinic_duplicate_trend(spark, sf001).groupBy("clinic_id").agg(
        F.sum("named_requests").alias("n"), F.sum("reported_requests").alias("r"))
    assert {r["clinic_id"]: (r["n"], r["r"]) for r in weekly.collect()} == rates
    weeks = {r[0] for r in Q.clinic_duplicate_trend(spark, sf001).select("week_start").distinct().collect()}
    assert all(w.weekday() == 0 for w in weeks)
