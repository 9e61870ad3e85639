"""Field periods, patients, redundant lab orders and report changes on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import unicodedata

from ordecho import queries as Q
from ordecho.plans import changelog as CL
from ordecho.plans import enrichment as EN
from ordecho.plans import report as RP
from ordecho.plans.patients import resolve_patients

from .build import frame, patch, request, tables, ts


def test_field_periods_follow_time_not_entry(spark):
    status = lambda name: {"status": {"display_name": name}}
    log = frame(spark, "patches", [
        patch(1, 7, "02-01 10:00", status("new")), patch(2, 7, "02-03 10:00", status("new")),
        patch(3, 7, "02-05 10:00", status("lost")), patch(4, 7, "02-05 10:00", status("done")),
        patch(5, 7, "02-02 10:00", status(None)), patch(6, 7, "02-06 10:00", '{"status": '),
        patch(7, 7, "02-07 10:00", status("done")), patch(8, 8, "02-01 10:00", status(None))])
    rows = CL.field_history(CL.parsed_patches(log)).orderBy("order_request_id", "valid_from").collect()
    assert [(r["order_request_id"], r["patch_id"], r["value"]) for r in rows] == [
        (7, 1, "new"), (7, 5, None), (7, 2, "new"), (7, 4, "done"), (8, 8, None)]
    assert [r["valid_to"] for r in rows] == [rows[1]["valid_from"], rows[2]["valid_from"], rows[3]["valid_from"], None, None]


def fold(name):
    return "".join(c for c in unicodedata.normalize("NFD", name.lower())
                   if not unicodedata.category(c).startswith("M") and not c.isspace())


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def linked(a, b):
    (f, l, d), (g, m, e) = a, b
    if (f, l) == (g, m):
        return d == e or (d is not None and e is not None and abs((d - e).days) == 1)
    return d == e and d is not None and ((f == g and one_edit(l, m)) or (l == m and one_edit(f, g)))


def test_patients_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    names = ["Ann", "ANNE", "An", "Änn", "A nn", "Ana", "Bo", "Bob", "b", " ", "é", "Anna", "nAn"]
    dates = [None, dt.date(1980, 1, 1), dt.date(1980, 1, 2), dt.date(1980, 1, 4)]
    rows = [request(i, rng.choice(names), rng.choice(names), "02-01 10:00", dob=rng.choice(dates)) for i in range(1, 60)]
    keys = {r["id"]: (fold(r["patient_first_name"]), fold(r["patient_last_name"]), r["patient_dob"]) for r in rows}
    patient = {i: i for i in keys}
    for _ in keys:
        for a, b in itertools.combinations(keys, 2):
            if linked(keys[a], keys[b]):
                patient[a] = patient[b] = min(patient[a], patient[b])
    stored = {r["id"]: (r["patient_first_name"].lower(), r["patient_last_name"].lower(), r["patient_dob"]) for r in rows}
    expected = {i: (p, sum(q == p for q in patient.values()), len({stored[j] for j, q in patient.items() if q == p}))
                for i, p in patient.items()}
    unnamed = [request(90, None, "Lee", "02-01 10:00"), request(91, "", "Lee", "02-01 10:00")]
    found = resolve_patients(frame(spark, "requests", rows + unnamed)).collect()
    assert len(set(patient.values())) > 3
    assert {r["id"]: tuple(r)[1:] for r in found} == expected


def test_orders_after_another_members_order_are_redundant(spark):
    day = dt.date(2024, 2, 15)
    groups = spark.createDataFrame([(day, "a", 1), (day, "a", 2), (day, "a", 3), (day, "b", 4), (day, "b", 5),
                                    (dt.date(2024, 2, 16), "a", 1), (dt.date(2024, 2, 16), "a", 2)],
                                   "report_date date, k2 string, id long")
    t = tables(spark, requests=[request(i, "Ann", "Lee", "02-10 10:00") for i in range(1, 7)],
               lab_orders=[(10, "u-1", ts("02-11 10:00"), "x"), (11, "u-2", ts("02-12 10:00"), "x"),
                           (12, "u-1", ts("02-13 10:00"), "x"), (13, "u-4", ts("02-11 10:00"), "x"),
                           (14, "u-4", ts("02-12 10:00"), "x"), (15, "U-3", ts("02-14 10:00"), "x")],
               kits=[(20, 11, ts("02-14 10:00")), (21, 11, ts("02-14 10:00")), (22, None, ts("02-14 10:00"))],
               samples=[(30, 20, "b", None), (31, 20, "b", None), (32, None, "b", None)])
    rows = EN.redundant_orders(groups, t.requests, t.lab_orders, t.kits, t.samples).select(
        "lab_order_id", "order_request_id", "earliest_order_id", "kits", "samples").collect()
    assert {tuple(r) for r in rows} == {(11, 2, 10, 2, 2), (12, 1, 11, 0, 0)} and len(rows) == 2


def test_changes_count_repeated_rows(spark):
    run = lambda *ids: spark.createDataFrame([(n, i) for n, i in enumerate(ids)], "position int, id string")
    rows = RP.report_changes(run("a", "b", None), run("b", "a", "a", "a", None, "c")).collect()
    assert sorted(map(tuple, rows)) == [("added", "a"), ("added", "a"), ("added", "c")]
    assert [tuple(r) for r in RP.report_changes(run("a", "a"), run("a")).collect()] == [("removed", "a")]


def test_first_run_sees_what_was_entered_before(spark):
    t = tables(spark, requests=[request(1, "Ann", "Lee", "02-10 10:00"), request(2, "Ann", "Lee", "02-16 00:00"),
                                request(3, "Ann", "Lee", "02-15 10:00")], patches=[patch(1, 1, "02-10 10:00", {})])
    seen = RP.tables_before(t, Q.FIRST_RUN)
    assert [r["id"] for r in seen.requests.collect()] == [1] and seen.patches.count() == 1


def test_patch_summary_needs_no_products(spark):
    t = tables(spark, requests=[request(1, "Ann", "Lee", "02-14 10:00"), request(2, "Ann", "Lee", "02-15 10:00")],
               patches=[patch(5, 1, "02-14 11:00", {})])
    t._frames.pop("products")
    rows = RP.Detection(t, [dt.date(2024, 2, 15)]).summary.select("order_request_id", "tkpc_ct", "first_patch_id").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 5), (2, 0, None)]
