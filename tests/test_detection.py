"""Golden cases of the two detection passes (report date 2024-02-15)."""

from __future__ import annotations

import datetime as dt

import pytest

from ordecho.plans import detection as DET
from ordecho.plans import report as RP
from tests.build import request, patch, tables, sub_products_doc

D = dt.date(2024, 2, 15)

# (case, [(first, last, created, extra)], first-pass positions, final positions); positions count from 1.
CASES = [
    ("G01", [("Ann", "Lee", "02-10 09:00", {}), ("ANN", "lee", "02-15 10:00", {})], {1, 2}, {1, 2}),
    ("G02", [("Bo", "Ma", "02-10 09:00", {}), ("Bo", "Ma", "02-14 10:00", {})], set(), set()),
    ("G03", [("Cy", "Ng", "02-10 09:00", {}), ("Cy", "Ng", "02-15 10:00", {}), ("Cy", "Ng", "02-16 00:00", {})],
     {1, 2}, {1, 2}),
    ("G04", [("Di", "Oh", "01-16 00:00", {}), ("Di", "Oh", "02-15 06:00", {})], set(), set()),
    ("G05", [("Ed", "Po", "01-16 00:01", {}), ("Ed", "Po", "02-15 06:00", {})], {1, 2}, {1, 2}),
    ("G06", [("Fa", "Qu", "01-16 01:00", {}), ("Fa", "Qu", "02-15 20:00", {})], set(), set()),
    ("G07", [("Gu", "Ra", "01-16 01:00", {}), ("Gu", "Ra", "02-15 20:00", {}), ("Gu", "Ra", "02-15 21:00", {})],
     {1, 3}, {1, 3}),
    ("G08", [("Ha", "Su", "01-16 01:00", {}), ("Ha", "Su", "01-16 02:00", {}), ("Ha", "Su", "02-15 20:00", {})],
     {1, 2}, set()),
    ("G09", [("Io", "Ta", "01-16 06:00", {}), ("Io", "Ta", "02-15 18:00", {})], set(), set()),
    ("G10a", [("Jo", "Uv", "02-10 09:00", {"dob": dt.date(1980, 1, 1)}),
              ("Jo", "Uv", "02-15 10:00", {"dob": dt.date(1980, 1, 2)})], set(), set()),
    ("G10b", [("Ka", "Vi", "02-10 09:00", {"product": 2}), ("Ka", "Vi", "02-15 10:00", {"product": 3})],
     set(), set()),
    ("G11", [("Lu", "Wo", "02-10 09:00", {"dob": None}), ("Lu", "Wo", "02-15 10:00", {"dob": None})],
     {1, 2}, {1, 2}),
    ("G12a", [("", "Xa", "02-10 09:00", {}), ("", "Xa", "02-15 10:00", {})], set(), set()),
    ("G12b", [(None, "Ya", "02-10 09:00", {}), (None, "Ya", "02-15 10:00", {})], set(), set()),
    ("G13", [(" ", "Za", "02-10 09:00", {}), (" ", "Za", "02-15 10:00", {})], {1, 2}, {1, 2}),
    ("G14", [("Mo", "Ab", "02-10 09:00", {"product": 1, "tests": ["A", "B"]}),
             ("Mo", "Ab", "02-15 10:00", {"product": 1, "tests": ["B", "A"]})], {1, 2}, {1, 2}),
    ("G15", [("Ni", "Bc", "02-10 09:00", {"product": 1, "tests": ["A", "B"]}),
             ("Ni", "Bc", "02-15 10:00", {"product": 1, "tests": ["A"]})], {1, 2}, set()),
    ("G16", [("Ol", "Cd", "02-10 09:00", {"product": 1}), ("Ol", "Cd", "02-15 10:00", {"product": 1})],
     {1, 2}, {1, 2}),
    ("G17", [("Pa", "De", "02-01 09:00", {"product": 1, "tests": ["A"]}),
             ("Pa", "De", "02-05 09:00", {"product": 1, "tests": ["A"]}),
             ("Pa", "De", "02-15 10:00", {"product": 1, "tests": ["B"]})], {1, 2, 3}, set()),
    ("G18", [("Qi", "Ef", "02-10 09:00", {"product": 9}), ("Qi", "Ef", "02-15 10:00", {"product": 9})],
     {1, 2}, set()),
]


@pytest.fixture(scope="module")
def golden(spark):
    requests, patches, ids = [], [], {}
    next_id, next_patch = 1000, 1
    for case, rows, _, _ in CASES:
        ids[case] = []
        for first, last, created, extra in rows:
            next_id += 1
            extra = dict(extra)
            tests = extra.pop("tests", None)
            requests.append(request(next_id, first, last, created, **extra))
            if tests is not None:
                patches.append(patch(next_patch, next_id, "02-15 12:00", sub_products_doc(*tests)))
                next_patch += 1
            ids[case].append(next_id)
    t = tables(spark, requests=requests, patches=patches)
    d = RP.Detection(t, [D])
    first = {r["id"] for r in d.first.select("id").collect()}
    final = {r["id"] for r in d.refined.select("id").collect()}
    return ids, first, final


@pytest.mark.parametrize("case", [c[0] for c in CASES])
def test_golden_case(golden, case):
    ids, first, final = golden
    _, _, want_first, want_final = next(c for c in CASES if c[0] == case)
    members = ids[case]
    got_first = {i + 1 for i, id_ in enumerate(members) if id_ in first}
    got_final = {i + 1 for i, id_ in enumerate(members) if id_ in final}
    assert got_first == want_first
    assert got_final == want_final


def test_candidate_columns_and_gap(spark):
    t = tables(spark, requests=[request(1, "Ann", "Lee", "01-16 00:01"), request(2, "ann", "LEE", "02-15 06:00")])
    rows = {r["id"]: r for r in DET.candidate_duplicates(t.requests, D).collect()}
    assert rows[1]["diff_date"] == 0 and rows[2]["diff_date"] == 30
    assert rows[2]["ct"] == 2
    assert rows[1]["patient_first_name"] == "Ann"
    assert rows[1]["last_created_date"] == rows[2]["created_at"]


def test_requests_after_the_date_change_nothing(spark):
    base = [request(1, "Ann", "Lee", "02-10 09:00"), request(2, "Ann", "Lee", "02-15 10:00")]
    later = base + [request(3, "Ann", "Lee", "02-16 10:00"), request(4, "Ann", "Lee", "02-20 10:00")]
    a = {r["id"] for r in DET.candidate_duplicates(tables(spark, requests=base).requests, D).collect()}
    b = {r["id"] for r in DET.candidate_duplicates(tables(spark, requests=later).requests, D).collect()}
    assert a == b == {1, 2}


def test_month_equals_union_of_days(spark):
    rows = [request(1, "Ann", "Lee", "02-01 09:00"), request(2, "Ann", "Lee", "02-05 09:00"),
            request(3, "Ann", "Lee", "02-15 09:00"), request(4, "Bo", "Ma", "02-14 09:00"),
            request(5, "bo", "MA", "02-14 23:59")]
    t = tables(spark, requests=rows)
    days = [dt.date(2024, 2, d) for d in range(1, 30)]
    month = {(r["report_date"], r["id"]) for r in RP.Detection(t, days).refined.select("report_date", "id").collect()}
    union = set()
    for day in days:
        union |= {(r["report_date"], r["id"]) for r in RP.Detection(t, [day], materialize=False).refined.select(
            "report_date", "id").collect()}
    assert month == union
    assert {i for d, i in month if d == dt.date(2024, 2, 5)} == {1, 2}
    assert {i for d, i in month if d == dt.date(2024, 2, 15)} == {1, 2, 3}
    assert {i for d, i in month if d == dt.date(2024, 2, 14)} == {4, 5}
