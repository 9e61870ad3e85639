"""Both detection passes against a plain-Python implementation on random inputs.

The inputs are made up for the test: a few patients whose names vary in case
and blanks, NULL or repeated birth dates, known and unknown products, times
that fall on midnights and on exact lookback bounds, and panel test lists.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordecho.plans import report as RP
from tests.build import PANEL, PRODUCTS, patch, request, sub_products_doc, tables

DATES = [dt.date(2024, 2, 15), dt.date(2024, 2, 16), dt.date(2024, 2, 20)]
NAMES = [("Ann", "Lee"), ("ANN", "lee"), ("Ann ", "Lee"), (" ", "Lee"), ("", "Lee"), (None, "Lee"), ("Bo", "Ma")]
DOBS = [dt.date(1980, 1, 1), dt.date(1980, 1, 2), None]
MICROS_PER_DAY = 86_400_000_000


def _named(r):
    return bool(r["patient_first_name"]) and bool(r["patient_last_name"])


def _lower(s):
    return None if s is None else s.lower()


def _gap(t, prev):
    micros = (t - prev) // dt.timedelta(microseconds=1)
    return (micros + MICROS_PER_DAY // 2) // MICROS_PER_DAY


def _tests(patches):
    """request id -> joined test names (None when nothing), as the panel key uses them."""
    lines = {}
    for p in patches:
        items = p["doc"]["order_product"]["sub_products"]
        for pos, item in enumerate(items):
            lines.setdefault(p["order_request_id"], []).append((item.get("test_offering_name"), p["id"], pos))
    out = {}
    for rid, rows in lines.items():
        best = {}
        for name, pid, _ in rows:
            best[name] = max(best.get(name, pid), pid)
        kept = [r for r in rows if r[1] == best[r[0]]]
        kept.sort(key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
        names = [r[0] for r in kept if r[0] is not None]
        out[rid] = ";".join(names) if names else None
    return out


def brute_force(requests, patches, day):
    lo = dt.datetime.combine(day - dt.timedelta(days=30), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    recent = [r for r in requests if lo < r["created_at"] < hi and _named(r)]
    groups = {}
    for r in recent:
        key = (_lower(r["patient_first_name"]), _lower(r["patient_last_name"]), r["patient_dob"], r["product_id"])
        groups.setdefault(key, []).append(r)
    first = []
    for rows in groups.values():
        rows.sort(key=lambda r: (r["created_at"], r["id"]))
        last = max(r["created_at"] for r in rows)
        kept = [r for i, r in enumerate(rows) if i == 0 or _gap(r["created_at"], rows[i - 1]["created_at"]) <= 30]
        if len(kept) > 1 and last.date() == day:
            first.extend(kept)
    first_ids = {r["id"] for r in first}
    tests = _tests([p for p in patches if p["order_request_id"] in first_ids])
    products = {pid: (slug, name) for pid, slug, name in PRODUCTS}
    second = {}
    for r in first:
        if r["product_id"] not in products:
            continue
        slug, name = products[r["product_id"]]
        part = name
        if slug == PANEL:
            t = tests.get(r["id"])
            part = None if t is None else name + t
        key = (_lower(r["patient_first_name"]), _lower(r["patient_last_name"]), r["patient_dob"], part)
        second.setdefault(key, []).append(r)
    final = set()
    for rows in second.values():
        if len(rows) > 1 and max(r["created_at"] for r in rows).date() == day:
            final |= {r["id"] for r in rows}
    return first_ids, final


DAY0 = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)
TIMES = [dt.timedelta(0), dt.timedelta(minutes=1), dt.timedelta(hours=6), dt.timedelta(hours=12),
         dt.timedelta(hours=18), dt.timedelta(hours=23, minutes=59)]

# A request: name variant, birth date, product, day offset from 2024-02-15 (biased to the
# report dates and the lookback bounds), time of day, panel tests, and the delays (hours)
# of up to two re-orders of the same patient.
row = st.tuples(st.sampled_from(range(len(NAMES))), st.sampled_from([0, 0, 0, 1, 2]),
                st.sampled_from([1, 1, 2, 3, 9]),
                st.sampled_from([-31, -30, -29, -26, -10, -1, 0, 0, 0, 1, 1, 4, 5, 5]),
                st.sampled_from(range(len(TIMES))),
                st.lists(st.sampled_from(["A", "B", "b"]), max_size=3),
                st.lists(st.sampled_from([0, 1, 30, 24 * 5, 24 * 30, 24 * 30 + 12, 24 * 31]), max_size=2))


def _expand(rows):
    out = []
    for name, dob, product, day, time, tests, repeats in rows:
        base = DAY0 + dt.timedelta(days=day) + TIMES[time]
        for delay in [0, *repeats]:
            out.append((name, dob, product, base + dt.timedelta(hours=delay), tests if delay == 0 else tests[::-1]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_detection_equals_brute_force(spark, rows):
    requests, patches, docs = [], [], []
    for i, (name, dob, product, created, tests) in enumerate(_expand(rows)):
        first, last = NAMES[name]
        r = request(100 + i, first, last, created.strftime("%Y-%m-%d %H:%M"), dob=DOBS[dob], product=product)
        requests.append(r)
        if product == 1 and tests:
            doc = sub_products_doc(*tests)
            patches.append(patch(500 + i, r["id"], "02-28 12:00", doc))
            docs.append({"id": 500 + i, "order_request_id": r["id"], "doc": doc})
    t = tables(spark, requests=requests, patches=patches)
    d = RP.Detection(t, DATES, materialize=False)
    got_first = {(x["report_date"], x["id"]) for x in d.first.select("report_date", "id").collect()}
    got_final = {(x["report_date"], x["id"]) for x in d.refined.select("report_date", "id").collect()}
    for day in DATES:
        want_first, want_final = brute_force(requests, docs, day)
        assert {i for dd, i in got_first if dd == day} == want_first
        assert {i for dd, i in got_final if dd == day} == want_final
