"""Clinic, order and patient analyses against plain Python versions, on random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordecho.operators.segments import best_runs
from ordecho.plans import changelog as CL
from ordecho.plans import clinics as CN
from ordecho.plans import identity as ID
from ordecho.plans import matching as MA
from tests.build import UTC, frame, patch, tables

START = dt.datetime(2024, 1, 1, tzinfo=UTC)
DAY = dt.timedelta(days=1)


def made_up_requests(rng, n=220):
    """Requests of few people at few clinics, with equal times, blank names and missing birth dates."""
    def one(i):
        return {"id": i, "uuid": f"u-{i % (n - 9)}", "patient_first_name": rng.choice(["Ann", "ANN ", "ann", "Éva", "eva", "Bo", "", None]),
                "patient_last_name": rng.choice(["Lee", "lee", "Ray"]), "patient_dob": rng.choice([None, *(dt.date(1980, 1, d) for d in range(1, 9))]),
                "product_id": rng.choice([1, 2, 99]), "clinic_id": rng.choice([None, 1, 2, 2, 3, 4, 5, 6]),
                "created_at": START + rng.randrange(0, 60 * 24) * dt.timedelta(hours=1)}
    return [one(i) for i in range(n)]


def named(rows):
    return [r for r in rows if r["patient_first_name"] and r["patient_last_name"]]


def person(r):
    return r["patient_first_name"].lower(), r["patient_last_name"].lower(), r["patient_dob"]


def half_up(delta):
    return math.floor(delta / DAY + 0.5)


def local(time):
    return None if time is None else time.replace(tzinfo=UTC)


def test_reorder_survival(spark):
    rows = made_up_requests(random.Random(1))
    newest = max(r["created_at"] for r in rows)
    times = defaultdict(list)
    for r in named(rows):
        times[r["product_id"], person(r)].append(r["created_at"])
    days = defaultdict(list)
    for (product, _), seen in times.items():
        seen.sort()
        days[product].append((half_up((seen[1] if len(seen) > 1 else newest) - seen[0]), len(seen) > 1))
    found = {(r["product_id"], r["days"]): tuple(r)[2:] for r in ID.reorder_survival(frame(spark, "requests", rows)).collect()}
    assert set(found) == {(p, d) for p, all_ in days.items() for d, _ in all_}
    for product, all_ in days.items():
        share = 1.0
        for day in sorted({d for d, _ in all_}):
            at_risk, again = sum(d >= day for d, _ in all_), sum(d == day and event for d, event in all_)
            share *= 1 - again / at_risk
            assert found[product, day][:3] == (at_risk, again, sum(d == day for d, _ in all_) - again)
            assert found[product, day][3] == pytest.approx(share)


def test_state_at_orders_and_status_paths(spark):
    rng = random.Random(2)
    docs = [{"specimen": {"barcode": "b1", "collection_date": "2024-01-01"}}, {"specimen": None}, {"status": {"display_name": "Sent"}},
            {"status": {"display_name": "Held"}}, {"status": {"display_name": None}, "external_identifiers": {"raw_panel_code": "P"}},
            {"status": {}}, {"external_identifiers": {"raw_panel_code": None}}, None, "{broken"]
    patches = []
    for i in range(260):
        data = rng.choice(docs)
        patches.append(patch(i, rng.randrange(12), "01-01 00:00", data) | {"created_at": START + rng.randrange(9) * DAY})
    requests = [{"id": i, "uuid": f"u-{i % 11}", "created_at": START, "product_id": 1} for i in range(12)]
    orders = [(i, f"u-{i % 14}", START + rng.randrange(-1, 9) * DAY, "x") for i in range(60)]
    parsed = CL.parsed_patches(frame(spark, "patches", patches))

    log = defaultdict(list)
    for p in sorted(patches, key=lambda p: (p["created_at"], p["id"])):
        if p["data"] and p["data"] != "{broken":
            log[p["order_request_id"]].append((p["created_at"], p["id"], json.loads(p["data"])))

    def last(request, time, part, key):
        at = [(i, (d[part] or {})) for t, i, d in log[request] if t <= time and part in d and (part == "specimen" or key in d[part])]
        return at[-1] if at else (None, {})

    expected = []
    for order, uuid, time, _ in orders:
        for r in requests:
            if r["uuid"] == uuid:
                sp, panel, status = (last(r["id"], time, *path) for path in (
                    ("specimen", ""), ("external_identifiers", "raw_panel_code"), ("status", "display_name")))
                expected.append((order, r["id"], time, sp[1].get("barcode"), sp[1].get("collection_date"),
                                 panel[1].get("raw_panel_code"), status[1].get("display_name"), sp[0], panel[0], status[0]))
    found = CL.state_at_orders(parsed, frame(spark, "requests", requests), frame(spark, "lab_orders", orders)).collect()
    assert sorted((tuple(r)[:2] + (local(r[2]),) + tuple(r)[3:] for r in found), key=str) == sorted(expected, key=str)

    courses = []
    for changes in log.values():
        values = [d["status"].get("display_name") for _, _, d in changes if "status" in d]
        courses.append([v for v, _ in itertools.groupby(v for v in values if v is not None)])
    courses = [c for c in courses if c]
    paths = Counter(p for c in courses for p in {s for n in range(2, len(c) + 1) for s in itertools.combinations(c, n)})
    expected = {p: n for p, n in paths.items() if n >= 5}
    mined = CL.status_paths(parsed, min_requests=5).collect()
    assert {tuple(r["path"]): r["requests"] for r in mined} == expected and len(mined) == len(expected)
    assert all(r["share"] == r["requests"] / len(courses) for r in mined)


def test_open_order_peaks(spark):
    rng = random.Random(3)
    hour = dt.timedelta(hours=1)
    requests = made_up_requests(rng, 60)
    orders = [(i, f"u-{rng.randrange(60)}", START + rng.randrange(60) * hour, "x") for i in range(150)]
    kits = [(i, rng.choice([None, *range(150)]), START) for i in range(200)]
    samples = [(i, rng.choice([None, *range(200)]), "b", rng.choice([None, START + rng.randrange(90) * hour])) for i in range(300)]
    order_of = {k: o for k, o, _ in kits}
    end = {}
    for _, kit, _, time in samples:
        order = order_of.get(kit)
        if order is not None and time is not None:
            end[order] = min(time, end.get(order, time))
    spans = defaultdict(list)
    for i, uuid, start, _ in orders:
        if i in end and end[i] > start:
            for clinic in {r["clinic_id"] for r in requests if r["uuid"] == uuid} - {None}:
                spans[clinic].append((start, end[i]))
    expected = []
    for clinic, all_ in spans.items():
        times = sorted({t for span in all_ for t in span})
        level = {t: sum(a <= t < b for a, b in all_) for t in times}
        top = max(level.values())
        first = min(t for t in times if level[t] == top)
        expected.append((clinic, len(all_), top, first, min(t for t in times if t > first and level[t] < top)))
    t = tables(spark, requests=requests, lab_orders=orders, kits=kits, samples=samples)
    found = CN.open_order_peaks(t.requests, t.lab_orders, t.kits, t.samples).collect()
    assert sorted(tuple(r)[:3] + (local(r[3]), local(r[4])) for r in found) == sorted(expected)


def run_cost(n, x):
    return -2 * sum(k * math.log(k / n) for k in (x, n - x) if k)


def test_best_runs():
    rng = random.Random(4)
    for trial in range(150):
        weeks = rng.randrange(1, 9)
        total = [rng.choice([1, 2, 10, 50]) for _ in range(weeks)]
        hits = [rng.choice([0, t // 2, t]) for t in total]
        options = []
        for n in range(weeks):
            for cuts in itertools.combinations(range(1, weeks), n):
                bounds = [0, *cuts, weeks]
                cost = sum(run_cost(sum(total[a:b]), sum(hits[a:b])) for a, b in zip(bounds, bounds[1:])) + n * 2 * math.log(weeks)
                options.append((cost, n, cuts))
        lowest = min(options)[0]
        best = min((n, cuts) for cost, n, cuts in options if cost <= lowest + 1e-9)[1]
        assert best_runs(np.array(total), np.array(hits)) == [0, *best]


def test_rate_changes(spark):
    weeks = [(5, dt.date(2024, 1, 1) + 7 * i * DAY, 100, 5 if i < 6 else 60) for i in range(12)] + [(6, dt.date(2024, 1, 8), 3, 0)]
    found = CN.rate_changes(spark.createDataFrame(weeks, "clinic_id bigint, week_start date, named_requests bigint, reported_requests bigint"))
    assert sorted(map(tuple, found.collect())) == [
        (5, dt.date(2024, 1, 1), dt.date(2024, 2, 5), 600, 30, 0.05), (5, dt.date(2024, 2, 12), dt.date(2024, 3, 18), 600, 360, 0.6),
        (6, dt.date(2024, 1, 8), dt.date(2024, 1, 8), 3, 0, 0.0)]


@pytest.mark.parametrize("percent", [1, 20, 50, 100])
def test_clinic_overlap(spark, percent):
    rows = made_up_requests(random.Random(percent), 90)
    patients = defaultdict(set)
    for r in named(rows):
        if r["clinic_id"] is not None and r["patient_dob"]:
            patients[r["clinic_id"]].add(person(r))
    expected = []
    for (a, of_a), (b, of_b) in itertools.combinations(sorted(patients.items()), 2):
        both, either = len(of_a & of_b), len(of_a | of_b)
        if both * 100 >= either * percent:
            expected.append((a, b, len(of_a), len(of_b), both, both / either))
    assert sorted(map(tuple, CN.clinic_overlap(frame(spark, "requests", rows), percent).collect())) == expected


def modularity(links, home):
    total = sum(links.values())
    inside = sum(w for (a, b), w in links.items() if home[a] == home[b])
    degree = Counter()
    for (a, b), w in links.items():
        degree[home[a]] += w
        degree[home[b]] += w
    return inside / total - sum((d / (2 * total)) ** 2 for d in degree.values())


def test_clinic_communities(spark):
    # Two circles of clinics whose people seldom leave them, and a clinic without moves.
    rng = random.Random(8)
    rows = []
    for person_id in range(60):
        circle = range(10, 15) if person_id % 2 else range(20, 26)
        for visit in range(4):
            clinic = rng.choice(circle) if rng.random() < 0.9 else rng.randrange(10, 26)
            rows.append({"id": len(rows), "uuid": "u", "patient_first_name": rng.choice(["Pat", "PAT"]), "patient_last_name": f"n{person_id}",
                         "patient_dob": dt.date(1990, 1, 1), "product_id": rng.choice([1, 2]), "clinic_id": clinic,
                         "created_at": START + rng.randrange(50) * DAY})
    rows.append(rows[0] | {"id": 999, "patient_last_name": "still", "clinic_id": 77})
    visits = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["created_at"], r["id"])):
        visits[person(r)].append(r["clinic_id"])
    links = Counter(tuple(sorted(step)) for v in visits.values() for step in zip(v, v[1:]) if step[0] != step[1])
    found = CN.clinic_communities(frame(spark, "requests", rows)).collect()
    home = {r["clinic_id"]: r["community_id"] for r in found}
    assert set(home) == {r["clinic_id"] for r in rows} and home[77] == 77 and len(found) == len(home)
    for r in found:
        own = {pair: w for pair, w in links.items() if r["clinic_id"] in pair}
        assert (r["moves"], r["moves_within"]) == (sum(own.values()), sum(w for (a, b), w in own.items() if home[a] == home[b]))
        assert r["community_id"] == min(c for c in home if home[c] == home[r["clinic_id"]])
    best = modularity(links, home) + 1e-9
    assert best > 0.2
    for clinic in home:
        assert all(modularity(links, home | {clinic: to}) <= best for to in {*home.values(), -1})
    for a, b in itertools.combinations(set(home.values()), 2):
        assert modularity(links, {c: b if h == a else h for c, h in home.items()}) <= best
    for name in set(home.values()):
        reached, group = {name}, {c for c in home if home[c] == name}
        for _ in group:
            reached |= {c for pair in links for c in pair if reached & set(pair) and set(pair) <= group}
        assert reached == group


def test_match_weights(spark):
    rows = made_up_requests(random.Random(6))
    folded = {"ann": "ann", "ann ": "ann", "éva": "eva"}
    known = [(folded.get(first, first), last, dob, r["clinic_id"]) for r in named(rows) for first, last, dob in [person(r)] if dob]
    counts = Counter(tuple(x is not None and x == y for x, y in zip(a, b)) for a, b in itertools.combinations(known, 2))
    found = MA.match_weights(frame(spark, "requests", rows)).collect()
    assert {tuple(r)[:4]: r["pairs"] for r in found} == counts
    # At the maximum, another step changes nothing.
    chance = {tuple(r)[:4]: r["match_probability"] for r in found}
    pairs = sum(counts.values())
    p = sum(n * chance[f] for f, n in counts.items()) / pairs
    m = [sum(n * chance[f] for f, n in counts.items() if f[i]) / (p * pairs) for i in range(4)]
    u = [sum(n * (1 - chance[f]) for f, n in counts.items() if f[i]) / ((1 - p) * pairs) for i in range(4)]
    for f in counts:
        one, two = (q * math.prod(x if a else 1 - x for a, x in zip(f, agree)) for q, agree in ((p, m), (1 - p, u)))
        assert chance[f] == pytest.approx(one / (one + two), abs=1e-6)


def test_match_probabilities_tell_patients_apart():
    counts = {(True, True, True, True): 900, (True, True, True, False): 100, (False, False, False, False): 950_000,
              (True, False, False, False): 20_000, (False, True, False, False): 20_000, (False, False, False, True): 9_000}
    chance = MA.match_probabilities(counts)
    assert chance[True, True, True, False] > 0.99 and chance[True, False, False, False] < 0.01


def test_empty_tables(spark):
    t = tables(spark)
    assert CN.open_order_peaks(t.requests, t.lab_orders, t.kits, t.samples).collect() == []
    assert CN.clinic_overlap(t.requests).collect() == ID.reorder_survival(t.requests).collect() == []
    assert MA.match_weights(t.requests).collect() == CN.clinic_communities(t.requests).collect() == []
    parsed = CL.parsed_patches(t.patches)
    assert CL.status_paths(parsed).collect() == CL.state_at_orders(parsed, t.requests, t.lab_orders).collect() == []
