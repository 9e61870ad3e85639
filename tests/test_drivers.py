"""Duplicate rates by attributes, against plain Python, on rows made up for the test."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from ordecho import queries as Q
from ordecho.plans import drivers as DR
from tests.build import patch, request, tables


@pytest.mark.parametrize("rows,share", [(200, 0.3), (40, 0.0), (0, 0.3)])
def test_rates_by_attributes(spark, rows, share):
    rng = random.Random(rows)
    made = [(rng.choice([1, 2]), rng.choice(["emr", None]), rng.choice([None, "A", "A,B"]), rng.choice(["x@example.org", None]),
             1 if rng.random() < share else None) for _ in range(rows)]
    named, reported = Counter(), Counter()
    for *values, flag in made:
        for inside in itertools.product([True, False], repeat=4):
            key = (",".join(n for n, i in zip(DR.ATTRIBUTES, inside) if i), *(v if i else None for v, i in zip(values, inside)))
            named[key] += 1
            reported[key] += flag or 0
    base = sum(1 for row in made if row[-1]) / (rows or 1)
    want = {key: (n, reported[key], reported[key] / n, pytest.approx(reported[key] / n / base) if base else None)
            for key, n in named.items()}
    df = spark.createDataFrame(made, "product_id bigint, order_flow string, vendors string, author_email string, rep int")
    got = DR.rates_by_attributes(df, DR.ATTRIBUTES, "rep").collect()
    assert len(got) == len(want)
    assert {tuple(row[:5]): tuple(row[5:]) for row in got} == want


def test_attributes_of_requests(spark):
    t = tables(spark, requests=[request(1, "Ann", "Lee", "02-01 10:00", clinic=5, flow=""),
                                request(2, "Bo", "Ray", "02-02 10:00", clinic=None, flow="emr")],
               patches=[patch(8, 1, "02-03 10:00", {}, author=2), patch(7, 1, "02-04 10:00", {}, author=1)],
               users=[{"id": 1, "email": "first@example.org", "is_active": True}, {"id": 2, "email": "later@example.org", "is_active": True}],
               clinic_emr_settings=[{"clinic_id": 5, "emr_vendor_id": 2}, {"clinic_id": 5, "emr_vendor_id": 1}],
               emr_vendors=[{"id": 1, "name": "Alpha"}, {"id": 2, "name": "Beta"}])
    rows = DR.with_attributes(t.requests.select("id", "clinic_id", "product_id", "order_flow"), t)
    assert {tuple(row) for row in rows.select("id", *DR.ATTRIBUTES).collect()} == {
        (1, 2, None, "Alpha,Beta", "first@example.org"), (2, 2, "emr", None, None)}


def test_every_subset_covers_all_requests(spark, sf0001):
    rows = Q.duplicate_drivers(spark, sf0001).collect()
    sums = Counter()
    for row in rows:
        sums[row.attributes] += row.named_requests
    assert len(sums) == 16 and len(set(sums.values())) == 1
    rates = Q.clinic_duplicate_rates(spark, sf0001).collect()
    assert sum(row.named_requests for row in rates) <= sums[""]
