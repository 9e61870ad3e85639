"""Alerts at entry against plain Python, as a stream with a restart, on requests made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from ordecho.plans.alerts import compared_orders, repeated_orders
from ordecho.sources.tables import SCHEMAS
from ordecho.streaming import jobs as SJ
from tests.build import UTC, frame

DAY = dt.timedelta(days=1)


def made_up_requests(rng, n):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return [{"id": 1000 + 3 * i, "uuid": f"u{i}", "patient_first_name": rng.choice(["Ann", "ANN", "ann ", "Bo", "", None]),
             "patient_last_name": "Lee", "patient_dob": rng.choice([None, dt.date(1980, 1, 1)]), "product_id": rng.choice([1, 1, 2]),
             "clinic_id": rng.choice([None, 4]), "created_at": start + rng.randrange(240) * DAY / 2} for i in range(n)]


def plain_alerts(rows):
    alerts = {}
    key = lambda r: (r["patient_first_name"].lower(), r["patient_dob"], r["product_id"])
    named = [r for r in rows if r["patient_first_name"]]
    for i, r in enumerate(named):
        same = [(abs(r["created_at"] - o["created_at"]), -o["id"]) for o in named[:i]
                if key(o) == key(r) and abs(r["created_at"] - o["created_at"]) < 30.5 * DAY]
        if same:
            alerts[r["id"]] = (r["product_id"], r["clinic_id"], r["created_at"].replace(tzinfo=None), len(same), -min(same)[1])
    return alerts


def test_alerts_of_a_stream_with_a_restart(spark, scratch):
    rows = made_up_requests(random.Random(4), 240)
    source, work = f"{scratch}/in", f"{scratch}/work"

    def arrive(part):
        frame(spark, "requests", part).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["requests"]).parquet(source)
        SJ.run_order_alerts(stream, f"{work}/store", f"{work}/landing", f"{work}/checkpoint").awaitTermination()

    def alerts():
        found = SJ.order_alerts(spark, f"{work}/store").collect()
        assert len({row.id for row in found}) == len(found)
        return {row.id: tuple(row)[1:] for row in found}

    assert alerts() == {}
    for first, last in ((0, 1), (1, 130), (130, 240)):
        arrive(rows[first:last])
        assert alerts() == plain_alerts(rows[:last])
    arrive([r | {"id": 9000 + r["id"], "patient_first_name": None} for r in rows[:3]])
    assert alerts() == plain_alerts(rows)


def test_requests_are_compared_only_within_their_patient(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    schema = "id bigint, created_at timestamp, ikey struct<first: string, last: string, dob: date, part: bigint>"
    new = spark.createDataFrame([(1000 * k + i, start + k * DAY, (f"p{i}", "made up", None, 1)) for i in range(60) for k in range(1 + i % 2)], schema)
    rows = compared_orders(new, spark.createDataFrame([], schema), 30)
    assert rows.count() == 60
    assert {tuple(row) for row in repeated_orders(rows, 30).collect()} == {(1000 + i, 1, i) for i in range(1, 60, 2)}
