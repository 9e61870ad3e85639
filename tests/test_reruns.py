"""Reruns after late data, and change-log text that is no JSON document.

All requests and patches are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ordecho.functions import jsonfn as J
from ordecho.plans import report as RP
from ordecho.sources import report_store as RS

from .build import request, tables
from .compare import spark_rows

DATES = [dt.date(2024, 2, 14), dt.date(2024, 2, 15)]
EARLY = [request(1, "Ann", "Lee", "02-10 10:00"), request(2, "Ann", "Lee", "02-15 10:00")]


def test_finished_run_takes_in_late_requests(spark, scratch):
    RP.store_report_dates(tables(spark, requests=EARLY), f"{scratch}/a", DATES, run_id="month")
    late = tables(spark, requests=[*EARLY, request(3, "Ann", "Lee", "02-14 09:00")])
    again = RP.store_report_dates(late, f"{scratch}/a", DATES, run_id="month")
    fresh = RP.store_report_dates(late, f"{scratch}/b", DATES, run_id="month")
    assert again.count() == 5
    assert spark_rows(again) == spark_rows(fresh)


def test_stopped_run_goes_on_where_it_stopped(spark, scratch):
    schema = "report_date date, position int, id string"
    built = []

    def build(chunk, stop=None):
        if stop in chunk:
            raise RuntimeError("stopped")
        built.extend(chunk)
        return spark.createDataFrame([(d, 1, "a") for d in chunk], schema)

    for attempt in range(2):
        try:
            RS.run_in_chunks(spark, scratch + "/s", DATES, "r", lambda c: build(c, DATES[1]), chunk_days=1)
        except RuntimeError:
            pass
        assert RS.run_in_chunks(spark, scratch + "/s", DATES, "r", build, chunk_days=1) == [DATES[1]]
        assert built == DATES * (attempt + 1)


def test_affected_dates_outside_the_range_stay_pending(spark, scratch):
    march = tables(spark, requests=[request(1, "Ann", "Lee", "03-01 10:00"), request(2, "Ann", "Lee", "03-02 10:00")])
    run = lambda first, last: RP.catch_up(march, f"{scratch}/store", f"{scratch}/mark", first, last)
    assert run(dt.date(2024, 2, 1), dt.date(2024, 2, 29)) == []
    assert RP.stored_watermark(spark, f"{scratch}/mark") == 2
    assert dt.date(2024, 3, 2) in run(dt.date(2024, 3, 1), dt.date(2024, 3, 3))
    assert run(dt.date(2024, 3, 1), dt.date(2024, 3, 3)) == []


def test_text_around_a_document_makes_it_malformed(spark):
    good = ['{"a": 1}', ' {"a": 1}\n', '{"a": 0, "a": 1}']
    bad = ['{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}}', '{"a": 1}, {"b": 2}', '{"a": 1}]', '{"a": ', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "data string")
    values = [r[0] for r in rows.select(J.text_at(J.parse_doc("data"), "$.a")).collect()]
    assert values == ["1"] * len(good) + [None] * len(bad)
