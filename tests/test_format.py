"""Golden cases of the display values, colours and report dates."""

from __future__ import annotations

import datetime as dt
import hashlib
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ordecho.config import ReportConfig
from ordecho.functions import display as V
from ordecho.plans import report as RP
from ordecho.sources.report_store import month_report_dates, validate_date
from tests.build import request, tables

D = dt.date(2024, 2, 15)


def _one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def _hsl_reference(initials: str) -> str:
    """HSL to RGB with exact fractions (the textbook formula)."""
    h = int(hashlib.md5(initials.lower().encode()).hexdigest()[:8], 16)
    hue, sat, light = h % 360, Fraction(1, 2), Fraction(70 + (h // 360) % 30, 100)
    c = (1 - abs(2 * light - 1)) * sat
    x = c * (1 - abs(Fraction(hue, 60) % 2 - 1))
    m = light - c / 2
    r, g, b = [(c, x, 0), (x, c, 0), (0, c, x), (0, x, c), (x, 0, c), (c, 0, x)][hue // 60]
    return "#" + "".join(f"{int((255 * (v + m) * 2 + 1) // 2):02x}" for v in (r, g, b))


@pytest.mark.parametrize("first,last", [("A", "L"), ("z", "q"), ("É", "ß"), ("", ""), ("M", "")])
def test_identity_color_matches_exact_hsl(spark, first, last):
    got = _one(spark, V.identity_color(F.col("f"), F.col("l")), [(first, last)], "f string, l string")[0]
    assert got == _hsl_reference(first + last)


def test_same_initials_same_color(spark):
    got = _one(spark, V.identity_color(F.substring("f", 1, 1), F.substring("l", 1, 1)),
               [("Ann", "Lee"), ("al", "lu")], "f string, l string")
    assert got[0] == got[1]


def test_order_flow_labels(spark):
    got = _one(spark, V.enum_label(F.col("s")), [("emr",), ("paper_form",), ("",), (None,), ("FAX_intake",)],
               "s string")
    assert got == ["Emr", "Paper Form", None, None, "Fax Intake"]


def test_colors(spark):
    assert _one(spark, V.sample_count_color(F.col("n")), [(None,), (0,), (1,), (2,)], "n bigint") == [
        "#ffa6b2", "#ffa6b2", "#a6ffb3", "#ffa6b2"]
    assert _one(spark, V.transfer_count_color(F.col("n")), [(0,), (3,)], "n bigint") == ["#a6ffb3", "#ffa6b2"]
    assert _one(spark, V.converted_color(F.col("b")), [(True,), (False,)], "b boolean") == ["#ffb52b", "#ffe8ff"]
    assert _one(spark, V.order_flow_color(F.col("s")), [("Emr",), ("Paper Form",), (None,)], "s string") == [
        "#a6fcff", "white", "white"]


def test_links_double_embedded_quotes(spark):
    got = _one(spark, V.hyperlink(F.col("u"), F.col("t")), [('https://x/?q="a"', 'say "hi"'), ("u", None)],
               "u string, t string")
    assert got == ['=HYPERLINK("https://x/?q=""a""", "say ""hi""")', None]


def test_formatted_report(spark):
    reqs = [request(1, "Ann", "Lee", "02-10 09:00", clinic=7, barcode="B1", flow="paper_form"),
            request(2, "ANN", "lee", "02-15 10:00", clinic=8, barcode=None, flow=""),
            request(3, "Ann", "Lee", "02-14 10:00", clinic=None, flow="emr")]
    t = tables(spark, requests=reqs, clinics=[(7, "E7", "North", None), (8, None, "South", None)],
               crm_ids=[(7, 11, "X1"), (7, 11, "X2")])
    raw = RP.with_positions(RP.report_rows(t, [D])).drop("report_date")
    out = {r["position"]: r for r in RP.format_report(raw).collect()}
    assert list(RP.format_report(raw).columns)[:2] == ["patient_dob", "id"]
    assert [out[p]["id"] for p in (1, 2, 3)] == [
        f'=HYPERLINK("https://example.com/requests/{i}", "{i}")' for i in (2, 3, 1)]
    first = out[3]
    assert first["clinic_name"] == '=HYPERLINK("https://example.com/crm/X2", "North")'
    assert first["clinic_external_id"] == '=HYPERLINK("https://example.com/clinics/7", "E7")'
    assert first["barcode"] == '=HYPERLINK("https://example.com/search?q=B1", "B1")'
    assert first["order_flow"] == "Paper Form" and first["converted"] == "not converted"
    assert out[1]["clinic_name"] == "South" and out[1]["clinic_external_id"] is None and out[1]["barcode"] is None
    assert out[1]["order_flow"] is None
    assert out[2]["clinic_external_id"] is None and out[2]["order_flow"] == "Emr"
    shown = RP.format_report(raw, ReportConfig(show_names=True)).where(F.col("position") == 1).first()
    assert (shown["patient_first_name"], shown["patient_last_name"]) == ("A", "l")


def test_empty_report_keeps_schema(spark):
    raw = RP.with_positions(RP.report_rows(tables(spark), [D]))
    assert raw.count() == 0
    assert len(RP.display_rows(raw).columns) == len(RP.DISPLAY_SCHEMA.fieldNames())


def test_month_report_dates():
    assert len(month_report_dates(2024, 2, dt.date(2024, 3, 5))) == 29
    dates = month_report_dates(2024, 2, dt.date(2024, 2, 10))
    assert dates[0] == dt.date(2024, 2, 9) and dates[-1] == dt.date(2024, 2, 1) and len(dates) == 9
    assert month_report_dates(2024, 2, dt.date(2024, 2, 1)) == []
    with pytest.raises(ValueError):
        validate_date(2024, 2, 30)
    with pytest.raises(ValueError):
        month_report_dates(2024, 13, dt.date(2024, 3, 5))


def test_report_labels():
    from ordecho.sources.report_store import report_label

    day = dt.date(2024, 2, 5)
    assert (report_label(day), report_label(day, "day"), report_label(day, "month")) == (
        "2024-02-05", "2024-2-5", "february")


def test_column_reindex_orders_drops_and_adds(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, "x", 2.0)], "a bigint, b string, extra double")
    fields = T.StructType([T.StructField("b", T.StringType()), T.StructField("a", T.LongType()),
                           T.StructField("missing", T.DateType())])
    out = RP.column_reindex(df, fields)
    assert out.schema == fields
    assert tuple(out.first()) == ("x", 1, None)


def test_csv_store_round_trip(spark, sf0001, scratch):
    from ordecho import queries as Q
    from tests.compare import spark_rows

    parquet = Q.daily_duplicate_report(spark, sf0001, output=f"{scratch}/p")
    csv = Q.daily_duplicate_report(spark, sf0001, output=f"{scratch}/c", fmt="csv")
    assert spark_rows(csv) == spark_rows(parquet)


def test_bare_labels_without_spreadsheet_links(spark):
    reqs = [request(1, "Ann", "Lee", "02-10 09:00", clinic=7, barcode="B1"),
            request(2, "Ann", "Lee", "02-15 10:00", clinic=7, barcode=None)]
    t = tables(spark, requests=reqs, clinics=[(7, "E7", "North", None)], crm_ids=[(7, 11, "X1")])
    raw = RP.with_positions(RP.report_rows(t, [D])).drop("report_date")
    out = {r["position"]: r for r in RP.format_report(raw, ReportConfig(for_excel=False)).collect()}
    assert (out[2]["id"], out[2]["clinic_external_id"], out[2]["clinic_name"], out[2]["barcode"]) == (
        "1", "E7", "North", "B1")
    assert out[1]["barcode"] is None
