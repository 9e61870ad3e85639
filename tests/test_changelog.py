"""Golden cases of the change-log lookups (patch documents are made up)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ordecho.functions import jsonfn as J
from ordecho.plans import changelog as CL
from tests.build import TRANSFER, frame, patch, sub_products_doc, tables


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def _tests(spark, patches):
    parsed = CL.parsed_patches(frame(spark, "patches", patches))
    return {r["order_request_id"]: (r["test_offering_names"], r["test_statuses"])
            for r in CL.latest_tests(parsed).collect()}


def test_no_patches_gives_zero_transfers_and_nulls(spark):
    t = tables(spark, users=[(5, "a@example.com", True)])
    summary = CL.patch_summary(t.patches, _ids(spark, 1))
    info = CL.request_patch_info(summary, CL.latest_tests(CL.parsed_patches(t.patches)), t.users).collect()
    assert [(r["order_request_id"], r["tkpc_ct"], r["created_by_id"], r["test_offering_names"]) for r in info] == [
        (1, 0, None, None)]


def test_first_patch_is_lowest_id_and_transfers_count(spark):
    patches = [patch(1, 7, "02-10 12:00", {}, author=5, endpoint=TRANSFER),
               patch(2, 7, "02-09 12:00", {}, author=6, endpoint=TRANSFER),
               patch(3, 7, "02-09 12:00", {}, author=6, endpoint="/Sales/transfer-kits"),
               patch(4, 7, "02-09 12:00", {}, author=6, endpoint=None)]
    t = tables(spark, patches=patches, users=[(5, "first@example.com", True), (6, "second@example.com", True)])
    summary = CL.patch_summary(t.patches, _ids(spark, 7))
    info = CL.request_patch_info(summary, CL.latest_tests(CL.parsed_patches(t.patches)), t.users).first()
    assert info["tkpc_ct"] == 2
    assert info["created_by_id"] == "first@example.com"
    assert summary.first()["first_patch_id"] == 1


def test_test_lists(spark):
    got = _tests(spark, [
        patch(1, 1, "02-10 12:00", sub_products_doc("A:new", "B:new")),
        patch(2, 1, "02-11 12:00", sub_products_doc("A:done")),
        patch(3, 2, "02-10 12:00", sub_products_doc("A", "B:new")),
        patch(4, 3, "02-10 12:00", {"order_product": {"sub_products": {"test_offering_name": "X"}}}),
        patch(5, 4, "02-10 12:00", {"order_product": {"sub_products": None}}),
        patch(6, 5, "02-10 12:00", {"order_product": {"sub_products": []}}),
        patch(7, 6, "02-10 12:00", sub_products_doc("A:x", "A:y")),
        patch(8, 7, "02-10 12:00", '{"order_product": {"sub_products": [{"test_offering_name": "A"'),
    ])
    assert got[1] == ("A;B", "done;new")
    assert got[2] == ("A;B", "new")
    assert 3 not in got and 4 not in got and 7 not in got
    assert got[5] == (None, None)
    assert got[6] == ("A;A", "x;y")


def test_test_names_sort_by_code_point_with_null_last(spark):
    doc = {"order_product": {"sub_products": [{"test_offering_name": "b", "test_status": "s1"},
                                              {"test_status": "s2"},
                                              {"test_offering_name": "B", "test_status": "s3"}]}}
    got = _tests(spark, [patch(1, 1, "02-10 12:00", doc)])
    assert got[1] == ("B;b", "s3;s1;s2")


def _latest(spark, patches, field):
    parsed = CL.parsed_patches(frame(spark, "patches", patches))
    return sorted(tuple(r) for r in CL.latest_field(CL.current_fields(parsed), field).collect())


def test_newer_null_specimen_blanks_both_fields(spark):
    rows = _latest(spark, [patch(1, 1, "02-10 12:00", {"specimen": {"barcode": "S1", "collection_date": "x"}}),
                           patch(2, 1, "02-11 12:00", {"specimen": None})], "specimen")
    assert rows == [(1, 2, None, None)]


def test_empty_status_object_does_not_count(spark):
    rows = _latest(spark, [patch(1, 1, "02-10 12:00", {"status": {"display_name": "Open"}}),
                           patch(2, 1, "02-11 12:00", {"status": {}}),
                           patch(3, 1, "02-12 12:00", {"status": None})], "status")
    assert rows == [(1, 1, "Open")]


def test_tied_newest_specimen_patches_give_two_rows(spark):
    rows = _latest(spark, [patch(1, 1, "02-10 12:00", {"specimen": {"barcode": "S1"}}),
                           patch(2, 1, "02-10 12:00", {"specimen": {"barcode": "S2"}}),
                           patch(3, 1, "02-09 12:00", {"specimen": {"barcode": "S0"}})], "specimen")
    assert rows == [(1, 1, "S1", None), (1, 2, "S2", None)]


def test_duplicate_json_key_last_wins_and_malformed_is_ignored(spark):
    text = '{"status": {"display_name": "first"}, "status": {"display_name": "second"}}'
    rows = _latest(spark, [patch(1, 1, "02-10 12:00", text), patch(2, 1, "02-12 12:00", '{"status": {"display_')],
                   "status")
    assert rows == [(1, 1, "second")]


def test_panel_code_null_value_counts_as_present(spark):
    rows = _latest(spark, [patch(1, 1, "02-10 12:00", {"external_identifiers": {"raw_panel_code": "P1"}}),
                           patch(2, 1, "02-11 12:00", {"external_identifiers": {"raw_panel_code": None}})],
                   "raw_panel_code")
    assert rows == [(1, 2, None)]


def test_validation_flags_and_quarantine(spark, scratch):
    patches = frame(spark, "patches", [
        patch(1, 1, "02-10 12:00", sub_products_doc("A")),
        patch(2, 1, "02-10 12:00", {"order_product": {"sub_products": {"x": 1}}, "specimen": None}),
        patch(3, 1, "02-10 12:00", "not json"),
        patch(4, 1, "02-10 12:00", None),
        patch(5, 1, "02-10 12:00", "[1, 2]"),
        patch(6, 1, "02-10 12:00", {"order_product": {"sub_products": "t"}, "status": {"display_name": None}}),
    ])
    got = {r["id"]: tuple(r)[2:] for r in CL.validate_patches(patches, f"{scratch}/q").collect()}
    assert got[1] == (True, "array", False, False, False)
    assert got[2] == (True, "object", True, False, False)
    assert got[3] == (False, None, False, False, False)
    assert got[4] == (False, None, False, False, False)
    assert got[5] == (False, None, False, False, False)
    assert got[6] == (True, "string", False, False, True)
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert sorted(r["id"] for r in quarantined.collect()) == [3, 4, 5]
    assert quarantined.where(F.col("id") == 3).first()["data"] == "not json"


def test_request_test_lines_match_a_python_parse(spark, sf001):
    """Brute force: parse every patch with Python's json (last duplicate key wins)."""
    patches = spark.read.parquet(f"{sf001}/patches.parquet").select("id", "order_request_id", "data").collect()
    want = []
    for p in patches:
        try:
            doc = json.loads(p["data"]) if p["data"] is not None else None
        except ValueError:
            continue
        arr = doc.get("order_product") if isinstance(doc, dict) else None
        arr = arr.get("sub_products") if isinstance(arr, dict) else None
        if not isinstance(arr, list):
            continue
        for i, item in enumerate(arr):
            item = item if isinstance(item, dict) else {}

            def text(v):
                if v is None:
                    return None
                return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            want.append((p["id"], p["order_request_id"], i, text(item.get("test_offering_name")),
                         text(item.get("test_status"))))
    got = [tuple(r) for r in CL.test_lines(CL.parsed_patches(frame(spark, "patches", []).unionByName(
        spark.read.parquet(f"{sf001}/patches.parquet")))).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_numbers_read_as_text_stay_as_written(spark):
    written = ["12.50", "1e3", "-0", "007", "1.", "100000000000000000000000000000000000000001"]
    rows = [(i, f'{{"external_identifiers" : {{"raw_panel_code" : {n} , "n": [1.0]}}, "note": "\\"barcode\\": 1.0, 7"}}') for i, n in enumerate(written)]
    doc = J.parse_doc("data")
    found = spark.createDataFrame(rows, "id int, data string").select(J.text_at(doc, J.RAW_PANEL_CODE), J.text_at(doc, "$.note")).collect()
    note = '"barcode": 1.0, 7'
    assert [tuple(r) for r in found] == [(n, note) if n not in ("007", "1.") else (None, None) for n in written]


def test_text_after_a_document_is_malformed(spark):
    rows = [('{"a":1},0] junk',), ('{"a":1},0',), ('{"a":1} x',), ('{"a":1},',), ('{"a":1}]',), ('{"a":1} ',), ("",), (None,)]
    doc = J.parse_doc("data")
    found = spark.createDataFrame(rows, "data string").select(J.is_object(doc)).collect()
    assert [bool(r[0]) for r in found] == [False] * 5 + [True, False, False]
