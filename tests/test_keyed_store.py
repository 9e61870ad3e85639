"""The keyed store: merges, replays, and stops between writing and switching."""

from __future__ import annotations

import glob
import os

import pytest

from ordecho.session import checkpoint_root, checkpointed, stored_briefly
from ordecho.streaming import keyed_store as KS


def newest_wins(old, new):
    return new if old is None else old.join(new.select("key"), "key", "left_anti").unionByName(new)


def put(spark, store, values):
    KS.upsert(spark.createDataFrame(list(values.items()), "key bigint, value string"), store, ["key"], 4, newest_wins)


def content(spark, store):
    rows = KS.read(spark, store)
    return None if rows is None else {row.key: row.value for row in rows.collect()}


def test_merges_keep_the_other_keys(spark, scratch):
    store = f"{scratch}/store"
    assert content(spark, store) is None
    want = {}
    for values in ({k: "first" for k in range(20)}, {3: "second"}, {3: "third", 25: "new"}, {}, {25: "last"}):
        put(spark, store, values)
        want |= values
        assert content(spark, store) == want


def test_a_stop_before_the_switch_loses_nothing(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    put(spark, store, {k: "first" for k in range(20)})
    put(spark, store, {k: "second" for k in range(10)})
    before = content(spark, store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(KS, "_switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            put(spark, store, {k: "third" for k in range(5, 15)})
    assert content(spark, store) == before
    put(spark, store, {k: "third" for k in range(5, 15)})
    assert content(spark, store) == before | {k: "third" for k in range(5, 15)}


def test_scratch_data_is_deleted(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    with stored_briefly(spark.range(3), "brief") as rows:
        assert rows.count() == 3
        assert glob.glob(f"{folder}/ordecho-brief-*")
    assert not glob.glob(f"{folder}/ordecho-brief-*")
    kept = checkpointed(spark.range(3))
    path = kept._jdf.queryExecution().logical().rdd().getCheckpointFile().get().removeprefix("file:")
    assert os.path.isdir(path) and path.startswith(folder)
