"""The bucketed sequence operators, the latest-with-ties operator and positions,
each against a plain-Python version on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ordecho.operators.latest import keep_group_max
from ordecho.operators.position import add_position
from ordecho.operators.sequence import join_group_totals, neighbours_in_group, running_last_marked

BASE = dt.datetime(2024, 2, 1, 23, 0, tzinfo=dt.timezone.utc)


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        minutes = rnd.choice([0, 0, 59, 60, 61, 119, 120]) + 60 * rnd.randint(0, 50)
        rows.append((i, key, BASE + dt.timedelta(minutes=minutes), rnd.random() < 0.2))
    return rows


def test_neighbours_and_running_marks_match_a_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, mark boolean")
    seq = neighbours_in_group(df, "k", "ts", "id", index=True)
    marked = running_last_marked(seq, "k", "ts", "id", F.col("mark"),
                                 F.struct(F.col("seq_index").alias("i"), F.col("id").alias("id")), "last_mark")
    got = {r["id"]: (r["prev"]["id"] if r["prev"] else None, r["next"]["id"] if r["next"] else None,
                     r["seq_index"], r["last_mark"]["id"] if r["last_mark"] else None)
           for r in marked.collect()}
    want = {}
    for key in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        last = None
        for i, r in enumerate(ordered):
            if r[3]:
                last = r[0]
            want[r[0]] = (ordered[i - 1][0] if i else None, ordered[i + 1][0] if i + 1 < len(ordered) else None,
                          i + 1, last)
    assert got == want


def test_sizes_days_and_totals_of_a_hot_key(spark):
    rows = [*_rows(), (1000, "hot", None, False)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, mark boolean")
    seq = neighbours_in_group(df, "k", "ts", "id", size="n", days_ahead=1)
    got = join_group_totals(seq, ["k"], "ts", {"marks": (F.count_if("mark"), F.sum), "newest": (F.max("ts"), F.max)},
                            where=F.col("marks") > 0).withColumn("newest", F.col("newest").cast("string")).collect()
    assert len(got) == len(rows)
    for r in got:
        group = [g for g in rows if g[1] == r["k"]]
        assert (r["n"], r["marks"]) == (len(group), sum(g[3] for g in group))
        assert r["newest"] == max(g[2] for g in group if g[2]).strftime("%Y-%m-%d %H:%M:%S")
        if r["id"] != 1000:
            day = next(g[2] for g in group if g[0] == r["id"]).date()
            assert set(r["days"]) == {g[2].date() for g in group if g[2] and 0 <= (g[2].date() - day).days <= 1}


def test_keep_group_max_compares_several_columns(spark):
    rows = [(1, "x", 5, 1), (2, "x", 5, 2), (3, "x", 4, 9), (4, "y", 1, None), (5, None, 1, 1), (6, "x", 5, 2)]
    df = spark.createDataFrame(rows, "id int, g string, v int, w int")
    assert sorted(r["id"] for r in keep_group_max(df, ["g"], "v", "w").collect()) == [2, 6]


def test_keep_group_max_keeps_ties_and_null_groups(spark):
    rows = [(1, "x", 5), (2, "x", 5), (3, "x", 4), (4, None, 2), (5, None, 3), (6, "y", None), (7, None, 3)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = sorted(r["id"] for r in keep_group_max(df, ["g"], "v", null_safe=("g",)).collect())
    assert got == [1, 2, 5, 7]


def test_positions_are_dense_per_group_in_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["d1", "d2"]), rnd.randint(0, 30), rnd.choice(["p", "q", "r"])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, a int, b string").repartition(7)
    out = add_position(df, ["g"], [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()], partitions=5).collect()
    for g in ("d1", "d2"):
        mine = sorted((r for r in out if r["g"] == g), key=lambda r: r["position"])
        assert [r["position"] for r in mine] == list(range(1, len(mine) + 1))
        want = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[3], r[0]))
        assert [r["id"] for r in mine] == [r[0] for r in want]
