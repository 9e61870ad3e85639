"""Warnings at entry: a new order request repeats one that arrived before it.

Which requests count for a new one depends on two orders, arrival and creation
time, since backdated requests arrive late.  Number the arrivals of a patient and
product: two numbers differ first in one bit, where the later one has a 1.  So
for every bit, the arrivals that share the higher bits form a group in which
those with a 0 came before those with a 1, and within a group only the creation
time is left to compare.  That takes running totals by hour and no pairs, however
often one patient's name is used, and few bits for nearly all patients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordecho.functions.timefn import MICROS_PER_DAY
from ordecho.operators.sequence import neighbours_in_group, running_last_marked, running_total


def _moved(micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros("created_at") + F.lit(micros))


def compared_orders(new: DataFrame, earlier: DataFrame, days: int) -> DataFrame:
    """Rows (group, id, created_at, asks): within a group, those that ask arrived after all that do not.

    Both tables have id, ikey (patient and product) and created_at; ``earlier``
    arrived before all of ``new``, whose rows arrived by ascending id.  Requests
    that have none to compare with are left out.
    """
    span = new.agg(F.min("created_at").alias("oldest"), F.max("created_at").alias("newest")).first()
    oldest, newest = (F.lit(span[name]).cast("timestamp") for name in ("oldest", "newest"))
    margin = F.expr(f"interval {days + 1} days")
    near = earlier.where(F.col("created_at").between(oldest - margin, newest + margin))
    counts = (new.select("ikey", F.lit(1).alias("new"), F.lit(0).alias("old"))
              .unionByName(near.select("ikey", F.lit(0).alias("new"), F.lit(1).alias("old")))
              .groupBy("ikey").agg(F.sum("new").alias("new"), F.sum("old").alias("old")).where("new > 0 and new + old > 1"))

    columns = ["id", "created_at"]
    met = counts.where("old > 0").select("ikey")
    across = (near.select("ikey", *columns, F.lit(False).alias("asks")).unionByName(new.select("ikey", *columns, F.lit(True).alias("asks")))
              .join(met, "ikey", "left_semi")
              .select(F.struct("ikey", F.lit(-1).alias("bit"), F.lit(0).cast("bigint").alias("above")).alias("group"), *columns, "asks"))

    several = new.select("ikey", *columns).join(counts.where("new > 1").select("ikey"), "ikey", "left_semi")
    numbered = neighbours_in_group(several.select("ikey", "id").distinct(), "ikey", "id", "id", bucket=F.expr("id div 65536"),
                                   index=True, size="size").select("ikey", "id", (F.col("seq_index") - 1).alias("number"), "size")
    bit = F.col("bit")
    inside = (several.join(numbered.where("size > 1"), ["ikey", "id"])
              .withColumn("bit", F.explode(F.sequence(F.lit(0), F.length(F.bin(F.col("size") - 1)) - 1)))
              .select(F.struct("ikey", "bit", F.expr("shiftright(number, bit + 1)").alias("above")).alias("group"), *columns,
                      (F.getbit("number", bit) == 1).alias("asks")))
    return across.unionByName(inside)


def repeated_orders(rows: DataFrame, days: int) -> DataFrame:
    """For each new request that repeats an earlier arrival: how many it repeats, and the nearest.

    ``rows`` come from :func:`compared_orders`.  Requests count when created at
    most ``days`` days before or after, rounded half up.  Of equally near ones
    the highest id is taken.  Columns: id, earlier_requests, repeats_id.
    """
    reach = days * MICROS_PER_DAY + MICROS_PER_DAY // 2

    # A total up to the end of the reach, less the total up to its start.
    point = lambda at, step, sign: F.struct(at.alias("at"), F.lit(step).alias("step"), F.lit(sign).alias("sign"))
    points = rows.select("group", "id", F.inline(F.when(F.col("asks"), F.array(
        point(_moved(reach - 1), 0, 1), point(_moved(-reach), 0, -1))).otherwise(F.array(point(F.col("created_at"), 1, 0)))))
    counts = (running_total(points, "group", "at", "step", "total").where("sign != 0")
              .groupBy("id").agg(F.sum(F.col("sign") * F.col("total")).cast("bigint").alias("earlier_requests"))
              .where("earlier_requests > 0"))

    # The nearest one created before, and with time turned round the nearest one created after.
    turned = rows.withColumn("created_at", F.timestamp_micros(-F.unix_micros("created_at")))
    sides = [running_last_marked(side, "group", "created_at", "id", ~F.col("asks"), F.struct("created_at", "id"), "other")
             .where(F.col("asks") & F.col("other").isNotNull())
             .select("id", F.struct((F.unix_micros("created_at") - F.unix_micros("other.created_at")).alias("gap"),
                                    (-F.col("other.id")).alias("order")).alias("nearest")) for side in (rows, turned)]
    nearest = sides[0].unionByName(sides[1]).where(F.col("nearest.gap") >= 0).groupBy("id").agg(F.min("nearest").alias("nearest"))
    return counts.join(nearest, "id").select("id", "earlier_requests", (-F.col("nearest.order")).alias("repeats_id"))
