"""Pairs of sets with many members in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordecho.operators.position import add_position
from ordecho.session import stored


def similar_sets(members: DataFrame, owner: str, member: str, min_percent: int) -> DataFrame:
    """Pairs of owners whose sets have a Jaccard similarity of at least ``min_percent`` per cent.

    ``members`` has distinct rows (owner, member).  Columns: a, b (a below b),
    size_a, size_b and shared.  If both sets leave out that share of their
    members, the commonest ones of all sets first, sets that similar still have
    a member in common.  So only the rest proposes pairs, and members that
    would link nearly all large sets do not.  How many members two sets share
    is then counted for the proposed pairs, from the smaller set.
    """
    sets = members.select(F.col(owner).alias("owner"), F.col(member).alias("member"))
    owners = sets.groupBy("member").agg(F.count("*").alias("owners"))
    sizes = stored(sets.groupBy("owner").agg(F.count("*").alias("size")), "set-sizes")
    ranked = add_position(sets.join(owners.where("owners > 1"), "member"), ["owner"], [F.desc("owners"), F.col("member")])
    least = F.floor((F.col("size") * min_percent + 99) / 100)
    first = stored(ranked.join(sizes, "owner").where(F.col("position") >= least).select("owner", "member", "size"), "set-prefixes")
    other = first.select(F.col("owner").alias("b"), "member", F.col("size").alias("size_b"))
    alike = F.least("size", "size_b") * 100 >= F.greatest("size", "size_b") * min_percent
    pairs = (first.join(other, "member").where((F.col("owner") < F.col("b")) & alike)
             .select(F.col("owner").alias("a"), "b", F.col("size").alias("size_a"), "size_b").distinct())
    small = F.col("size_a") <= F.col("size_b")
    sides = stored(pairs.withColumns({"small": F.when(small, F.col("a")).otherwise(F.col("b")),
                                      "large": F.when(small, F.col("b")).otherwise(F.col("a"))}), "set-pairs")
    common = sets.join(owners.where("owners > 1").select("member"), "member", "left_semi")
    shared = (sides.select("small", "large").join(common.withColumnRenamed("owner", "small"), "small")
              .join(common.withColumnRenamed("owner", "large"), ["large", "member"])
              .groupBy("small", "large").agg(F.count("*").alias("shared")))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (sides.join(shared, ["small", "large"]).where(F.col("shared") * 100 >= union * min_percent)
            .select("a", "b", "size_a", "size_b", "shared"))
