"""Allow and block lists for URLs, held as cascades of Bloom filters.

A rule is a host and a path prefix, such as ``example.org/private/``; it fits
the host and all its subdomains.  Listed rules are found without a join: the
first filter of a cascade holds the listed keys, the second the other keys of
the corpus that the first one lets through, the third the listed keys that
the second lets through, and so on until a level lets nothing wrong through.
Since every key of the corpus took part, the answer for each of them is exact.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

BITS_PER_KEY = 16
HASHES = 4
# 64-bit words of the smallest filter.  A short list gets many bits per key, so
# that few of even ten billion corpus keys pass and need the next level.
LEAST_WORDS = 1 << 12


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    parts = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(parts, upper, upper.lower()), path


def rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every rule that could fit: each domain above the host with each path prefix of the given lengths.

    The longest rule comes first, and of equally long ones that with the longer host.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."))
    keys = F.flatten(F.transform(hosts, lambda name: F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)),
        lambda n: F.struct((-F.length(name) - n).alias("order"), (-F.length(name)).alias("host"),
                           F.concat(name, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.array_sort(F.array_distinct(keys)), lambda k: k.key)


class Cascade:
    """Exact membership of corpus keys in a list, as bit arrays for alternate levels.

    A level takes two bytes per key and is part of the plan that asks it.
    """

    def __init__(self) -> None:
        self.levels: list[Column] = []

    def contains(self, key: Column) -> Column:
        """The first level that does not know the key decides: an odd level says no, an even one yes."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            answer = F.when(_known(key, depth, self.levels[depth]), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def _bits(key: Column, depth: int, size: Column) -> Column:
    """The places of a key's bits in a filter of ``size`` bytes."""
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(depth * HASHES + i)), size * 8) for i in range(HASHES)))


def _known(key: Column, depth: int, filled: Column) -> Column:
    def is_set(bit: Column) -> Column:
        byte = F.substring(filled, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1

    return F.forall(_bits(key, depth, F.octet_length(filled).cast("bigint")), is_set)


def _level(keys: DataFrame, count: int, depth: int) -> Column:
    """A filter over ``keys``; its bits are set by the tasks, and only its words come to the driver."""
    size = 8 * max(LEAST_WORDS, -(-count * BITS_PER_KEY // 64))
    bits = keys.select(F.explode(_bits(F.col("key"), depth, F.lit(size).cast("bigint"))).alias("bit"))
    rows = (bits.groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toLocalIterator())
    filled = bytearray(size)
    for word, value in rows:
        struct.pack_into("<q", filled, 8 * word, value)
    return F.lit(bytes(filled))


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """Filters for the keys ``listed`` that answer exactly for all keys of ``corpus``.

    Both have a string column ``key``; repeats and nulls do not matter.  Each
    level after the first is built from what the level before lets through.
    """
    inside = listed.where("key is not null").distinct()
    cascade = Cascade()
    wrong, count = inside, inside.count()
    outside = None
    while count:
        depth = len(cascade.levels)
        cascade.levels.append(_level(wrong, count, depth))
        passed = _known(F.col("key"), depth, cascade.levels[depth])
        if outside is None:
            outside = stored(corpus.where(passed).select("key").distinct().join(inside, "key", "left_anti"), "filter-keys")
            wrong, other = outside, inside
        else:
            wrong, other = stored(other.where(passed), "filter-keys"), wrong
        count = wrong.count()
    return cascade


def judge_urls(pages: DataFrame, blocked: Sequence[str], allowed: Sequence[str], url: str = "url") -> DataFrame:
    """Add host, path, the longest fitting ``rule`` (or null) and the ``verdict``, allow or block.

    All other columns stay; columns with the added names are replaced.  A URL
    that no rule fits is allowed; a rule on both lists blocks.  Rules are
    written as host/path-prefix, hosts in lower case.
    """
    rules = sorted({*blocked, *allowed})
    lengths = sorted({len(rule) - rule.index("/") for rule in rules}) or [1]
    host, path = host_and_path(url)
    keyed = pages.withColumns({"host": host, "path": path})
    corpus = keyed.select(F.explode(rule_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    spark = pages.sparkSession
    block, allow = (build_cascade(spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(list(names))), "array<string>"))
                                                        .alias("key")), corpus) for names in (blocked, allowed))
    fits = F.filter(rule_keys(F.col("host"), F.col("path"), lengths), lambda k: block.contains(k) | allow.contains(k))
    judged = keyed.withColumn("rule", F.get(fits, F.lit(0)))
    return judged.withColumn("verdict", F.when(block.contains(F.col("rule")) & F.col("rule").isNotNull(), "block")
                             .otherwise("allow"))
