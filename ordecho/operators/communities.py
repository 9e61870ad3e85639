"""Communities of a weighted graph, by modularity.

What a move between two communities adds to the modularity depends on these two
alone.  So each round deals whole communities to tasks, every time in another
way, and each task moves and merges what it has until nothing there gains.

What is left are moves between communities of different tasks, and those of
communities too large for a task.  Many of them are made at once: every
community either gives up one node (or itself) or takes some in, and a move's
gain is reckoned with the others already in place, so that no round lowers the
modularity.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordecho.operators.components import connected_components
from ordecho.session import stored

LEAST_GAIN = 1e-9
LINKS_PER_TASK = 100_000

Neighbours = list[list[tuple[int, int]]]


def _move_nodes(links: Neighbours, degrees: list[int], home: list[int], total: float) -> bool:
    """Move nodes between the communities ``home``, one after the other, until none gains; tell if any moved."""
    size: Counter[int] = Counter()
    for node, community in enumerate(home):
        size[community] += degrees[node]
    unused, any_moved, moved = count(max(home, default=0) + 1), False, True
    while moved:
        moved, queue, waiting = False, deque(range(len(home))), [True] * len(home)
        while queue:
            node = queue.popleft()
            waiting[node] = False
            pulls: Counter[int] = Counter()
            for other, weight in links[node]:
                pulls[home[other]] += weight
            own, left, crowding = pulls.pop(home[node], 0), size[home[node]] - degrees[node], degrees[node] / (2 * total * total)
            options = [((pull - own) / total - crowding * (size[to] - left), to) for to, pull in pulls.items()]
            if left:
                options.append((crowding * left - own / total, -1))
            gain, to = max(options, default=(0, -1))
            if gain > LEAST_GAIN:
                size[home[node]] -= degrees[node]
                home[node] = next(unused) if to < 0 else to
                size[home[node]] += degrees[node]
                moved = any_moved = True
                for other, _ in links[node]:
                    if not waiting[other] and home[other] != home[node]:
                        waiting[other] = True
                        queue.append(other)
    return any_moved


def _merge(links: Neighbours, degrees: list[int], home: list[int], total: float) -> bool:
    """Merge communities until none gains; tell if any did."""
    units = {community: unit for unit, community in enumerate(dict.fromkeys(home))}
    between: list[Counter[int]] = [Counter() for _ in units]
    sizes = [0] * len(units)
    for node, community in enumerate(home):
        sizes[units[community]] += degrees[node]
        for other, weight in links[node]:
            if home[other] != community:
                between[units[community]][units[home[other]]] += weight
    joined = list(range(len(units)))
    merged = _move_nodes([list(pulls.items()) for pulls in between], sizes, joined, total)
    home[:] = [joined[units[community]] for community in home]
    return merged


def _split(links: Neighbours, home: list[int]) -> bool:
    """Split communities into their connected parts, each named after its first node; tell if any fell apart."""
    parts = [-1] * len(home)
    for first in range(len(home)):
        if parts[first] < 0:
            parts[first], reached = first, [first]
            while reached:
                for other, _ in links[reached.pop()]:
                    if parts[other] < 0 and home[other] == home[first]:
                        parts[other] = first
                        reached.append(other)
    fell_apart = len(set(parts)) > len(set(home))
    home[:] = parts
    return fell_apart


def _rearranged(state: DataFrame, links: DataFrame, total: float, groups: int, deal: int) -> DataFrame:
    """``state`` after one round in tasks, with the column ``moved``; ``deal`` numbers the ways to deal communities out."""
    def arrange(rows: pa.Table) -> pa.Table:
        columns = rows.sort_by("a").select(["a", "b", "weight", "community", "neighbours"]).to_pydict().values()
        nodes = [row for row in zip(*columns) if row[1] is None]
        place = {row[0]: i for i, row in enumerate(nodes)}
        near: Neighbours = [[] for _ in nodes]
        for a, b, weight, *_ in zip(*columns):
            if b is not None:
                near[place[a]].append((place[b], weight))
        degrees, home = [row[2] for row in nodes], [place[row[3]] for row in nodes]
        changing = True
        while changing:
            _move_nodes(near, degrees, home, total)
            fell_apart = _split(near, home)
            changing = _merge(near, degrees, home, total) or fell_apart
        _split(near, home)
        community = [nodes[first][0] for first in home]
        return pa.table({"node": [row[0] for row in nodes], "community": community, "degree": degrees,
                         "neighbours": [row[4] for row in nodes], "moved": [new != row[3] for new, row in zip(community, nodes)]})

    size = state.groupBy("community").agg(F.sum("neighbours").alias("links"))
    small = size.where(F.col("links") <= LINKS_PER_TASK).select(
        "community", F.pmod(F.xxhash64("community", F.lit(deal)), F.lit(groups)).alias("group"))
    dealt = stored(state.join(small, "community", "left"), "dealt-communities")
    at = dealt.where("group is not null")
    inside = (links.join(at.select(F.col("node").alias("a"), "group"), "a")
              .join(at.select(F.col("node").alias("b"), F.col("group").alias("other")), "b").where("group = other"))
    rows = at.select("group", F.col("node").alias("a"), F.lit(None).cast("bigint").alias("b"), F.col("degree").alias("weight"),
                     "community", "neighbours").unionByName(inside.select("group", "a", "b", "weight"), allowMissingColumns=True)
    schema = "node bigint, community bigint, degree bigint, neighbours bigint, moved boolean"
    return rows.groupBy("group").applyInArrow(arrange, schema).unionByName(
        dealt.where("group is null").drop("group").withColumn("moved", F.lit(False)))


def _settled(state: DataFrame, links: DataFrame, total: float, groups: int, deals: Iterator[int]) -> DataFrame:
    """Rearrange communities in tasks until a round changes nothing."""
    moved = True
    while moved:
        state = stored(_rearranged(state.drop("moved"), links, total, groups, next(deals)), "communities")
        moved = not state.where("moved").isEmpty()
    return state.drop("moved")


def _moves(state: DataFrame, links: DataFrame, total: float, whole: bool) -> DataFrame:
    """(unit, source, target) of the moves of one round; a null target stands for a new community.

    Units are communities if ``whole``, which then merge, else single nodes.
    """
    at = (links.join(state.select(F.col("node").alias("a"), F.col("community").alias("source"), "degree"), "a")
          .join(state.select(F.col("node").alias("b"), F.col("community").alias("target")), "b"))
    sizes = state.groupBy("community").agg(F.sum("degree").alias("size"), F.count("*").alias("nodes"))
    source = sizes.select(F.col("community").alias("source"), F.col("size").alias("source_size"), "nodes")
    target = sizes.select(F.col("community").alias("target"), F.col("size").alias("target_size"))
    if whole:
        pulls = (at.where("source != target").groupBy("source", "target").agg(F.sum("weight").alias("pull"))
                 .join(source, "source").join(target, "target")
                 .where(F.struct("source_size", "source") < F.struct("target_size", "target"))
                 .withColumns({"unit": F.col("source"), "degree": F.col("source_size"), "own": F.lit(0)}))
    else:
        to = at.groupBy(F.col("a").alias("unit"), "source", "degree", "target").agg(F.sum("weight").alias("pull"))
        alone = state.select(F.col("node").alias("unit"), F.col("community").alias("source"), "degree",
                             F.lit(None).cast("bigint").alias("target"), F.lit(0).cast("bigint").alias("pull"))
        own = F.max(F.when(F.col("source") == F.col("target"), F.col("pull"))).over(Window.partitionBy("unit"))
        pulls = (to.unionByName(alone).withColumn("own", own).where("target is null or source != target")
                 .join(source, "source").join(target, "target", "left").where("target is not null or nodes > 1")
                 .fillna(0, ["own", "target_size"]))
    crowding = F.col("degree") / (2 * total * total)
    gain = (F.col("pull") - F.col("own")) / total - crowding * (F.col("target_size") - F.col("source_size") + F.col("degree"))
    wishes = stored(pulls.withColumn("wish", F.struct(gain.alias("gain"), "unit", "target")).where(F.col("wish.gain") > LEAST_GAIN)
                    .select("source", "target", "degree", "wish"), "community-moves")
    out = wishes.groupBy(F.col("source").alias("community")).agg(F.max("wish").alias("out"))
    into = wishes.where("target is not null").groupBy(F.col("target").alias("community")).agg(F.max("wish").alias("into"))
    takes = out.join(into, "community", "full").select(
        "community", "out", F.coalesce(F.col("into") >= F.col("out"), F.col("into").isNotNull()).alias("takes"))
    ready = (wishes.join(takes.where("not takes").select(F.col("community").alias("source"), F.col("out").alias("wish")), ["source", "wish"])
             .join(takes.select(F.col("community").alias("target"), "takes"), "target", "left").where("target is null or takes"))
    earlier = Window.partitionBy("target").orderBy(F.desc("wish")).rowsBetween(Window.unboundedPreceding, -1)
    joined = F.when(F.col("target").isNotNull(), F.sum("degree").over(earlier))
    return (ready.withColumn("before", F.coalesce(joined, F.lit(0)))
            .where(F.col("wish.gain") - F.col("degree") / (2 * total * total) * F.col("before") > LEAST_GAIN)
            .select("wish.unit", "source", "target"))


def _named(state: DataFrame) -> DataFrame:
    """Name every community after its smallest node."""
    names = state.groupBy("community").agg(F.min("node").alias("name"))
    return state.join(names, "community").select("node", F.col("name").alias("community"), "degree", "neighbours")


def _connected(state: DataFrame, links: DataFrame) -> DataFrame:
    """Split communities into their connected parts, each named after its smallest node."""
    home = state.select(F.col("node").alias("b"), F.col("community").alias("other"))
    inside = links.join(state.withColumnRenamed("node", "a"), "a").join(home, "b").where("community = other").select("a", "b")
    parts = connected_components(inside)
    return state.drop("community").join(parts, "node", "left").select("node", F.coalesce("component", "node").alias("community"),
                                                                                       "degree", "neighbours")


def communities(links: DataFrame) -> DataFrame:
    """(node, community) for every node with a link; a community is named after its smallest node.

    ``links`` has one row (a, b, weight) per linked pair, with whole numbers.
    No node can change its community, or leave it, and no two communities can
    merge so that the modularity rises by more than LEAST_GAIN.  Communities
    are connected.
    """
    both = stored(links.select("a", "b", "weight").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")),
                  "community-graph")
    state = stored(both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"), F.count("*").alias("neighbours"))
                   .select("node", F.col("node").alias("community"), "degree", "neighbours"), "communities")
    weights, ends = state.agg(F.sum("degree"), F.sum("neighbours")).first()
    if not weights:
        return state.select("node", "community")
    total, groups, deals = weights / 2, max(2, -(-ends // LINKS_PER_TASK)), count()
    state = _settled(state, both, total, groups, deals)
    whole, changed, settled = True, False, False
    while not settled:
        moves = stored(_moves(state, both, total, whole), "community-changes")
        if not moves.isEmpty():
            unit = F.col("community" if whole else "node")
            moved = moves.select(F.col("unit").alias("moved"), F.coalesce("target", -F.col("unit") - 1).alias("to"))
            state = stored(_named(state.join(moved, unit == F.col("moved"), "left").select(
                "node", F.coalesce("to", "community").alias("community"), "degree", "neighbours")), "communities")
            state = _settled(state, both, total, groups, deals)
            changed = True
        elif whole:
            whole = False
        elif changed:
            # Nodes that left may have held a community together.
            state, whole, changed = stored(_connected(state, both), "communities"), True, False
        else:
            settled = True
    return state.select("node", "community")
