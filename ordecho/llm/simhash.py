"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their shingles differ in
few of them.  Texts are linked when their fingerprints differ in at most
``max_distance`` bits, and groups are what links connect.

Linking compares distinct fingerprints only, so copies cost nothing.  With 64
bits cut into more blocks than two linked fingerprints can differ in, some
blocks are equal on both sides: every choice of that many blocks is a key, and
linked fingerprints meet under at least one key, wherever the differing bits
are.  Under a key, a pivot table decides which pairs are worth comparing: it
holds each fingerprint's Hamming distances to many reference fingerprints, and
two fingerprints at distance d differ by at most d in every entry.  Pairs that
survive are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..operators.components import connected_components
from ..session import stored
from .textbytes import Texts, chunks, spread, words, words_in_a_row

BITS = 64
PIVOTS = 32


def fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text.

    Words are lower-cased (A-Z) and split at ASCII white space.  A bit is set
    when it is set in over half the XXH64 values (seed 42) of the shingles,
    repeats included.  A text of fewer words is one shingle; one of none has
    fingerprint 0.
    """
    starts, ends, bounds = words(texts)
    joined, joined_starts, joined_ends = words_in_a_row(texts, starts, ends)
    raw = joined.tobytes()
    sizes = np.diff(bounds)
    shingles = np.where(sizes > 0, np.maximum(1, sizes - shingle_words + 1), 0)
    first = spread(bounds[:-1], shingles)
    last = np.minimum(first + shingle_words, np.repeat(bounds[1:], shingles)) - 1
    hash64 = xxhash.xxh64_intdigest
    values = np.fromiter((hash64(raw[a:b], 42) for a, b in zip(joined_starts[first].tolist(), joined_ends[last].tolist())),
                         np.uint64, len(first))
    filled = np.flatnonzero(shingles)
    out = np.zeros(len(texts), np.uint64)
    if len(filled):
        ones = _ones(values, shingles[filled])
        out[filled] = np.packbits(2 * ones > shingles[filled, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _ones(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each bit is set in every run of ``sizes`` values.

    Eight bits, one of each byte, are counted in one addition; runs are cut
    into pieces of 255 values so that no byte overflows.
    """
    pieces = -(-sizes // 255)
    starts = spread(np.zeros(len(sizes), np.int64), pieces) * 255 + np.repeat(np.cumsum(sizes) - sizes, pieces)
    runs = np.cumsum(pieces) - pieces
    ones = np.empty((len(sizes), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        ones[:, :, bit] = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8), runs, axis=0, dtype=np.int64)
    return ones.reshape(-1, BITS)


def with_fingerprint(texts: DataFrame, shingle_words: int, text: str = "text",
                     fingerprint: str = "fingerprint") -> DataFrame:
    """Add the column ``fingerprint`` (a bigint holding the 64 bits); a null text has none set."""

    @arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [fingerprints(part, shingle_words) for part in chunks(batch)]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return texts.withColumn(fingerprint, run(F.col(text)))


def blocks_for(count: int, max_distance: int, bucket: int = 64) -> int:
    """The fewest blocks under which a key has ``bucket`` of ``count`` random fingerprints at most.

    More blocks make longer keys, so fewer comparisons, but more keys each.
    The links found are the same for any number above ``max_distance``.
    """
    blocks = max_distance + 1
    while blocks < BITS and count >> (BITS * (blocks - max_distance) // blocks) > bucket:
        blocks += 1
    return blocks


def pivot_table(prints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distance of every fingerprint to every reference fingerprint."""
    return np.bitwise_count(prints[:, None] ^ pivots[None, :])


def reference_fingerprints(count: int = PIVOTS) -> np.ndarray:
    return np.random.default_rng(64).integers(0, 1 << 64, count, dtype=np.uint64)


def forest(prints: np.ndarray, pivots: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that link all of ``prints`` that are near, directly or through each other.

    Grows one group after the other.  A fingerprint leaves the table as soon as
    it joins a group, so there are fewer links than fingerprints, however
    dense a group is.
    """
    table = pivot_table(prints, pivots).astype(np.int8)
    # Sorted by the distance to the first pivot, partners are neighbours.
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    near = table[:, 0]
    low = np.searchsorted(near, near - np.int8(max_distance)).tolist()
    high = np.searchsorted(near, near + np.int8(max_distance), side="right").tolist()
    free = np.ones(len(prints), bool)
    links: list[tuple[int, np.ndarray]] = []
    for seed in range(len(prints)):
        waiting = [seed] if free[seed] else []
        free[seed] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(free[low[at]:high[at]]) + low[at]
            found = found[(np.abs(table[found] - table[at]) <= max_distance).all(axis=1)]
            if len(found):
                found = found[np.bitwise_count(prints[found] ^ prints[at]) <= max_distance]
                free[found] = False
                waiting.extend(found.tolist())
                links.append((at, found))
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return (order[np.repeat([at for at, _ in links], [len(found) for _, found in links])],
            order[np.concatenate([found for _, found in links])])


def _links(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between ids whose fingerprints are near, from rows (choice, key, print, id) sorted by key."""
    pivots = reference_fingerprints()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            cuts = np.flatnonzero((np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)) + 1
            if held and (held[0][0][0], held[0][1][0]) != (columns[0][0], columns[1][0]):
                yield from found(held)
                held = []
            start = 0
            for cut in cuts.tolist():
                held.append([c[start:cut] for c in columns])
                yield from found(held)
                held, start = [], cut
            held.append([c[start:] for c in columns])
        if held:
            yield from found(held)

    def found(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if sum(len(part[0]) for part in held) > 1:
            prints, ids = (np.concatenate([part[i] for part in held]) for i in (2, 3))
            a, b = forest(prints.view(np.uint64), pivots, max_distance)
            if len(a):
                yield pa.record_batch({"a": ids[a], "b": ids[b]})

    return candidates.mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(texts: DataFrame, shingle_words: int, max_distance: int, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``texts``.

    ``component_id`` is the smallest key in the row's group, its own key
    included.  Texts without words have fingerprint 0 and link like any other.
    Rows with a null key get the group of their text; it is null when no row
    of the group has a key.  Repeated keys are allowed.
    """
    prints = stored(with_fingerprint(texts.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")),
                                     shingle_words).select("id", "fingerprint"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-classes")
    known = classes.where("id is not null")
    blocks = blocks_for(known.count(), max_distance)
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_distance)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(
        F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)).alias("key")) for i, mask in enumerate(masks))))
    candidates = (known.select(keys.alias("k"), "fingerprint", "id").select("k.choice", "k.key", "fingerprint", "id")
                  .repartition("choice", "key").sortWithinPartitions("choice", "key"))
    groups = connected_components(_links(candidates, max_distance))
    classes = stored(classes.join(groups, F.col("id") == F.col("node"), "left")
                     .select("fingerprint", F.coalesce("component", "id").alias("component_id")), "fingerprint-groups")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(texts: DataFrame, shingle_words: int, max_distance: int, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of every group: the one with the smallest key, all columns kept.

    Rows are told apart by key and text, so a text stays even if its key has
    another one that goes.  Of rows that repeat both, one stays.  A row without
    a key stays only if no row of its group has one.
    """
    groups = stored(near_duplicate_groups(texts, shingle_words, max_distance, key, text), "duplicate-groups")
    gone = groups.where(f"`{key}` != component_id").select(F.col(key).alias("_gone")).distinct()
    # Keys that say too little about their rows: repeated ones, and none.
    vague = stored(groups.groupBy(key).count().where(f"count > 1 or `{key}` is null").select(F.col(key).alias("_vague")), "vague-keys")
    if vague.isEmpty():
        return texts.join(gone, F.col(key) == F.col("_gone"), "left_anti")
    known = texts.where(F.col(key).isNotNull())
    clear = (known.join(vague, F.col(key) == F.col("_vague"), "left_anti")
             .join(gone, F.col(key) == F.col("_gone"), "left_anti"))
    unclear = known.join(vague, F.col(key) == F.col("_vague"), "left_semi").unionByName(texts.where(F.col(key).isNull()))
    first = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(
        F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "fingerprint")).alias("_first")).select("_first")
    printed = with_fingerprint(unclear.select(F.struct("*").alias("_row"), F.col(key).cast("bigint").alias("_key"), F.col(text).alias("_text")),
                               shingle_words, "_text", "_print")
    best = (printed.join(first, (F.col("_print") == F.col("_first.fingerprint")) & F.col("_key").eqNullSafe(F.col("_first.key")), "left_semi")
            .dropDuplicates(["_key", "_print"]).select("_row.*"))
    return clear.unionByName(best)
