"""Find passages of benchmark items in documents, by Wu-Manber multi-pattern search.

Texts are compared as rows of lower-case words.  Every run of ``window``
consecutive words of an item is a pattern; an item of fewer words is one
pattern.  The search looks at one block of bytes per step: a table says how
far it can move on because no pattern has that block near its end.  Where the
table allows no move, the patterns that end in the block are compared byte by
byte.  All parts of a batch move on together, one array operation a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .textbytes import Texts, byte_table, chunks, equal_slices, mix, spread, words, words_in_a_row

# Letters, digits and everything beyond ASCII are parts of words.
SEPARATORS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Patterns of one search have similar lengths, as the shortest bounds each move.
LENGTH_CLASSES = (1, 8, 24)
LANE_BYTES = 1024
TABLE_BITS = 20
BLOCK_BYTES = 8 << 20
HITS = "array<struct<first: int, end: int, item: string>>"


def _row(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in a row, with a line feed after the last word of each text."""
    starts, ends, bounds = words(texts, SEPARATORS)
    row, starts, ends = words_in_a_row(texts, starts, ends)
    row[ends[bounds[1:][np.diff(bounds) > 0] - 1]] = 10
    return row, starts, ends, bounds


class Patterns:
    """Patterns of similar length with their shift table and suffix buckets."""

    def __init__(self, row: np.ndarray, starts: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, items: np.ndarray):
        self.row = row
        self.shortest = int(lengths.min())
        self.block = min(8, max(1, self.shortest // 2))
        blocks = self._blocks(row)
        furthest = self.shortest - self.block
        self.shift = np.full(1 << TABLE_BITS, furthest + 1, np.uint8 if furthest < 255 else np.int64)
        for at in range(furthest + 1):  # later blocks leave less to move
            self.shift[self._slot(blocks[starts + at])] = furthest - at
        suffix = self._slot(blocks[starts + furthest])
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.starts, self.lengths = suffix[order], starts[order], lengths[order]
        self.sizes, self.items = sizes[order], items[order]

    def _blocks(self, row: np.ndarray) -> np.ndarray:
        """The block that begins at each byte, as a number."""
        padded = np.concatenate([row, np.zeros(8, np.uint8)])
        return np.ndarray((len(row),), "<u8", padded.data, strides=(1,))

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        kept = blocks << np.uint64(64 - 8 * self.block)
        return (mix(kept) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start byte and pattern of every occurrence; word edges are checked."""
        blocks, offset = self._blocks(row), self.shortest - self.block
        size = len(row) - self.shortest + 1
        at = np.arange(0, max(size, 0), LANE_BYTES)
        stop = np.minimum(at + LANE_BYTES, size)
        places, slots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(at):
            slot = self._slot(blocks[at + offset])
            move = self.shift[slot].astype(np.int64)
            here = move == 0
            places.append(at[here])
            slots.append(slot[here])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        place, slot = np.concatenate(places), np.concatenate(slots)
        edge = (place == 0) | (row[place - 1] == 32) | (row[place - 1] == 10)
        place, slot = place[edge], slot[edge]
        first = np.searchsorted(self.suffix, slot)
        count = np.searchsorted(self.suffix, slot, side="right") - first
        place, pattern = np.repeat(place, count), spread(first, count)
        end = place + self.lengths[pattern]
        fits = end < len(row)
        fits[fits] = (row[end[fits]] == 32) | (row[end[fits]] == 10)
        place, pattern = place[fits], pattern[fits]
        same = equal_slices(row, place, self.row, self.starts[pattern], self.lengths[pattern])
        return place[same], pattern[same]


def build_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """Search tables over all windows of the items; items are numbered in order."""
    found = []
    encoded = pa.array(texts, pa.large_string())
    for part in chunks(encoded, 1 << 40):
        row, starts, ends, bounds = _row(part)
        sizes = np.diff(bounds)
        count = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        item = np.repeat(np.arange(len(sizes)), count)
        first = spread(bounds[:-1], count)
        size = np.minimum(window, sizes[item])
        length = ends[first + size - 1] - starts[first]
        kind = np.searchsorted(LENGTH_CLASSES, length, side="right")
        for k in np.unique(kind):
            own = kind == k
            found.append(Patterns(row, starts[first[own]], length[own], size[own], item[own]))
    return found


def _hits(part: Texts, patterns: list[Patterns]) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
    """Word count of each text, and its hits (first word, end, item); overlapping hits of an item are one."""
    row, starts, _, bounds = _row(part)
    hits: list[list[tuple[int, int, int]]] = [[] for _ in range(len(part))]
    found = [np.zeros((3, 0), np.int64)]
    for table in patterns:
        place, pattern = table.find(row)
        found.append(np.stack([np.searchsorted(starts, place), table.sizes[pattern], table.items[pattern]]))
    # An item's windows can be in several tables, so hits are merged when all are known.
    word, size, item = np.concatenate(found, axis=1)
    text = np.searchsorted(bounds, word, side="right") - 1
    first = word - bounds[text]
    order = np.lexsort((first, item, text))
    for t, i, a, b in zip(text[order].tolist(), item[order].tolist(), first[order].tolist(), (first + size)[order].tolist()):
        last = hits[t][-1] if hits[t] else None
        if last and last[2] == i and a <= last[1]:
            hits[t][-1] = (last[0], max(b, last[1]), i)
        else:
            hits[t].append((a, b, i))
    return np.diff(bounds), hits


def find_benchmark(texts: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                   item: str = "item_id", item_text: str = "text", words_column: str = "n_words",
                   hits: str = "hits") -> DataFrame:
    """Add each text's word count and its ``hits``: word ranges [first, end) with the item found there.

    All other columns stay; columns with the added names are replaced.  Null
    and empty texts have no words.  Items without words are never found, and
    an item without an id is reported with a null id.

    Items go to the workers in blocks of at most ``BLOCK_BYTES`` of text (a
    longer item is a block of its own), and each block searches all texts.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // (BLOCK_BYTES // 2)) or 1
    found = texts.withColumn(hits, F.array().cast(HITS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect() if blocks > 1 else items.collect()
        shared = texts.sparkSession.sparkContext.broadcast(
            (build_patterns([row["text"] for row in rows], window), [row["item"] for row in rows]))
        found = (found.withColumn("_found", _search(shared)(F.col(text)))
                 .withColumn(hits, F.concat(hits, "_found.hits")).withColumn(words_column, F.col("_found.n_words"))
                 .drop("_found"))
    return found


def _search(shared):
    @arrow_udf(f"struct<n_words: bigint, hits: {HITS}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns, names = shared.value
        spans = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("item", pa.string())]))
        for batch in batches:
            counts, hits = [np.zeros(0, np.int64)], []
            for part in chunks(batch):
                count, found = _hits(part, patterns)
                counts.append(count)
                hits += [[{"first": a, "end": b, "item": names[i]} for a, b, i in own] for own in found]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(hits, spans)], ["n_words", "hits"])

    return run


def hit_words(hits: str = "hits") -> Column:
    """How many words of a text lie in at least one hit."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(
        F.array_sort(F.col(hits)), start,
        lambda done, hit: F.struct(
            (done.total + F.greatest(F.lit(0), hit.end - F.greatest(hit.first, done.end))).alias("total"),
            F.greatest(done.end, hit.end).alias("end")),
        lambda done: done.total.cast("long"))


def hit_items(hits: str = "hits") -> Column:
    """Distinct ids of the items found, sorted as strings."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(F.col(hits), lambda hit: hit.item), F.isnotnull)))


def drop_contaminated(texts: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The texts in which no benchmark passage occurs, with their columns as they were."""
    found = find_benchmark(texts.withColumn("_text", F.col(text)), benchmark, window, "_text",
                           words_column="_words", hits="_hits")
    return found.where(F.size("_hits") == 0).drop("_text", "_words", "_hits")
