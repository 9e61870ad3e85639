"""The tree of all beginnings that conversations share.

Every turn is reduced to a digest, and a conversation to the row of its turns'
digests, its path.  Ranges of the sorted paths go to the tasks.  A task lays
its conversations out as a matrix, one column per turn, and sorts its rows:
then the conversations below any node stand together, and a node starts where
a column, or one before it, differs from the row above.  Everything known
about a node is a sum over its rows.  Nodes at the ends of a range continue in
the next one, so their sums are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, stored

MATRIX_CELLS = 1 << 20
TURN_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, key binary, parent_key binary, ends array<long>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words) of every conversation: its turns' digests in a row, and their numbers of words.

    Turns are ordered by ``turn`` (null first); those at the same place by role
    and digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * TURN_BYTES)
    said = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("said"))
    paths = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.words").alias("words"))
    if conversations is None:
        return paths
    return (conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left")
            .select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"),
                    F.coalesce("words", F.array().cast("array<int>")).alias("words")))


def _shared_turns(a: bytes, b: bytes | None) -> int:
    """How many turns two paths have in common at their start; -1 without a second path."""
    if b is None:
        return -1
    size = min(len(a), len(b)) // TURN_BYTES * TURN_BYTES
    x, y = (np.frombuffer(path[:size], f"V{TURN_BYTES}") for path in (a, b))
    return int(np.argmax(np.append(x != y, True)))


def _keys(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes along a path, from the root to ``depth``."""
    keys = [b""]
    for at in range(0, depth * TURN_BYTES, TURN_BYTES):
        keys.append(hashlib.blake2b(keys[-1] + path[at:at + TURN_BYTES], digest_size=TURN_BYTES).digest())
    return keys


def _digest(conv_ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, conv_ids.tolist())).encode()).hexdigest()


def _nodes(convs: np.ndarray, paths: list[bytes], words: list[list[int]], before: bytes | None,
           after: bytes | None) -> Iterator[pa.RecordBatch]:
    """All nodes of a run of sorted paths, one batch per depth; ``before`` and ``after`` are the paths next to the run.

    A node that continues beyond the run has a ``key``, and its sums cover the
    run only.
    """
    lengths = np.array([len(path) // TURN_BYTES for path in paths])
    rows, deepest = len(paths), int(lengths.max())
    inside = np.arange(deepest) < lengths[:, None]
    turn = np.zeros((rows, deepest, 2), np.uint64)
    turn[inside] = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
    spoken = np.zeros((rows, deepest), np.int64)
    spoken[inside] = [n for said in words for n in said]
    order = np.lexsort((convs, *turn.reshape(rows, -1).T[::-1]))
    convs, lengths, turn, spoken, inside = convs[order], lengths[order], turn[order], spoken[order], inside[order]

    # differs[i, d]: row i leaves the row above within its first d + 1 turns.
    differs = np.ones((rows, deepest), bool)
    differs[1:] = (turn[1:] != turn[:-1]).any(axis=2)
    differs = np.logical_or.accumulate(differs, axis=1)
    first_shared, last_shared = _shared_turns(paths[0], before), _shared_turns(paths[-1], after)
    starts = differs & inside
    starts[0, :max(first_shared, 0)] = False
    saved = np.zeros((rows, deepest + 1), np.int64)
    saved[:, :-1] = np.cumsum((spoken * ~starts)[:, ::-1], axis=1)[:, ::-1]
    # A path is a leaf's last one unless the next path repeats or continues it.
    leaf = np.ones(rows, np.int64)
    leaf[:-1] = (lengths[:-1] > 0) & differs[np.arange(1, rows), lengths[:-1] - 1] if deepest else 0
    leaf[-1] = last_shared < lengths[-1]

    first_keys, last_keys = _keys(paths[0], first_shared), _keys(paths[-1], last_shared)
    parent_of = parent_key = None
    for depth in range(deepest + 1):
        bounds = np.flatnonzero(differs[:, depth - 1]) if depth else np.zeros(1, np.int64)
        total = lambda values: np.add.reduceat(values, bounds)
        sizes, least = np.diff(bounds, append=rows), np.minimum.reduceat(convs, bounds)
        ending = total((lengths == depth).astype(np.int64))
        key = np.full(len(bounds), None, object)
        if depth <= first_shared:
            key[0] = first_keys[depth]
        if depth <= last_shared:
            key[-1] = last_keys[depth]
        node = lengths[bounds] >= depth
        ends = [convs[at:at + n] for at, n in zip(bounds[node].tolist(), ending[node].tolist())]
        kept = key[node]
        yield pa.RecordBatch.from_pydict({
            "conv_id": least[node], "depth": np.full(len(kept), depth),
            "parent_conv_id": pa.array(parent_of[bounds][node] if depth else [None], pa.int64()),
            "n_convs": sizes[node],
            "n_children": total(starts[:, depth].astype(np.int64))[node] if depth < deepest else np.zeros(len(kept), np.int64),
            "n_leaves": total(leaf)[node], "saved_tokens": total(saved[:, max(depth - 1, 0)])[node],
            "ends_sha256": pa.array([None if k is not None else _digest(e) for k, e in zip(kept, ends)], pa.string()),
            "key": pa.array(kept, pa.binary()),
            "parent_key": pa.array(parent_key[bounds][node] if depth else [None], pa.binary()),
            "ends": pa.array([None if k is None else e for k, e in zip(kept, ends)], pa.list_(pa.int64()))})
        parent_of, parent_key = np.repeat(least, sizes), np.repeat(key, sizes)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[bytes], list[list[int]]]]:
    """Cut a task's rows into runs whose matrices have at most MATRIX_CELLS cells (but one row at least)."""
    shard, convs, paths, words, widest = -1, [], [], [], 1
    for batch in batches:
        for row_shard, conv, path, said in zip(*(batch.column(name).to_pylist() for name in ("shard", "conv_id", "path", "words"))):
            widest = max(widest, len(said))
            if convs and widest * (len(convs) + 1) > MATRIX_CELLS:
                yield shard, np.array(convs), paths, words
                convs, paths, words, widest = [], [], [], max(1, len(said))
            shard = row_shard
            convs.append(conv)
            paths.append(path)
            words.append(said)
    if convs:
        yield shard, np.array(convs), paths, words


def _trie(edges: dict[int, tuple[bytes | None, bytes | None]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a task's conversations; ``edges`` has the paths before and after every shard."""
    held, before = None, None
    for run in _runs(batches):
        if held is None:
            before = edges[run[0]][0]
        else:
            yield from _nodes(*held[1:], before, run[2][0])
            before = held[2][-1]
        held = run
    if held is not None:
        yield from _nodes(*held[1:], before, edges[held[0]][1])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) from rows (key, conv_id) sorted by both, however many a key has."""
    def found(key, digest):
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    current = digest = None
    for batch in batches:
        keys, convs = batch.column("key").dictionary_encode(), batch.column("conv_id").to_numpy()
        codes = keys.indices.to_numpy()
        cuts = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            key = keys.dictionary[int(codes[start])].as_py()
            text = ",".join(map(str, convs[start:end].tolist()))
            if key == current:
                digest.update(b"," + text.encode())
                continue
            if digest is not None:
                yield found(current, digest)
            current, digest = key, hashlib.sha256(text.encode())
    if digest is not None:
        yield found(current, digest)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (the first d turns, role and text) of the conversations.

    Columns: conv_id, the smallest conversation that begins so; depth d;
    parent_conv_id, that of the beginning one turn shorter; n_convs, how many
    begin so; n_children, beginnings one turn longer; n_leaves, beginnings
    below or at this one that nothing continues; saved_tokens, the words that
    need not be read again below or at this one if shared turns are read once;
    ends_sha256, the digest of the comma-joined conversations that end here.

    ``turns`` has the columns conv_id (a whole number), turn, role and text;
    others are not read.  Turns are ordered by ``turn``, null first; those at
    the same place are put in a fixed order.  Null roles and texts are empty,
    and rows without a conv_id are left out.  ``conversations`` (conv_id) names
    all conversations if some may have no turns.  Without conversations there
    are no rows.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    # The conversation's id splits a path that very many share.
    paths = (conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path")
             .checkpoint().withColumn("shard", F.spark_partition_id()))
    ends = sorted(paths.groupBy("shard").agg(F.min("path"), F.max("path")).collect())
    last = [None, *(bytes(row[2]) for row in ends)]
    first = [*(bytes(row[1]) for row in ends[1:]), None]
    edges = {row[0]: (before, after) for row, before, after in zip(ends, last, first)}
    nodes = stored(paths.mapInArrow(partial(_trie, edges), NODES), "conversation-nodes")

    parts = nodes.where("key is not null")
    sums = (F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    listed = (parts.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
              .mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    merged = stored(parts.groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *sums)
                    .join(listed, "key", "left").fillna(_digest(np.array([])), "ends_sha256"), "shared-nodes")
    whole = nodes.where("key is null").drop("key", "ends")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below_shared = (whole.where("parent_key is not null").drop("parent_conv_id").unionByName(merged.drop("key"))
                    .join(parents, "parent_key", "left"))
    return whole.where("parent_key is null").select(columns).unionByName(below_shared.select(columns))
