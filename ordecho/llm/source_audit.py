"""How the vocabulary of each source differs from that of its language.

Texts are reduced to their chunks, the runs between white space: one row per
batch of documents, source and distinct chunk.  Each distinct chunk of a
language is then cut into terms once, and its terms go back to the counts by a
join.  A term is a run of letters (all characters beyond ASCII count as
letters) with A-Z in lower case.

Documents that hold a term are counted exactly, but their lists are only read
for terms whose number is in doubt: the chunks of a term say between which
bounds it lies, since a document may hold several of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

BATCH_BYTES = 32 << 20
LONG_CHUNK = 64
SOURCES_AT_ONCE = 512
SCALE, SMOOTHING = 1_000_000_000, 5
NO_LETTER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All chunks of the texts, and the text that each stands in; long chunks are cut at other characters too."""
    parts = pc.ascii_split_whitespace(texts)
    chunks, owners = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
    long = pc.greater(pc.binary_length(chunks), LONG_CHUNK)
    if pc.any(long).as_py():
        again = pc.split_pattern_regex(chunks.filter(long), NO_LETTER)
        short = pc.invert(long)
        inner = owners[long.to_numpy(zero_copy_only=False)][pc.list_parent_indices(again).to_numpy()]
        owners = np.concatenate([owners[short.to_numpy(zero_copy_only=False)], inner])
        chunks = pa.concat_arrays([chunks.filter(short), pc.list_flatten(again)])
    return chunks, owners.astype(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
    first = 0
    while first < len(sizes):
        full = (sizes[first - 1] if first else 0) + BATCH_BYTES
        last = max(first + 1, int(np.searchsorted(sizes, full, side="right")))
        yield batch.slice(first, last - first)
        first = last


CHUNKS = "lang string, chunk string, n_docs long, docs array<long>, sources array<struct<source: string, times: long>>"


def _starts(changes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, changes))


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of CHUNKS: the documents of a language that hold a chunk, and how often each source uses it."""
    for batch in (part for whole in batches for part in _slices(whole)):
        chunks, owners = _split(batch.column("text"))
        if not len(chunks):
            continue
        coded = chunks.dictionary_encode()
        lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        in_doc, times = np.unique(owners << 32 | coded.indices.to_numpy(), return_counts=True)
        doc, chunk = in_doc >> 32, in_doc & 0xFFFFFFFF
        row = lang.indices.to_numpy().astype(np.int64)[doc] << 32 | chunk
        user = source.indices.to_numpy()[doc]
        order = np.lexsort((user, row))
        row, user = row[order], user[order]
        new_row = row[1:] != row[:-1]
        rows, users = _starts(new_row), _starts(new_row | (user[1:] != user[:-1]))
        sources = pa.StructArray.from_arrays(
            [source.dictionary.take(pa.array(user[users])), pa.array(np.add.reduceat(times[order], users))], ["source", "times"])
        bounds = np.append(rows, len(row)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(row[rows] >> 32)), coded.dictionary.take(pa.array(row[rows] & 0xFFFFFFFF)),
             pa.array(np.diff(bounds).astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(batch.column("row").to_numpy()[doc[order]])),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(users, bounds).astype(np.int32)), sources)],
            ["lang", "chunk", "n_docs", "docs", "sources"])


def chunk_terms(chunks: DataFrame) -> DataFrame:
    """(lang, chunk, n_docs, term): every term of each distinct chunk, as often as it occurs there."""
    distinct = chunks.groupBy("lang", "chunk").agg(F.sum("n_docs").alias("n_docs"))
    lower = F.translate("chunk", string.ascii_uppercase, string.ascii_lowercase)
    return distinct.select("lang", "chunk", "n_docs", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))


def common_terms(terms: DataFrame, chunks: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term) of every term in at least ``min_docs`` documents of its language.

    ``terms`` comes from :func:`chunk_terms`.  A term lies in at least as many
    documents as its commonest chunk, and in no more than all its chunks
    together.
    """
    bounds = terms.groupBy("lang", "term").agg(F.max("n_docs").alias("least"), F.sum("n_docs").alias("most"))
    bounds = stored(bounds.where(F.col("most") >= min_docs), "term-bounds")
    doubtful = stored(terms.join(bounds.where(F.col("least") < min_docs), ["lang", "term"]).select("lang", "term", "chunk"),
                      "doubtful-terms")
    # Chunks of doubtful terms are rare, so long lists of documents need not travel.
    counted = (chunks.where(F.col("n_docs") < min_docs).select("lang", "chunk", "docs").join(doubtful, ["lang", "chunk"])
               .select("lang", "term", F.explode("docs").alias("doc")).distinct()
               .groupBy("lang", "term").count().where(F.col("count") >= min_docs))
    sure = bounds.where(F.col("least") >= min_docs)
    return sure.select("lang", "term").unionByName(counted.select("lang", "term"))


def _share(count: str | Column, total: str, n_terms: str) -> Column:
    """Smoothed share of a term in a vocabulary, in whole parts of a thousand million; null without terms."""
    count = F.col(count) if isinstance(count, str) else count
    parts = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    whole = F.col(total).cast("decimal(20,0)") + F.col(n_terms) * SMOOTHING
    return F.when(F.col(n_terms) > 0, F.call_function("div", parts, whole) + 1)


def _distances(at_once: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, a, b, value): summed distance of the shares of two sources, over the terms of this task.

    Each input row is a term with the shares of the sources that use it (``at``
    says which), the share that all others have, and the first source of the
    block whose distances are wanted.
    """
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            shares = np.array(row["unused"])
            shares[row["at"]] = row["shares"]
            block = shares[row["first"]:row["first"] + at_once]
            distance = np.abs(block[:, None] - shares)
            key = row["lang"], row["first"]
            if key in sums:
                sums[key] += distance
            else:
                sums[key] = distance
    for (lang, first), values in sums.items():
        for a, value in enumerate(values, first):
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(value)), "a": pa.array([a] * len(value), pa.int32()),
                                              "b": pa.array(np.arange(len(value), dtype=np.int32)), "value": pa.array(value)})


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language: the summed distance of their shares."""
    order = Window.partitionBy("lang").orderBy("source")
    places = stored(groups.withColumn("place", F.row_number().over(order) - 1), "source-places")
    unused = places.groupBy("lang").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "unused"))), lambda s: s["unused"]).alias("unused"))
    used = (shares.join(places.select("lang", "source", "place"), ["lang", "source"]).groupBy("lang", "term")
            .agg(F.collect_list(F.struct("place", "share")).alias("used")).join(unused, "lang")
            .select("lang", F.col("used.place").alias("at"), F.col("used.share").alias("shares"), "unused",
                    F.explode(F.sequence(F.lit(0), F.size("unused") - 1, F.lit(SOURCES_AT_ONCE))).alias("first")))
    sums = (used.mapInArrow(partial(_distances, SOURCES_AT_ONCE), "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    one = places.select("lang", "source", F.col("place").alias("a"))
    other = places.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    return one.join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def audit_sources(documents: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far every source is from the others of its language, and the terms it uses more than they do.

    Rows (lang, source, part, item, value, rank), ranked by value within each
    source and part.  Part ``pair`` has a row for every other source: the
    distance of their shares, summed over the terms in at least ``min_docs``
    documents of the language.  Part ``term`` has the ``top_terms`` terms whose
    share exceeds that of the language most.  Shares are smoothed, so that
    terms without occurrence have one too, and whole numbers.

    ``documents`` has the columns text, lang and source, whose nulls count as
    empty; others are not read.  Repeated rows are documents of their own.  A
    language without such terms has distances of zero.  The distances take
    memory for the sources of a language, not for its terms or documents.
    """
    docs = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    chunks = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_count_chunks, CHUNKS), "chunks")
    terms = stored(chunk_terms(chunks), "chunk-terms")
    kept = stored(common_terms(terms, chunks, min_docs), "common-terms")
    wanted = terms.join(kept, ["lang", "term"]).select("lang", "chunk", "term").hint("shuffle_hash")
    counts = stored(chunks.select("lang", "chunk", "sources").join(wanted, ["lang", "chunk"])
                    .select("lang", "term", F.inline("sources"))
                    .groupBy("lang", "source", "term").agg(F.sum("times").alias("count")), "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    n_terms = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
                    .fillna(0, ["total", "n_terms"]).withColumn("unused", _share(F.lit(0), "total", "n_terms")), "sources")
    shares = stored(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("count", "total", "n_terms").alias("share")), "term-shares")
    whole = groups.groupBy("lang", "n_terms").agg(F.sum("total").alias("total"))
    usual = counts.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(whole, "lang").select(
        "lang", "term", _share("count", "total", "n_terms").alias("usual"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(shares, groups).withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best))
    marked = (shares.join(usual, ["lang", "term"]).where("share > usual")
              .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
              .withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))
    return pairs.unionByName(marked).select("lang", "source", "part", "item", "value", "rank")
