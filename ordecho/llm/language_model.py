"""Score texts with a bigram language model: Katz backoff over Good-Turing counts.

    P(w | v) = d(c(v, w)) c(v, w) / (c(v) + 1)    if v w was seen
             = a(v) P(w)                          otherwise
    P(w)     = c(w) / (N + N1),   P(unknown word) = N1 / (N + N1)

d is the Good-Turing discount for counts up to 5, N1 the number of words seen
once, and a(v) the weight that makes P(. | v) sum to exactly 1 over all known
words and the unknown one.  After an unknown word, P(w) is used as it is.

The tables are partitioned: each token travels, packed with thousands of
others, to the partition that holds the counts of its word, and each backoff
to the partition of the word before it.  What comes back per text is a few
sums from which its score follows once all counts are known.  Words are told
apart by 64-bit hashes, the words before them by 48 bits of those.

Words and pairs with ``CROWD`` tokens or more are counted first and their
counts sent to all tasks.  The tokens of such a word are dealt out by pair, and
those of such a pair stay where they are, so no partition grows with the
frequency of a word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .textbytes import Texts, chunks, mix, release_memory, slice_hashes, words, words_in_a_row

PART_BYTES = 8 << 20
BATCH_TOKENS = 2_000_000
CROWD = 250_000
DISCOUNTED = 5
START, END = np.uint64(0x5374617274), np.uint64(0x456E64 << 32)
TOKENS, TEXTS, COUNTS, CONTEXTS, BACKOFFS, SUMS, CROWDED = range(7)
# Each row is a packed block: its kind, the partition it goes to, its batch of texts, and arrays.
BLOCK = pa.schema([("kind", pa.int32()), ("part", pa.int64()), ("batch", pa.int64()),
                   *((name, pa.binary()) for name in "abcd")])
BLOCK_SQL = "kind int, part long, batch long, a binary, b binary, c binary, d binary"
# Sums per text: tokens, known tokens, seen pairs by count 1-5, backoffs to known and to unknown words.
WHOLE = 2 + DISCOUNTED + 2


def _block(kind: int, part: int, batch: int, *arrays: np.ndarray) -> dict:
    return dict(zip(BLOCK.names, (kind, part, batch, *(zlib.compress(np.ascontiguousarray(x).data, 1) if x.dtype != np.uint8
                                                       else x.tobytes() for x in arrays), *[None] * (4 - len(arrays)))))


def _unpack(value: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(value), kind)


def _six_bytes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).ravel()


def _from_six(value: bytes) -> np.ndarray:
    out = np.zeros((len(value) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(value, np.uint8).reshape(-1, 6)
    return out.view("<u8")[:, 0]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins in sorted arrays."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))


def _places(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted array; -1 if it does not."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


class Crowds(NamedTuple):
    """Words and pairs of very many tokens, sorted, with their counts in the learned texts.

    ``before`` has the words as words before others, and the start of a text.
    A pair is the place of its first word there times the number of words,
    plus the place of its second word.
    """

    words: np.ndarray
    word_counts: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def pair(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Numbers of pairs; -1 if one of the words is not here."""
        second, first = _places(self.words, word), _places(self.before, before)
        return np.where((second >= 0) & (first >= 0), first * len(self.words) + second, -1)


def _tally(batches: Iterator[pa.RecordBatch], crowds: Crowds | None) -> Iterator[pa.RecordBatch]:
    """Tokens and learned tokens of each word, or of each pair of the words in ``crowds``."""
    for batch in batches:
        learned, first = batch.column(2).to_numpy(zero_copy_only=False).astype(bool), 0
        for texts in chunks(batch.column(1)):
            word, before, count = _tokens(texts)
            own = np.repeat(learned[first:first + len(texts)], count)
            first += len(texts)
            if crowds:
                word = crowds.pair(word, before)
                word, own = word[word >= 0], own[word >= 0]
            names, which = np.unique(word, return_inverse=True)
            yield pa.record_batch({"name": names.view(np.int64), "tokens": np.bincount(which, minlength=len(names)),
                                   "learned": np.bincount(which, own, len(names)).astype(np.int64)})
        release_memory()


def find_crowds(rows: DataFrame, least: int) -> Crowds:
    """The words and pairs with at least so many tokens; ``rows`` are (key, text, learned)."""
    def frequent(crowds: Crowds | None) -> tuple[np.ndarray, np.ndarray]:
        found = (rows.mapInArrow(lambda batches: _tally(batches, crowds), "name long, tokens long, learned long")
                 .groupBy("name").agg(F.sum("tokens").alias("tokens"), F.sum("learned").alias("learned"))
                 .where(F.col("tokens") >= least).select("name", "learned").collect())
        return np.array([row[0] for row in found], np.int64), np.array([row[1] for row in found], np.int64)

    words, word_counts = frequent(None)
    words = words.view(np.uint64)
    order = np.argsort(words)
    words, word_counts = words[order], word_counts[order]
    before = np.unique(np.append(words, START) & np.uint64((1 << 48) - 1))
    crowds = Crowds(words, word_counts, before, np.zeros(0, np.int64), np.zeros(0, np.int64))
    if not len(words):
        return crowds
    pairs, pair_counts = frequent(crowds)
    order = np.argsort(pairs)
    return crowds._replace(pairs=pairs[order], pair_counts=pair_counts[order])


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token and of the token before it, and the number of tokens of each text."""
    starts, ends, bounds = words(texts)
    hashes = slice_hashes(*words_in_a_row(texts, starts, ends))
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), np.diff(bounds))
    word, before = np.full(len(hashes) + len(texts), END), np.full(len(hashes) + len(texts), START)
    word[place] = before[place + 1] = hashes
    return word, before & np.uint64((1 << 48) - 1), np.diff(bounds) + 1


def _deal(batches: Iterator[pa.RecordBatch], parts: int, crowds: Crowds) -> Iterator[pa.RecordBatch]:
    """Cut texts into tokens and pack them by the partition of their word."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        first = last = 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for texts in chunks(batch.column(1)):
            held.append(_tokens(texts))
            last += len(texts)
            if last == len(batch) or sum(len(word) for word, _, _ in held) >= BATCH_TOKENS:
                number += 1
                yield pa.RecordBatch.from_pylist(_packed(batch.slice(first, last - first), held, number, parts, crowds), BLOCK)
                first, held = last, []
                release_memory()


def _packed(own: pa.RecordBatch, held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], number: int, parts: int,
            crowds: Crowds) -> list[dict]:
    word, before, count = map(np.concatenate, zip(*held))
    held.clear()
    owner = np.repeat(np.arange(len(own), dtype=np.uint16 if len(own) < 1 << 16 else np.uint32), count)
    blocks: list[dict] = []
    if len(crowds.pairs):
        pair = _places(crowds.pairs, crowds.pair(word, before))
        here = pair >= 0
        _add_texts(blocks, owner[here].astype(np.int64), np.array([number]), before[here],
                   crowds.word_counts[_places(crowds.words, word[here])], crowds.pair_counts[pair[here]],
                   parts, number % parts, crowds)
        word, before, owner = word[~here], before[~here], owner[~here]
    order = np.argsort(word)
    word, before, owner = word[order], before[order], owner[order]
    crowded = _places(crowds.words, word) >= 0
    spot = word.copy()
    spot[crowded] = mix(word[crowded] ^ mix(before[crowded]))
    part = (((spot >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
    if crowded.any():
        order = np.argsort(part, kind="stable")
        word, before, owner, part = word[order], before[order], owner[order], part[order]
    learned = np.packbits(own.column(2).to_numpy(zero_copy_only=False).astype(bool))
    ids = own.column(0)
    blocks.append(_block(TEXTS, number % parts, number, ids.fill_null(0).to_numpy().astype(np.int64),
                         np.packbits(ids.is_null().to_numpy(zero_copy_only=False))))
    cuts = [*_runs(part).tolist(), len(word)]
    for a, b in zip(cuts, cuts[1:]):
        first = _runs(word[a:b])
        names = np.stack([word[a:b][first], np.diff(np.append(first, b - a)).astype(np.uint64)])
        blocks.append(_block(TOKENS, int(part[a]), number, names.view(np.uint8).ravel(), _six_bytes(before[a:b]),
                             owner[a:b].view(np.uint8), learned))
    return blocks


def _add_texts(out: list[dict], owner: np.ndarray, numbers: np.ndarray, before: np.ndarray, c_word: np.ndarray,
               c_pair: np.ndarray, parts: int, part: int, crowds: Crowds) -> None:
    """Add the sums per text over tokens with these counts, and the backoffs they need."""
    if not len(owner):
        return
    texts, which = np.unique(owner, return_inverse=True)
    unseen = c_pair == 0
    log = lambda x: np.log10(np.maximum(x, 1))
    total = lambda x: np.bincount(which, x, len(texts))
    whole = np.stack([total(None), total(c_word > 0), *(total(c_pair == r) for r in range(1, DISCOUNTED + 1)),
                      total(unseen & (c_word > 0)), total(c_word == 0)], axis=1).astype(np.uint32)
    logs = np.stack([total(np.log10(c_word + 1)), total(log(c_pair) + unseen * log(c_word))], axis=1)
    cuts = [*_runs(texts >> 32).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        out.append(_block(SUMS, 0, int(numbers[texts[a] >> 32]), texts[a:b].astype(np.uint32), whole[a:b], logs[a:b]))
    ask = np.flatnonzero(unseen)
    crowded = _places(crowds.before, before[ask]) >= 0
    # All tasks know the weights after crowded words, so these backoffs can stay together.
    for some, to in ((ask[~crowded], None), (ask[crowded], part)):
        some = some[np.argsort(before[some])]
        if len(some):
            _by_context(out, BACKOFFS, parts, to, before[some], numbers[owner[some] >> 32][None, :],
                        (owner[some] & 0xFFFFFFFF)[None, :])


def _count(table: pa.Table, parts: int, crowds: Crowds) -> pa.Table:
    """Count the words and pairs of one partition; return sums per text, contexts and backoffs."""
    out, held = [], []
    for row in table.to_pylist():
        (held if row["kind"] == TOKENS else out).append(row)
    if not held:
        return pa.Table.from_pylist(out, BLOCK)
    word, owner, learned = [], [], []
    for i, row in enumerate(held):
        names = np.frombuffer(row["a"], np.uint64).reshape(2, -1)
        word.append(np.repeat(names[0], names[1].astype(np.int64)))
        own = np.frombuffer(row["c"], np.uint16 if len(row["c"]) * 3 == len(row["b"]) else np.uint32).astype(np.int64)
        learned.append(np.unpackbits(np.frombuffer(row["d"], np.uint8))[own])
        owner.append(own | i << 32)
    word, owner, learned = np.concatenate(word), np.concatenate(owner), np.concatenate(learned).astype(np.int64)
    before = np.concatenate([_from_six(row["b"]) for row in held])
    numbers = np.array([row["batch"] for row in held])
    order = np.lexsort((before, word))
    word, before, owner, learned = word[order], before[order], owner[order], learned[order]
    words_at, pairs_at = _runs(word), _runs(word, before)
    word_count, pair_count = np.add.reduceat(learned, words_at), np.add.reduceat(learned, pairs_at)
    crowd = _places(crowds.words, word[words_at])
    alone = word_count[crowd < 0]
    word_count[crowd >= 0] = crowds.word_counts[crowd[crowd >= 0]]
    of_pair = np.repeat(word_count, np.diff(np.append(np.searchsorted(pairs_at, words_at), len(pairs_at))))
    c_word = np.repeat(word_count, np.diff(np.append(words_at, len(word))))
    c_pair = np.repeat(pair_count, np.diff(np.append(pairs_at, len(word))))
    totals = np.concatenate([_of_words(alone), _of_pairs(pair_count)])
    out.append(_block(COUNTS, 0, 0, totals))
    _add_texts(out, owner, numbers, before, c_word, c_pair, parts, held[0]["part"], crowds)
    # What each word before needs for its backoff weight: how many pairs it began how often, and their words' counts.
    seen = np.flatnonzero(pair_count > 0)
    seen = seen[np.argsort(before[pairs_at[seen]])]
    context, count, weight = before[pairs_at[seen]], pair_count[seen], of_pair[seen]
    at = _runs(context)
    if len(at):
        begun = np.stack([np.add.reduceat(count == r, at, dtype=np.uint32) for r in range(1, DISCOUNTED + 1)])
        context, weight = context[at], np.add.reduceat(weight, at)[None, :]
        crowded = _places(crowds.before, context) >= 0
        for kind, some in ((CONTEXTS, ~crowded), (CROWDED, crowded)):
            if some.any():
                _by_context(out, kind, parts, None if kind == CONTEXTS else 0, context[some], begun[:, some], weight[:, some])
    return pa.Table.from_pylist(out, BLOCK)


def _of_words(counts: np.ndarray) -> np.ndarray:
    """Learned tokens, words seen, and words seen once."""
    return np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum()], np.int64)


def _of_pairs(counts: np.ndarray) -> np.ndarray:
    """How many pairs were seen once, twice and so on."""
    return np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].astype(np.int64)


def _by_context(out: list[dict], kind: int, parts: int, to: int | None, context: np.ndarray, *columns: np.ndarray) -> None:
    """Pack rows sorted by context for the partitions of their contexts, or all for partition ``to``."""
    if to is not None:
        out.append(_block(kind, to, 0, _six_bytes(context), *columns))
        return
    part = (((context >> np.uint64(16)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    cuts = [*_runs(part).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        out.append(_block(kind, int(part[a]), 0, _six_bytes(context[a:b]), *(c[:, a:b] for c in columns)))


def _weights(begun: np.ndarray, weight: np.ndarray, discounts: np.ndarray, mass: int) -> np.ndarray:
    """Logarithms of backoff weights, from the pairs begun 1 to 5 times and the counts of their second words."""
    return np.log10((1 + (np.arange(1, DISCOUNTED + 1) * (1 - discounts)) @ begun) / (1 - weight / mass))


def _crowded_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            begun = _unpack(row["b"], np.uint32).reshape(DISCOUNTED, -1).astype(np.int64)
            yield pa.record_batch([_from_six(row["a"]).astype(np.int64), *begun, _unpack(row["c"], np.int64)],
                                  ["context", *(f"n{r}" for r in range(1, DISCOUNTED + 1)), "weight"])


def _crowded_weights(counted: DataFrame, crowds: Crowds, discounts: np.ndarray, mass: int) -> np.ndarray:
    """Logarithms of the backoff weights after the words of ``crowds.before``."""
    names = [*(f"n{r}" for r in range(1, DISCOUNTED + 1)), "weight"]
    sums = np.zeros((DISCOUNTED + 1, len(crowds.before)), np.int64)
    for row in (counted.where(F.col("kind") == CROWDED)
                .mapInArrow(_crowded_contexts, ", ".join(f"{name} long" for name in ["context", *names]))
                .groupBy("context").agg(*(F.sum(name) for name in names)).collect()):
        sums[:, np.searchsorted(crowds.before, np.uint64(row[0]))] = row[1:]
    seen = crowds.pair_counts > 0
    first, second = np.divmod(crowds.pairs[seen], max(1, len(crowds.words)))
    np.add.at(sums[-1], first, crowds.word_counts[second])
    few = crowds.pair_counts[seen] <= DISCOUNTED
    np.add.at(sums, (crowds.pair_counts[seen][few] - 1, first[few]), 1)
    return _weights(sums[:-1], sums[-1], discounts, mass)


def _backoff(table: pa.Table, discounts: np.ndarray, mass: int, crowded: np.ndarray, crowded_weights: np.ndarray) -> pa.Table:
    """Sum the logarithms of the backoff weights that each text needs from this partition."""
    rows = table.to_pylist()
    known = [row for row in rows if row["kind"] == CONTEXTS]
    asked = [row for row in rows if row["kind"] == BACKOFFS]
    if not asked:
        return pa.Table.from_pylist([], BLOCK)
    context = np.concatenate([np.zeros(0, np.uint64), *(_from_six(row["a"]) for row in known)])
    begun = np.concatenate([np.zeros((DISCOUNTED, 0)), *(_unpack(row["b"], np.uint32).reshape(DISCOUNTED, -1) for row in known)], axis=1)
    weight = np.concatenate([np.zeros(0, np.int64), *(_unpack(row["c"], np.int64) for row in known)])
    context, which = np.unique(context, return_inverse=True)
    begun = np.stack([np.bincount(which, row, len(context)) for row in begun])
    value = _weights(begun, np.bincount(which, weight, len(context)), discounts, mass)
    want = np.concatenate([_from_six(row["a"]) for row in asked])
    batch, text = (np.concatenate([_unpack(row[name], np.int64) for row in asked]) for name in "bc")
    gain = np.zeros(len(want))  # after an unknown word the weight is 1
    for known, values in ((context, value), (crowded, crowded_weights)):
        at = _places(known, want)
        gain[at >= 0] = values[at[at >= 0]]
    order = np.lexsort((text, batch))
    batch, text, gain = batch[order], text[order], gain[order]
    first = _runs(batch, text)
    batch, text, gain = batch[first], text[first], np.add.reduceat(gain, first)
    cuts = [*_runs(batch).tolist(), len(batch)]
    return pa.Table.from_pylist([_block(BACKOFFS, 0, int(batch[a]), text[a:b].astype(np.uint32), gain[a:b])
                                 for a, b in zip(cuts, cuts[1:])], BLOCK)


def _finish(table: pa.Table, discounts: np.ndarray, totals: np.ndarray, names: list[str]) -> pa.Table:
    """Scores of one batch of texts from their sums."""
    rows = table.to_pylist()
    own = next(row for row in rows if row["kind"] == TEXTS)
    ids = _unpack(own["a"], np.int64)
    whole, logs, weights = np.zeros((len(ids), WHOLE), np.int64), np.zeros((len(ids), 2)), np.zeros(len(ids))
    for row in rows:
        if row["kind"] == SUMS:
            at = _unpack(row["a"], np.uint32)
            whole[at] += _unpack(row["b"], np.uint32).reshape(-1, WHOLE)
            logs[at] += _unpack(row["c"], np.float64).reshape(-1, 2)
        elif row["kind"] == BACKOFFS:
            weights[_unpack(row["a"], np.uint32)] += _unpack(row["b"], np.float64)
    tokens, distinct, once = totals[:3]
    mass = tokens + max(once, 1)
    # Each text's words and its end stand after its start and words, and as many texts end as start:
    # so the counts of the words before are those of the words themselves.
    score = (logs[:, 1] + weights - logs[:, 0] + whole[:, 2:2 + DISCOUNTED] @ np.log10(discounts)
             - whole[:, -2] * np.log10(mass) + whole[:, -1] * np.log10(max(once, 1) / mass))
    null = np.unpackbits(np.frombuffer(own["b"], np.uint8))[:len(ids)].astype(bool)
    return pa.table([pa.array(ids, mask=null), whole[:, 0], whole[:, 1], np.full(len(ids), tokens),
                     logs[:, 0] - whole[:, 0] * np.log10(tokens + distinct + 1), score], names)


def good_turing(pairs: np.ndarray) -> np.ndarray:
    """Discounts for counts 1 to 5 from the numbers of pairs seen 1 to 6 times.

    Where these are too few for the estimate to lie between 0 and 1, a count r
    is discounted by r / (r + 1).
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        far = (DISCOUNTED + 1) * pairs[DISCOUNTED] / pairs[0]
        found = ((r + 1) * pairs[1:] / (r * pairs[:-1]) - far) / (1 - far)
    return np.where((found > 0) & (found < 1), found, r / (r + 1))


def _lean(step: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``step`` for applyInArrow, followed by the release of its memory."""
    def run(table: pa.Table) -> pa.Table:
        result = step(table)
        release_memory()
        return result

    return run


def score_texts(texts: DataFrame, learned: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from the rows whose boolean column ``learned`` is true and
    scores all rows.  Tokens are lower-cased words and one end per text, so a
    null or empty text has one token.  ``score`` is the log10 probability of
    the text, ``base_score`` that of a unigram model with one added to every
    count.  Repeated and null keys give one row each.
    """
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(4, -(-size // PART_BYTES))
    rows = texts.select(F.col(key).cast("long"), F.col(text), F.coalesce(F.col(learned), F.lit(False)))
    crowds = find_crowds(rows, CROWD)
    dealt = rows.mapInArrow(lambda batches: _deal(batches, parts, crowds), BLOCK_SQL)
    counted = stored(dealt.repartition(parts, "part").groupBy("part").applyInArrow(_lean(lambda table: _count(table, parts, crowds)), BLOCK_SQL),
                     "word-counts")
    # One row of totals per partition.
    totals = sum((_unpack(row[0], np.int64) for row in counted.where(F.col("kind") == COUNTS).select("a").toLocalIterator()),
                 np.concatenate([_of_words(crowds.word_counts), _of_pairs(crowds.pair_counts)]))
    discounts, mass = good_turing(totals[3:]), int(totals[0] + max(totals[2], 1))
    weights = _crowded_weights(counted, crowds, discounts, mass)
    backoffs = (counted.where(F.col("kind").isin(CONTEXTS, BACKOFFS)).groupBy("part")
                .applyInArrow(_lean(lambda table: _backoff(table, discounts, mass, crowds.before, weights)), BLOCK_SQL))
    names = [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return (counted.where(F.col("kind").isin(TEXTS, SUMS)).unionByName(backoffs).groupBy("batch")
            .applyInArrow(_lean(lambda table: _finish(table, discounts, totals, names)),
                          f"`{key}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
