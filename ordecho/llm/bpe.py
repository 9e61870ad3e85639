"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the usual pattern for byte-level vocabularies

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and each pre-token is encoded on its own, in two tiers.  A minimal perfect
hash finds those that are vocabulary entries as a whole; the rest are merged
from single bytes, always the pair of lowest rank first, with a heap over a
linked list of pieces.  Ids are kept packed, as little-endian unsigned 32-bit
integers in one binary value per text: the layout training shards use.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .perfect_hash import MinimalPerfectHash
from .textbytes import Texts, binary_column, chunks, equal_slices, slice_hashes, spread

MERGED_KEPT = 250_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    table = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return table


def pre_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start byte of every pre-token, then the end of the data; and the number before each text.

    The data must be valid UTF-8.
    """
    data, bounds = texts
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    size = len(points)
    if not size:
        return np.zeros(1, np.int64), np.zeros(len(bounds), np.int64)
    edge = np.zeros(size + 1, bool)
    edge[np.searchsorted(lead, bounds)] = True
    kind = _classes()[points]
    cut = edge.copy()
    cut[1:-1] |= kind[1:] != kind[:-1]
    # White space before a word: the last character is split off; a blank joins the word.
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edge[1:-1])
    cut[last] = True
    cut[last[points[last] == 32] + 1] = False
    # Contractions: a lone apostrophe that no blank joined, and the letters of its ending.
    quote = np.flatnonzero((points[:-1] == ord("'")) & cut[:-2] & (kind[1:] == _LETTER) & ~edge[1:-1])
    one = quote[np.isin(points[quote + 1], [ord(c) for c in "stmd"])]
    quote = quote[(quote + 2 < size)]
    quote = quote[~edge[quote + 2]]
    pair = points[quote + 1].astype(np.int64) << 32 | points[quote + 2]
    two = quote[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    cut[one + 1] = cut[two + 1] = False
    cut[one + 2] = cut[two + 3] = True
    starts = np.append(lead[np.flatnonzero(cut[:-1])], len(data))
    return starts, np.searchsorted(starts[:-1], bounds)


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a byte string: pairs of neighbours merge, the lowest rank first, leftmost on ties.

    Pieces are linked by their start bytes.  ``pair[i]`` is the rank of the
    piece at i joined with the next one, or -1; a heap entry whose rank is no
    longer that of its piece is stale.
    """
    size, rank_of = len(word), ranks.get
    after, before = list(range(1, size + 1)), list(range(-1, size))
    pair = [rank_of(word[i:i + 2], -1) for i in range(size - 1)]
    pair.append(-1)
    heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        start = entry & 0xFFFFFFFF
        if pair[start] != entry >> 32:
            continue
        middle = after[start]
        end = after[start] = after[middle]
        before[end] = start
        pair[start] = pair[middle] = -1
        if end < size:
            rank = pair[start] = rank_of(word[start:after[end]], -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | start)
        if start:
            left = before[start]
            rank = pair[left] = rank_of(word[left:end], -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | left)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


class Vocabulary:
    """Byte strings with their ranks, which are also their ids.

    Every single byte must be an entry, so every text can be encoded.
    """

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        self.ranks = ranks
        entries = sorted(ranks, key=ranks.__getitem__)
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[[ranks[e] for e in entries]] = [len(e) for e in entries]
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        ids = np.flatnonzero(lengths)
        keys = slice_hashes(self.data, self.starts[ids], self.starts[ids] + lengths[ids])
        self.hash = MinimalPerfectHash(keys)
        self.id_at = np.zeros(len(ids), np.int64)
        self.key_at = np.zeros(len(ids), np.uint64)
        slots = self.hash.slots(keys)
        self.id_at[slots], self.key_at[slots] = ids, keys
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_recent": {}, "_older": {}}

    def _merge(self, word: bytes) -> bytes:
        """Packed ids of a pre-token.  Those used lately are kept, in two generations."""
        ids = self._recent.get(word)
        if ids is None:
            ids = self._older.get(word) or np.array(merge(word, self.ranks), np.uint32).tobytes()
            if len(self._recent) >= MERGED_KEPT:
                self._recent, self._older = {}, self._recent
            if len(word) <= 64:
                self._recent[word] = ids
        return ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's ids."""
        data = texts.data
        cuts, per_text = pre_tokens(texts)
        starts, lengths = cuts[:-1], np.diff(cuts)
        keys = slice_hashes(data, starts, cuts[1:])
        slots = self.hash.slots(keys)
        ids = self.id_at[slots]
        whole = (self.key_at[slots] == keys) & (self.lengths[ids] == lengths)
        at = np.flatnonzero(whole)
        whole[at] = equal_slices(data, starts[at], self.data, self.starts[ids[at]], lengths[at])
        # Every distinct pre-token outside the vocabulary is merged once.
        rest = np.flatnonzero(~whole)
        _, first, which = np.unique(keys[rest], return_index=True, return_inverse=True)
        first = rest[first]
        same = lengths[rest] == lengths[first[which]]
        same[same] = equal_slices(data, starts[rest[same]], data, starts[first[which[same]]], lengths[rest[same]])
        odd = np.flatnonzero(~same)  # equal hashes of different bytes
        which[odd] = len(first) + np.arange(len(odd))
        first = np.concatenate([first, rest[odd]])
        raw = data.tobytes()
        merged = [self._merge(raw[a:b]) for a, b in zip(starts[first].tolist(), cuts[first + 1].tolist())]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        counts = np.ones(len(starts), np.int64)
        counts[rest] = sizes[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(int(before[-1]), np.uint32)
        out[before[:-1][whole]] = ids[whole]
        if merged:
            flat = np.frombuffer(b"".join(merged), np.uint32)
            out[spread(before[rest], sizes[which])] = flat[spread((np.cumsum(sizes) - sizes)[which], sizes[which])]
        return out, before[per_text]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and the bounds of each id's bytes."""
        if len(ids) and (int(ids.max()) >= len(self.lengths) or not self.lengths[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        lengths = self.lengths[ids]
        return self.data[spread(self.starts[ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file on the driver's disk: per line a base64 byte string and its rank."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})


def _mapped(spark: SparkSession, vocabulary: Vocabulary,
            step: Callable[[Vocabulary, Texts], tuple[np.ndarray, np.ndarray]]):
    shared = spark.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [binary_column(*step(shared.value, texts)) for texts in chunks(batch, 1 << 20)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return run


def _packed(vocabulary: Vocabulary, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = vocabulary.encode(texts)
    return ids.astype("<u4").view(np.uint8), bounds * 4


def _unpacked(vocabulary: Vocabulary, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    if len(texts.data) % 4 or (texts.bounds % 4).any():
        raise ValueError("packed ids take four bytes each")
    data, bounds = vocabulary.decode(np.frombuffer(texts.data.tobytes(), "<u4"))
    return data, bounds[texts.bounds // 4]


def encode(texts: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` with the packed token ids of each text.

    All other columns stay; a column already called ``ids`` is replaced.  Null
    and empty texts have no ids (an empty value, not null).  Text that is not
    valid UTF-8 fails.
    """
    return texts.withColumn(ids, _mapped(texts.sparkSession, vocabulary, _packed)(F.col(text)))


def decode(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the column ``data`` with the bytes that packed ids stand for; null ids give no bytes.

    Ids outside the vocabulary fail.
    """
    return tokens.withColumn(data, _mapped(tokens.sparkSession, vocabulary, _unpacked)(F.col(ids)))


def token_count(ids: str = "token_ids") -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(F.col(ids)) / 4).cast("long")
