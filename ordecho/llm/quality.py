"""Quality rules over whole texts, applied as a short-circuit cascade.

Each rule rejects texts by one measure.  A text is kept when no rule rejects
it, whatever the order of the rules, so the order is free to serve speed: on a
sample, each rule's cost and rejection rate are measured, and rules run from
the highest rejection per cost to the lowest.  A rule only sees the texts that
all rules before it let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .textbytes import WHITE_SPACE, Texts, byte_table, chunks, mix, slice_hashes, spread, words

SYMBOLS = b"#*$%&|<>"
SAMPLE_TEXTS = 2000

_SYMBOL, _WORD_BYTE = byte_table(SYMBOLS), ~byte_table(WHITE_SPACE)
_SHOUT = byte_table(b"!")
_UPPER, _LOWER = byte_table(bytes(range(65, 91))), byte_table(bytes(range(97, 123)))


def _count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of True flags between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _first_copies(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each key, the index of its first copy with the same owner."""
    _, first, which = np.unique(mix(keys + mix(owner.astype(np.uint64))), return_index=True, return_inverse=True)
    return first[which]


def n_words(texts: Texts) -> np.ndarray:
    return np.diff(words(texts)[2])


def word_chars(texts: Texts) -> np.ndarray:
    """Code points inside words."""
    return _count(_WORD_BYTE[texts.data] & ((texts.data & 0xC0) != 0x80), texts.bounds)


def n_symbols(texts: Texts) -> np.ndarray:
    return _count(_SYMBOL[texts.data], texts.bounds)


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text (by 64-bit hash)."""
    size = len(texts.data)
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    starts = starts[starts < size]
    ends = np.append(starts[1:], size)
    ends = ends - (texts.data[ends - 1] == 10) if size else ends
    inside = np.concatenate([[0], np.cumsum(_WORD_BYTE[texts.data])])
    filled = inside[ends] > inside[starts]
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(texts.bounds, starts, side="right") - 1
    first = _first_copies(slice_hashes(texts.data, starts, ends), owner)
    return np.bincount(owner[first != np.arange(len(first))], minlength=len(texts))


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words inside a window of three words that occurs twice or more in its text.

    The first occurrence counts too.  Windows are compared by 64-bit hash.
    """
    starts, ends, bounds = words(texts)
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) > 2:
        h = slice_hashes(texts.data, starts, ends)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        at = np.flatnonzero(owner[2:] == owner[:-2])
        first = _first_copies(mix(mix(h[at]) + h[at + 1]) + h[at + 2], owner[at])
        repeated = np.bincount(first, minlength=len(at))[first] > 1
        covered[at[repeated]] += 1
        covered[at[repeated] + 3] -= 1
    return _count(np.cumsum(covered)[:-1] > 0, bounds)


def n_shouts(texts: Texts) -> np.ndarray:
    """Exclamation marks."""
    return _count(_SHOUT[texts.data], texts.bounds)


def n_upper(texts: Texts) -> np.ndarray:
    """Letters A-Z."""
    return _count(_UPPER[texts.data], texts.bounds)


def n_lower(texts: Texts) -> np.ndarray:
    """Letters a-z."""
    return _count(_LOWER[texts.data], texts.bounds)


def n_lines(texts: Texts) -> np.ndarray:
    return _count(texts.data == 10, texts.bounds) + 1


MEASURES = {f.__name__: f for f in (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
                                    n_shouts, n_upper, n_lower, n_lines)}


class Measured:
    """Texts with their measures, each computed when first asked for."""

    def __init__(self, texts: Texts, known: dict[str, np.ndarray] | None = None):
        self.texts, self.known = texts, known or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = MEASURES[name](self.texts)
        return self.known[name]

    def where(self, keep: np.ndarray) -> Measured:
        """Only the texts marked in ``keep``, with what is known of them."""
        lengths = np.diff(self.texts.bounds)[keep]
        data = self.texts.data[spread(self.texts.bounds[:-1][keep], lengths)]
        return Measured(Texts(data, np.concatenate([[0], np.cumsum(lengths)])),
                        {name: values[keep] for name, values in self.known.items()})


class Rule(NamedTuple):
    """Rejects the texts for which ``rejects(measured)`` is True."""

    name: str
    rejects: Callable[[Measured], np.ndarray]


RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbol_ridden", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("shouting", lambda m: 10 * m["n_shouts"] > m["n_words"]),
    Rule("upper_case", lambda m: m["n_upper"] > m["n_lower"] + 50),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] >= 5) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
    Rule("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
)


def passes(measured: Measured, rules: Sequence[Rule]) -> np.ndarray:
    """Whether each text passes all rules; a rule runs only on what passed before it."""
    kept = np.zeros(len(measured.texts), bool)
    alive = np.arange(len(kept))
    for rule in rules:
        keep = ~rule.rejects(measured)
        if not keep.all():
            alive, measured = alive[keep], measured.where(keep)
    kept[alive] = True
    return kept


def order_rules(texts: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                sample: int = SAMPLE_TEXTS) -> list[Rule]:
    """Rules by rejections per second, highest first, as measured on about ``sample`` texts.

    The tasks that hold the sample time the rules; only one sum per rule comes
    back.  With no texts to sample the given order stays.
    """
    total = texts.count()
    if not total:
        return list(rules)

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0)):
                for i, rule in enumerate(rules):
                    start = time.perf_counter()
                    rejected = int(rule.rejects(Measured(part)).sum())
                    yield pa.record_batch({"rule": [i], "rejected": [rejected], "seconds": [time.perf_counter() - start]})

    rows = (texts.select(text).sample(min(1.0, sample / total), seed=1)
            .mapInArrow(timed, "rule long, rejected long, seconds double")
            .groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect())
    gain = {i: rejected / max(seconds, 1e-9) for i, rejected, seconds in rows}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def assess(texts: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", kept: str = "kept",
           measures: Sequence[str] = ()) -> DataFrame:
    """Add the boolean column ``kept`` (no rule rejects the text) and the named measures.

    All other columns stay; columns with the added names are replaced.  A null
    text is judged as an empty one and has measures of 0.  Measures asked for
    are computed for every text; without them the cascade computes no more
    than it needs.
    """
    rules = tuple(rules)

    @arrow_udf("struct<" + "".join(f"{name}: bigint, " for name in measures) + "kept: boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in measures] + [[np.zeros(0, bool)]]
            for part in chunks(batch):
                measured = Measured(part)
                for column, name in zip(parts, measures):
                    column.append(measured[name].astype(np.int64))
                parts[-1].append(passes(measured, rules))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(p)) for p in parts], [*measures, "kept"])

    found = texts.withColumn("_assessed", run(F.col(text)))
    return found.withColumns({name: F.col(f"_assessed.{name}") for name in measures}
                             | {kept: F.col("_assessed.kept")}).drop("_assessed")
