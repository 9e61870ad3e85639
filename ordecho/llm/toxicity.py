"""Toxicity of texts, by a support vector machine on a subsequence string kernel.

Two words are alike when they share subsequences of three characters, also
with other characters between them, the less the wider the gaps.  So a word
with inserted, replaced or appended characters stays close to the insult it
was made from.  One-letter words in a row are read as one word, so blanks between
an insult's letters do not hide it.  The machine sees words through their kernel values with a few
landmark words (the Nyström map) and learns from labelled sentences: a word
counts as toxic when it is spread over sentences of toxic texts and much rarer
in those of clean ones.

The kernel has finitely many features, so the decision function collapses into
one weight per subsequence: scoring a text is a table lookup per subsequence.
A text's score comes from its most toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import stored
from .textbytes import WHITE_SPACE, Texts, byte_table, chunks, spread, words

# Bounds of what fitting reads.
CLEAN_TEXTS, TOXIC_TEXTS = 4000, 2000
WORDS = 12_000
LANDMARKS = 400
SPAN = 5
GAP_DECAY = 0.6
TOP_WORDS = 3
FLOOR = -1.5
# A toxic word is at least so many times as frequent in toxic sentences as in clean ones.
TOXIC_RATE = 4

_PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum() and b not in WHITE_SPACE))
# Codes 1-26 letters, 27-36 digits, 37-62 bytes of other characters, 63 the edges of a word.
_EDGE = 63
_CODES = np.zeros(256, np.int32)
for _b in range(256):
    _CODES[_b] = (_b - 96 if 97 <= _b <= 122 else _b - 64 if 65 <= _b <= 90 else _b - 21 if 48 <= _b <= 57
                  else 37 + _b % 26 if _b >= 128 else 0)
# Bytes of a character, by its first byte.
_CHARACTER = np.array([1 if b < 0xC0 else 2 if b < 0xE0 else 3 if b < 0xF0 else 4 for b in range(256)])
_SHAPES = [(a, b, GAP_DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def _coded(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words with an edge mark on both sides, word starts and lengths, and words before each text."""
    keep = ~_PUNCTUATION[texts.data]
    bounds = np.concatenate([[0], np.cumsum(keep)])[texts.bounds]
    texts = Texts(texts.data[keep], bounds)
    starts, ends, per_text = words(texts)
    sizes = ends - starts
    letter = sizes == _CHARACTER[texts.data[starts]]
    opens = np.ones(len(starts), bool)
    opens[1:] = ~(letter[1:] & letter[:-1])
    opens[per_text[:-1][per_text[:-1] < len(starts)]] = True
    number = np.cumsum(opens)
    lengths = np.bincount(number, sizes, int(opens.sum()) + 1)[1:].astype(np.int64) + 2
    to = np.cumsum(lengths) - lengths
    codes = np.full(int(lengths.sum()), _EDGE, np.int32)
    codes[spread(np.cumsum(sizes) - sizes + 2 * number - 1, sizes)] = _CODES[texts.data[spread(starts, sizes)]]
    return codes, to, lengths, np.concatenate([[0], number])[per_text]


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Size of a word's feature vector if no subsequence repeats."""
    total = sum(decay ** 2 * np.maximum(lengths - b, 0) for _, b, decay in _SHAPES)
    return np.sqrt(np.maximum(total, 1.0))


def _subsequences(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
    """For each shape of gaps: where its subsequences start, their numbers and their weight."""
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
    for a, b, decay in _SHAPES:
        at = np.flatnonzero(left > b)
        yield at, codes[at] << 12 | codes[at + a] << 6 | codes[at + b], decay


class Basis:
    """Kernel values of words with a few landmark words."""

    def __init__(self, landmarks: list[str]):
        codes, starts, lengths, _ = _coded(next(chunks(pa.array(landmarks), 1 << 40)))
        self.numbers = np.unique(np.concatenate([number for _, number, _ in _subsequences(codes, starts, lengths)]))
        self.rows = self.features(landmarks)

    def features(self, texts: list[str]) -> np.ndarray:
        """Normalised features of words, one row each, for the landmarks' subsequences only."""
        codes, starts, lengths, _ = _coded(next(chunks(pa.array(texts), 1 << 40)))
        owner = np.repeat(np.arange(len(starts)), lengths)
        rows = np.zeros((len(texts), len(self.numbers)))
        for at, number, decay in _subsequences(codes, starts, lengths):
            column = np.searchsorted(self.numbers, number)
            known = self.numbers[np.minimum(column, len(self.numbers) - 1)] == number
            np.add.at(rows, (owner[at[known]], column[known]), decay)
        return rows / _norms(lengths)[:, None]

    def kernel(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([self.features(texts[i:i + 500]) @ self.rows.T for i in range(0, len(texts), 500)])


class Model(NamedTuple):
    """Weight of each subsequence, and the weights of the most toxic words and a constant."""

    weights: np.ndarray
    bias: float
    top: np.ndarray


def word_scores(texts: Texts, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """Decision value of every word, and the number of words before each text."""
    codes, starts, lengths, per_text = _coded(texts)
    if not len(starts):
        return np.zeros(0), per_text
    total = np.zeros(len(codes) + 1, np.float32)
    for at, number, decay in _subsequences(codes, starts, lengths):
        total[at] += decay * weights[number]
    return np.add.reduceat(total[:-1], starts) / _norms(lengths) + bias, per_text


def top_scores(texts: Texts, weights: np.ndarray, bias: float) -> np.ndarray:
    """The highest decision values of each text; ``FLOOR`` where it has fewer words above it."""
    scores, per_text = word_scores(texts, weights, bias)
    out = np.full((len(texts), TOP_WORDS), FLOOR)
    high = np.flatnonzero(scores > FLOOR)
    text = np.searchsorted(per_text, high, side="right") - 1
    order = np.lexsort((-scores[high], text))
    high, text = high[order], text[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    first = rank < TOP_WORDS
    out[text[first], rank[first]] = scores[high[first]]
    return out


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-5, steps: int = 30) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last column of x is the constant."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(steps):
        inside = y * (x @ w) < 1
        xs, ws = x[inside], weight[inside]
        new = np.linalg.solve((xs * ws[:, None]).T @ xs + ridge, xs.T @ (ws * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_sample(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    clean: int, toxic: int) -> DataFrame:
    """(text, toxic) of at most so many clean and toxic texts, chosen by a hash of the key.

    The chosen keys are few by that bound, so they are sent to the scan of the texts.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("toxic"))
    chosen = [known.where(F.col("toxic") == value).orderBy(F.xxhash64(key), key).limit(most)
              for value, most in ((0, clean), (1, toxic))]
    return (texts.select(key, F.col(text).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), key).select("text", "toxic"))


def _words_of_sentences(sample: DataFrame) -> DataFrame:
    """(word, toxic, clean): after how many different words each word stands, in sentences of either label.

    Copies of a text repeat a word in one place; an insult turns up anywhere.
    """
    plain = F.regexp_replace(F.lower("sentence"), r"\p{Punct}", "")
    pairs = (sample.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"), "toxic")
             .select(F.filter(F.split(plain, r"\s+"), lambda w: w != "").alias("w"), "toxic")
             .select(F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before")))
                     .alias("pair"), "toxic").select("pair.*", "toxic")
             .where(F.length("word").between(3, 40)).groupBy("word", "before")
             .agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean")))
    return pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _toxic_words(counted: DataFrame, words: int, toxic: int, clean: int) -> tuple[DataFrame, DataFrame]:
    """The rows of toxic words and those of clean words; words that may be either are in neither.

    A few clean sentences with an insult, quoted or wrongly labelled, leave it toxic.
    """
    often = F.col("toxic") * clean >= F.col("clean") * toxic * TOXIC_RATE
    # So much oftener in toxic sentences only that chance would hardly do it to any word (Chernoff's bound).
    chance, total = toxic / (toxic + clean), F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / total / chance)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / total / (1 - chance))).otherwise(0))
    return (counted.where(often & (F.col("toxic") >= 3) & (surprise >= float(np.log(words)))),
            counted.where(~often & (F.col("clean") > 0)))


def _machine(toxic: list[str], clean: list[str]) -> tuple[np.ndarray, float]:
    """Weights of all subsequences and a constant, from toxic and clean words."""
    spaced = toxic[::max(1, len(toxic) // (LANDMARKS * 3 // 4))][:LANDMARKS * 3 // 4]
    basis = Basis(spaced + clean[:LANDMARKS - len(spaced)])
    values, vectors = np.linalg.eigh(basis.rows @ basis.rows.T)
    real = values > 1e-6
    root = vectors[:, real] / np.sqrt(values[real])
    y = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    x = np.hstack([basis.kernel(toxic + clean) @ root, np.ones((len(y), 1))])
    w = _svm(x, y, np.where(y > 0, 0.5 / len(toxic), 0.5 / len(clean)))
    weights = np.zeros(1 << 18, np.float32)
    weights[basis.numbers] = basis.rows.T @ (root @ w[:-1])
    return weights, float(w[-1])


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        clean_texts: int = CLEAN_TEXTS, toxic_texts: int = TOXIC_TEXTS) -> Model:
    """Learn from labelled texts; ``labels`` holds ``key`` and ``label`` (0 or 1; others are ignored).

    Reads at most ``clean_texts`` and ``toxic_texts`` texts and brings at most
    ``WORDS`` words to the driver at a time.  Without examples of both labels
    every text scores near 0.
    """
    sample = stored(labelled_sample(texts, labels, key, text, label, clean_texts, toxic_texts), "labelled-texts")
    counted = stored(_words_of_sentences(sample), "sentence-words")
    total = counted.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    zero = Model(np.zeros(1 << 18, np.float32), FLOOR, np.array([0.0] * TOP_WORDS + [-5.0]))
    if not total[0] or not total[1] or not total[2]:
        return zero
    known_toxic, known_clean = _toxic_words(counted, *total)
    toxic = [row["word"] for row in known_toxic.orderBy(F.desc("toxic"), "word").limit(WORDS).collect()]
    clean = [row["word"] for row in known_clean.orderBy(F.desc("clean"), "word").limit(WORDS // 4).collect()]
    clean += [row["word"] for row in known_clean.orderBy(F.xxhash64("word")).limit(WORDS // 4).collect()]
    if not toxic or not clean:
        return zero
    weights, bias = _machine(toxic, clean)
    # Once more with the clean words that came closest to toxic ones.
    near = known_clean.withColumn("score", _top_udf(sample, Model(weights, bias, np.zeros(0)))(F.col("word"))[0])
    clean += [row["word"] for row in near.orderBy(F.desc("score"), "word").limit(WORDS // 2).collect()]
    weights, bias = _machine(toxic, clean)
    rows = (sample.withColumn("top", _top_udf(sample, Model(weights, bias, np.zeros(0)))(F.col("text")))
            .select("top", "toxic").collect())
    x = np.array([[*row["top"], 1.0] for row in rows])
    return Model(weights, bias, _logistic(x, np.array([row["toxic"] for row in rows], float)))


def _top_udf(texts: DataFrame, model: Model):
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [top_scores(part, shared.value.weights, shared.value.bias) for part in chunks(batch)]
            yield pa.array(list(np.concatenate([np.zeros((0, TOP_WORDS)), *parts])), pa.list_(pa.float64()))

    return run


def with_toxicity(texts: DataFrame, model: Model, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the column ``score``: the probability, from 0 to 1, that a text is toxic.

    All other columns stay; a column already called ``score`` is replaced.
    Null and empty texts get the score of a text without any toxic word.
    """
    top = texts.withColumn("_top", _top_udf(texts, model)(F.col(text)))
    total = sum((F.col("_top")[i] * float(w) for i, w in enumerate(model.top[:-1])), F.lit(float(model.top[-1])))
    return top.withColumn(score, 1 / (1 + F.exp(-total))).drop("_top")
