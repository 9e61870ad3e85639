"""Main text of web pages, by a recurrent labeller of text blocks.

A bidirectional LSTM reads the blocks of a page in order, each as a vector of
its tag path, its hashed words and its length and links, and decides for every
block whether it belongs to the article.  Since it reads from both ends, a
block is judged by all that stands before and after it.

The labeller learns from generated pages, whose layouts mix the usual
containers, class names and habits of web pages, so their labels are exact.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .html_blocks import Block, blocks
from .textbytes import chunks, slice_hashes, words

PATH_SLOTS, WORD_SLOTS, HIDDEN = 128, 16, 12
INPUT = PATH_SLOTS + WORD_SLOTS + 4
TRAINING_PAGES = 2500
CELLS = 20_000

ARTICLE = ("article", "main", "div class='content'", "div class='post'", "div class='entry-content'", "div id='main'",
           "div class='article-body'", "div class='story'", "section class='text'", "div role='main'")
CHROME = ("nav", "header", "footer", "aside", "form", "div class='menu'", "div class='nav'", "div class='navigation'",
          "div class='sidebar'", "div class='ad'", "div class='ads'", "div class='advert'", "div class='advertisement'",
          "div class='banner'", "div class='cookie-notice'", "div class='notice'", "div class='cookie'", "div class='comments'",
          "section class='comments'", "div id='comments'", "div class='comment'", "div class='related'", "div class='share'",
          "div class='social'", "div class='promo'", "div class='popup'", "div class='newsletter'", "div class='breadcrumb'",
          "div class='login'", "div class='widget'", "div class='header'", "div class='footer'", "div id='footer'",
          "div class='sponsored'", "div class='consent'", "div class='subscribe'", "ul class='menu'", "div class='copyright'")


@lru_cache(maxsize=50_000)
def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    """Path names hashed into slots; names near the text count most."""
    row = np.zeros(PATH_SLOTS, np.float32)
    for up, name in enumerate(reversed(path)):
        row[zlib.crc32(name.encode()) % PATH_SLOTS] += 0.9 ** up
    return row


def vectors(found: list[Block]) -> np.ndarray:
    """One input row per block."""
    out = np.zeros((len(found), INPUT), np.float32)
    if not found:
        return out
    out[:, :PATH_SLOTS] = [_path_slots(block.path) for block in found]
    texts = next(chunks(pa.array([block.text for block in found], pa.large_string()), 1 << 40))
    starts, ends, bounds = words(texts)
    count = np.diff(bounds)
    slots = (slice_hashes(texts.data, starts, ends) % np.uint64(WORD_SLOTS)).astype(np.int64)
    slots += np.repeat(np.arange(len(found)), count) * WORD_SLOTS
    hashed = np.bincount(slots, minlength=len(found) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    out[:, PATH_SLOTS:-4] = hashed / np.maximum(count, 1)[:, None]
    lengths = np.array([len(block.text) for block in found])
    out[:, -4] = np.log1p(lengths) / 8
    out[:, -3] = [block.linked / len(block.text) for block in found]
    out[:, -2] = np.minimum(count, 10) / 10
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states of an LSTM over x (steps, pages, inputs)."""
    steps, pages, _ = x.shape
    given = (x.reshape(-1, x.shape[2]) @ w).reshape(steps, pages, -1)
    h = c = np.zeros((pages, HIDDEN), np.float32)
    out = np.empty((steps, pages, HIDDEN), np.float32)
    for t in range(steps):
        z = given[t] + h @ u
        gate, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
        before = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = out[t] = o * squashed
        if trace is not None:
            trace.append((i, f, o, new, squashed, *before))
    return out


def _learn(x: np.ndarray, u: np.ndarray, trace: list, dout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights."""
    dw, du = np.zeros((x.shape[2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, new, squashed, c, h = trace[t]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - new ** 2)], axis=1)
        dw += x[t].T @ dz
        du += h.T @ dz
        dh, dc = dz @ u.T, dc * f
    return dw, du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, the same turned round, and where each turned block stood."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), INPUT), np.float32)
    turned = np.zeros_like(x)
    place = np.tile(np.arange(steps)[:, None], (1, len(pages)))
    for k, page in enumerate(pages):
        x[:len(page), k], turned[:len(page), k] = page, page[::-1]
        place[:len(page), k] = np.arange(len(page))[::-1]
    return x, turned, place


Weights = list[np.ndarray]


def label(pages: list[np.ndarray], weights: Weights) -> list[np.ndarray]:
    """For every page, which of its blocks belong to the article."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = [k for k in sorted(range(len(pages)), key=lambda k: len(pages[k])) if len(pages[k])]
    while order:
        size = max(1, CELLS // len(pages[order[-1]]))
        now, order = order[-size:], order[:-size]
        x, turned, place = _padded([pages[k] for k in now])
        w1, u1, w2, u2, v = weights
        back = np.take_along_axis(_read(turned, w2, u2), place[:, :, None], axis=0)
        score = np.concatenate([_read(x, w1, u1), back, x], axis=2) @ v
        for j, k in enumerate(now):
            out[k] = score[:len(pages[k]), j] > 0
    return out


def made_up_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page in invented words and the label of each of its blocks; for training only."""
    def text(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("aeinorstlhdu", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))

    html, labels = [], []

    def add(block: str, inside: bool) -> None:
        html.append(block)
        labels.append(inside)

    def chrome() -> None:
        kind = rng.choice(CHROME[:5] if rng.random() < 0.3 else CHROME)
        html.append(f"<{kind}>")
        style = rng.random()
        for _ in range(rng.choice((1, 1, 2, 4, 8))):
            if style < 0.4:
                add(f"<li><a href='/'>{text(1, 4)}</a></li>", False)
            elif style < 0.7:
                add(f"<p>{text(3, 60)}</p>", False)
            else:
                add(f"<div>{text(2, 25)}</div>", False)
        html.append(f"</{kind.split()[0]}>")

    for _ in range(rng.randint(0, 4)):
        chrome()
    wrapped = rng.random() < 0.3
    if wrapped:
        html.append(rng.choice(("<div>", "<div class='page'>", "<div class='wrapper'>", "<div class='container'>")))
    kind = rng.choice(ARTICLE) if rng.random() < 0.6 else "article"
    html.append(f"<{kind}>")
    if rng.random() < 0.8:
        add(f"<h1>{text(2, 12)}</h1>", True)
    for _ in range(rng.choice((1, 1, 1, 2, 4, 8, 15))):
        if rng.random() < 0.08:
            chrome()
        tag = rng.choices(("p", "h2", "li", "blockquote", "div", "pre", "td"), (20, 2, 2, 1, 1, 1, 1))[0]
        add(f"<{tag}>{rng.choice(('', '<b>', '<i>', '<a>'))}{text(1, 80)}" + f"</{tag}>" * (rng.random() < 0.9), True)
        while rng.random() < 0.25:
            add(f"<br>{text(1, rng.choice((2, 40)))}", True)
    html.append(f"</{kind.split()[0]}>" + "</div>" * wrapped)
    for _ in range(rng.randint(0, 4)):
        chrome()
    return "".join(html), labels


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES, epochs: int = 4, batch: int = 25, seed: int = 7) -> Weights:
    """Fit the labeller on generated pages, by Adam."""
    rng = random.Random(seed)
    made = [made_up_page(rng) for _ in range(pages)]
    data = [(vectors(blocks(page)), np.array(labels, np.float32)) for page, labels in made]
    data = [(x, y) for x, y in data if len(x) == len(y)]
    start = np.random.default_rng(seed)
    weights = [start.normal(0, 0.1, shape).astype(np.float32) for shape in
               ((INPUT, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)) * 2 + ((2 * HIDDEN + INPUT,),)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(data)
        for at in range(0, len(data), batch):
            part = sorted(data[at:at + batch], key=lambda page: len(page[0]))
            x, turned, place = _padded([page for page, _ in part])
            there = np.zeros(x.shape[:2], np.float32)
            y = np.zeros_like(there)
            for k, (page, labels) in enumerate(part):
                there[:len(page), k], y[:len(page), k] = 1, labels
            w1, u1, w2, u2, v = weights
            first, second = [], []
            forward, backward = _read(x, w1, u1, first), _read(turned, w2, u2, second)
            joined = np.concatenate([forward, np.take_along_axis(backward, place[:, :, None], axis=0), x], axis=2)
            error = (_sigmoid(joined @ v) - y) * there / there.sum()
            back = error[:, :, None] * v
            dw1, du1 = _learn(x, u1, first, back[:, :, :HIDDEN])
            turned_back = np.take_along_axis(back[:, :, HIDDEN:2 * HIDDEN], place[:, :, None], axis=0)
            dw2, du2 = _learn(turned, u2, second, turned_back)
            gradients = [dw1, du1, dw2, du2, np.einsum("tk,tkd->d", error, joined)]
            step += 1
            for w, g, m, s in zip(weights, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return weights


def with_main_text(pages: DataFrame, weights: Weights | None = None, html: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text``: the article's blocks joined by single blanks, empty if there are none.

    All other columns stay; a column already called ``text`` is replaced.  A
    null page reads as an empty one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights or train())

    @arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[str] = []
            for at in range(0, len(batch), 200):
                found = [blocks(page or "") for page in batch[at:at + 200].to_pylist()]
                kept = label([vectors(page) for page in found], shared.value)
                out += [" ".join(b.text for b, inside in zip(page, keep) if inside) for page, keep in zip(found, kept)]
            yield pa.array(out, pa.string())

    return pages.withColumn(text, run(F.col(html)))
