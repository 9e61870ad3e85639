"""Token counts of whole texts, by a tokenizer file of the ``tokenizers`` library.

Only lengths leave the Python workers.  Texts are encoded in batches of about
equal bytes, so a task needs the same memory whatever its texts look like, and
a long text is cut into pieces where no token can reach across.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

BATCH_CHARS = 1 << 19
PIECE_CHARS = 1 << 16

# Byte-level pre-tokenizing never joins a character with white space after it,
# nor a letter or digit with punctuation after it.  The scripts are spelled out,
# because libraries differ in the newest letters they know.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!-/:-@\[-`{-~、。，！？；：])")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives every task its own core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str, whole: tuple[str, ...] = (), size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text after about ``size`` characters each, at the next safe place.

    The strings ``whole`` (special tokens) are never cut.  A text without a
    safe place stays in one piece.
    """
    start = 0
    while len(text) - start > size:
        for cut in _SAFE_CUT.finditer(text, start + size):
            at = cut.start()
            if not any(s in text[max(start, at - len(s) + 1):at + len(s) - 1] for s in whole):
                break
        else:
            break
        yield text[start:at]
        start = at
    yield text[start:]


def count_batch(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    """Number of tokens of each text, without those that mark its begin and end."""
    special = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())
    counts = np.zeros(len(texts), np.int64)
    batch: list[str] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        sizes = [len(found) for found in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        np.add.at(counts, owners, sizes)

    for i, text in enumerate(texts):
        for piece in pieces(text, special):
            batch.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= BATCH_CHARS:
                flush()
                batch, owners, held = [], [], 0
    if batch:
        flush()
    return counts


def token_count(texts: DataFrame, path: str, text: str = "text") -> Column:
    """The number of tokens of the column ``text``, for use with ``texts``.

    ``path`` names a ``.json`` tokenizer on the driver's disk whose
    pre-tokenizer is byte-level.  Null and empty texts have none.  Special
    tokens written in a text count as one each, as the library does by default.
    """
    with open(path, encoding="utf-8") as lines:
        shared = texts.sparkSession.sparkContext.broadcast(lines.read())

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            yield pa.array(count_batch(tokenizer, [value or "" for value in batch.to_pylist()]))

    return count(F.col(text))
