"""Token counts against the tokenizer library itself, on texts made up for the test."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from ordecho.llm import queries, token_counts

TEXTS = [None, "", " ", " \n\t a", "it's 12 ''x \n" * 400, "x" * 5000, "漢字、é😀" * 900, "ends<|endoftext|>begins " * 300,
         "\x1c \x85 a" * 500, "same text", "same text"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


@pytest.fixture(scope="module")
def expected(path):
    library = Tokenizer.from_file(path)
    return [len(library.encode(text or "", add_special_tokens=False)) for text in TEXTS]


@pytest.mark.parametrize("size", [1, 7, 100])
def test_pieces_keep_every_token(path, expected, size, monkeypatch):
    cut = token_counts.pieces
    monkeypatch.setattr(token_counts, "pieces", lambda text, whole: cut(text, whole, size))
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 1000)
    library = Tokenizer.from_file(path)
    assert token_counts.count_batch(library, [text or "" for text in TEXTS]).tolist() == expected
    assert all("".join(cut(text or "", (), size)) == (text or "") for text in TEXTS)


def test_job(spark, tmp_path, expected):
    rows = [(i, text, -1) for i, text in enumerate(TEXTS)]
    schema = "doc_id long, text string, n_tokens int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.text_lengths(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [
        (i, len((text or "").encode()), n, n > 1024) for i, (text, n) in enumerate(zip(TEXTS, expected))]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.text_lengths(spark, f"{tmp_path}/none").collect() == []
