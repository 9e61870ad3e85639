"""The source audit against a plain Python version, on texts made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from ordecho.llm import queries, source_audit

RNG = random.Random(11)
WORDS = ["the", "The,", "(the)", "mañana", "MAÑANA.", "l'eau", "x1x", "漢字", "a,b,a", "12", "--", "rare", "Rare", "RARE!", "nbsp word"]
ODD = [(None, None, None), (None, "en", "s1"), ("", "en", "s2"), ("..., 7", "en", "dots"), ("a;B," * 60 + " end", "en", "s1"),
       ("漢" * 300, "fr", None), ("the\x1fthe\tthe\n", "fr", "s1"), ("the the", "xx", "only"), ("12", "yy", "p"), ("", "yy", "q")]


def made_up_rows():
    rows = [(" ".join(RNG.choices(WORDS, range(1, len(WORDS) + 1), k=RNG.randint(1, 12))), RNG.choice(["en", "fr"]),
             RNG.choice(["s1", "s1", "s2", "é", "z"])) for _ in range(120)]
    return ODD + rows + rows[:5]


def plain_audit(rows, min_docs, top):
    def terms(text):
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        return ["".join(c.lower() if c < "\x80" else c for c in term) for term in found]

    held, count = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        held[lang or ""].update(set(terms(text)))
        count[lang or "", source or ""].update(terms(text))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in count.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum(groups.values(), Counter()))
        of = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(o, sum(abs(of[s][t] - of[o][t]) for t in kept)) for o in groups if o != s]
            marks = [(t, of[s][t] - usual[t]) for t in kept if groups[s][t] and of[s][t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs, top, at_once", [(1, 3, 512), (4, 50, 2), (30, 50, 512)])
def test_audit(spark, min_docs, top, at_once, monkeypatch):
    monkeypatch.setattr(source_audit, "SOURCES_AT_ONCE", at_once)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, source string, chunk string, row int")
    found = source_audit.audit_sources(docs.repartition(5), min_docs, top).collect()
    assert sorted(map(tuple, found)) == plain_audit(rows, min_docs, top)


def test_job(spark, tmp_path):
    rows = made_up_rows()
    schema = "text string, lang string, source string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.source_divergence(spark, str(tmp_path)).collect())) == plain_audit(rows, 30, 50)
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.source_divergence(spark, f"{tmp_path}/none").collect() == []
