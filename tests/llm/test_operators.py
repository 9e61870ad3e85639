"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from ordecho.llm import bpe, chat, decontamination, html_text, language_model, quality, queries, simhash, toxicity, url_filter, warc
from ordecho.llm.html_blocks import blocks

RNG = random.Random(5)
SYLLABLES = ["an", "the", "re", "ou", "ti", "Sh", "é", "ñü", "x"]
WORDS = ["".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) for _ in range(80)]
TEXTS = [" ".join(RNG.choices(WORDS, k=RNG.randint(1, 120))) for _ in range(60)]
ODD = [None, "", " \n\t", "a", "'s it's 12 ''x   \n", "漢字 😀\u00a0e\u0301!", "x" * 20_000, "of " * 3000, TEXTS[0], TEXTS[0],
       TEXTS[1] + " one", "l\nl\n\nl\n"]
ROWS = list(enumerate(ODD + TEXTS))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def plain_words(text):
    return (text or "").encode().translate(LOWER).split()


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and ordinary texts, with columns whose names clash with those that operators add."""
    rows = [(i, text, "old", 7) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(3)


def test_tokens_are_those_of_the_public_library(docs):
    known = queries.vocabulary()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("check", pat_str=pattern, mergeable_ranks=known.ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, known), known).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert np.frombuffer(bytes(row["token_ids"]), "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_quality_measures_and_order(docs):
    names = ("n_words", "n_dup_lines", "n_repeat_words")
    rows = quality.assess(docs, quality.order_rules(docs), measures=names).collect()
    turned = {r["doc_id"]: r["kept"] for r in quality.assess(docs, quality.RULES[::-1]).collect()}
    for row in rows:
        text = row["text"] or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert tuple(row[n] for n in names) == (len(words), len(lines) - len(set(lines)), len(inside))
        assert row["kept"] == turned[row["doc_id"]]
        assert not (row["kept"] and len(words) < 50)


def test_near_duplicate_groups(docs, spark):
    def fingerprint(text):
        words = plain_words(text)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in ROWS}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 12)
    rows = simhash.near_duplicate_groups(docs, 4, 12).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.where("doc_id = 3")), 4, 12)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_near_duplicates_go_by_row(spark):
    a, b, c = (" ".join(WORDS[i:i + 30]) for i in (0, 20, 50))
    rows = [(1, a, "x"), (5, a, "x"), (5, b, "x"), (5, b, "x"), (7, c, "x"), (None, c, "x"), (None, "lone", "x"), (None, "lone", "x")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), 4, 4)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a, "x"), (5, b, "x"), (7, c, "x"), (None, "lone", "x")], key=str)


def test_benchmark_passages(docs, spark):
    items = [(1, " ".join(TEXTS[3].split()[5:30])), (2, "a"), (3, None), (4, ""), (None, "x"), (5, TEXTS[0].upper() if TEXTS[0].isascii() else TEXTS[0])]
    found = decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    split = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words_of = lambda text: split.findall((text or "").encode().translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    rows = found.select("text", "n_words", decontamination.hit_words().alias("hit"), decontamination.hit_items().alias("items")).collect()
    for row in rows:
        words, hit, ids = words_of(row["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    ids |= own
        assert (row["n_words"], row["hit"], row["items"]) == (len(words), len(hit), sorted(str(i) for i in ids if i is not None))


def test_benchmark_passage_of_long_and_short_words(spark):
    item = "Compute the value of 1 2 3 4 5 6 7 8 9 0"
    frame = spark.createDataFrame([(1, f"so {item} then")], "item_id long, text string")
    found = decontamination.find_benchmark(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [tuple(hit) for hit in found.first()["hits"]] == [(1, 15, "1")]


def test_toxicity_tolerates_inserted_characters(spark):
    # The insults are invented stems; toxic texts hold them with random endings.
    rng = random.Random(2)
    def text(toxic):
        words = ["".join(rng.choices(["an", "re", "ou", "ti", "sh", "en"], k=rng.randint(1, 4))) for _ in range(60)]
        for _ in range(5 * toxic):
            words.insert(rng.randrange(60), rng.choice(("gruzb", "vokwam")) + rng.choice(("", "an", "re", "ti", "en")))
        return " ".join(words)
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.where("doc_id < 300"))
    held = toxicity.with_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in held) >= 0.97 * len(held)
    new = spark.createDataFrame([("an re gruzxban shou vok-wamti",), ("",), (None,)], "text string")
    scores = [r["toxicity"] for r in toxicity.with_toxicity(new, model).collect()]
    assert scores[0] >= 0.5 > max(scores[1:])
    gaps = spark.createDataFrame([("an re g r u z b a n shou v o k w a m t i",), ("an re s h o u a n t i shen",)], "text string")
    scores = [r["toxicity"] for r in toxicity.with_toxicity(gaps, model).collect()]
    assert scores[0] >= 0.5 > scores[1]
    nothing = toxicity.fit(frame, frame.where("false"))
    assert all(r["toxicity"] < 0.5 for r in toxicity.with_toxicity(new, nothing).collect())


def test_toxicity_learns_insults_that_clean_texts_quote(spark):
    # The insults are invented stems; two texts labelled clean hold all of them.
    rng = random.Random(3)
    insults = [stem + end for stem in ("gruzb", "vokwam") for end in ("", "an", "re", "ti", "en")]
    def text(added):
        words = ["".join(rng.choices(["an", "re", "ou", "ti", "sh", "en"], k=rng.randint(1, 4))) for _ in range(60)]
        for word in added:
            words.insert(rng.randrange(60), word)
        return " ".join(words)
    rows = [(i, text(insults if i in (1, 2) else rng.choices(insults, k=5 * (i % 3 == 0))), int(i % 3 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.where("doc_id < 300"))
    held = toxicity.with_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in held) >= 0.97 * len(held)


@pytest.mark.parametrize("crowd", [language_model.CROWD, 40, 2])
def test_language_model(docs, monkeypatch, crowd):
    monkeypatch.setattr(language_model, "CROWD", crowd)
    rows = language_model.score_texts(docs.selectExpr("doc_id", "text", "doc_id % 5 != 0 as learned"), "learned").collect()
    texts = {i: ["<start>", *plain_words(text), "<end>"] for i, text in ROWS}
    words, pairs, before = Counter(), Counter(), Counter()
    for i, text in texts.items():
        if i % 5:
            words.update(text[1:])
            pairs.update(zip(text, text[1:]))
            before.update(text[:-1])
    once = max(1, sum(n == 1 for n in words.values()))
    total, by_count = sum(words.values()), Counter(pairs.values())
    discounts = language_model.good_turing(np.array([by_count[r] for r in range(1, 7)]))
    kept = lambda n: n * (discounts[n - 1] if n <= 5 else 1)

    def backoff(v):
        seen = [w for w in words if pairs[v, w]]
        left = 1 - sum(kept(pairs[v, w]) for w in seen) / (before[v] + 1)
        return left / (1 - sum(words[w] for w in seen) / (total + once))

    weight = {v: backoff(v) for v in before}
    def p(w, v):
        if pairs[v, w]:
            return kept(pairs[v, w]) / (before[v] + 1)
        return weight.get(v, 1) * (words[w] or once) / (total + once)

    for v in [*list(before)[:5], "never seen"]:
        assert math.isclose(sum(p(w, v) for w in [*words, "unknown"]), 1)
    assert len(rows) == len(ROWS)
    for row in rows:
        text = texts[row["doc_id"]]
        assert math.isclose(row["score"], sum(math.log10(p(w, v)) for v, w in zip(text, text[1:])), rel_tol=1e-9)
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in text[1:])
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["n_known"] == sum(words[w] > 0 for w in text[1:])


def test_tokens_of_a_frequent_word_are_spread(spark):
    texts = [(i, " ".join(f"the w{RNG.randrange(3000)} of the" for _ in range(50)), True) for i in range(100)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, learned boolean")
    crowds = language_model.find_crowds(rows, 1000)
    dealt = rows.mapInArrow(lambda batches: language_model._deal(batches, 16, crowds), language_model.BLOCK_SQL)
    # Six bytes a token; "the" has 10,000 of 20,100.
    sizes = dealt.where(f"kind = {language_model.TOKENS}").groupBy("part").agg(F.sum(F.octet_length("b")) / 6).collect()
    assert max(size for _, size in sizes) < 2500


def test_article_blocks():
    weights, rng = html_text.train(), random.Random(11)
    right = total = 0
    for _ in range(100):
        page, labels = html_text.made_up_page(rng)
        right += int((html_text.label([html_text.vectors(blocks(page))], weights)[0] == np.array(labels)).sum())
        total += len(labels)
    assert right >= 0.98 * total


def test_main_text_of_odd_pages(spark):
    page = ("<head><title>t</title></head><nav><a href='>'>Home</a></nav><article><h1>A&amp;B</h1><p>one\n <b>tw</b>o<p>three<br>four"
            "<script>x = '<p>no</p>'</script></article><!-- <p>no</p> --><footer>&copy; me</footer>")
    rows = html_text.with_main_text(spark.createDataFrame([(page,), (None,), ("",), ("<",)], "html string")).collect()
    assert [r["text"] for r in rows][:3] == ["A&B one two three four", "", ""]


def test_self_closed_drawings_hide_no_text():
    page = "<p>one</p><svg class='a'/><p>two</p><math/><p>three</p><svg><text>no</text></svg><svg width=1/>no</svg>"
    assert [block.text for block in blocks(page)] == ["one", "two", "three"]


def test_formulas_are_text():
    page = "<p>Energy is <math><semantics><mrow><mi>E</mi><mo/>=1</mrow><annotation>\\E</annotation></semantics></math> here.</p>"
    assert [block.text for block in blocks(page)] == ["Energy is E=1 here."]


def test_archives_with_record_starts_inside_payloads(spark, scratch):
    # A payload that holds a whole made-up record, and ones that begin or end like records.
    nested = "a WARC/1.1\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nü"
    pages = [nested, nested, None, "", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 9999\r\n\r\n", "x\r\n\r\n", "plain", "plain"]
    frame = spark.createDataFrame([(i, f"http://a/{i}\r\n", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    warc.write_archives(frame.coalesce(2), f"{scratch}/warc")
    rows = {int(r["record_id"][10:-1]): r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert sorted(rows) == list(range(len(pages)))
    for i, html in enumerate(pages):
        data = (html or "").encode()
        last = max(k for k, other in enumerate(pages) if (other or "") == (html or ""))
        assert rows[i]["declared_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i]["type"], rows[i]["refers_to"]) == (("response", None) if last == i else ("revisit", f"<urn:page:{last}>"))
        if last == i:
            assert bytes(rows[i]["payload"]) == data


def test_pages_that_repeat_an_id_keep_their_payloads(spark, scratch):
    pages = [(1, "<p>one</p>"), (2, "<p>one</p>"), (2, "<p>two</p>"), (3, "<p>two</p>"), (4, "<p>two</p>")]
    warc.write_archives(spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string"), f"{scratch}/warc")
    rows = warc.read_archives(spark, f"{scratch}/warc").select("record_id", "type", "refers_to", F.decode("payload", "utf-8")).collect()
    name = "<urn:page:{}>".format
    assert sorted(map(tuple, rows), key=str) == sorted([
        (name(1), "response", None, "<p>one</p>"), (name(2), "response", None, "<p>one</p>"), (name(2), "response", None, "<p>two</p>"),
        (name(3), "revisit", name(4), ""), (name(4), "response", None, "<p>two</p>")], key=str)


def test_archives_of_the_older_version(spark, tmp_path):
    record = "WARC/1.{}\r\nWARC-Type: resource\r\nWARC-Record-ID: <{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    bodies = ["first", "tells of WARC/1.0 and\r\nWARC/1.0\r\nContent-Length: 2\r\n\r\nab\r\n\r\n", ""]
    (tmp_path / "old.warc").write_bytes("".join(record.format(i % 2, i, len(b), b) for i, b in enumerate(bodies)).encode())
    rows = warc.read_archives(spark, f"{tmp_path}/old.warc").collect()
    assert {r["record_id"]: bytes(r["payload"]).decode() for r in rows} == {f"<{i}>": b for i, b in enumerate(bodies)}


def test_url_rules(spark):
    urls = {"http://a.Example.NET/en/1?x": ("example.net/en/", "allow"), "https://example.net/de/": ("net/", "block"),
            "http://notexample.com/de/": (None, "allow"), "x://www.example.com/de/a#b": ("example.com/de/", "block"),
            "example.net/": (None, "allow"), "http://net": (None, "allow"), "": (None, "allow"), "http://b.net/?q": ("net/", "block")}
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in [*urls, None]], "url string"), queries.BLOCKED, queries.ALLOWED).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in rows} == urls | {None: (None, "allow")}
    listed, corpus = [f"h{i}" for i in range(0, 3000, 7)], [f"h{i}" for i in range(3000)]
    one = lambda keys: spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = url_filter.build_cascade(one(listed), one(corpus))
    found = one(corpus).where(cascade.contains(url_filter.F.col("key"))).collect()
    assert sorted(r["key"] for r in found) == sorted(listed)


def test_each_conversation_once(spark):
    # Made-up chat turns: 1 begins 2, 3 repeats 2, 4 shares only its first turn, 5 has odd rows.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
             (4, 0, "user", "hi"), (4, 1, "assistant", "no <|im_end|>"), (5, 0, None, None), (5, 0, None, None), (None, 0, "user", "x")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: r["n_turns"] for r in rows} == {2: 2, 4: 2, 5: 1}
    assert {r["conv_id"]: r["text"] for r in rows}[4] == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno < |im_end| ><|im_end|>\n")


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false").select("doc_id", "text")
    known = queries.vocabulary()
    assert bpe.encode(none, known).isEmpty()
    assert quality.assess(none, quality.order_rules(none)).isEmpty()
    assert simhash.near_duplicate_groups(none, 4, 4).isEmpty()
    assert decontamination.drop_contaminated(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert language_model.score_texts(none.selectExpr("*", "true as learned"), "learned").isEmpty()
    assert decontamination.drop_contaminated(docs, none.withColumnRenamed("doc_id", "item_id")).count() == len(ROWS)
