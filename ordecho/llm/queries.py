"""Ready-to-run jobs over the text tables of a data folder.

Each takes (spark, root), applies one operator of this package to a whole
table and returns per row what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir, stored
from . import (bpe, chat, decontamination, html_text, language_model, quality, simhash, source_audit, token_counts, toxicity,
               url_filter, warc)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER, CONTEXT_TOKENS = "byte_bpe_50k.json", 1024
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
WINDOW_WORDS = 10
BLOCKED, ALLOWED = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The multilingual byte-level vocabulary of ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def _part(key: str, parts: int) -> F.Column:
    """The part of a row, from 0 to ``parts`` - 1, by the checksum of its key's text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    known = vocabulary()
    encoded = bpe.encode(table(spark, root, "documents").select("doc_id", "text"), known).drop("text")
    return bpe.decode(encoded, known).select(
        "doc_id", bpe.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules, for every document."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = quality.assess(documents, quality.order_rules(documents), measures=measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies, for every document."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in every document, and how many of its words they cover."""
    found = decontamination.find_benchmark(table(spark, root, "documents").select("doc_id", "text"),
                                           table(spark, root, "benchmark"), WINDOW_WORDS)
    items = decontamination.hit_items()
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    held_out = _part("doc_id", 5) == 0
    model = toxicity.fit(documents, table(spark, root, "labels").where(~held_out))
    return toxicity.with_toxicity(documents, model, score="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's URL."""
    return url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), BLOCKED, ALLOWED).drop("url")


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return chat.format_conversations(table(spark, root, "conversations"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.with_main_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, after a round trip through archives."""
    folder = f"{scratch_dir(spark, 'archives')}/pages"
    warc.write_archives(table(spark, root, "pages"), folder)
    records = stored(warc.read_archives(spark, folder).select("type", "record_id", "refers_to", "payload_bytes", "payload_digest"),
                     "archive-records")
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    held = records.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("held_bytes"),
                                                     F.col("payload_digest").alias("held_digest"))
    return records.join(held, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.coalesce("held_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("held_digest", "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is held out from learning."""
    documents = table(spark, root, "documents").select("doc_id", "text", (_part("doc_id", 7) != 2).alias("learned"))
    scored = language_model.score_texts(documents, "learned")
    return scored.select("doc_id", (_part("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def text_lengths(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context.

    ``folder`` holds the tokenizer file (default: the folder that TOKENIZER_DIR names).
    """
    documents = table(spark, root, "documents").select("doc_id", "text")
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(documents, path).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every source from the others of its language, and the terms that mark it."""
    return source_audit.audit_sources(table(spark, root, "documents"))
