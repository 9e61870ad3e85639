"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
their columns; the last adds their tokens.  ``run`` writes every stage's
result to shared storage and the next one reads it there, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordecho.llm import bpe, decontamination, quality, queries, simhash, toxicity
from ordecho.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not find toxic."""
    model = toxicity.fit(docs, queries.table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, model, score="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.assess(docs, quality.order_rules(docs), kept="_kept").where("_kept").drop("_kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, queries.table(spark, root, "benchmark"), queries.WINDOW_WORDS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, queries.vocabulary()).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
