"""Render logged conversations as training text, each conversation once.

Chat logs hold a snapshot after every turn, so most logged conversations are
the beginning of a longer one.  A rolling hash over the turns gives every
prefix of every conversation a digest; a conversation whose whole digest is
another one's proper prefix is dropped, and of equal ones one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def conversations_of(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of every conversation in order, as structs of turn, role and text.

    Repeated rows count once.  A null turn comes first, a null role reads as
    user and a null text as an empty one.  Rows without a conversation id are
    left out.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce(F.col("role"), F.lit("user")).alias("role"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return (turns.where("conv_id is not null").select("conv_id", turn.alias("one"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_set("one")).alias("turns")))


def prefix_hashes(turns: Column) -> Column:
    """Digest of every prefix of a conversation, the shortest first: each digest covers the one before it."""
    return F.aggregate(turns, F.array().cast("array<string>"), lambda done, turn: F.concat(done, F.array(F.sha2(
        F.concat_ws("\x00", F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit("")), turn.role, turn.text), 256))))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of conversations that neither begin nor repeat another one.

    Of conversations with the same turns, that with the smallest id stays.
    """
    hashed = stored(conversations_of(turns).withColumn("prefixes", prefix_hashes(F.col("turns"))), "conversations")
    whole = hashed.select("conv_id", F.element_at("prefixes", -1).alias("digest"))
    begun = stored(hashed.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("digest")).distinct(),
                   "conversation-prefixes")
    kept = stored(whole.groupBy("digest").agg(F.min("conv_id").alias("conv_id")).join(begun, "digest", "left_anti")
                  .select("conv_id"), "maximal-conversations")
    return hashed.join(kept, "conv_id", "left_semi").drop("prefixes")


def render(turns: Column) -> Column:
    """The turns in ChatML; markers inside a turn's text are broken up, so they cannot end it."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit("<|im_start|>"), turn.role, F.lit("\n"),
        F.regexp_replace(turn.text, r"<\|(im_start|im_end)\|>", "< |$1| >"), F.lit("<|im_end|>\n"))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of every maximal conversation."""
    return maximal_conversations(turns).select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                                               render(F.col("turns")).alias("text"))
