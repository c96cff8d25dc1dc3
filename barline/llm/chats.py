"""Logged conversations as training text, without those that a longer one begins with.

A log that stores a conversation after every turn holds each of them many times. Every turn has a
hash, and the sums of the hashes up to a turn stand for the conversation so far. A conversation
whose sum over all turns is also the sum up to an earlier turn of another one is a snapshot of it
and goes; of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from barline.session import run_path, write_table

BLOCK_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"
_SO_FAR = ["turns", "a", "b"]


def _snapshots(turns: DataFrame) -> DataFrame:
    """``conv, turn, turns, a, b, last`` for every turn: count and hash sums up to it.

    Sums run in blocks of turn numbers and then over the blocks, so a conversation with very many
    turns is spread over tasks.
    """
    parts = ["turn", "role", "text"]
    rows = turns.select("conv", "turn", F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS).alias("block"),
                        *[F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)").alias(name)
                          for seed, name in ((1, "a"), (2, "b"))]).distinct()
    one = (rows.groupBy("conv", "block", "turn")
           .agg(F.count("*").alias("turns"), F.sum("a").alias("a"), F.sum("b").alias("b")))
    one = write_table(one, run_path(turns.sparkSession, "turn_hashes"))
    blocks = one.groupBy("conv", "block").agg(*[F.sum(c).alias(c) for c in _SO_FAR], F.max("turn").alias("last_turn"))
    earlier = W.partitionBy("conv").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = blocks.select("conv", "block", "last_turn", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                              for c in _SO_FAR],
                           F.lead("block").over(W.partitionBy("conv").orderBy("block")).isNull().alias("last_block"))
    within = W.partitionBy("conv", "block").orderBy(F.col("turn").asc_nulls_first())
    sums = one.select("conv", "block", "turn", *[F.sum(c).over(within).alias(c) for c in _SO_FAR])
    return (sums.alias("s").join(blocks.alias("b"), F.expr("s.conv <=> b.conv and s.block = b.block"))
            .select("s.conv", "s.turn", *[(F.col(c if c == "turns" else f"s.{c}") + F.col(f"{c}_before"))
                                          .cast("decimal(38,0)").alias(c) for c in _SO_FAR],
                    (F.col("last_block") & F.col("turn").eqNullSafe(F.col("last_turn"))).alias("last")))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv, turns, copies`` of the conversations (conv, turn, role, text) that none continues."""
    sums = write_table(_snapshots(turns), run_path(turns.sparkSession, "snapshots"))
    whole = (sums.where("last").groupBy(*_SO_FAR)
             .agg(F.min("conv").alias("conv"), F.count("*").alias("copies")))
    begun = sums.where("not last").select(*_SO_FAR).distinct()
    return whole.join(begun, _SO_FAR, "left_anti").select("conv", F.col("turns").cast("long").alias("turns"), "copies")


def format_chats(conversations: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``conv_id, n_turns, n_copies, text``, one row for each conversation that stays.

    text holds the turns in order, each as ``<|im_start|>role``, a line feed, the turn's text and
    ``<|im_end|>``; such marks inside a text are broken up with a space, so no text can open a
    turn. Snapshots and copies go; of equal conversations the smallest id stays. Repeated rows
    count once; different rows with one turn number are in the order of role and text; a null
    turn comes first, a null role is ``unknown``, a null text empty. Rows with a null conversation
    are one conversation. An empty table gives an empty result.
    """
    turns = conversations.select(
        F.col(conv_column).alias("conv"), F.col(turn_column).alias("turn"),
        F.coalesce(role_column, F.lit("unknown")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    kept = write_table(longest_conversations(turns), run_path(turns.sparkSession, "conversations"))
    safe = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<| $1 |>")
    shown = F.concat(F.lit(START), "role", F.lit("\n"), safe, F.lit(END + "\n"))
    return (turns.alias("t").join(kept.alias("k"), F.expr("t.conv <=> k.conv"))
            .select("k.conv", "turns", "copies", F.struct("turn", "role", "text", shown.alias("shown")).alias("one"))
            .groupBy("conv", "turns", "copies")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_set("one")), lambda x: x["shown"]), "").alias("text"))
            .select(F.col("conv").alias(conv_column), F.col("turns").alias("n_turns"),
                    F.col("copies").alias("n_copies"), "text"))
