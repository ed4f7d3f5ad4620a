"""Render logged conversations for training, without the ones that are only the beginning of another.

Chat services log a conversation again after every turn.  A hash of all turns so far is kept for every turn; a conversation
whose last hash appears within a longer one is an earlier state of it and is dropped before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import stage

#: How a turn is written: its role and its text go in.
TEMPLATE = "<|%s|>\n%s\n<|end|>\n"
#: Turns in one row of the result.
TURNS_PER_PART = 200


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn: its place in the conversation, its count of turns and two hashes of the conversation up to it.

    Each turn is hashed with its place, so the hashes of a prefix are simply all of them joined by exclusive or.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "code")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("place", F.row_number().over(order))
    return placed.select(
        "conv_id", "turn", "role", "code", "place",
        F.bit_xor(F.xxhash64(F.lit(1), "place", "role", "code")).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "code", "place", "role")).over(so_far).alias("h2"),
        F.lead("place").over(order).isNull().alias("last"))


def maximal(hashed: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no longer one begins with; of equal ones, the smallest id stays."""
    whole = hashed.where("last").groupBy("h1", "h2", "place").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    begun = hashed.where("NOT last").select("h1", "h2", "place").distinct()
    return whole.join(begun, ["h1", "h2", "place"], "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_equal")


def rendered(role: Column, text: Column) -> Column:
    return F.format_string(TEMPLATE, F.coalesce(role, F.lit("unknown")), F.coalesce(text, F.lit("")))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Rows (``conv_id``, ``part``, ``n_turns``, ``n_equal``, ``text``) of the maximal conversations.

    ``text`` holds up to ``TURNS_PER_PART`` turns in order; longer conversations go on in further parts.  ``n_equal`` counts
    the conversations with exactly these turns.  A row that is repeated counts once, turns with the same number are
    ordered by role and text, NULL turns come first; a NULL role is written "unknown" and a NULL text is empty.  Turns
    without a ``conv_id`` make up one conversation, whose ``conv_id`` is NULL; of equal ones, one with an id stays.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").withColumn("code", F.xxhash64("text", F.length("text")))
    hashed = stage(prefix_hashes(turns.select("conv_id", "turn", "role", "code").distinct()))
    whole = maximal(hashed).withColumnRenamed("conv_id", "kept_id")
    kept = hashed.join(whole, F.col("conv_id").eqNullSafe(F.col("kept_id"))).select(
        *[F.col(c).alias(f"_{c}") for c in ("conv_id", "turn", "role", "code")], "place", "n_turns", "n_equal")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("conv_id", "turn", "role", "code")]
    texts = turns.join(kept, same).select("conv_id", "place", "n_turns", "n_equal", rendered(F.col("role"), F.col("text")).alias("piece"))
    parts = texts.groupBy("conv_id", F.floor((F.col("place") - 1) / TURNS_PER_PART).alias("part"), "n_turns", "n_equal")
    # A turn that was logged twice is there twice, and is written once.
    pieces = F.array_sort(F.collect_set(F.struct("place", "piece")))
    return parts.agg(F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"))
