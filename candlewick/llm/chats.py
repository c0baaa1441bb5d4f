"""Logged conversations collapsed to their longest snapshot and rendered.

A service that logs a conversation after every turn stores each snapshot's
turns again in the next one. A rolling hash over the turns tells, for every
point of every conversation, all that was said so far. A conversation whose
whole hash occurs at an earlier point of another is a prefix of it and goes;
the remaining ones are written in a chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of a conversation that are hashed in one window and rendered in one row.
BLOCK = 1024


def _marked(role: Column, text: Column) -> Column:
    """One turn between its marks. A mark inside a text is broken up, so that no text can pose as a turn."""
    content = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|im_(start|end)\|>", "<|im $1|>")
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), content, F.lit("<|im_end|>\n"))


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """``(conv, turn, x, y, last)``: 128 bits over all turns up to this one.

    Hashes of turns are joined by exclusive or, first within blocks of turn
    numbers, then over the blocks of a conversation, so that a very long
    conversation is shared out among tasks."""
    hashed = turns.select("conv", "block", "turn", *[F.xxhash64(F.lit(k), "turn", "role", "text").alias(c) for k, c in enumerate("xy")]).distinct()
    blocks = hashed.groupBy("conv", "block").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"), F.max("turn").alias("top"))
    whole = Window.partitionBy("conv")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        F.col("conv").alias("of"), F.col("block").alias("at"), F.coalesce(F.bit_xor("bx").over(before), F.lit(0)).alias("cx"), F.coalesce(F.bit_xor("by").over(before), F.lit(0)).alias("cy"), F.max("top").over(whole).alias("last")
    )
    # turns with one number count together
    so_far = Window.partitionBy("conv", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    points = hashed.select("conv", "block", "turn", F.bit_xor("x").over(so_far).alias("x"), F.bit_xor("y").over(so_far).alias("y"))
    joined = points.join(carried, F.col("conv").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    return joined.select("conv", "turn", F.col("x").bitwiseXOR(F.col("cx")).alias("x"), F.col("y").bitwiseXOR(F.col("cy")).alias("y"), "last")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv, copies)`` of conversations that no other one continues; of equal ones the smallest id."""
    points = rolling_hashes(turns)
    continued = points.filter("turn < last").select("x", "y").distinct()
    whole = points.filter("turn = last").select("conv", "x", "y").distinct().groupBy("x", "y").agg(F.min("conv").alias("conv"), F.count("*").alias("copies"))
    return whole.join(continued, ["x", "y"], "left_anti").select("conv", "copies")


def format_chats(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Maximal conversations as chat text.

    Returns for each kept conversation ``id_col``, ``part``, ``n_turns``,
    ``copies`` (equal conversations, itself included) and ``text``. Parts
    hold up to 1,024 turn numbers, so nearly all conversations are one row; the
    parts of a longer one, in order, are its whole text.

    Turns follow their number; turns with the same number follow by role and
    text, and repeated rows count once. A null number comes first, a null role
    reads "unknown" and a null text is empty. Turns with a null id are one
    conversation. An empty table gives an empty result; other columns are ignored.
    """
    turn = F.coalesce(F.col(turn_col).cast("long"), F.lit(-1))
    turns = conversations.select(F.col(id_col).alias("conv"), turn.alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    turns = turns.withColumn("block", F.greatest(F.floor(F.col("turn") / BLOCK), F.lit(0)))
    kept = maximal_conversations(turns).withColumnRenamed("conv", "kept")
    said = turns.join(kept, F.col("conv").eqNullSafe(F.col("kept"))).groupBy("conv", "block", "copies").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("said"))
    return said.select(
        F.col("conv").alias(id_col), F.col("block").alias("part"), F.size("said").cast("long").alias("n_turns"), "copies", F.array_join(F.transform("said", lambda t: _marked(t["role"], t["text"])), "").alias("text")
    )
