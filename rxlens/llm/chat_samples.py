"""Chat logs collapsed to their longest snapshots and rendered as training text.

Chat services log the whole conversation again at every turn, so most logged
conversations are the beginning of a longer one. Every turn gets a hash of all
turns up to it. A conversation whose full hash is such a prefix hash of a longer
one goes, by an anti-join, and of equal conversations the one with the smallest
id stays. The rest is rendered turn by turn.

Hashes of turns are added up together with their numbers, so running totals can
be built within blocks of turns and then over blocks. Neither that nor the
rendering ever needs a whole conversation in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns that one running total and one rendered part cover.
BLOCK_TURNS = 256


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that begin no longer one.

    ``turns`` has conv_id, turn, role and text. Turns are compared by number,
    counted from a conversation's first, role and text. Rows without a conv_id
    or a turn belong to no conversation; repeated rows count once.
    """
    turns = _numbered(turns)
    steps = turns.groupBy("conv_id", "block", "number").agg(F.sum("digest").alias("digest"))
    blocks = steps.groupBy("conv_id", "block").agg(F.sum("digest").alias("total"))
    ahead = F.sum("total").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("total")
    within = F.sum("digest").over(Window.partitionBy("conv_id", "block").orderBy("number"))
    prefixes = steps.withColumn("within", within).join(blocks.withColumn("ahead", ahead), ["conv_id", "block"])
    prefixes = prefixes.select("conv_id", "number", (F.col("ahead") + F.col("within")).cast("decimal(38,0)").alias("prefix"))

    whole = steps.groupBy("conv_id").agg(F.sum("digest").cast("decimal(38,0)").alias("prefix"), F.max("number").alias("number"))
    last = whole.select("conv_id", F.col("number").alias("last"))
    longer = prefixes.join(last, "conv_id").where("number < last").select("prefix", "number").distinct()
    # Equal conversations come down to one first, so that a common one is a single row in the join.
    once = whole.groupBy("prefix", "number").agg(F.min("conv_id").alias("conv_id"))
    return once.join(longer, ["prefix", "number"], "left_anti").select("conv_id")


def render_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations as text: conv_id, part, first_turn, n_turns, text.

    Each turn becomes ``<|im_start|>role``, its text and ``<|im_end|>`` on lines
    of their own; the parts of a conversation, in order, make up the whole. A
    missing role is ``user``, and a missing text is empty. Markers that a text
    holds itself are broken up with a space.
    """
    turns = _numbered(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), plain, F.lit("<|im_end|>\n"))
    said = F.sort_array(F.collect_list(F.struct("turn", "role", line.alias("line"))))
    parts = turns.groupBy("conv_id", F.col("block").cast("int").alias("part")).agg(said.alias("said"))
    return parts.select(
        "conv_id", "part", F.col("said")[0]["turn"].alias("first_turn"), F.size("said").alias("n_turns"),
        F.array_join("said.line", "").alias("text"),
    )


def _numbered(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number, block and digest."""
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null and turn is not null").distinct()
    first = turns.groupBy("conv_id").agg(F.min("turn").alias("first"))
    turns = turns.join(first, "conv_id").withColumn("number", F.col("turn") - F.col("first")).drop("first")
    digest = F.xxhash64("number", "role", "text", F.col("text").isNull()).cast("decimal(20,0)")
    return turns.withColumn("block", F.floor(F.col("number") / BLOCK_TURNS)).withColumn("digest", digest)
