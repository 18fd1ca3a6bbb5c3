"""Preference data: one prompt and two completions from a pair of conversations.

The turns that the chosen and the rejected conversation share from the start
are the prompt and are rendered once. What follows is rendered for each side,
with the span of characters on which a model is trained. ``format_preferences``
gives one row per rendered turn, so a conversation of any length is spread
over tasks; ``assemble`` joins them to one row per pair, which trainers read.

Defined results: a null text is empty and a null role is the user; a turn
given twice counts once, and of differing copies the smallest stands; pairs
that differ nowhere are prompt only, and a side that only stops earlier has no
completion; a null pair id or turn number is a value like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"
TRAINED_ROLE = "assistant"


def turn_start(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render turns (pair_id, side, turn, role, text), where side is ``chosen`` or ``rejected``.

    Returns pair_id, part (prompt, chosen or rejected), turn, rendered,
    loss_start and loss_end. The loss span is null for a turn that is not
    trained on; it covers the text of the assistant and its end mark.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    one_side = lambda side: F.min(F.when(F.col("side") == side, said)).alias(side)
    aligned = turns.groupBy("pair_id", "turn").agg(one_side("chosen"), one_side("rejected"))
    order = F.coalesce("turn", F.lit(-(2**63)).cast("long"))
    split = aligned.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy(F.col("pair_id").alias("_pair")).agg(F.min(order).alias("_split"))
    parted = aligned.join(split, F.col("pair_id").eqNullSafe(F.col("_pair")), "left")

    shared = F.col("_split").isNull() | (order < F.col("_split"))
    prompt = F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))
    both = F.array(*[F.struct(F.lit(side).alias("part"), F.col(side).alias("said")) for side in ("chosen", "rejected")])
    rows = parted.select("pair_id", "turn", F.explode(F.when(shared, prompt).otherwise(both)).alias("_row")).where("_row.said IS NOT NULL")
    head, text = turn_start(F.col("_row.said.role")), F.col("_row.said.text")
    trained = (F.col("_row.part") != "prompt") & (F.col("_row.said.role") == TRAINED_ROLE)
    rendered = F.concat(head, text, F.lit(TURN_END))
    return rows.select(
        "pair_id",
        F.col("_row.part").alias("part"),
        "turn",
        rendered.alias("rendered"),
        F.when(trained, F.length(head)).alias("loss_start"),
        F.when(trained, F.length(rendered)).alias("loss_end"),
    )


def assemble(rendered: DataFrame) -> DataFrame:
    """One row per pair from the rows of ``format_preferences``.

    Returns pair_id, prompt, chosen, rejected, and for both completions the
    spans of characters to train on: ``chosen_spans`` and ``rejected_spans``,
    arrays of (start, end). A part without turns is an empty text.
    """
    so_far = F.sum(F.length("rendered")).over(Window.partitionBy("pair_id", "part").orderBy("turn")) - F.length("rendered")
    span = F.struct((so_far + F.col("loss_start")).alias("start"), (so_far + F.col("loss_end")).alias("end"))
    placed = rendered.withColumn("_span", F.when(F.col("loss_start").isNotNull(), span))

    def text(part: str) -> Column:
        turns = F.collect_list(F.when(F.col("part") == part, F.struct("turn", "rendered")))
        return F.array_join(F.transform(F.sort_array(turns), lambda t: t["rendered"]), "").alias(part)

    spans = lambda part: F.sort_array(F.collect_list(F.when(F.col("part") == part, F.col("_span")))).alias(f"{part}_spans")
    return placed.groupBy("pair_id").agg(text("prompt"), text("chosen"), spans("chosen"), text("rejected"), spans("rejected"))
