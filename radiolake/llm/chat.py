"""Chat formatting: every speaker of a dialogue in turn becomes the assistant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Roles that set the scene and are never rendered as the assistant.
NARRATORS = ("system",)
#: Turn numbers whose lengths are added up together.
CHUNK = 1000


def _unmarked(text: Column) -> Column:
    """``text`` with a zero-width space inside each marker, so that it cannot end a turn."""
    for marker in (START, END):
        text = F.replace(text, F.lit(marker), F.lit(marker[:1] + "\u200b" + marker[1:]))
    return text


def _with_starts(turns: DataFrame) -> DataFrame:
    """Add ``start``: the length of all turns before this one in its dialogue.

    Lengths are added up for each ``CHUNK`` turn numbers first, so that a very
    long dialogue is spread over tasks.
    """
    dialogue = ["conv_id", "perspective"]
    rows = turns.withColumn("_chunk", F.floor(F.col("turn") / CHUNK))
    chunks = rows.groupBy(*dialogue, "_chunk").agg(F.sum("_length").alias("_total"))
    earlier = Window.partitionBy(*dialogue).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*[F.col(c).alias(f"_of_{c}") for c in (*dialogue, "_chunk")], F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    same = [rows[c].eqNullSafe(offsets[f"_of_{c}"]) for c in (*dialogue, "_chunk")]
    before = Window.partitionBy(*dialogue, "_chunk").orderBy("turn", "_text", "shown_role", "name").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(offsets, same).withColumn("start", F.col("_offset") + F.coalesce(F.sum("_length").over(before), F.lit(0)))


def rotate_perspectives(turns: DataFrame, narrators: Sequence[str] = NARRATORS) -> DataFrame:
    """One row per turn and perspective: its part of the dialogue with that speaker as assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. For each
    speaker of a conversation all its turns are rendered: the speaker's own as
    ``assistant``, narrators' as they are, all others' as ``user`` with their
    name. The ``rendered`` strings of a ``conv_id`` and ``perspective``, joined
    by ascending ``start``, are the whole dialogue, in order of ``turn`` and
    then ``text``. ``start`` counts the code points before the turn.
    ``trained`` marks turns that carry loss; ``mask_start`` and ``mask_end``
    are the code points of the whole dialogue that it covers: the turn's text
    and end marker, without the header. Other turns have an empty mask.

    Rows stay turns, so a conversation of any length is never gathered in one
    task. A turn without a role is shown as the user ``unknown`` and is no
    speaker; a null text is empty; a conversation with narrators alone has no
    perspective and gives no rows. Markers inside texts and names are broken up
    with a zero-width space, and line breaks in names become spaces, so that
    neither can end a turn. Equal rows are turns of their own.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    speakers = (
        rows.where(F.col("role").isNotNull() & ~F.col("role").isin(*narrators))
        .select(F.col("conv_id").alias("_conv"), F.col("role").alias("perspective"))
        .distinct()
    )
    own = F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    scene = F.coalesce(F.col("role").isin(*narrators), F.lit(False))
    shown = F.when(own, F.lit("assistant")).when(scene, F.col("role")).otherwise(F.lit("user"))
    name = F.when(~own & ~scene, F.coalesce(_unmarked(F.translate("role", "\r\n", "  ")), F.lit("unknown")))
    header = F.concat(F.lit(START), shown, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    joined = rows.join(speakers, rows["conv_id"].eqNullSafe(speakers["_conv"]))
    body = joined.select(
        "conv_id", "perspective", "turn", shown.alias("shown_role"), name.alias("name"), own.alias("trained"), header.alias("_header"), _unmarked(F.coalesce("text", F.lit(""))).alias("_text")
    )
    tail = END + "\n"
    placed = _with_starts(body.withColumn("_length", F.char_length("_header") + F.char_length("_text") + len(tail)))
    first = F.col("start") + F.char_length("_header")
    return placed.select(
        "conv_id",
        "perspective",
        "turn",
        "start",
        "shown_role",
        "name",
        F.concat("_header", "_text", F.lit(tail)).alias("rendered"),
        "trained",
        F.when(F.col("trained"), first).otherwise(F.col("start")).alias("mask_start"),
        F.when(F.col("trained"), first + F.char_length("_text") + len(END)).otherwise(F.col("start")).alias("mask_end"),
    )
