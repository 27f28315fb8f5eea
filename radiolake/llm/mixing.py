"""Mixing sources to target weights: how often each document is repeated or drawn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.llm.storage import stored
from radiolake.operators.indexing import dense_index

#: Weights by the source's place in name order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the corpus.
BUDGET = 1.5
#: No source gets more than this many times its own size.
MOST_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``budget`` times all sizes. A source whose share exceeds
    ``most_repeats`` times its size stops there; the excess goes to the others
    by weight until none is above. An empty source has target and rate 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_last", F.col("source").isNull())
    ranked = dense_index(per_source, ["_last", "source"], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    table = stored(ranked.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * most_repeats).alias("_most")), "sources")
    level = 0.0
    total = budget * (table.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("_most") <= F.col("_weight") * level
        stopped, free = table.agg(F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        higher = (total - (stopped or 0.0)) / free if free else level
        if higher <= level:
            break
        level = higher
    target = F.least("_most", F.col("_weight") * level)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return table.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def with_copies(documents: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``_target``, ``_source_size`` and ``_copies``: floor(rate), plus one with the rate's fraction as probability.

    The draw is a seeded hash of ``doc_id``, so reruns agree; rows that share
    an id are drawn alike. Rows without one are drawn by their ``text``, if
    there is such a column.
    """
    own = F.coalesce("doc_id", F.xxhash64("text")) if "text" in documents.columns else F.col("doc_id")
    t = targets.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), F.col("rate").alias("_rate"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("mix"), own), 11) / float(1 << 53)
    copies = F.floor("_rate") + F.when(draw < F.col("_rate") - F.floor("_rate"), 1).otherwise(0)
    joined = documents.join(t, documents["source"].eqNullSafe(t["_source"]), "left")
    return joined.withColumn("_copies", copies.cast("int")).drop("_source", "_rate")


def mixed_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it was drawn, with its own columns.

    A null or empty text has no words and adds nothing to its source's size,
    but is drawn at the source's rate like any other. A source without any
    words is left out. A null source is a source of its own.
    """
    targets = source_targets(documents.select("source", word_count(F.col("text")).alias("size")))
    rows = documents.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    drawn = with_copies(rows, targets, seed).where(F.col("_copies") > 0)
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")
