"""Evaluation metrics over scored images: exact and binned ROC AUC, cross-entropy, prevalence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.findings import EXTERNAL_MODEL, MANIFEST_FINDINGS, prob_column
from radiolake.functions.labels import finding_truth
from radiolake.functions.math import floored_log, is_missing
from radiolake.session import cut_lineage

def _wide(c: str):
    """A count as an exact 38-digit decimal, so products of counts cannot overflow."""
    return F.col(c).cast("decimal(38,0)")


def predictions_truth(
    scores: DataFrame,
    manifest: DataFrame,
    fold: str = "test",
    findings: Sequence[str] = MANIFEST_FINDINGS,
) -> DataFrame:
    """One row per model, image and finding: ``y`` from the manifest, ``score`` from the model.

    Exact repeated rows in either table count once. The wide rows are joined
    before they are exploded, so the join shuffles 14 times fewer rows.
    """
    truth = (
        manifest.where(F.col("fold") == F.lit(fold))
        .distinct()
        .select("image_index", *[finding_truth(F.col(f).cast("double")).alias("y_" + f) for f in findings])
    )
    wide = scores.select("model_name", "image_index", *[prob_column(f) for f in findings]).distinct()
    joined = wide.join(truth, "image_index", "inner")
    structs = [
        F.struct(
            F.lit(f).alias("label"),
            F.lit(k).alias("label_idx"),
            F.col("y_" + f).alias("y"),
            F.col(prob_column(f)).cast("double").alias("score"),
        )
        for k, f in enumerate(findings)
    ]
    return joined.select("model_name", "image_index", F.inline(F.array(*structs)))


def sums_before(rows: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``<value>_before``: the group's sum of a value over rows with a smaller ``order_col``.

    ``order_col`` is unique within a group. Rows are range-partitioned on
    group and order and materialised once, so a large group spreads over many
    tasks; each task sums its own range and adds what earlier ranges hold.
    """
    g = list(group_cols)
    order = [F.col(c) for c in (*g, order_col)]
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy(*g, "_part").agg(*[F.sum(v).alias(v) for v in value_cols])
    # At most one row per partition and one more per group: safe to broadcast.
    ranges = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_part", *[F.coalesce(F.sum(v).over(ranges), F.lit(0)).alias("_offset_" + v) for v in value_cols])
    within = Window.partitionBy("_part", *g).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias("_inside_" + v) for v in value_cols])
    before = [(F.col("_offset_" + v) + F.col("_inside_" + v)).alias(v + "_before") for v in value_cols]
    return inside.join(F.broadcast(offsets), [*g, "_part"]).select(*rows.columns, *before)


def _class_counts() -> list[Column]:
    """Positives ``p`` and negatives ``n`` among the grouped rows."""
    return [F.sum("y").cast("long").alias("p"), F.sum(1 - F.col("y")).cast("long").alias("n")]


def auc_exact(pairs: DataFrame, group_cols: Sequence[str] = ("model_name", "label"), partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC per group, ties counted half; null without both classes or with a null/NaN score.

    Positives ``p`` and negatives ``n`` are counted per group and distinct
    score. With ``n_before`` the negatives scoring lower,
    ``auc = sum(p * (2 * n_before + n)) / (2 * P * N)``.
    """
    g = list(group_cols)
    per_score = sums_before(pairs.groupBy(*g, "score").agg(*_class_counts()), g, "score", ["n"], partitions)
    stats = per_score.groupBy(*g).agg(
        F.sum("p").alias("n_pos"),
        F.sum("n").alias("n_neg"),
        F.count_if(is_missing(F.col("score"))).alias("_bad"),
        F.sum(_wide("p") * (2 * _wide("n_before") + _wide("n"))).alias("_num"),
    )
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0) & (F.col("_bad") == 0)
    auc = F.col("_num").cast("double") / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    return stats.select(*g, F.when(defined, auc).alias("auc"), "n_pos", "n_neg")


def auc_vs_baseline(
    scores: DataFrame, manifest: DataFrame, external: str = EXTERNAL_MODEL, fold: str = "test", findings: Sequence[str] = MANIFEST_FINDINGS
) -> DataFrame:
    """Difference in AUC of every own model and finding to the ``external`` model, with a 95% confidence interval.

    Both AUCs use the rows that both models score. An example's placement is
    the share of the other class that it is ranked rightly against, ties
    counting half; the standard error follows from how the difference of its
    two placements varies over the examples of each class. Equal examples are
    counted first, and sums of placements are exact integers.
    """
    g = ["model_name", "label"]
    truth = manifest.where(F.col("fold") == F.lit(fold)).distinct().select("image_index", *[finding_truth(F.col(f).cast("double")).alias("y_" + f) for f in findings])
    wide = scores.select("model_name", "image_index", *[prob_column(f) for f in findings]).distinct()
    own = wide.where(F.col("model_name") != external)
    base = wide.where(F.col("model_name") == external).select("image_index", *[F.col(prob_column(f)).alias("base_" + f) for f in findings])
    triples = [
        F.struct(F.lit(f).alias("label"), F.col("y_" + f).alias("y"), F.col(prob_column(f)).cast("double").alias("own"), F.col("base_" + f).cast("double").alias("base"))
        for f in findings
    ]
    rows = own.join(base, "image_index").join(truth, "image_index").select("model_name", F.inline(F.array(*triples)))
    cells = cut_lineage(rows.where(~is_missing(F.col("own")) & ~is_missing(F.col("base"))).groupBy(*g, "own", "base").agg(*_class_counts()))

    def ranks(side: str) -> DataFrame:
        counts = cells.groupBy(*g, side).agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
        ranked = sums_before(counts, g, side, ["p", "n"])
        # Twice the negatives below a score and twice the positives above it, less the class total.
        return ranked.select(*g, side, (2 * F.col("n_before") + F.col("n")).alias("v_" + side), (-2 * F.col("p_before") - F.col("p")).alias("w_" + side))

    placed = cells.join(ranks("own"), [*g, "own"]).join(ranks("base"), [*g, "base"])
    placed = placed.withColumn("dv", F.col("v_own") - F.col("v_base")).withColumn("dw", F.col("w_own") - F.col("w_base"))
    sums = placed.groupBy(*g).agg(
        F.sum("p").alias("n_pos"),
        F.sum("n").alias("n_neg"),
        *[F.sum(_wide("p") * _wide(v)).alias("s_" + v) for v in ("v_own", "v_base", "dv")],
        F.sum(_wide("n") * _wide("dw")).alias("s_dw"),
        F.sum(_wide("p") * _wide("dv") * _wide("dv")).alias("q_dv"),
        F.sum(_wide("n") * _wide("dw") * _wide("dw")).alias("q_dw"),
    )
    every = own.select("model_name").distinct().select("model_name", F.explode(F.array(*[F.lit(f) for f in findings])).alias("label"))
    pos, neg = F.coalesce("n_pos", F.lit(0)).cast("long"), F.coalesce("n_neg", F.lit(0)).cast("long")
    table = every.join(sums, g, "left").withColumn("n_pos", pos).withColumn("n_neg", neg)

    def share(total: str) -> Column:
        both = F.lit(2.0) * F.col("n_pos") * F.col("n_neg")
        return F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col(total).cast("double") / both)

    def variance_of_mean(d: str, count: str, others: str) -> Column:
        """Sample variance of a placement difference over its count."""
        n = F.col(count).cast("double")
        spread = (_wide(count) * F.col("q_" + d) - F.col("s_" + d) * F.col("s_" + d)).cast("double")
        return spread / (n * (n - 1)) / n / F.pow(2.0 * F.col(others), F.lit(2.0))

    enough = (F.col("n_pos") > 1) & (F.col("n_neg") > 1)
    error = F.when(enough, F.sqrt(variance_of_mean("dv", "n_pos", "n_neg") + variance_of_mean("dw", "n_neg", "n_pos")))
    out = table.select(*g, "n_pos", "n_neg", share("s_v_own").alias("auc"), share("s_v_base").alias("baseline_auc"), share("s_dv").alias("diff"), error.alias("std_error"))
    out = out.withColumn("ci_low", F.col("diff") - 1.96 * F.col("std_error")).withColumn("ci_high", F.col("diff") + 1.96 * F.col("std_error"))
    return out.withColumn("differs", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))


def operating_points(val: DataFrame, test: DataFrame) -> DataFrame:
    """A decision threshold for every ``label`` from ``val``, and how it does on ``test`` (both ``label``, ``y``, ``score``).

    The threshold is the highest val score with the largest sensitivity plus
    specificity, compared as integers. It calls an example positive whose
    score reaches it. Without both classes in ``val`` all values are null, as
    is a share of no examples.
    """
    ranked = sums_before(val.groupBy("label", "score").agg(*_class_counts()), ["label"], "score", ["p", "n"])
    totals = ranked.groupBy("label").agg(F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"))
    # Sensitivity plus specificity, times n_pos * n_neg.
    gain = (_wide("n_pos") - _wide("p_before")) * _wide("n_neg") + _wide("n_before") * _wide("n_pos")
    best = ranked.join(F.broadcast(totals), "label").groupBy("label", "n_pos", "n_neg").agg(F.max(F.struct(gain.alias("gain"), "score"))["score"].alias("score"))
    chosen = best.select("label", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("score")).alias("threshold"))
    called = F.col("score") >= F.col("threshold")
    tested = test.join(F.broadcast(chosen), "label").groupBy("label").agg(
        F.count_if(called & (F.col("y") == 1)).alias("tp"),
        F.count_if(called & (F.col("y") == 0)).alias("fp"),
        F.count_if(~called & (F.col("y") == 1)).alias("fn"),
        F.count_if(~called & (F.col("y") == 0)).alias("tn"),
    )

    def share(part: Column, whole: Column) -> Column:
        return F.when(F.col("threshold").isNotNull() & (whole > 0), part / whole)

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return chosen.join(tested, "label", "left").select(
        "label", "threshold", share(tp, tp + fn).alias("sensitivity"), share(tn, tn + fp).alias("specificity"),
        share(tp, tp + fp).alias("precision"), share(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


def auc_binned(pairs: DataFrame, group_cols: Sequence[str] = ("model_name", "label"), bins: int = 1000) -> DataFrame:
    """ROC AUC from equal-width score histograms on [0, 1], ``bins`` per group.

    Pairs in the same bin count half, so the error is at most half the share
    of such pairs. Null rules and counts as in :func:`auc_exact`.
    """
    g = list(group_cols)
    stats = pairs.groupBy(*g).agg(
        F.sum("y").cast("long").alias("n_pos"),
        F.sum(1 - F.col("y")).cast("long").alias("n_neg"),
        F.count_if(is_missing(F.col("score"))).alias("_bad"),
    )
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = (
        pairs.where(~is_missing(F.col("score")))
        .withColumn("_bin", b)
        .groupBy(*g, "_bin")
        .agg(F.sum("y").cast("long").alias("p"), F.sum(1 - F.col("y")).cast("long").alias("n"))
    )
    # At most ``bins`` rows per group, so this window stays small.
    earlier = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("below", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numer = ranked.groupBy(*g).agg(
        F.sum(F.col("p").cast("decimal(38,0)") * (2 * F.col("below") + F.col("n")).cast("decimal(38,0)")).alias("_num")
    )
    out = stats.join(numer, g, "left")
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0) & (F.col("_bad") == 0)
    auc = F.col("_num").cast("double") / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    return out.select(*g, F.when(defined, auc).alias("auc"), "n_pos", "n_neg")


def bce_loss(pairs: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Mean binary cross-entropy per group; logs floored at -100; null scores left out, NaN propagates."""
    p = F.col("score")
    term = -F.when(F.col("y") == 1, floored_log(p)).otherwise(floored_log(F.lit(1.0) - p))
    return (
        pairs.where(p.isNotNull())
        .groupBy(*group_cols)
        .agg(F.avg(term).alias("loss"), F.count(F.lit(1)).alias("n_pairs"))
    )


def label_prevalence(manifest: DataFrame, findings: Sequence[str] = MANIFEST_FINDINGS) -> DataFrame:
    """Positive count and share per finding over distinct rows, in one aggregation pass."""
    rows = manifest.distinct()
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(finding_truth(F.col(f).cast("double"))).alias("p_" + f) for f in findings],
    )
    structs = [F.struct(F.lit(f).alias("label"), F.lit(k).alias("label_idx"), F.col("p_" + f).cast("long").alias("n_pos")) for k, f in enumerate(findings)]
    return agg.select(F.col("n").cast("long").alias("n"), F.inline(F.array(*structs))).select(
        "label", "n_pos", "n", (F.col("n_pos") / F.col("n")).alias("share"), "label_idx"
    )


def prevalence_by_fold(
    manifest: DataFrame,
    folds: Sequence[str] = ("train", "val", "test"),
    findings: Sequence[str] = MANIFEST_FINDINGS,
) -> DataFrame:
    """Positives, rows, share and positive patients per clean fold and finding.

    Patients are counted without a distinct aggregate: rows are first summed
    per fold and patient (map-side combined, so a patient holding many images
    does not weigh on one task), then patients with a positive row are counted.
    """
    rows = manifest.where(F.col("fold").isin(list(folds))).distinct()
    per_patient = rows.groupBy("fold", "patient_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(finding_truth(F.col(f).cast("double"))).alias("p_" + f) for f in findings],
    )
    per_fold = per_patient.groupBy("fold").agg(
        F.sum("n").alias("n"),
        *[F.sum("p_" + f).alias("p_" + f) for f in findings],
        *[F.count_if(F.col("p_" + f) > 0).alias("q_" + f) for f in findings],
    )
    structs = [
        F.struct(F.lit(f).alias("label"), F.col("p_" + f).cast("long").alias("n_pos"), F.col("q_" + f).cast("long").alias("n_patients"))
        for f in findings
    ]
    return per_fold.select("fold", F.col("n").cast("long").alias("n"), F.inline(F.array(*structs))).select(
        "fold", "label", "n_pos", "n", (F.col("n_pos") / F.col("n")).alias("share"), "n_patients"
    )


def compare_model_aucs(
    aucs: DataFrame,
    models: Sequence[str],
    external: str = EXTERNAL_MODEL,
    findings: Sequence[str] = MANIFEST_FINDINGS,
) -> DataFrame:
    """Finding-by-model AUC table, the best own model per finding and its margin over the baseline."""
    wide = aucs.groupBy("label").pivot("model_name", list(models)).agg(F.first("auc"))
    own = [m for m in models if m != external]
    cands = F.filter(
        F.array(*[F.struct(F.col(f"`{m}`").alias("auc"), F.lit(m).alias("model")) for m in own]),
        lambda s: s["auc"].isNotNull() & ~F.isnan(s["auc"]),
    )
    # Highest auc first; among equal aucs the alphabetically first name wins.
    best = F.get(
        F.array_sort(
            cands,
            lambda a, b: F.when(a["auc"] > b["auc"], -1)
            .when(a["auc"] < b["auc"], 1)
            .when(a["model"] < b["model"], -1)
            .when(a["model"] > b["model"], 1)
            .otherwise(0),
        ),
        0,
    )
    order = F.array_position(F.array(*[F.lit(f) for f in findings]), F.col("label"))
    return (
        wide.select("label", *[F.col(f"`{m}`").alias("auc_" + m) for m in models], best.alias("_best"), order.alias("_order"))
        .select(
            "label",
            *["auc_" + m for m in models],
            F.col("_best.model").alias("best_model"),
            F.col("_best.auc").alias("best_auc"),
            F.when(F.col("_best.auc").isNotNull() & F.col("auc_" + external).isNotNull(), F.col("_best.auc") > F.col("auc_" + external)).alias("beats_baseline"),
            (F.col("_best.auc") - F.col("auc_" + external)).alias("margin"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def top_class(scores: DataFrame, findings: Sequence[str] = MANIFEST_FINDINGS) -> DataFrame:
    """Top finding of each distinct score row, skipping null and NaN, and its softmax share."""
    rows = scores.select("model_name", "image_index", *[prob_column(f) for f in findings]).distinct()
    vals = F.array(*[F.col(prob_column(f)).cast("double") for f in findings])
    return rows.select("model_name", "image_index", vals.alias("_v")).select(
        "model_name", "image_index", *top_of(F.col("_v"), findings)
    )


def top_of(values, findings: Sequence[str] = MANIFEST_FINDINGS):
    """Columns top_idx, top_label, top_prob, top_softmax of a double array, skipping null and NaN."""
    valid = F.filter(values, lambda x: x.isNotNull() & ~F.isnan(x))
    m = F.array_max(valid)
    idx = (F.array_position(values, m) - 1).cast("int")
    denom = F.aggregate(valid, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x))
    names = F.array(*[F.lit(f) for f in findings])
    return [
        F.when(m.isNotNull(), idx).alias("top_idx"),
        F.when(m.isNotNull(), F.get(names, idx)).alias("top_label"),
        m.alias("top_prob"),
        F.when(m.isNotNull(), F.exp(m) / denom).alias("top_softmax"),
    ]


def missed_more(counts: DataFrame, known: Column) -> DataFrame:
    """Add the difference of two miss rates with its 95% interval, and whether it leaves 0 out.

    ``counts`` has ``n_pos`` and ``n_missed`` of a group, ``other_pos`` and
    ``other_missed`` of all others. Where ``known`` is false, the misses and
    all that follows from them are null.
    """

    def share(missed: str, pos: str) -> tuple[Column, Column]:
        p = (F.col(missed) + 1) / (F.col(pos) + 2)
        return p, p * (1 - p) / (F.col(pos) + 2)

    (p, p_var), (q, q_var) = share("n_missed", "n_pos"), share("other_missed", "other_pos")
    margin = 1.96 * F.sqrt(p_var + q_var)
    staged = counts.withColumn("diff", p - q).withColumn("ci_low", p - q - margin).withColumn("ci_high", p - q + margin)
    staged = staged.withColumn("differs", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))
    return staged.withColumns({c: F.when(known, F.col(c)) for c in ("n_missed", "other_missed", "diff", "ci_low", "ci_high", "differs")})
