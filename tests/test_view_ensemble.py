"""Classifiers by view: scores and AUCs recomputed from the saved heads and the raw tables."""

import numpy as np
import pytest

from radiolake.findings import STUDY_FINDINGS
from radiolake.plans import view_ensemble


def auc(pairs):
    pos, neg = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)) if pos and neg else None


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return 0.0


def test_view_without_images_has_no_head(spark, sf0001):
    labels, maps = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("study_labels", "feature_maps"))
    examples = view_ensemble.study_examples(labels.where("frontal_lateral = 'Frontal'"), maps, (0.5, 0.5, 0.0))
    fits = view_ensemble.fit_views(examples, max_epochs=2)
    assert list(fits) == ["Frontal"]
    scores = view_ensemble.study_scores(examples, {"Frontal": fits["Frontal"].head})
    assert scores.where("lateral is not null or combined <> frontal").count() == 0 and scores.count() > 0
    assert all(r.auc_both is None for r in view_ensemble.view_aucs(scores).collect())


def test_uncertain_findings_and_odd_rows(spark):
    """Paths and values made up for the test."""
    blank = dict.fromkeys(["sex", "age", "ap_pa", *STUDY_FINDINGS])
    row = lambda path, view, value: {**blank, "path": path, "frontal_lateral": view, "edema": value}
    rows = [row("a/s1/1_0.png", "Frontal", " 1.0"), row("a/s1/1_0.png", "Frontal", " 1.0"), row("a/s1/1_1.png", None, "-1.0"), row("1_0.png", "Frontal", "1.0"), row(None, "Lateral", "NaN")]
    columns = ["path", "sex", "age", "frontal_lateral", "ap_pa", *STUDY_FINDINGS]
    labels = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    maps = spark.createDataFrame([(f"1_{i}.png", 1, 1, 2, [2.0, -2.0]) for i in (0, 0, 1)], "image_index string, channels int, height int, width int, fmap array<float>")
    found = sorted((r.study, r.view or "", r.features, r.targets[STUDY_FINDINGS.index("edema")]) for r in view_ensemble.study_examples(labels, maps).collect())
    assert found == [("a/s1", "", [1.0], 0), ("a/s1", "Frontal", [1.0], 1)]
