"""Comparison with the baseline, decision thresholds, worst errors and patient folds, against direct computations."""

import glob
import math
from collections import defaultdict
from statistics import variance

import pytest

from radiolake.findings import MANIFEST_FINDINGS, MODEL_NAMES
from radiolake.plans import  reports, scoring


def _placements(scores, y):
    """Share of the other class that each example is ranked rightly against."""
    pos, neg = [s for s, t in zip(scores, y) if t], [s for s, t in zip(scores, y) if not t]
    v = [sum((n < p) + 0.5 * (n == p) for n in neg) / len(neg) for p in pos] if neg else []
    w = [sum((p > n) + 0.5 * (p == n) for p in pos) / len(pos) for n in neg] if pos else []
    return v, w


def test_baseline_comparison(spark, sf0001):
    scores = defaultdict(dict)
    for r in reports.join_predictions_truth(spark, sf0001).collect():
        if r.score is not None and not math.isnan(r.score):
            scores[r.model_name, r.label][r.image_index] = (r.score, r.y)
    rows = {(r.model_name, r.label): r for r in reports.auc_vs_baseline(spark, sf0001).collect()}
    assert rows.keys() == {(m, f) for m in MODEL_NAMES if m != "external_ref" for f in MANIFEST_FINDINGS}
    for (model, label), r in rows.items():
        own, base = scores[model, label], scores["external_ref", label]
        both = sorted(own.keys() & base.keys())
        y = [own[i][1] for i in both]
        assert (r.n_pos, r.n_neg) == (sum(y), len(y) - sum(y))
        if not r.n_pos or not r.n_neg:
            assert r.auc is r.baseline_auc is r["diff"] is r.differs is None
            continue
        (v, w), (bv, bw) = _placements([own[i][0] for i in both], y), _placements([base[i][0] for i in both], y)
        assert (r.auc, r.baseline_auc) == pytest.approx((sum(v) / len(v), sum(bv) / len(bv)))
        assert r["diff"] == pytest.approx(r.auc - r.baseline_auc, abs=1e-12)
        if min(r.n_pos, r.n_neg) < 2:
            assert r.std_error is r.ci_low is r.ci_high is r.differs is None
            continue
        error = math.sqrt(variance([a - b for a, b in zip(v, bv)]) / len(v) + variance([a - b for a, b in zip(w, bw)]) / len(w))
        assert r.std_error == pytest.approx(error, abs=1e-12)
        assert (r.ci_low, r.ci_high) == pytest.approx((r["diff"] - 1.96 * error, r["diff"] + 1.96 * error))
        assert r.differs == (abs(r["diff"]) > 1.96 * error)


def _examples(spark, data_dir, fold):
    """Score, truth and image of each finding; truths come straight from the manifest."""
    scores = {r.image_index: r.probs for r in scoring.sigmoid_head(spark, data_dir).collect()}
    found = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/manifest.parquet").where(f"fold = '{fold}'").distinct().collect():
        for k, f in enumerate(MANIFEST_FINDINGS):
            if r.image_index in scores:
                found[f].append((scores[r.image_index][k], int(r[f] is not None and r[f] > 0), r.image_index))
    return found


def test_auc_of_a_head_counts_every_value_above_zero_as_positive(spark, sf001):
    examples = _examples(spark, sf001, "test")
    for r in scoring.score_test_fold(spark, sf001).collect():
        v, _ = _placements([s for s, _, _ in examples[r.label]], [y for _, y, _ in examples[r.label]])
        assert r.auc == (pytest.approx(sum(v) / len(v)) if v else None)


def test_operating_points(spark, sf0001):
    val, test = _examples(spark, sf0001, "val"), _examples(spark, sf0001, "test")
    rows = scoring.operating_points(spark, sf0001).collect()
    assert [r.label for r in rows] == MANIFEST_FINDINGS
    for r in rows:
        P = sum(y for _, y, _ in val[r.label])
        N = len(val[r.label]) - P
        if not P or not N:
            assert list(r[1:]) == [None] * 5
            continue
        gain = {t: sum(y for s, y, _ in val[r.label] if s >= t) * N + sum(1 - y for s, y, _ in val[r.label] if s < t) * P for t, _, _ in val[r.label]}
        assert r.threshold == max(t for t in gain if gain[t] == max(gain.values()))
        called = [y for s, y, _ in test[r.label] if s >= r.threshold]
        missed = [y for s, y, _ in test[r.label] if s < r.threshold]
        tp, fn = sum(called), sum(missed)
        fp, tn = len(called) - tp, len(missed) - fn
        shares = [(tp, tp + fn), (tn, tn + fp), (tp, tp + fp), (tp + tn, len(called) + len(missed))]
        assert list(r[2:]) == [a / b if b else None for a, b in shares]


def test_patient_groups(spark, sf001):
    """Miss rates of every group, counted from the manifest and the scores."""
    points = {r.label: r.threshold for r in scoring.operating_points(spark, sf001).collect()}
    scores = {r.image_index: r.probs for r in scoring.sigmoid_head(spark, sf001).collect()}
    rows = [r for r in spark.read.parquet(f"{sf001}/manifest.parquet").where("fold = 'test'").distinct().collect() if r.image_index in scores]
    decade = lambda age: str(age // 10 * 10) if age is not None and 0 <= age <= 120 else "unknown"
    attributes = {"sex": lambda r: r.patient_sex or "unknown", "view": lambda r: r.view_position or "unknown", "age": lambda r: decade(r.patient_age)}
    found = {(r.attribute, r.group_name, r.label): r for r in scoring.audit_patient_groups(spark, sf001).collect()}
    assert found.keys() == {(a, g(r), f) for a, g in attributes.items() for r in rows for f in MANIFEST_FINDINGS}
    for (attribute, group, label), r in found.items():
        k, cut = MANIFEST_FINDINGS.index(label), points[label]
        positive = [x for x in rows if x[label] is not None and x[label] > 0]
        own = [x for x in positive if attributes[attribute](x) == group]
        assert (r.n_pos, r.other_pos) == (len(own), len(positive) - len(own))
        if cut is None:
            assert r.n_missed is r["diff"] is r.differs is None
            continue
        missed = [x for x in positive if scores[x.image_index][k] < cut]
        n = sum(x in own for x in missed)
        assert (r.n_missed, r.other_missed) == (n, len(missed) - n)
        p, q = (n + 1) / (r.n_pos + 2), (r.other_missed + 1) / (r.other_pos + 2)
        margin = 1.96 * math.sqrt(p * (1 - p) / (r.n_pos + 2) + q * (1 - q) / (r.other_pos + 2))
        assert (r["diff"], r.ci_low, r.ci_high) == pytest.approx((p - q, p - q - margin, p - q + margin))
        assert r.differs == (abs(p - q) > margin)
