"""Spark jobs against reference SQL run by DuckDB over the same tables."""

import pytest

from radiolake.plans import  reports, runs

TABLES = ["manifest", "model_scores", "subset_list", "image_files", "study_labels", "batch_losses", "radiographs", "feature_maps", "classifier_heads", "finding_priors"]


def test_auc_binned_is_exact_when_bins_exceed_distinct_scores(spark, sf001):
    exact = {(r.model_name, r.label): r.auc for r in reports.auc_per_label(spark, sf001).collect()}
    binned = {(r.model_name, r.label): r.auc for r in reports.auc_per_label_binned(spark, sf001, bins=10001).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        assert (v is None and binned[k] is None) or abs(v - binned[k]) < 1e-9
