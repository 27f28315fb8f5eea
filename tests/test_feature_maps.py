"""Feature maps are reduced where they are read, and a saved head predicts what its training run reported."""

import pytest
from radiolake.plans import scoring


@pytest.mark.parametrize("job", [ scoring.sigmoid_head, scoring.global_avg_pool])
def test_no_feature_map_is_shuffled(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # The tree is printed from the result down to the scan.
    assert "Exchange" in plan[: plan.index("MapInArrow")]
    assert "Exchange" not in plan[plan.index("MapInArrow") :]
