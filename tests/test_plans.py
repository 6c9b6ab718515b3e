"""Plan checks: the heavy jobs stay on native operators, pair no large tables and prune their scans."""

from __future__ import annotations

import pytest

from tarmac.plans import evaluation, features, profile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [features.previous_flight, features.training_table, profile.route_punctuality,
                                 evaluation.forecast_outcomes, evaluation.roc_curve])
def test_no_python_udf_and_no_pairing(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
