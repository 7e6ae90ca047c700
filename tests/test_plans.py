"""Plan shape of every batch job: no pair-everything joins, no per-row Python."""

import pytest

from nimbus.__main__ import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_has_no_cross_join_or_python(spark, tiny, name):
    df = jobs()[name](spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"
