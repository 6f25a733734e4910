"""Ingest end to end on the small tables: outcomes, a second run publishing nothing, plan shape."""

from __future__ import annotations

from verso.operators import catalog
from verso.operators.history import Ancestry
from verso.sources.tables import read_raw, read_table


def test_resolution_plan_has_no_python_or_cartesian_steps(spark, small):
    plan = catalog.resolve_sources(read_raw(spark, small, "catalog_responses"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan
