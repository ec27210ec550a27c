"""Plan checks: every query stays inside the JVM, and filters and projections reach the scans."""

import inspect

import pytest

from tickwatch import queries as q

WRITING = {
    "seed_load", "gated_refresh", "build_models", "stream_ingest", "stream_refresh", "incremental_refresh",
    "live_panic_index", "live_dashboard",
}
NAMES = sorted(
    name for name, fn in inspect.getmembers(q, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == q.__name__ and name not in WRITING
)


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_plan(spark, sf0001, name):
    plan = getattr(q, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name} runs Python: {marker}"


def test_projection_and_filters_reach_the_scan(spark, sf0001):
    plan = q.unknown_tickers(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ticker)" in plan
    plan = q.dim_assets(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ticker:string>" in plan
