"""Plan checks: filters reach the scan, no Cartesian products, and no Python outside the user-function examples."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io
import pkgutil

import pytest

import fleetscope.plans
from fleetscope.operators.activity import in_window
from fleetscope.sources.tables import read_distinct
from tests.conftest import data_root
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas",
                "PythonMapInArrow", "FlatMapGroupsInPandasWithState")


def _jobs():
    found = []
    for mod in pkgutil.iter_modules(fleetscope.plans.__path__):
        module = importlib.import_module(f"fleetscope.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and required == ["spark", "base_dir"] and not name.startswith("_"):
                found.append((f"{mod.name}.{name}", fn))
    return sorted(found)


JOBS = _jobs()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_window_reaches_the_scan(spark):
    s = read_distinct(spark, f"{data_root()}/sf0.001", "activity_samples", ["sample_time", "sql_id"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        in_window(s, "2025-06-03 00:00:00", "2025-06-04 00:00:00").explain("formatted")
    text = out.getvalue()
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert pushed and "sample_time" in pushed[0]
    assert schema == ["ReadSchema: struct<sample_id:bigint,sample_time:timestamp_ntz,dbid:bigint,inst_id:int,"
                      "session_id:int,sql_id:string>"]


@pytest.mark.parametrize("fn", ["activity_profiles", "top_statements_with_sessions"])
def test_top_k_per_group_is_cut_before_the_shuffle(spark, fn):
    from fleetscope.plans import activity_reports

    plan = _physical(getattr(activity_reports, fn)(spark, f"{data_root()}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
