"""Physical plans of the batch jobs: no Cartesian products, nested-loop joins or Python UDFs."""
import inspect
import os

import pytest

from gridlens.plans import followup, forecasting, hourly, minute, spikes, units

MODULES = [minute, hourly, spikes, units, forecasting, followup]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _jobs():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
                yield f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn


JOBS = dict(_jobs())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_nested_loops_or_python(spark, data_root, name):
    out = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    if isinstance(out, tuple):
        out = out[-1]
    plan = _plan(out)
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_scans_read_only_the_needed_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    plan = minute.daily_base_load(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "active_power_W" in plan and "phase1_voltage_V" not in plan
    raw_plan = hourly.gap_report(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "startMeasureExport" not in raw_plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in raw_plan else True


@pytest.mark.parametrize("job", [minute.power_factor, minute.enrich_minute_temperature, spikes.rapid_changes, spikes.spikes_by_hour])
def test_readings_never_join_on_their_meter_alone(spark, data_root, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    keys = [line.split("[", 1)[1].split("]", 1)[0] for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(keys) > 0
    alone = [k for k in keys if "," not in k]
    assert alone == [], alone
