"""Physical plans: no Python evaluation, no Cartesian products or nested-loop joins, filters reach the scan."""

import os

import pytest

from pagelens.plans import editing, history, pageviews, raw_log, refinement, requests, upkeep

MODULES = [raw_log, pageviews, requests, editing, history, upkeep, refinement]
JOBS = [(m, name) for m in MODULES for name in m.ORACLE]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_slow_operators(spark, data_dir, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = editing.daily_edits_metrics(spark, os.path.join(data_dir, "sf0.001"))
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in text.splitlines() if line.strip().startswith("PushedFilters")]
    schema = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert pushed and "EqualTo(event_entity,revision)" in pushed[0] and "EqualTo(snapshot,2026-02)" in pushed[0]
    assert schema and "event_comment" not in schema[0] and "page_title" not in schema[0]


def test_top_lists_limit_before_the_shuffle(spark, data_dir):
    plan = _plan(pageviews.top_articles_daily(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_actors_of_articles_are_counted_once(spark, data_dir):
    """The top list reads its rows twice; counting the actors of all requests for each would double the shuffle."""
    plan = _plan(requests.top_articles_by_country_daily(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Expand" not in plan


def _steps_after_windows(df) -> str:
    """The part of the plan that runs on the windows: what stands above the step that makes them."""
    above, made, _ = _plan(df).partition("Generate inline")
    assert made, "the windows are not cut from gathered rows"
    return above


def test_actor_labels_hold_no_windows_in_memory(spark, data_dir):
    """Each hourly row lies in up to 24 windows, so grouping those would need many times the memory of the rows."""
    assert "Aggregate" not in _steps_after_windows(requests.actor_labels_hourly(spark, os.path.join(data_dir, "sf0.001")))


def test_actor_rollup_holds_no_windows_in_memory(spark, data_dir):
    assert "Aggregate" not in _steps_after_windows(requests.actor_metrics_rollup(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("job", [requests.actor_metrics_rollup, requests.pageview_actor_hourly])
def test_hourly_rows_are_not_gathered_by_grouping(spark, data_dir, job):
    """Grouping would hold all hourly rows of a task at once, twice over; a window takes up one actor after the other."""
    lists = [line for line in _plan(job(spark, os.path.join(data_dir, "sf0.001"))).splitlines() if "collect_list(" in line]
    assert lists and not any("Aggregate" in line for line in lists)


def test_relabelled_views_group_only_automated_windows(spark, data_dir):
    """One label per actor and hour is kept, but only automated ones are compared for that."""
    above = _steps_after_windows(requests.pageview_actor_hourly(spark, os.path.join(data_dir, "sf0.001")))
    assert "Filter" in above[above.rindex("Aggregate"):]
