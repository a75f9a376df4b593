"""Physical plans: the flagship job stays JVM-side, prunes columns and never builds a Cartesian product."""

from __future__ import annotations

from firegrid.plans.detection_jobs import select_detections, top_fire_cell_days
from firegrid.plans.fact_jobs import antecedent_precipitation, build_cell_day_facts, fire_weather_anomalies, nearest_point_facts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_plan_scans_each_input_once_with_pruned_columns(spark, small):
    plan = _plan(build_cell_day_facts(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Detections are read once; the small weather side twice (cell set for the
    # pre-filter, days for the join).
    assert plan.count("fire_rows.parquet") == 1 and plan.count("weather_docs.parquet") == 2
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    scan = [line for line in plan.splitlines() if "fire_rows.parquet" in line][0]
    for unused in ("bright_ti4", "satellite", "confidence", "daynight"):
        assert unused not in scan
    assert "partial_count" in plan


def test_box_join_and_nearest_point_join_are_equi_joins(spark, small):
    for df in (select_detections(spark, small), nearest_point_facts(spark, small)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cell_days_are_not_copied_to_look_for_near_points(spark, small):
    copies = [line for line in _plan(nearest_point_facts(spark, small)).splitlines() if "Generate explode([-1,0,1])" in line]
    assert copies and not any("date#" in line for line in copies)


def test_fire_days_are_not_copied_for_each_day_before_them(spark, small):
    assert "Generate explode" not in _plan(antecedent_precipitation(spark, small))


def test_copies_of_normal_days_are_not_broadcast(spark, small):
    joins = [line for line in _plan(fire_weather_anomalies(spark, small)).splitlines() if "Join [" in line and "month_day" in line]
    assert joins and not any("BroadcastHashJoin" in line for line in joins)


def test_top_cell_days_limits_each_region_before_the_shuffle(spark, small):
    plan = _plan(top_fire_cell_days(spark, small))
    assert "WindowGroupLimit" in plan


def _lazy_jobs():
    """Every study-folder job that only plans (runs that write or fit are left out)."""
    import inspect

    from firegrid.plans import analysis_jobs, detection_jobs, fact_jobs, ingest_jobs, weather_jobs

    acting = {
        "landed_payloads", "detection_ingest_run", "weather_ingest_run", "land_chosen",
        "forest_feature_importances", "forest_importances_by_region",
        "fire_event_clusters", "fire_event_summary", "event_weather_summary",
    }
    jobs = []
    for module in (analysis_jobs, detection_jobs, fact_jobs, ingest_jobs, weather_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in acting:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                    jobs.append((name, fn))
    return jobs


def test_no_job_plans_a_cartesian_product_or_nested_loop_join(spark, small):
    offenders = []
    for name, job in _lazy_jobs():
        plan = _plan(job(spark, small))
        if "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan:
            offenders.append(name)
    assert offenders == []
