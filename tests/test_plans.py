"""Physical-plan checks: what the optimizer made of the jobs."""

import re

import pytest

from tidemark.plans import activity, delivery, events, gating, readings, reports, routing, windows, words

BUILT_IN_JOBS = {
    "tumbling_avg_with_bounds": windows.tumbling_avg_with_bounds,
    "tumbling_min_max": windows.tumbling_min_max,
    "sliding_min": windows.sliding_min,
    "running_min": readings.running_min,
    "late_rows_report": readings.late_rows_report,
    "latest_temperature_snapshot": readings.latest_temperature_snapshot,
    "running_word_count": words.running_word_count,
    "windowed_word_count": words.windowed_word_count,
    "watermark_bounded": events.watermark_bounded,
    "late_window_update": events.late_window_update,
    "early_window_results": events.early_window_results,
    "interval_join_click_browse": activity.interval_join_click_browse,
    "click_browse_counts": activity.click_browse_counts,
    "window_join_click_browse": activity.window_join_click_browse,
    "login_fail_sequence": activity.login_fail_sequence,
    "control_gate": gating.control_gate,
    "union_reading_feeds": routing.union_reading_feeds,
    "ingest_sensor_messages": delivery.ingest_sensor_messages,
}
# Jobs whose scan has no key: their carry table, one row per bucket, is the
# only thing allowed to meet in a single partition.
KEYLESS = {"late_rows_report", "watermark_bounded", "late_window_update"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BUILT_IN_JOBS))
def test_plan_shape(spark, sf_small, name):
    plan = physical(BUILT_IN_JOBS[name](spark, sf_small))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython",
                   "MapInPandas", "FlatMapGroupsInPandas"):
        assert banned not in plan, banned
    if name not in KEYLESS:
        assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = physical(windows.tumbling_min_max(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("ingest_ts" not in s for s in schemas)
    plan = physical(routing.filter_project(spark, sf_small))
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,sensor_1)]" in plan


def test_outliers_send_readings_to_two_slices_and_no_further(spark, sf_small):
    found = reports.temperature_outliers(spark, sf_small)
    found.collect()
    sums, placed = physical(found).split("Initial Plan")[0].split("Union")
    assert "Exchange" not in sums and "ReusedExchange" in placed


@pytest.mark.parametrize("job", [gating.control_gate, gating.gated_tumbling_avg])
def test_gated_readings_are_read_and_moved_once(spark, sf_small, job):
    plan = physical(job(spark, sf_small))
    assert plan.count("FileScan parquet [reading_id") == plan.count("REPARTITION_BY_NUM") == 1
