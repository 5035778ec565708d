"""The catalogue of named jobs, for the command line and for callers that
pick a job by name. Every job is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (activity, addresses, alerts, delivery, events, gating, hooks, readings, reports, routing,
                            windows, words)
from tidemark.streaming import board
from tidemark.streaming import joins as stream_joins
from tidemark.streaming import more as stream_more
from tidemark.streaming import records
from tidemark.streaming import stateful as stream_state
from tidemark.streaming import windows as stream_windows

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        "tumbling_avg_with_bounds": windows.tumbling_avg_with_bounds,
        "tumbling_avg": windows.tumbling_avg,
        "tumbling_avg_full_window": windows.tumbling_avg_full_window,
        "tumbling_min_max": windows.tumbling_min_max,
        "tumbling_last_max": windows.tumbling_last_max,
        "sliding_min": windows.sliding_min,
        "project_sensor_id": routing.project_sensor_id,
        "filter_sensor": routing.filter_sensor,
        "filter_project": routing.filter_project,
        "replicate_rows": routing.replicate_rows,
        "rebalance": routing.rebalance,
        "partition_by_key": routing.partition_by_key,
        "union_reading_feeds": routing.union_reading_feeds,
        "co_map": routing.co_map,
        "co_flat_map": routing.co_flat_map,
        "freezing_alarm": routing.freezing_alarm,
        "assign_event_time": routing.assign_event_time,
        "parse_event_lines": events.parse_event_lines,
        "watermark_ascending": events.watermark_ascending,
        "watermark_bounded": events.watermark_bounded,
        "late_row_split": events.late_row_split,
        "event_time_window_count": events.event_time_window_count,
        "late_window_redirect": events.late_window_redirect,
        "late_window_update": events.late_window_update,
        "watermark_periodic": events.watermark_periodic,
        "early_window_results": events.early_window_results,
        "event_time_timer": events.event_time_timer,
        "processing_time_timer": events.processing_time_timer,
        "tokenize_lines": words.tokenize_lines,
        "running_word_count": words.running_word_count,
        "windowed_word_count": words.windowed_word_count,
        "trending_words": words.trending_words,
        "running_min": readings.running_min,
        "running_reduce": readings.running_reduce,
        "late_rows_report": readings.late_rows_report,
        "latest_temperature_snapshot": readings.latest_temperature_snapshot,
        "write_topic_messages": delivery.write_topic_messages,
        "alarms_to_topic": delivery.alarms_to_topic,
        "readings_text_export": delivery.readings_text_export,
        "index_readings": delivery.index_readings,
        "cache_latest_temperature": delivery.cache_latest_temperature,
        "upsert_sensor_temperatures": delivery.upsert_sensor_temperatures,
        "read_topic_messages": delivery.read_topic_messages,
        "ingest_sensor_messages": delivery.ingest_sensor_messages,
        "interval_join_click_browse": activity.interval_join_click_browse,
        "click_browse_counts": activity.click_browse_counts,
        "window_join_click_browse": activity.window_join_click_browse,
        "user_visit_report": activity.user_visit_report,
        "login_attack_report": reports.login_attack_report,
        "address_attack_report": addresses.address_attack_report,
        "sensor_silence_report": reports.sensor_silence_report,
        "sensor_silence_stream": stream_state.sensor_silence_stream,
        "watermark_multi_input": activity.watermark_multi_input,
        "login_fail_sequence": activity.login_fail_sequence,
        "control_gate": gating.control_gate,
        "gated_tumbling_avg": gating.gated_tumbling_avg,
        "rising_temperature_alert": alerts.rising_temperature_alert,
        "periodic_count_report": alerts.periodic_count_report,
        "resumable_window_count": stream_windows.resumable_window_count,
        "window_avg_upsert": stream_windows.window_avg_upsert,
        "queue_to_sensor_board": board.queue_to_sensor_board,
        "live_event_counts": board.live_event_counts,
        "temperature_records": records.temperature_records,
        "temperature_outliers": reports.temperature_outliers,
        "stream_event_time_window_count": stream_windows.stream_event_time_window_count,
        "stream_interval_join": stream_joins.stream_interval_join,
        "stream_rising_temperature_alert": stream_state.stream_rising_temperature_alert,
        "stream_control_gate": stream_state.stream_control_gate,
        "tumbling_avg_stream": stream_windows.tumbling_avg_stream,
        "windowed_word_count_stream": stream_more.windowed_word_count_stream,
        "running_word_count_stream": stream_more.running_word_count_stream,
        "late_row_split_stream": stream_more.late_row_split_stream,
        "event_time_timer_stream": stream_more.event_time_timer_stream,
        "login_fail_sequence_stream": stream_more.login_fail_sequence_stream,
        "periodic_count_report_stream": stream_state.stream_periodic_count_report,
        "window_join_stream": stream_more.window_join_stream,
        "late_window_update_stream": stream_more.late_window_update_stream,
        "late_window_redirect_stream": stream_more.late_window_redirect_stream,
        "udf_scalar": hooks.udf_scalar,
        "udtf_flat_map": hooks.udtf_flat_map,
        "udaf_mergeable": hooks.udaf_mergeable,
        "udf_whole_window": hooks.udf_whole_window,
        "udf_keyed_process": hooks.udf_keyed_process,
        "udf_co_process": hooks.udf_co_process,
        "udf_sink": hooks.udf_sink,
        "udf_with_lifecycle": hooks.udf_with_lifecycle,
}
