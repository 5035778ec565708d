"""Streams against tables: the same final rows across micro-batches and restarts."""

import datetime as dt
import os

from fakes import FolderClient, read_calls
from oracle import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F
from tables import readings_rows, write_tables

from tidemark.plans import delivery as D
from tidemark.plans import gating as G
from tidemark.streaming import delivery as SD
from tidemark.streaming import joins as SJ
from tidemark.streaming import stateful as SS
from tidemark.streaming import windows as SW


def split_readings(spark, src, parts=3):
    """Copy the readings table into ``folder/readings.parquet`` as several files."""
    df = spark.read.parquet(os.path.join(src, "readings.parquet"))
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("reading_id")))
    return [ordered.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def test_resumable_count_survives_restart(spark, sf_small, tmp_path):
    folder = str(tmp_path / "data")
    pieces = split_readings(spark, sf_small)
    target = f"{folder}/readings.parquet"
    location = str(tmp_path / "job")
    pieces[0].write.parquet(target)
    first = SW.resumable_window_count(spark, folder, location=location)
    assert first.count() > 0
    for p in pieces[1:]:
        p.write.mode("append").parquet(target)
    again = SW.resumable_window_count(spark, folder, location=location)
    # the whole table once, however the input was split across runs
    assert assert_same(again, SW.RESUMABLE_WINDOW_COUNT_SQL, folder) > 0
    # the restart read only the new files
    assert len(os.listdir(os.path.join(location, "checkpoint", "commits"))) >= 2


def test_window_avg_upsert_matches_table(spark, sf_small, tmp_path):
    folder = str(tmp_path / "data")
    pieces = split_readings(spark, sf_small)
    target = f"{folder}/readings.parquet"
    for p in pieces:
        p.write.mode("append").parquet(target)
    got = SW.window_avg_upsert(spark, folder, location=str(tmp_path / "job"), max_files_per_trigger=1)
    assert assert_same(got, SW.WINDOW_AVG_UPSERT_SQL, folder) > 0


def test_tumbling_avg_stream_within_delay(spark, tmp_path):
    # in-order readings far from the epoch; a final far-future reading closes every window
    base = 1_000_000_000
    pts = [(base + t, float(t % 7)) for t in range(0, 20_000, 700)] + [(base + 10_000_000, 1.0)]
    d = write_tables(spark, tmp_path / "data", readings=readings_rows(pts))
    got = SW.tumbling_avg_stream(spark, d, location=str(tmp_path / "job"))
    from tidemark.plans import windows as W
    want = W.tumbling_avg_with_bounds(spark, d).where(F.col("window_start_ms") < base + 10_000_000)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rising_alert_stream_arrival_clock(spark, tmp_path):
    # readings arrive 100 ms apart: the rise at 100 ms is cancelled by the fall at
    # 400 ms, and the rise at 500 ms arms a timer that fires with no further input
    temps = [10, 11, 11, 12, 9, 10]
    pts = [(0, float(t)) for t in temps]
    rows = readings_rows(pts)
    rows = [(r[0], r[1], r[2], r[3], r[4].replace(microsecond=0) + dt.timedelta(milliseconds=100 * i))
            for i, r in enumerate(rows)]
    # a later reading of another sensor moves the arrival watermark past the deadlines
    late = (99, "sensor_9", 0, 1.0, rows[0][4] + dt.timedelta(seconds=60))
    d = write_tables(spark, tmp_path / "data", readings=rows + [late])
    got = SS.stream_rising_temperature_alert(spark, d, location=str(tmp_path / "job"))
    t0 = int(rows[0][4].timestamp() * 1000)
    assert sorted(r.alert_ms - t0 for r in got.collect()) == [1500]


def test_stream_interval_join_matches_table(spark, sf_small, tmp_path):
    from tidemark.plans import activity as A
    got = SJ.stream_interval_join(spark, sf_small, location=str(tmp_path / "job"))
    want = A.interval_join_click_browse(spark, sf_small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_stream_lands_once(spark, sf_small, tmp_path):
    out, location = str(tmp_path / "landed"), str(tmp_path / "job")
    landed = SD.ingest_messages_stream(spark, sf_small, out, location=location)
    want = D.ingest_sensor_messages(spark, sf_small)
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    again = SD.ingest_messages_stream(spark, sf_small, out, location=location)
    assert again.count() == want.count()


def test_alarm_stream_delivers_each_alarm_once(spark, sf_small, tmp_path):
    folder, location = str(tmp_path / "topic"), str(tmp_path / "job")
    SD.publish_alarms_stream(spark, sf_small, lambda: FolderClient(folder), "alarms", location=location)
    SD.publish_alarms_stream(spark, sf_small, lambda: FolderClient(folder), "alarms", location=location)
    sent = sorted(c[3] for c in read_calls(folder))
    want = sorted(r.value for r in D.alarms_to_topic(spark, sf_small).collect())
    assert sent == want


def test_stream_window_tables_on_dirty_rows(spark, odd_dir, tmp_path):
    got = SW.window_avg_upsert(spark, odd_dir, location=str(tmp_path / "avg"))
    assert assert_same(got, SW.WINDOW_AVG_UPSERT_SQL, odd_dir) > 0
    got = SW.resumable_window_count(spark, odd_dir, location=str(tmp_path / "count"))
    assert assert_same(got, SW.RESUMABLE_WINDOW_COUNT_SQL, odd_dir) > 0


def test_topic_stream_reads_each_record_once(spark, sf_small, tmp_path):
    location = str(tmp_path / "job")
    got = SD.read_topic_stream(spark, sf_small, location=location)
    want = D.read_topic_messages(spark, sf_small)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    again = SD.read_topic_stream(spark, sf_small, location=location)
    assert again.count() == want.count()
