"""Live boards: the same final table however the input is cut, stopped or repeated."""

import json

import pytest
from fakes import FolderClient, read_calls
from oracle import assert_same
from pyspark.sql import functions as F

from tidemark.sinks.writers import send_messages
from tidemark.streaming import board
from tidemark.streaming.merged import SeenOffsets, last_batch
from tidemark.streaming.runner import table_stream


@pytest.mark.parametrize("job, sql", [
    (board.queue_to_sensor_board, board.QUEUE_TO_SENSOR_BOARD_SQL),
    (board.live_event_counts, board.LIVE_EVENT_COUNTS_SQL),
])
def test_same_as_sql(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


def test_board_after_stops_repeats_and_a_batch_run_twice(spark, sf_mid, tmp_path):
    folder, location, topic = str(tmp_path / "data"), str(tmp_path / "job"), str(tmp_path / "topic")
    records = spark.read.parquet(f"{sf_mid}/sensor_messages.parquet")
    part = F.pmod(F.xxhash64("value"), F.lit(3))
    for i in range(3):
        # Each file also repeats records of all others.
        records.where((part == i) | (F.col("msg_offset") % 10 == 0)).coalesce(2).write.mode("append").parquet(
            f"{folder}/sensor_messages.parquet")
        job = board.SensorBoard(table_stream(spark, folder, "sensor_messages", 1), location,
                                send=lambda x: send_messages(x, lambda: FolderClient(topic), "alarms"))
        found = job.run()
    sql = board.QUEUE_TO_SENSOR_BOARD_SQL
    assert assert_same(found, sql, sf_mid) > 0
    last = last_batch(spark, f"{location}/seen")
    job.send = None
    every = spark.read.parquet(f"{folder}/sensor_messages.parquet")
    job.add(job.parsed(every, "sensor-raw"), last)  # the last batch once more, with records of earlier ones
    found = job.read(spark)
    assert assert_same(found, sql, sf_mid) > 0

    alarms = [json.loads(call[3]) for call in read_calls(topic)]
    assert len(alarms) == found.agg(F.sum("alarms")).first()[0] > 0
    assert len({(x["msg_partition"], x["msg_offset"]) for x in alarms}) == len(alarms)
    rejected = spark.read.parquet(f"{location}/quarantine").count()
    raw = records.where("topic = 'sensor-raw'").select("msg_partition", "msg_offset").distinct().count()
    assert rejected + found.agg(F.sum("n")).first()[0] == raw


def test_offsets_become_few_ranges(spark, tmp_path):
    seen = SeenOffsets(str(tmp_path / "seen"))
    rows = spark.range(0, 200_000).select(F.lit("t").alias("topic"), F.lit(1).alias("msg_partition"), F.col("id").alias("msg_offset"))
    first = rows.where("msg_offset % 100000 < 70000")
    seen.add(seen.new(first, 0), 0)
    assert seen._ranges(spark, 0).count() == 2
    assert seen.new(rows, 1).count() == 60_000
    seen.add(seen.new(rows, 1), 1)
    assert [tuple(x) for x in seen._ranges(spark, 1).collect()] == [("t", 1, 0, 199_999)]


def test_shown_counts_never_fall(spark, sf_mid, tmp_path):
    folder, location = str(tmp_path / "data"), str(tmp_path / "job")
    lines = spark.read.parquet(f"{sf_mid}/event_lines.parquet")
    for i in range(3):
        lines.where(F.col("line_id") % 3 == i).coalesce(1).write.mode("append").parquet(f"{folder}/event_lines.parquet")
        found = board.live_event_counts(spark, folder, location)
    assert assert_same(found, board.LIVE_EVENT_COUNTS_SQL, sf_mid) > 0
    counts = {}
    for row in spark.read.parquet(f"{location}/shown").orderBy("batch_id", "event_ms").collect():
        assert row["count"] > counts.get((row.key, row.window_start_ms), 0)
        counts[row.key, row.window_start_ms] = row["count"]
    assert counts == {(row.key, row.window_start_ms): row["count"] for row in found.collect()}
