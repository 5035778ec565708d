"""Stream forms against their table forms."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.plans import activity as A
from tidemark.plans import events as E
from tidemark.plans import words as Wd
from tidemark.streaming import more as M


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_windowed_word_count_stream_emits_closed_windows(spark, sf_small, tmp_path):
    got = M.windowed_word_count_stream(spark, sf_small, location=str(tmp_path / "job"))
    want = Wd.windowed_word_count(spark, sf_small)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0
    last = want.agg(F.max("window_end_ms")).first()[0]
    assert want.where(F.col("window_end_ms") < last - 10_000).exceptAll(got).count() == 0


def test_running_word_count_stream_totals(spark, sf_small, tmp_path):
    got = M.running_word_count_stream(spark, sf_small, location=str(tmp_path / "job"))
    want = Wd.running_word_count(spark, sf_small).groupBy("word").agg(F.max("count").alias("count"))
    assert rows(got) == rows(want)


def test_freezing_alarm_stream_outputs(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    M.freezing_alarm_stream(spark, sf_small, out, location=str(tmp_path / "job"))
    raw = spark.read.parquet(os.path.join(sf_small, "readings.parquet")).dropDuplicates(["reading_id"])
    assert spark.read.parquet(f"{out}/main").count() == raw.count()
    assert spark.read.parquet(f"{out}/alarm").count() == raw.where("temperature < 32.0").count()


@pytest.fixture
def arriving(spark, sf_small, tmp_path):
    """The event lines in three files, in order of arrival; each becomes a micro-batch."""
    lines = spark.read.parquet(os.path.join(sf_small, "event_lines.parquet"))
    bounds = lines.approxQuantile("line_id", [0.3, 0.7], 0.01)
    for part in (F.col("line_id") <= bounds[0], F.col("line_id").between(bounds[0] + 1, bounds[1]),
                 F.col("line_id") > bounds[1]):
        lines.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "data" / "event_lines.parquet"))
        time.sleep(0.05)
    return str(tmp_path / "data")


def test_late_lines_are_found_across_batches(spark, arriving, tmp_path):
    got = M.late_row_split_stream(spark, arriving, location=str(tmp_path / "job"), max_files_per_trigger=1)
    assert got.where("is_late").count() > 0
    assert rows(got.drop("wm_ms")) == rows(E.late_row_split(spark, arriving))


def test_event_time_timer_stream_fires_due_timers(spark, sf_small, tmp_path):
    got = M.event_time_timer_stream(spark, sf_small, location=str(tmp_path / "job"))
    want = E.event_time_timer(spark, sf_small)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0


def test_login_sequence_stream_matches_table(spark, sf_small, tmp_path):
    got = M.login_fail_sequence_stream(spark, sf_small, location=str(tmp_path / "job"))
    assert rows(got) == rows(A.login_fail_sequence(spark, sf_small))


def test_window_join_stream_matches_table(spark, sf_small, tmp_path):
    got = M.window_join_stream(spark, sf_small, location=str(tmp_path / "job"))
    assert rows(got) == rows(A.window_join_click_browse(spark, sf_small))


def test_late_lines_revise_windows_across_batches(spark, arriving, tmp_path):
    got = M.late_window_update_stream(spark, arriving, location=str(tmp_path / "job"), max_files_per_trigger=1)
    want = E.late_window_update(spark, arriving)
    assert rows(got.select(want.columns)) == rows(want)


def test_late_lines_are_redirected_intact(spark, arriving, tmp_path):
    out = str(tmp_path / "out")
    counts = M.late_window_redirect_stream(spark, arriving, out, location=str(tmp_path / "job"),
                                           max_files_per_trigger=1)
    assert rows(counts) == rows(E.late_window_redirect(spark, arriving))
    E.late_window_redirect_outputs(spark, arriving, str(tmp_path / "table"))
    columns = ["line_id", "received_ts", "line"]
    late = spark.read.parquet(f"{out}/late").select(columns)
    assert late.count() > 0
    assert rows(late) == rows(spark.read.parquet(str(tmp_path / "table" / "late")).select(columns))


def test_upsert_stream_on_embedded_derby(spark, sf_small, tmp_path):
    from tidemark.plans import delivery as D
    from tidemark.sinks import jdbc
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    jdbc.execute_statement(spark, url, "CREATE TABLE temperatures (sensor VARCHAR(256) PRIMARY KEY, temp DOUBLE)")
    M.upsert_latest_stream(spark, sf_small, url, location=str(tmp_path / "job"))
    got = sorted(map(tuple, spark.read.jdbc(url, "temperatures").collect()), key=str)
    want = sorted((r.field, None if r.value == "null" else float(r.value))
                  for r in D.cache_latest_temperature(spark, sf_small).collect())
    assert got == sorted(want, key=str)
