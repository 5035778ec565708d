"""Stream jobs keep every row, whatever the order in which files land, and small parsing rules."""

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark import __main__ as cli
from tidemark.functions.parse import parse_event_lines
from tidemark.functions.text import split_whitespace
from tidemark.operators.udfs import keyed_process
from tidemark.streaming import delivery, windows


@pytest.fixture
def shuffled(spark, sf_small, tmp_path):
    """The feeds in three files each, of which the last arrivals land first."""
    for name, arrival in (("readings", "ingest_ts"), ("sensor_messages", "msg_ts")):
        rows = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        folder = tmp_path / "data" / f"{name}.parquet"
        bounds = rows.select(F.unix_micros(arrival).cast("double").alias("at")).approxQuantile("at", [0.4, 0.7], 0.01)
        at = F.unix_micros(arrival)
        for part in (at > bounds[1], at <= bounds[0], (at > bounds[0]) & (at <= bounds[1])):
            rows.where(part).coalesce(1).write.mode("append").parquet(str(folder))
    return str(tmp_path / "data")


def test_windows_count_late_files(spark, shuffled, tmp_path):
    connection = duckdb.connect()
    readings = glob.glob(f"{shuffled}/readings.parquet/*.parquet")
    connection.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet({readings})")
    got = windows.resumable_window_count(spark, shuffled, location=str(tmp_path / "counts"), max_files_per_trigger=1)
    want = connection.execute(windows.RESUMABLE_WINDOW_COUNT_SQL).fetchall()
    columns = ["sensor_id", "window_start_ms", "window_end_ms", "count"]
    assert sorted(map(str, map(tuple, got.select(columns).collect()))) == sorted(map(str, want))


def test_topic_and_ingest_keep_late_partitions(spark, shuffled, tmp_path):
    key = ["topic", "msg_partition", "msg_offset"]
    records = spark.read.parquet(f"{shuffled}/sensor_messages.parquet").dropDuplicates(key)
    landed = delivery.ingest_messages_stream(spark, shuffled, str(tmp_path / "out"), str(tmp_path / "job"))
    assert landed.count() == landed.select(key).distinct().count() == records.count()


def test_split_keeps_separator_before_unicode_line_end(spark):
    lines = spark.createDataFrame([("foo \u2028",), ("foo \x85",), ("foo \t ",)], "line string")
    assert [r[0] for r in lines.select(split_whitespace("line")).collect()] == [["foo", "\u2028"], ["foo", "\x85"], ["foo"]]


def test_least_long_is_rejected(spark):
    lines = spark.createDataFrame([("a -9223372036854775808",), ("a 5",)], "line string")
    assert [r.accepted for r in parse_event_lines(lines).collect()] == [False, True]


def test_two_folders_run_the_default_job(monkeypatch):
    called = []
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: called.append("session") or (_ for _ in ()).throw(StopIteration))
    with pytest.raises(StopIteration):
        cli.main(["in", "out"])
    assert called == ["session"]


def test_schema_text_may_hold_commas(spark):
    class Echo:
        def start(self, key): ...

        def process(self, key, rows):
            return [(key[0], None) for _ in rows["k"]]

        def finish(self, key):
            return []

    rows = spark.createDataFrame([("a",), ("b",)], "k string")
    got = keyed_process(rows, ["k"], [], Echo, "k string, amount decimal(18,2)")
    assert sorted(r.k for r in got.collect()) == ["a", "b"]
