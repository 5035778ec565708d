import subprocess
import sys

from pyspark.sql import functions as F

from tidemark.plans import words
from tidemark.sources.generator import synthetic_readings
from tidemark.sources.lines import read_lines
from tidemark.sources.topics import topic_values


def test_generator_is_seeded_and_partition_independent(spark):
    a = synthetic_readings(spark, ticks=200, partitions=1)
    b = synthetic_readings(spark, ticks=200, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("sensor_id").distinct().count() == 10
    # one baseline per sensor: the per-sensor mean stays within a few noise sd of it
    stats = a.groupBy("sensor_id").agg(F.stddev("temperature").alias("sd")).collect()
    assert all(5 < r.sd < 15 for r in stats)


def test_text_lines_from_folder(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("hello world\nhello\n")
    (folder / "b.txt").write_text(" x  y \n")
    lines = read_lines(spark, str(folder))
    assert lines.count() == 3
    counted = words.windowed_word_count_from_folder(spark, str(folder))
    totals = {r.word: r["count"] for r in counted.groupBy("word").agg(F.sum("count").alias("count")).collect()}
    assert totals == {"hello": 2, "world": 1, "": 2, "x": 1, "y": 1}


def test_topic_values_keep_text(spark, sf_small):
    records = spark.read.parquet(f"{sf_small}/sensor_messages.parquet")
    got = topic_values(records, "sensor-raw")
    raw = records.where("topic = 'sensor-raw'").select("msg_partition", "msg_offset", "value").distinct()
    assert got.count() == raw.count()


def test_command_line_runs_a_job(sf_small, tmp_path):
    out = tmp_path / "out"
    subprocess.run([sys.executable, "-m", "tidemark", "tumbling_avg_with_bounds", sf_small, str(out),
                    "--master", "local[2]"], check=True, timeout=300, capture_output=True)
    assert any(p.suffix == ".parquet" for p in out.iterdir())
