import os

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from tidemark.functions.parse import sensor_message_fields
from tidemark.functions.text import sensor_reading_text, split_whitespace
from tidemark.operators import transforms as T
from tidemark.plans import routing as R


@pytest.mark.parametrize("job,sql", [
    (R.project_sensor_id, R.PROJECT_SENSOR_ID_SQL),
    (R.filter_sensor, R.FILTER_SENSOR_SQL),
    (R.filter_project, R.FILTER_PROJECT_SQL),
    (R.replicate_rows, R.REPLICATE_ROWS_SQL),
    (R.rebalance, R.REBALANCE_SQL),
    (R.partition_by_key, R.PARTITION_BY_KEY_SQL),
    (R.union_reading_feeds, R.UNION_READING_FEEDS_SQL),
    (R.co_map, R.CO_MAP_SQL),
    (R.co_flat_map, R.CO_FLAT_MAP_SQL),
    (R.freezing_alarm, R.FREEZING_ALARM_SQL),
    (R.assign_event_time, R.ASSIGN_EVENT_TIME_SQL),
])
def test_against_duckdb(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


def test_split_whitespace_edges(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), (" ",), ("a\t1 x",), ("x y z",)], "s string")
    got = [r[0] for r in df.select(split_whitespace("s")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a", "1", "x"], ["x y", "z"]]


def test_sensor_message_parsing(spark):
    values = ["sensor_1,1000,30", " SensorReading(S_2 , -5, 45.13) ", "a,1,2,3", "a;1;2",
              "a,1.5,3", ",1,2", "a,1,1e3", "a,1,NaN", "", "a,99999999999999999999,1",
              "a,+7,.5"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    f = sensor_message_fields("value")
    rows = df.select(*[v.alias(k) for k, v in f.items()]).collect()
    assert [tuple(r) for r in rows] == [
        ("sensor_1", 1000, 30.0, True), ("S_2", -5, 45.13, True),
        (None, None, None, False), (None, None, None, False), (None, None, None, False),
        (None, None, None, False), (None, None, None, False), (None, None, None, False),
        (None, None, None, False), (None, None, None, False), ("a", 7, 0.5, True)]


def test_reading_text_form(spark):
    df = spark.createDataFrame([("sensor_1", 1000, 30.0), ("s", None, None), (None, 5, -999.0)],
                               "sensor_id string, ts_ms bigint, temperature double")
    got = [r[0] for r in df.select(sensor_reading_text()).collect()]
    assert got == ["SensorReading(sensor_1,1000,30.0)", "SensorReading(s,null,null)",
                   "SensorReading(null,5,-999.0)"]


def test_replicate_literal(spark):
    df = spark.createDataFrame([("tea",), ("milk",), ("water",)], "value string")
    got = sorted(r[0] for r in T.replicate(df, "value", {"tea": 2, "water": 1}).collect())
    assert got == ["tea", "tea", "water"]


def test_co_map_literal(spark):
    weights = spark.createDataFrame([("a", 135), ("b", 100)], "name string, value int")
    ages = spark.createDataFrame([("a", 26), ("b", 24)], "name string, value int")
    left = [F.concat(F.col("name"), F.lit(" weighs "), F.col("value").cast("string")).alias("m")]
    right = [F.concat(F.col("name"), F.lit(" is "), F.col("value").cast("string")).alias("m")]
    assert T.co_map(weights, ages, left, right).count() == 4
    assert T.co_map(weights, ages, left, right, left_copies=2).count() == 6


def test_side_output_single_pass(spark, sf_small, tmp_path):
    out = str(tmp_path / "alarms")
    R.freezing_alarm_outputs(spark, sf_small, out)
    main = spark.read.parquet(os.path.join(out, "output=main"))
    alarm = spark.read.parquet(os.path.join(out, "output=alarm"))
    readings = spark.read.parquet(os.path.join(sf_small, "readings.parquet")).dropDuplicates(["reading_id"])
    assert main.count() == readings.count()
    assert alarm.count() == readings.where("temperature < 32.0").count()
    assert R.rebalance(spark, sf_small, 3).rdd.getNumPartitions() == 3
