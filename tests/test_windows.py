import pytest
from oracle import assert_same
from tables import readings_rows, write_tables

from tidemark.plans import windows as W
from tidemark.sources import tables

BASE = [(1000, 30.0), (2000, 10.0), (4000, 20.0), (6000, 40.0)]


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("base")
    rows = readings_rows(BASE)
    # a re-delivered copy, a reading without time and one without temperature
    rows += [rows[0], (90, "sensor_1", None, 5.0, rows[0][4]), (91, "sensor_1", 3000, None, rows[0][4])]
    return write_tables(spark, folder, readings=rows)


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_tumbling_avg_with_bounds_literal(spark, base_dir):
    got = collect(W.tumbling_avg_with_bounds(spark, base_dir))
    assert got == [("sensor_1", 0, 5000, 20.0, 3), ("sensor_1", 5000, 10000, 40.0, 1)]


def test_tumbling_min_max_and_last(spark, base_dir):
    assert collect(W.tumbling_min_max(spark, base_dir)) == [
        ("sensor_1", 0, 10.0, 30.0, 5000), ("sensor_1", 5000, 40.0, 40.0, 10000)]
    assert collect(W.tumbling_last_max(spark, base_dir)) == [
        ("sensor_1", 0, 20.0, 30.0, 5000), ("sensor_1", 5000, 40.0, 40.0, 10000)]


def test_sliding_min_literal(spark, base_dir):
    assert collect(W.sliding_min(spark, base_dir)) == [
        ("sensor_1", -5000, 5000, 10.0), ("sensor_1", 0, 10000, 10.0), ("sensor_1", 5000, 15000, 40.0)]


@pytest.mark.parametrize("job,sql", [
    (W.tumbling_avg_with_bounds, W.TUMBLING_AVG_WITH_BOUNDS_SQL),
    (W.tumbling_avg, W.TUMBLING_AVG_SQL),
    (W.tumbling_avg_full_window, W.TUMBLING_AVG_FULL_WINDOW_SQL),
    (W.tumbling_min_max, W.TUMBLING_MIN_MAX_SQL),
    (W.tumbling_last_max, W.TUMBLING_LAST_MAX_SQL),
    (W.sliding_min, W.SLIDING_MIN_SQL),
])
def test_against_duckdb(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


def test_more_readings_make_more_tasks_and_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    (spark.range(3000).selectExpr("id AS reading_id", "concat('s', id % 3) AS sensor_id", "id * 100 AS ts_ms",
                                  "double(id % 5) AS temperature", "timestamp_millis(id) AS ingest_ts")
     .write.parquet(f"{tmp_path}/readings.parquet"))
    assert W.windowed_readings(spark, str(tmp_path)).rdd.getNumPartitions() == 60
    assert tables.readings(spark, str(tmp_path)).rdd.getNumPartitions() == 60
    assert W.tumbling_avg_with_bounds(spark, str(tmp_path)).agg({"n": "sum"}).first()[0] == 3000
