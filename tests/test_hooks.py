from oracle import assert_same, duckdb_rows, normalise
from pyspark.sql import functions as F

from tidemark.operators import udfs
from tidemark.plans import gating as G
from tidemark.plans import hooks as H

DISTINCT = "SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings"


def test_scalar_udf(spark, sf_mid):
    sql = f"""SELECT reading_id, sensor_id, temperature, temperature * 9.0 / 5.0 + 32.0 AS temperature_f
              FROM ({DISTINCT}) WHERE temperature IS NOT NULL AND temperature <> -999.0
                AND temperature > -90.0 AND temperature < 150.0"""
    assert assert_same(H.udf_scalar(spark, sf_mid), sql, sf_mid) > 0


def test_flat_map(spark, sf_mid):
    sql = f"""SELECT reading_id, sensor_id, 'freezing' AS level FROM ({DISTINCT}) WHERE temperature < 32.0
              UNION ALL SELECT reading_id, sensor_id, 'deep_freeze' FROM ({DISTINCT}) WHERE temperature < 0.0
              UNION ALL SELECT reading_id, sensor_id, 'error_code' FROM ({DISTINCT}) WHERE temperature = -999.0"""
    assert assert_same(H.udtf_flat_map(spark, sf_mid), sql, sf_mid) > 0


def test_mergeable_accumulator(spark, sf_mid):
    sql = f"""WITH w AS (SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms, temperature
                         FROM ({DISTINCT}) WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL)
              SELECT sensor_id, window_start_ms, count(*) AS n, avg(temperature) AS mean_temp,
                     max(temperature) - min(temperature) AS spread FROM w GROUP BY ALL"""
    assert assert_same(H.udaf_mergeable(spark, sf_mid), sql, sf_mid) > 0


def test_whole_window_median(spark, sf_mid):
    sql = f"""WITH w AS (SELECT sensor_id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms, temperature
                         FROM ({DISTINCT}) WHERE ts_ms IS NOT NULL)
              SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
                     count(temperature) AS n, median(temperature) AS median_temp FROM w GROUP BY ALL"""
    assert assert_same(H.udf_whole_window(spark, sf_mid), sql, sf_mid) > 0


def test_sink_and_lifecycle(spark, sf_small, tmp_path):
    written = H.udf_sink(spark, sf_small, str(tmp_path / "store"))
    _, want = duckdb_rows(DISTINCT, sf_small)
    assert normalise(map(tuple, written.collect())) == normalise(want)
    tagged = H.udf_with_lifecycle(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/readings.parquet")
    assert tagged.count() == raw.count()
    assert tagged.select("task").distinct().count() >= 1
    assert tagged.where(F.col("task").isNull()).count() == 0


def test_lifecycle_runs_setup_and_teardown_once_per_task(spark, tmp_path):
    import os

    from tidemark.operators import udfs
    marks = str(tmp_path / "marks")
    os.makedirs(marks)
    df = spark.createDataFrame([("first line",), ("second line",)], "value string").repartition(1)

    def setup():
        label = udfs.task_label()
        open(os.path.join(marks, f"setup-{label}"), "a").write("x")
        return {"task": label}

    def tag(resource, pdf):
        return pdf.assign(task=resource["task"])

    def teardown(resource):
        open(os.path.join(marks, f"teardown-{resource['task']}"), "a").write("x")

    out = udfs.map_with_lifecycle(df, setup, tag, teardown, "value string, task string").collect()
    tasks = {r.task for r in out}
    assert len(out) == 2 and len(tasks) == 1
    for t in tasks:
        assert open(os.path.join(marks, f"setup-{t}")).read() == "x"
        assert open(os.path.join(marks, f"teardown-{t}")).read() == "x"


def test_partial_accumulators_are_passed_on_before_all_keys_are_held(spark):
    class Count(udfs.Accumulator):
        def create(self):
            return 0

        def add(self, acc, rows):
            return acc + len(rows["id"])

        def merge(self, a, b):
            assert b == 1
            return a + b

        def finish(self, acc):
            return {"n": acc}

    rows = spark.range(0, 100_000, 1, 1).selectExpr("id", "id % 25000 AS key")
    found = udfs.aggregate_mergeable(rows, ["key"], Count(), "key bigint, n bigint", ["id"], partitions=3)
    assert found.groupBy("n").count().collect() == [(4, 25_000)]
