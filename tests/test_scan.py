"""The bucketed ordered scan against plain window functions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import scan
from tidemark.operators.scan import Carry, ordered_scan

ROW = st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 30),
                st.one_of(st.none(), st.integers(-5, 5)))


def by_windows(df):
    w = Window.partitionBy("k").orderBy("t", "id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        "id",
        F.max("v").over(before).alias("mx"),
        F.min("v").over(upto).alias("mn"),
        F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("sm"),
        F.lag("v").over(w).alias("pv"),
        F.last("v", ignorenulls=True).over(before).alias("ln"),
        F.first("v").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("fs"))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=60), st.integers(1, 9))
def test_scan_matches_windows(spark, rows, buckets):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    got = ordered_scan(df, ["k"], ["t", "id"], [
        Carry("mx", "max", F.col("v")),
        Carry("mn", "min", F.col("v"), inclusive=True),
        Carry("sm", "sum", F.col("v"), inclusive=True),
        Carry("pv", "prev", F.col("v")),
        Carry("ln", "last_nonnull", F.col("v")),
        Carry("fs", "first", F.col("v")),
    ], buckets=buckets).select("id", "mx", "mn", "sm", "pv", "ln", "fs")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, by_windows(df).collect()))


def test_scan_with_many_buckets_uses_binary_search(spark):
    import random
    rnd = random.Random(1)
    data = [(i, rnd.choice(["a", "b", None]), rnd.randint(0, 100_000), rnd.choice([None, rnd.randint(-50, 50)]))
            for i in range(4000)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    got = ordered_scan(df, ["k"], ["t", "id"], [
        Carry("mx", "max", F.col("v")),
        Carry("mn", "min", F.col("v"), inclusive=True),
        Carry("sm", "sum", F.col("v"), inclusive=True),
        Carry("pv", "prev", F.col("v")),
        Carry("ln", "last_nonnull", F.col("v")),
        Carry("fs", "first", F.col("v")),
    ], buckets=600).select("id", "mx", "mn", "sm", "pv", "ln", "fs")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, by_windows(df).collect()))


def test_more_rows_make_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 50)
    rows = spark.range(3000).selectExpr("id", "id % 7 AS key", "id AS value")
    found = scan.ordered_scan(rows.unionByName(rows), ["key"], ["id"], [scan.Carry("before", "prev", F.col("value"))],
                              sample=rows, distinct_rows=True)
    assert found.where("id < 7 AND before IS NULL OR before = id - 7").count() == found.count() == 3000
    assert "hashpartitioning(_kn0" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert f", {scan.scan_tasks(rows, [0] * 59)}), REPARTITION_BY_NUM" in plan
