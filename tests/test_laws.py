"""Relations between jobs that must hold on any input."""

from pyspark.sql import functions as F

from tidemark.plans import activity as A
from tidemark.plans import routing as R


def test_band_counts_sum_to_join_pairs(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        total = A.click_browse_counts(spark, folder).agg(F.sum("browses")).first()[0]
        assert total == A.interval_join_click_browse(spark, folder).count() > 0


def test_equal_keys_share_a_partition(spark, odd_dir):
    df = R.partition_by_key(spark, odd_dir).withColumn("_p", F.spark_partition_id())
    spread = df.groupBy("sensor_id").agg(F.countDistinct("_p").alias("n"))
    assert spread.where("n > 1").count() == 0
    assert df.count() == spark.read.parquet(f"{odd_dir}/readings.parquet").count()


def test_rebalance_is_even(spark, sf_mid):
    sizes = [r["count"] for r in R.rebalance(spark, sf_mid, 4).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
