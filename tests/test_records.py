"""Temperature records of the live feed: the same however it is cut."""

from oracle import assert_same
from pyspark.sql import functions as F

from tidemark.streaming import records


def test_same_as_sql(spark, odd_dir):
    assert assert_same(records.temperature_records(spark, odd_dir), records.TEMPERATURE_RECORDS_SQL, odd_dir) > 0


def test_batches_in_any_order_and_stops(spark, sf_mid, tmp_path):
    folder, location = str(tmp_path / "data"), str(tmp_path / "job")
    readings = spark.read.parquet(f"{sf_mid}/readings.parquet")
    for i in (2, 0, 1):
        readings.where(F.floor(F.col("reading_id") / 500) % 3 == i).coalesce(1).write.mode("append").parquet(
            f"{folder}/readings.parquet")
        found = records.temperature_records(spark, folder, location)
    assert assert_same(found, records.TEMPERATURE_RECORDS_SQL, sf_mid) > 0
    assert spark.read.parquet(f"{location}/news").select("reading_id").distinct().count() >= found.count()
