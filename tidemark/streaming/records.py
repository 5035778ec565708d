"""The lowest and highest temperatures of each sensor so far, from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import Carry, ordered_scan
from tidemark.session import fresh_location
from tidemark.streaming.board import start_query
from tidemark.streaming.merged import last_batch
from tidemark.streaming.runner import run_available, table_stream

COLUMNS = ["reading_id", "sensor_id", "ts_ms", "temperature"]
SCHEMA = ("reading_id bigint, sensor_id string, ts_ms bigint, temperature double, "
          "low_before double, high_before double")


class TemperatureRecords:
    """Readings that went below or above everything their sensor had measured before, by ``reading_id``.

    A record among all readings is also one among those of its micro-batch. So each batch keeps only its own records,
    adds them to those of earlier batches and looks again which of these few still are any. That gives the same rows
    however the input is cut, and in any order of batches.

    ``readings`` is any stream with the columns of the readings table. ``records/batch_id=N`` holds all records after a
    batch, ``news/batch_id=N`` those that came with it."""

    def __init__(self, readings: DataFrame, location: str, error_code: float = -999.0):
        known = (F.abs("temperature") < float("inf")) & (F.col("temperature") != error_code)
        self.readings, self.location = readings.where(known).select(COLUMNS), location

    def _after(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        if batch_id is None or batch_id < 0:
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).parquet(f"{self.location}/records/batch_id={batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_record = (F.col("low_before").isNull() | (F.col("temperature") < F.col("low_before"))
                     | (F.col("temperature") > F.col("high_before")))
        own = ordered_scan(batch, ["sensor_id"], ["reading_id"], [
            Carry("low_before", "min", F.col("temperature")), Carry("high_before", "max", F.col("temperature")),
        ], distinct_rows=True).where(is_record)
        known = self._after(spark, batch_id - 1)
        earlier = Window.partitionBy("sensor_id").orderBy("reading_id").rowsBetween(Window.unboundedPreceding, -1)
        (known.select(COLUMNS).unionByName(own.select(COLUMNS)).dropDuplicates(["reading_id"])
         .withColumns({"low_before": F.min("temperature").over(earlier), "high_before": F.max("temperature").over(earlier)})
         .where(is_record).write.mode("overwrite").parquet(f"{self.location}/records/batch_id={batch_id}"))
        (self._after(spark, batch_id).join(known, "reading_id", "left_anti")
         .write.mode("overwrite").parquet(f"{self.location}/news/batch_id={batch_id}"))

    def run(self) -> DataFrame:
        """Take what there is now, and return all records."""
        run_available(self.readings, f"{self.location}/checkpoint", foreach_batch=self.add)
        return self.read(self.readings.sparkSession)

    def start(self, every: str = "1 second") -> StreamingQuery:
        return start_query(self.readings, f"{self.location}/checkpoint", self.add, every)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._after(spark, last_batch(spark, f"{self.location}/records"))


def temperature_records(spark: SparkSession, data_dir: str, location: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each time a sensor went below its lowest or above its highest temperature so far, from the readings stream."""
    location = location or fresh_location(spark, "temperature_records")
    return TemperatureRecords(table_stream(spark, data_dir, "readings", max_files_per_trigger), location).run()


TEMPERATURE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings
           WHERE isfinite(temperature) AND temperature <> -999),
b AS (SELECT *, min(temperature) OVER w AS low_before, max(temperature) OVER w AS high_before FROM r
      WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT * FROM b WHERE low_before IS NULL OR temperature < low_before OR temperature > high_before"""
