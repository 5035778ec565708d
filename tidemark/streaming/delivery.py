"""Restartable streaming delivery: queue ingest and alarm publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import sensor_message_fields
from tidemark.functions.text import json_object
from tidemark.session import fresh_location
from tidemark.sinks import writers
from tidemark.sources.tables import MESSAGE_COORDINATES
from tidemark.streaming.runner import is_directory, not_landed, run_available, table_stream


def ingest_messages_stream(spark: SparkSession, data_dir: str, out_dir: str,
                           location: str | None = None) -> DataFrame:
    """Parse the queue records stream into readings and land them.

    Accepted records go to ``out_dir/readings``, rejected ones intact to
    ``out_dir/quarantine``, one ``batch_id=N`` folder per micro-batch so a
    replayed batch rewrites instead of duplicating. Replayed records (same
    coordinates) are dropped by comparing with those landed before.
    Returns the landed records, accepted and rejected, as one table."""
    location = location or fresh_location(spark, "ingest_sensor_messages")
    fields = sensor_message_fields("value")
    records = (table_stream(spark, data_dir, "sensor_messages")
               .select(*MESSAGE_COORDINATES, "msg_ts", "msg_key", "value",
                       *[v.alias(k) for k, v in fields.items()]))

    def land(batch: DataFrame, batch_id: int) -> None:
        for log in (f"{out_dir}/readings", f"{out_dir}/quarantine"):
            batch = not_landed(batch, log, MESSAGE_COORDINATES, batch_id)
        batch.persist()
        try:
            (batch.where("accepted").select(*MESSAGE_COORDINATES, "sensor_id", "ts_ms", "temperature")
             .write.mode("overwrite").parquet(f"{out_dir}/readings/batch_id={batch_id}"))
            (batch.where(~F.col("accepted")).select(*MESSAGE_COORDINATES, "msg_ts", "msg_key", "value")
             .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    run_available(records, f"{location}/checkpoint", foreach_batch=land)
    accepted = spark.read.parquet(f"{out_dir}/readings").withColumn("accepted", F.lit(True))
    rejected = (spark.read.parquet(f"{out_dir}/quarantine")
                .select(*MESSAGE_COORDINATES, F.lit(None).cast("string").alias("sensor_id"),
                        F.lit(None).cast("bigint").alias("ts_ms"), F.lit(None).cast("double").alias("temperature"),
                        F.lit(False).alias("accepted"), "batch_id"))
    return accepted.unionByName(rejected).drop("batch_id")


def publish_alarms_stream(spark: SparkSession, data_dir: str, client_factory: Callable, topic: str,
                          threshold: float = 32.0, location: str | None = None) -> None:
    """Publish a freezing-alarm message for every reading below the threshold.

    Each micro-batch is sent through the caller's client and then its reading
    ids are recorded (``location/delivered/batch_id=N``); recorded ids are not
    sent again. A crash between sending and recording resends that one batch:
    every message holds its ``reading_id``, by which receivers drop repeats."""
    location = location or fresh_location(spark, "alarms_to_topic")
    readings = (table_stream(spark, data_dir, "readings")
                .where(F.col("temperature") < F.lit(float(threshold))))
    messages = readings.select("reading_id", F.col("sensor_id").alias("msg_key"),
                               json_object("sensor_id", "reading_id", "ts_ms", "temperature").alias("value"))

    delivered = f"{location}/delivered"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        record = f"{delivered}/batch_id={batch_id}"
        if is_directory(spark, record):
            return
        new = not_landed(batch, delivered, ["reading_id"], batch_id)
        writers.send_messages(new, client_factory, topic)
        new.select("reading_id").write.mode("overwrite").parquet(record)

    run_available(messages, f"{location}/checkpoint", foreach_batch=deliver)


def read_topic_stream(spark: SparkSession, data_dir: str, topic: str = "sensor-raw",
                      location: str | None = None) -> DataFrame:
    """Consume one topic from the landed queue records as a stream: values as
    stored, each record once. Progress is committed to the checkpoint, so a
    rerun with the same ``location`` emits only records that landed since."""
    location = location or fresh_location(spark, "read_topic_messages")
    records = (table_stream(spark, data_dir, "sensor_messages")
               .where(F.col("topic") == F.lit(topic))
               .select("msg_partition", "msg_offset", "value"))
    output = f"{location}/output"

    def land(batch: DataFrame, batch_id: int) -> None:
        new = not_landed(batch, output, ["msg_partition", "msg_offset"], batch_id)
        new.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_available(records, f"{location}/checkpoint", foreach_batch=land)
    return spark.read.parquet(output).drop("batch_id")
