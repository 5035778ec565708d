"""Delivery jobs: readings turned into queue messages, text lines, search
documents, key-value entries and store upserts, and queue records turned back
into readings.

Each job has a DataFrame step (what is delivered, checked against SQL) and a
writer step that takes the destination and a client factory, so the same
rows go to a real service in production and to a file-backed stand-in in
tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import sensor_message_fields
from tidemark.functions.text import json_object, number_text, sensor_reading_text
from tidemark.sinks import jdbc, writers
from tidemark.sources import tables


def write_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading once as a keyless message ``SensorReading(id,ms,temp)``."""
    df = tables.readings(spark, data_dir, columns=["sensor_id", "ts_ms", "temperature"])
    return df.select("reading_id", F.lit(None).cast("string").alias("msg_key"),
                     sensor_reading_text().alias("value"))


def alarms_to_topic(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """A JSON freezing-alarm message keyed by sensor for every reading below
    the threshold."""
    df = (tables.readings(spark, data_dir, columns=["sensor_id", "ts_ms", "temperature"])
          .where(F.col("temperature") < F.lit(float(threshold))))
    return df.select("reading_id", F.col("sensor_id").alias("msg_key"),
                     json_object("sensor_id", "reading_id", "ts_ms", "temperature").alias("value"))


def readings_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered reading as one printed line."""
    df = tables.readings(spark, data_dir, distinct=False)
    return df.select("reading_id", sensor_reading_text().alias("line"))


def index_readings(spark: SparkSession, data_dir: str, index: str = "sensor") -> DataFrame:
    """One search document ``{"data": "SensorReading(...)"}`` per reading,
    with a document id derived from the reading id so retries overwrite."""
    df = tables.readings(spark, data_dir, columns=["sensor_id", "ts_ms", "temperature"])
    return df.select("reading_id", F.lit(index).alias("index"),
                     F.concat(F.lit("reading-"), F.col("reading_id").cast("string")).alias("doc_id"),
                     json_object(sensor_reading_text().alias("data")).alias("document"))


def _latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    # max_by is unaffected by re-delivered copies, so no de-duplication pass.
    df = tables.readings(spark, data_dir, distinct=False).where(F.col("sensor_id").isNotNull())
    return df.groupBy("sensor_id").agg(F.max_by("temperature", "reading_id").alias("temperature"))


def cache_latest_temperature(spark: SparkSession, data_dir: str, hash_name: str = "sensor") -> DataFrame:
    """Key-value entries: hash ``sensor``, field = sensor id, value = last
    delivered temperature as text (``'null'`` when missing)."""
    return _latest_per_sensor(spark, data_dir).select(
        F.lit(hash_name).alias("hash"), F.col("sensor_id").alias("field"),
        number_text("temperature").alias("value"))


def upsert_sensor_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures store after merging each sensor's last delivered
    reading: existing sensors updated, new ones inserted, others untouched."""
    latest = _latest_per_sensor(spark, data_dir).select(
        F.col("sensor_id").alias("sensor"), F.col("temperature").alias("_new"), F.lit(True).alias("_seen"))
    store = tables.temperatures(spark, data_dir)
    merged = store.join(latest, "sensor", "full_outer")
    return merged.select("sensor", F.when(F.col("_seen"), F.col("_new")).otherwise(F.col("temp")).alias("temp"))


def read_topic_messages(spark: SparkSession, data_dir: str, topic: str = "sensor-raw") -> DataFrame:
    """Message values of one topic as stored, each record once."""
    df = tables.read_table(spark, data_dir, "sensor_messages").where(F.col("topic") == F.lit(topic))
    return tables.distinct_by_id(df.select("msg_partition", "msg_offset", "value"),
                                 ["msg_partition", "msg_offset"])


def ingest_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue records parsed into readings, each record once, with ``accepted``."""
    df = tables.sensor_messages(spark, data_dir)
    fields = sensor_message_fields("value")
    return df.select("topic", "msg_partition", "msg_offset", *[v.alias(k) for k, v in fields.items()])


# Writers: deliver the rows of the jobs above.

def deliver_messages(messages: DataFrame, client_factory: Callable, topic: str) -> None:
    """Send ``(msg_key, value)`` rows to ``topic`` with the caller's client."""
    writers.send_messages(messages, client_factory, topic)


def export_text(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files in ``folder``."""
    lines.select("line").write.mode("overwrite").text(folder)


def deliver_documents(documents: DataFrame, client_factory: Callable) -> None:
    writers.index_documents(documents, client_factory)


def deliver_hash(entries: DataFrame, client_factory: Callable) -> None:
    writers.set_hash_fields(entries, client_factory)


def upsert_latest_jdbc(spark: SparkSession, data_dir: str, url: str, table: str = "temperatures",
                       properties: dict | None = None, dialect: str = "standard") -> None:
    """Merge each sensor's last delivered temperature into a JDBC table
    ``(sensor, temp)`` keyed by sensor."""
    latest = _latest_per_sensor(spark, data_dir).select(
        F.col("sensor_id").alias("sensor"), F.col("temperature").alias("temp"))
    jdbc.upsert(latest, url, table, ["sensor"], properties,
                column_types="sensor VARCHAR(256)", dialect=dialect)


# DuckDB statements of the results (the tests compare the jobs with them).
_DISTINCT = "SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings"
_READING_TEXT = ("'SensorReading(' || coalesce(sensor_id, 'null') || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null')"
                 " || ',' || coalesce(CAST(temperature AS VARCHAR), 'null') || ')'")

WRITE_TOPIC_MESSAGES_SQL = f"""
SELECT reading_id, CAST(NULL AS VARCHAR) AS msg_key, {_READING_TEXT} AS value FROM ({_DISTINCT})"""

ALARMS_TO_TOPIC_SQL = f"""
SELECT reading_id, sensor_id AS msg_key,
       to_json({{'sensor_id': sensor_id, 'reading_id': reading_id, 'ts_ms': ts_ms, 'temperature': temperature}})::VARCHAR
       AS value
FROM ({_DISTINCT}) WHERE temperature < 32.0"""

READINGS_TEXT_EXPORT_SQL = f"SELECT reading_id, {_READING_TEXT} AS line FROM readings"

INDEX_READINGS_SQL = f"""
SELECT reading_id, 'sensor' AS index, 'reading-' || CAST(reading_id AS VARCHAR) AS doc_id,
       to_json({{'data': {_READING_TEXT}}})::VARCHAR AS document
FROM ({_DISTINCT})"""

_LATEST = """
SELECT sensor_id, temperature FROM (
  SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id DESC) AS rn
  FROM readings WHERE sensor_id IS NOT NULL) WHERE rn = 1"""

CACHE_LATEST_TEMPERATURE_SQL = f"""
SELECT 'sensor' AS hash, sensor_id AS field, coalesce(CAST(temperature AS VARCHAR), 'null') AS value
FROM ({_LATEST})"""

UPSERT_SENSOR_TEMPERATURES_SQL = f"""
SELECT coalesce(t.sensor, l.sensor_id) AS sensor,
       CASE WHEN l.sensor_id IS NOT NULL THEN l.temperature ELSE t.temp END AS temp
FROM temperatures t FULL OUTER JOIN ({_LATEST}) l ON t.sensor = l.sensor_id"""

READ_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT msg_partition, msg_offset, value FROM sensor_messages WHERE topic = 'sensor-raw'"""


def _ingest_sql() -> str:
    from tidemark.plans.routing import PARSED_MESSAGES_SQL
    return f"""
SELECT DISTINCT topic, msg_partition, msg_offset, sensor_id, ts_ms, temperature, accepted
FROM ({PARSED_MESSAGES_SQL})"""


INGEST_SENSOR_MESSAGES_SQL = _ingest_sql()
