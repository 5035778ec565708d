"""Row-wise jobs: projections, filters, fan-out, routing, unions and clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import sensor_message_fields
from tidemark.functions.time import to_timestamp_ms
from tidemark.operators import transforms as T
from tidemark.sources import tables

def project_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered reading mapped to its sensor id (one row per input row)."""
    return tables.readings(spark, data_dir, distinct=False).select("reading_id", "sensor_id")


def filter_sensor(spark: SparkSession, data_dir: str, sensor: str = "sensor_8") -> DataFrame:
    """The readings of one sensor, every column, repeats included."""
    return T.keep_equal(tables.readings(spark, data_dir, distinct=False), "sensor_id", sensor)


def filter_project(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Only the sensor id (with its reading id) of one sensor's readings."""
    df = tables.readings(spark, data_dir, distinct=False)
    return T.keep_equal(df, "sensor_id", sensor).select("reading_id", "sensor_id")


def replicate_rows(spark: SparkSession, data_dir: str, copies: dict | None = None) -> DataFrame:
    """Actions fanned out by value: clicks twice, browses once, others dropped."""
    copies = {"click": 2, "browse": 1} if copies is None else copies
    df = tables.user_actions(spark, data_dir, distinct=False)
    return T.replicate(df, "action", copies)


def rebalance(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Readings spread round-robin over ``n`` tasks, rows unchanged."""
    return T.rebalance(tables.readings(spark, data_dir, distinct=False), n)


def partition_by_key(spark: SparkSession, data_dir: str, keys: list[str] | None = None,
                     n: int | None = None) -> DataFrame:
    """Readings hash-partitioned by sensor so per-key steps need no exchange."""
    return T.partition_by_key(tables.readings(spark, data_dir, distinct=False),
                              keys or ["sensor_id"], n)


def parsed_messages(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Queue records with the reading parsed out of ``value``."""
    msgs = tables.sensor_messages(spark, data_dir, distinct=distinct)
    fields = sensor_message_fields("value")
    return msgs.select("topic", "msg_partition", "msg_offset", "msg_ts", "value",
                       *[v.alias(k) for k, v in fields.items()])


def union_reading_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings plus readings parsed from the queue, duplicates kept."""
    landed = (tables.readings(spark, data_dir, distinct=False)
              .select(F.lit("readings").alias("source"), "sensor_id", "ts_ms", "temperature"))
    queued = (parsed_messages(spark, data_dir).where("accepted")
              .select(F.lit("messages").alias("source"), "sensor_id", "ts_ms", "temperature"))
    return T.union_all(landed, queued)


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and switches mapped each by its own function into one text
    stream, without matching rows."""
    return T.co_map(tables.readings(spark, data_dir, distinct=False),
                    tables.switches(spark, data_dir, distinct=False),
                    T.reading_sentence(), T.switch_sentence())


def co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`co_map`, with each reading giving two rows and each switch one."""
    return T.co_map(tables.readings(spark, data_dir, distinct=False),
                    tables.switches(spark, data_dir, distinct=False),
                    T.reading_sentence(), T.switch_sentence(), left_copies=2)


def freezing_alarm(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """The freezing-alarm side output: readings strictly below the threshold."""
    df = tables.readings(spark, data_dir, columns=["sensor_id", "ts_ms", "temperature"])
    return T.below(df, "temperature", threshold).select("reading_id", "sensor_id", "ts_ms", "temperature")


def freezing_alarm_outputs(spark: SparkSession, data_dir: str, out_dir: str,
                           threshold: float = 32.0) -> None:
    """Write the main output (every reading) and the alarm side output from a
    single pass: folders ``output=main`` and ``output=alarm`` under ``out_dir``."""
    df = tables.readings(spark, data_dir)
    tagged = T.with_side_output(df, F.col("temperature") < F.lit(float(threshold)),
                                main_tag="main", side_tag="alarm")
    T.write_outputs(tagged, out_dir)


def assign_event_time(spark: SparkSession, data_dir: str, clock: str = "event") -> DataFrame:
    """Attach the clock windows and timers use: event time or arrival time."""
    if clock == "event":
        df = tables.readings(spark, data_dir, columns=["sensor_id", "ts_ms", "temperature"])
        ts = to_timestamp_ms(F.col("ts_ms"))
        df = df.where(F.col("ts_ms").isNotNull())
    elif clock == "arrival":
        df = tables.readings(spark, data_dir, columns=["sensor_id", "ingest_ts", "temperature"])
        ts = F.date_trunc("millisecond", F.col("ingest_ts"))
    else:
        raise ValueError("clock must be 'event' or 'arrival'")
    return df.select("reading_id", "sensor_id", ts.alias("event_ts"), "temperature")


# DuckDB statements of the results (the tests compare the jobs with them).
PROJECT_SENSOR_ID_SQL = "SELECT reading_id, sensor_id FROM readings"

FILTER_SENSOR_SQL = """
SELECT reading_id, sensor_id, ts_ms, temperature, ingest_ts FROM readings WHERE sensor_id = 'sensor_8'"""

FILTER_PROJECT_SQL = "SELECT reading_id, sensor_id FROM readings WHERE sensor_id = 'sensor_1'"

REPLICATE_ROWS_SQL = """
SELECT action_id, user_id, action, ts_ms FROM user_actions WHERE action IN ('click', 'browse')
UNION ALL
SELECT action_id, user_id, action, ts_ms FROM user_actions WHERE action = 'click'"""

REBALANCE_SQL = "SELECT reading_id, sensor_id, ts_ms, temperature, ingest_ts FROM readings"

PARTITION_BY_KEY_SQL = REBALANCE_SQL

# ASCII white space for DuckDB's trim: space, tab, line feed, vertical tab, form feed, return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

PARSED_MESSAGES_SQL = f"""
SELECT topic, msg_partition, msg_offset, value, sensor_id, ts_ms, temperature,
       (sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL) AS accepted
FROM (
  SELECT *, CASE WHEN ok THEN f1 END AS sensor_id, CASE WHEN ok THEN f2v END AS ts_ms,
         CASE WHEN ok THEN f3v END AS temperature
  FROM (
    SELECT *, (n = 3 AND f1 <> '' AND f2v IS NOT NULL AND f3v IS NOT NULL) AS ok
    FROM (
      SELECT *, len(parts) AS n,
             trim(parts[1], {_WS}) AS f1,
             CASE WHEN regexp_full_match(trim(parts[2], {_WS}), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(parts[2], {_WS}) AS BIGINT) END AS f2v,
             CASE WHEN regexp_full_match(trim(parts[3], {_WS}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                   AND isfinite(TRY_CAST(trim(parts[3], {_WS}) AS DOUBLE))
                  THEN TRY_CAST(trim(parts[3], {_WS}) AS DOUBLE) END AS f3v
      FROM (
        SELECT *, string_split(CASE WHEN starts_with(t, 'SensorReading(') AND ends_with(t, ')')
                                    THEN substr(t, 15, length(t) - 15) ELSE t END, ',') AS parts
        FROM (SELECT *, trim(value, {_WS}) AS t FROM sensor_messages)))))"""

UNION_READING_FEEDS_SQL = f"""
SELECT 'readings' AS source, sensor_id, ts_ms, temperature FROM readings
UNION ALL
SELECT 'messages', sensor_id, ts_ms, temperature FROM ({PARSED_MESSAGES_SQL}) WHERE accepted"""

_READING_SENTENCE = ("coalesce(sensor_id, 'null') || ' temperature is ' || "
                     "coalesce(CAST(temperature AS VARCHAR), 'null')")
_SWITCH_SENTENCE = ("coalesce(sensor_id, 'null') || ' gate opens for ' || "
                    "coalesce(CAST(duration_ms AS VARCHAR), 'null') || ' ms'")

CO_MAP_SQL = f"""
SELECT 'reading' AS side, sensor_id, {_READING_SENTENCE} AS message FROM readings
UNION ALL
SELECT 'switch', sensor_id, {_SWITCH_SENTENCE} FROM switches"""

CO_FLAT_MAP_SQL = f"""
SELECT 'reading' AS side, sensor_id, {_READING_SENTENCE} AS message FROM readings
UNION ALL
SELECT 'reading' AS side, sensor_id, {_READING_SENTENCE} AS message FROM readings
UNION ALL
SELECT 'switch', sensor_id, {_SWITCH_SENTENCE} FROM switches"""

FREEZING_ALARM_SQL = """
SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings WHERE temperature < 32.0"""

ASSIGN_EVENT_TIME_SQL = """
SELECT DISTINCT reading_id, sensor_id, make_timestamp(ts_ms * 1000) AS event_ts, temperature
FROM readings WHERE ts_ms IS NOT NULL"""
