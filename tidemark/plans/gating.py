"""Jobs that gate sensor readings by the control stream of switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.gate import gated
from tidemark.operators.windows import mean, tumbling_aggregate
from tidemark.sources import tables


def _gated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = tables.readings(spark, data_dir, distinct=False, columns=["sensor_id", "ts_ms", "temperature"])
    return gated(readings, tables.switches(spark, data_dir, distinct=False),
                 sample=tables.readings(spark, data_dir, distinct=False), distinct_rows=True)


def control_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive while their sensor's gate is open; each switch
    opens the gate and schedules a close after its duration."""
    return _gated_readings(spark, data_dir)


def gated_tumbling_avg(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor per 5 s window over the gated readings."""
    df = _gated_readings(spark, data_dir).where(F.col("temperature").isNotNull())
    return tumbling_aggregate(df, ["sensor_id"], "ts_ms", size_ms,
                              [mean("temperature"), F.count(F.lit(1)).alias("n")]).select(
        "sensor_id", "window_start_ms", "window_end_ms", "avg_temp", "n")


# DuckDB statements of the results (tests compare the jobs with them): the gate state at a reading is the last edge before
# it, edges at one millisecond ordered close, open, reading.
CONTROL_GATE_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings WHERE ts_ms IS NOT NULL),
s AS (SELECT DISTINCT switch_id, sensor_id, switch_ms, duration_ms FROM switches
      WHERE duration_ms > 0 AND sensor_id IS NOT NULL),
ev AS (SELECT sensor_id, switch_ms AS t, 1 AS kind, switch_id AS seq, true AS state, NULL::BIGINT AS reading_id,
              NULL::DOUBLE AS temperature FROM s
       UNION ALL
       SELECT sensor_id, switch_ms + duration_ms, 0, switch_id, false, NULL, NULL FROM s
       UNION ALL
       SELECT sensor_id, ts_ms, 2, reading_id, NULL, reading_id, temperature FROM r),
g AS (SELECT *, last_value(state IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY t, kind, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open FROM ev)
SELECT reading_id, sensor_id, t AS ts_ms, temperature FROM g
WHERE kind = 2 AND sensor_id IS NOT NULL AND coalesce(open, false)"""

GATED_TUMBLING_AVG_SQL = f"""
WITH p AS (SELECT * FROM ({CONTROL_GATE_SQL}) WHERE temperature IS NOT NULL),
w AS (SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms, temperature FROM p)
SELECT sensor_id, window_start_ms, window_start_ms + 5000 AS window_end_ms, avg(temperature) AS avg_temp,
       count(*) AS n
FROM w GROUP BY sensor_id, window_start_ms"""
