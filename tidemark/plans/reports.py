"""Reports for the people who run the sensors and guard the logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.operators.scan import Carry, ordered_scan
from tidemark.sources import tables


def sensor_silence_report(spark: SparkSession, data_dir: str, least_ms: int = 60_000) -> DataFrame:
    """Per sensor, each stretch of at least ``least_ms`` without readings.

    After a sensor's last reading it lasts until the newest reading of all sensors and is ``ongoing``. Time is cut into
    slices of ``least_ms``: a silence never lies within one, so the first and last reading of each slice tell it all."""
    readings = tables.read_table(spark, data_dir, "readings").where("ts_ms IS NOT NULL")
    slices = readings.groupBy("sensor_id", F.floor(F.col("ts_ms") / F.lit(least_ms)).alias("slice")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("silent_from_ms"))
    following = F.lead("first_ms").over(Window.partitionBy("sensor_id").orderBy("silent_from_ms"))
    newest = readings.agg(F.max("ts_ms")).scalar()
    found = slices.select("sensor_id", "silent_from_ms", following.alias("next_ms")).select(
        "sensor_id", "silent_from_ms", F.coalesce("next_ms", newest).alias("silent_to_ms"),
        F.col("next_ms").isNull().alias("ongoing"))
    return found.where(F.col("silent_to_ms") - F.col("silent_from_ms") >= least_ms)


def login_attack_report(spark: SparkSession, data_dir: str, fails: int = 3, within_ms: int = 10_000) -> DataFrame:
    """One row per attack on a user's login, and the successful login that ended it, if one did.

    A run of failed logins, without any other event of the user between them, is an attack if ``fails`` of them in a row
    took less than ``within_ms``. Each event gets the number of its user's fails and other events so far: fails of one
    run share the latter, and the event that ends the run is the next one. So runs of any length need no more than
    grouping, and the fail some places ahead is found by its number."""
    failed = F.col("event_type").eqNullSafe("fail")
    columns = ["login_id", "user_id", "event_type", "ip", "event_ms"]
    events = tables.read_table(spark, data_dir, "login_events").select(columns).withColumn("failed", failed)
    counted = ordered_scan(events, ["user_id"], ["event_ms", "login_id"], [
        Carry("fail", "sum", F.col("failed").cast("bigint"), inclusive=True),
        Carry("run", "sum", (~F.col("failed")).cast("bigint")),
    ], distinct_rows=True)
    ahead = counted.where("failed").select(
        "user_id", "run", (F.col("fail") - (fails - 1)).alias("fail"), F.col("event_ms").alias("ahead_ms"),
        F.lit(True).alias("failed"))
    quick = F.col("ahead_ms") - F.col("event_ms") < within_ms
    of_fails = {
        "first_login_id": F.min_by("login_id", F.when(F.col("failed"), F.col("fail"))),
        "first_ms": F.min(F.when(F.col("failed"), F.col("event_ms"))),
        "last_ms": F.max(F.when(F.col("failed"), F.col("event_ms"))),
        "fails": F.count_if("failed"),
        "addresses": F.count_distinct(F.when(F.col("failed"), F.col("ip"))),
    }
    ended = F.col("event_type") == "success"
    return (counted.join(ahead, ["user_id", "run", "fail", "failed"], "left")
            .groupBy("user_id", "run")
            .agg(*(value.alias(name) for name, value in of_fails.items()),
                 F.max(F.when(ended, F.col("login_id"))).alias("success_login_id"),
                 F.max(F.when(ended, F.col("ip"))).alias("success_ip"),
                 F.bool_or(quick).alias("attack"))
            .where("attack").select("user_id", *of_fails, "success_login_id", "success_ip"))


def merged_moments(parts: Column) -> Column:
    """Count ``n``, ``mean`` and sum of squared deviations ``m2`` of the union of groups, from an array of the same of
    each. Nothing is lost where values are large and close together."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def both(x: Column, y: Column) -> Column:
        n, apart = x["n"] + y["n"], y["mean"] - x["mean"]
        joined = F.struct(n.alias("n"), (x["mean"] + apart * y["n"] / n).alias("mean"),
                          (x["m2"] + y["m2"] + apart * apart * x["n"] * y["n"] / n).alias("m2"))
        return F.when(y["n"] > 0, joined).otherwise(x)

    return F.aggregate(parts, zero, both)


def _moments(value: str, over: WindowSpec | None = None) -> Column:
    found = [F.count(value), F.avg(value), F.var_pop(value)]
    n, mean, spread = [x.over(over) for x in found] if over else found
    return F.struct(n.alias("n"), F.coalesce(mean, F.lit(0.0)).alias("mean"),
                    F.coalesce(spread * n, F.lit(0.0)).alias("m2"))


def temperature_outliers(spark: SparkSession, data_dir: str, span_ms: int = 600_000, factor: float = 3.0,
                         least: int = 10, error_code: float = -999.0, slices: int = 20) -> DataFrame:
    """Readings that are more than ``factor`` standard deviations off what their sensor measured in the ``span_ms``
    before, if that were ``least`` readings or more.

    Time is cut into slices, ``slices`` to a span. What came before a reading is the start of its own slice, the slices
    in between, and the end of the slice that lies a span back. Each part is a running or whole sum over one slice, so no
    reading meets another, and a busy sensor is spread over all its slices. Readings go to two slices: their own, and the
    one a span later, where they drop out of the background one by one."""
    width = span_ms // slices
    key = ["slice", "sensor_id"]
    own = F.floor(F.col("ts_ms") / F.lit(width)).cast("bigint")
    known = "ts_ms IS NOT NULL AND abs(temperature) < double('Infinity')"
    readings = (tables.read_table(spark, data_dir, "readings").where(known).where(F.col("temperature") != error_code)
                .select("reading_id", "sensor_id", "ts_ms", "temperature").withColumn("slice", own))
    # A task drops copies, sorts and sums, over two slices' readings: it gets a quarter of the usual rows.
    tasks = 4 * tables.tasks_for(spark, data_dir, "readings")
    measured = readings.repartition(tasks, *key).distinct()
    leaving = readings.withColumn("slice", F.col("slice") + slices).repartition(tasks, *key).distinct().select(
        *key, (F.col("ts_ms") + span_ms).alias("ts_ms"), F.col("temperature").alias("leaving"))

    whole = measured.groupBy(*key).agg(_moments("temperature").alias("moments"))
    between = Window.partitionBy("sensor_id").orderBy("slice").rangeBetween(1 - slices, -1)
    middle = whole.select(*key, merged_moments(F.collect_list("moments").over(between)).alias("middle"))

    # All three are placed alike, so the windows over their union need no exchange. A middle, without a time, comes first.
    together = (measured.unionByName(leaving, allowMissingColumns=True)
                .unionByName(middle.repartition(tasks, *key), allowMissingColumns=True))
    later = Window.partitionBy(*key).orderBy(F.desc_nulls_first("ts_ms")).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key).orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, -1)
    parts = (together.withColumn("end", _moments("leaving", later))
             .withColumn("middle", F.first("middle", ignorenulls=True).over(later))
             .where("temperature IS NOT NULL").withColumn("start", _moments("temperature", earlier)))
    found = parts.withColumn("before", merged_moments(F.array("end", "middle", "start")))
    spread = F.sqrt(F.col("before.m2") / F.col("before.n"))
    off = F.abs(F.col("temperature") - F.col("before.mean")) > factor * spread + 0.000001
    return found.where((F.col("before.n") >= least) & off).select(
        "reading_id", "sensor_id", "ts_ms", "temperature", F.col("before.mean").alias("expected_temp"),
        F.col("before.n").alias("background"))


TEMPERATURE_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings
           WHERE ts_ms IS NOT NULL AND isfinite(temperature) AND temperature <> -999),
b AS (SELECT *, avg(temperature) OVER w AS m, stddev_pop(temperature) OVER w AS s, count(*) OVER w AS n FROM r
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING))
SELECT reading_id, sensor_id, ts_ms, temperature, m AS expected_temp, n AS background
FROM b WHERE n >= 10 AND abs(temperature - m) > 3 * s + 0.000001"""

SENSOR_SILENCE_REPORT_SQL = """
WITH r AS (SELECT sensor_id, ts_ms, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS next_ms
           FROM readings WHERE ts_ms IS NOT NULL),
s AS (SELECT sensor_id, ts_ms AS silent_from_ms, next_ms IS NULL AS ongoing,
             coalesce(next_ms, (SELECT max(ts_ms) FROM readings)) AS silent_to_ms FROM r)
SELECT sensor_id, silent_from_ms, silent_to_ms, ongoing FROM s WHERE silent_to_ms - silent_from_ms >= 60000"""

LOGIN_ATTACK_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events),
o AS (SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
             lead(event_type) OVER w AS next_type, lead(login_id) OVER w AS next_id, lead(ip) OVER w AS next_ip,
             coalesce(sum(CASE WHEN event_type IS NOT DISTINCT FROM 'fail' THEN 0 ELSE 1 END) OVER w, 0) AS run
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, login_id)),
f AS (SELECT *, lead(event_ms, 2) OVER (PARTITION BY user_id, run ORDER BY event_ms, login_id) - event_ms AS took
      FROM o WHERE failed)
SELECT user_id, arg_min(login_id, (event_ms, login_id)) AS first_login_id, min(event_ms) AS first_ms,
       max(event_ms) AS last_ms, count(*) AS fails, count(DISTINCT ip) AS addresses,
       max(CASE WHEN next_type = 'success' THEN next_id END) AS success_login_id,
       max(CASE WHEN next_type = 'success' THEN next_ip END) AS success_ip
FROM f GROUP BY user_id, run HAVING bool_or(took < 10000)"""
