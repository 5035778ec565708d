"""Addresses that try the logins of several users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Carry, ordered_scan, scan_splits
from tidemark.sources import tables


def address_attack_report(spark: SparkSession, data_dir: str, span_ms: int = 3_600_000, least: int = 3) -> DataFrame:
    """One row per attack: an address with failed logins of ``least`` users or more within ``span_ms``, and how many of
    the users it tried it got into.

    No fail is paired with the others of its span. A user's fail counts for every span that starts after the user's fail
    before it, so it adds one user from there on and takes it away behind itself; the running sum of these steps is the
    number of users in the span that starts at each fail. Spans that overlap are one attack. All running values are
    ordered scans, which spread a busy address over time."""
    logins = tables.read_table(spark, data_dir, "login_events").where("ip IS NOT NULL AND event_ms IS NOT NULL")
    logins = logins.select("login_id", "user_id", "event_type", "ip", "event_ms")
    splits = scan_splits(logins, "event_ms")
    at = F.col("event_ms")

    fails = ordered_scan(logins.where("event_type = 'fail'"), ["ip", "user_id"], ["event_ms", "login_id"],
                         [Carry("before_ms", "prev", at)], splits=splits, distinct_rows=True)
    spans_from = F.greatest("before_ms", at - span_ms) + 1

    def row(event_ms, step: int):
        return F.struct("ip", "user_id", "login_id", event_ms.alias("event_ms"), F.lit(step).alias("step"))

    steps = fails.select(F.inline(F.array(row(spans_from, 1), row(at + 1, -1), row(at, 0))))
    # Steps of one time come before the fails of that time.
    steps = steps.withColumn("is_fail", F.col("step") == 0)
    counted = ordered_scan(steps, ["ip"], ["event_ms", "is_fail", "login_id", "step"],
                           [Carry("users", "sum", F.col("step"))], splits=splits).where("is_fail")

    suspicious = F.col("users") >= least
    followed = ordered_scan(counted, ["ip"], ["event_ms", "login_id"],
                            [Carry("last_ms", "max", F.when(suspicious, at))], splits=splits)
    goes_on = F.coalesce(at - F.col("last_ms") < span_ms, F.lit(False))
    attacks = ordered_scan(
        followed.where(suspicious | goes_on).select("ip", "user_id", "login_id", "event_ms", (~goes_on).alias("starts")),
        ["ip"], ["event_ms", "login_id"], [Carry("first_ms", "max", F.when(F.col("starts"), at), inclusive=True)],
        splits=splits)

    by_user = attacks.groupBy("ip", "first_ms", "user_id").agg(F.count("*").alias("fails"), F.max(at).alias("last_ms"))
    whole = by_user.groupBy("ip", "first_ms").agg(
        F.max("last_ms").alias("last_ms"), F.sum("fails").alias("fails"), F.count("user_id").alias("users"))
    successes = logins.where("event_type = 'success'").select("ip", "user_id", at.alias("success_ms"))
    entered = (by_user.select("ip", "first_ms", "user_id").join(whole.select("ip", "first_ms", "last_ms"), ["ip", "first_ms"])
               .alias("a").join(successes.alias("s"), [
                   F.col("a.ip") == F.col("s.ip"), F.col("a.user_id") == F.col("s.user_id"),
                   F.col("success_ms") >= F.col("first_ms"), F.col("success_ms") - F.col("last_ms") < span_ms], "left_semi")
               .groupBy("ip", "first_ms").agg(F.count("*").alias("entered")))
    return whole.join(entered, ["ip", "first_ms"], "left").select(
        "ip", "first_ms", "last_ms", "fails", "users", F.coalesce("entered", F.lit(0)).cast("bigint").alias("entered"))


# DuckDB statement of the result: pairs of fails, then runs of suspicious ones.
ADDRESS_ATTACK_REPORT_SQL = """
WITH e AS (SELECT DISTINCT login_id, user_id, event_type, ip, event_ms FROM login_events WHERE ip IS NOT NULL),
f AS (SELECT * FROM e WHERE event_type = 'fail'),
g AS (SELECT a.ip, a.event_ms AS at_ms
      FROM f a JOIN f b ON a.ip = b.ip AND b.event_ms BETWEEN a.event_ms AND a.event_ms + 3599999
      GROUP BY a.ip, a.event_ms HAVING count(DISTINCT b.user_id) >= 3),
s AS (SELECT *, coalesce(at_ms - lag(at_ms) OVER (PARTITION BY ip ORDER BY at_ms) >= 3600000, true)::INT AS fresh FROM g),
c AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY at_ms) AS attack FROM s),
r AS (SELECT ip, attack, min(at_ms) AS from_ms, max(at_ms) + 3600000 AS to_ms FROM c GROUP BY ip, attack),
a AS (SELECT f.ip, r.attack, min(f.event_ms) AS first_ms, max(f.event_ms) AS last_ms, count(*) AS fails,
             count(DISTINCT f.user_id) AS users, list(DISTINCT f.user_id) AS names
      FROM f JOIN r ON f.ip = r.ip AND f.event_ms >= r.from_ms AND f.event_ms < r.to_ms GROUP BY f.ip, r.attack)
SELECT ip, first_ms, last_ms, fails, users,
       (SELECT count(DISTINCT e.user_id) FROM e WHERE e.event_type = 'success' AND e.ip = a.ip
          AND list_contains(a.names, e.user_id) AND e.event_ms >= a.first_ms AND e.event_ms < a.last_ms + 3600000) AS entered
FROM a"""
