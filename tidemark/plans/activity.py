"""Jobs over user activity: click/browse joins, two-input watermarks and
failed-login sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import joins as J
from tidemark.operators.patterns import sequence_match
from tidemark.operators.scan import Carry, ordered_scan
from tidemark.sources import tables


def _clicks_and_browses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    actions = tables.user_actions(spark, data_dir)
    clicks = actions.where(F.col("action") == "click").select(
        F.col("action_id").alias("click_id"), "user_id", F.col("ts_ms").alias("click_ms"))
    browses = actions.where(F.col("action") == "browse").select(
        F.col("action_id").alias("browse_id"), "user_id", F.col("ts_ms").alias("browse_ms"))
    return clicks, browses


def interval_join_click_browse(spark: SparkSession, data_dir: str, lower_ms: int = -600_000,
                               upper_ms: int = 0) -> DataFrame:
    """Each click paired with the same user's browses in the 10 minutes up to
    and including it."""
    clicks, browses = _clicks_and_browses(spark, data_dir)
    pairs = J.interval_join(clicks, browses, ["user_id"], "click_ms", "browse_ms", lower_ms, upper_ms)
    return pairs.select("click_id", "browse_id", "user_id", "click_ms", "browse_ms")


def click_browse_counts(spark: SparkSession, data_dir: str, lower_ms: int = -600_000,
                        upper_ms: int = 0) -> DataFrame:
    """For every click, how many of the user's browses fall in the 10 minutes
    up to and including it (zero included), without building the pairs."""
    clicks, browses = _clicks_and_browses(spark, data_dir)
    raw = tables.user_actions(spark, data_dir, distinct=False).select(F.col("ts_ms").alias("browse_ms"))
    counted = J.band_counts(clicks, browses, "user_id", "click_id", "click_ms", "browse_ms",
                            lower_ms, upper_ms, name="browses", sample=raw)
    return counted.select("click_id", "user_id", "click_ms", "browses")


def user_visit_report(spark: SparkSession, data_dir: str, pause_ms: int = 600_000) -> DataFrame:
    """Each user's actions cut into visits wherever a pause is longer than
    ``pause_ms``, with the visit's bounds and its browses, clicks and carts.

    Actions are first reduced to one row per user and millisecond, so a busy
    user's visits are as long to build as the feed lasted, not as it is dense."""
    kinds = {"browses": "browse", "clicks": "click", "carts": "cart"}
    actions = tables.user_actions(spark, data_dir).where("user_id IS NOT NULL AND ts_ms IS NOT NULL")
    moments = actions.groupBy("user_id", "ts_ms").agg(
        F.count(F.lit(1)).alias("actions"),
        *[F.count_if(F.col("action") == kind).alias(name) for name, kind in kinds.items()])
    # Half a millisecond more than the pause: an action exactly that long after another still belongs to its visit.
    visit = F.session_window(F.timestamp_millis("ts_ms"), f"{int(pause_ms) * 1000 + 500} microseconds")
    return (moments.groupBy("user_id", visit.alias("visit"))
            .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"),
                 *[F.sum(name).alias(name) for name in ("actions", *kinds)])
            .drop("visit"))


def window_join_click_browse(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Each click paired with every browse of the same user in the same 10 s
    tumbling window."""
    clicks, browses = _clicks_and_browses(spark, data_dir)
    pairs = J.window_join(clicks.where(F.col("user_id").isNotNull()), browses, ["user_id"],
                          "click_ms", "browse_ms", size_ms)
    return pairs.select("click_id", "browse_id", "user_id", "window_start_ms")


def watermark_multi_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click or browse, the watermark of the two-input union: the
    lesser of each input's (max time seen - 1 ms), unknown until both inputs
    have delivered a row."""
    actions = (tables.user_actions(spark, data_dir, distinct=False).where(F.col("action").isin("click", "browse"))
               .select("action_id", "user_id", "action", "ts_ms"))
    scanned = ordered_scan(actions, [], ["action_id"], [
        Carry("_left", "max", F.when(F.col("action") == "click", F.col("ts_ms"))),
        Carry("_right", "max", F.when(F.col("action") == "browse", F.col("ts_ms"))),
    ], sample=tables.user_actions(spark, data_dir, distinct=False), distinct_rows=True)
    both = F.col("_left").isNotNull() & F.col("_right").isNotNull()
    wm = F.when(both, F.least("_left", "_right") - F.lit(1))
    return scanned.select("action_id", "user_id", "action", wm.alias("wm_ms"))


def login_fail_sequence(spark: SparkSession, data_dir: str, within_ms: int = 10_000,
                        steps: int = 3) -> DataFrame:
    """Three adjacent failed logins of one user within 10 s, with their ids
    and addresses; overlapping matches are all reported."""
    logins = tables.login_events(spark, data_dir, distinct=False)
    m = sequence_match(logins, "user_id", "event_ms", "login_id", "event_type", ["fail"] * steps,
                       within_ms, carry=["login_id", "ip"], sample=logins, distinct_rows=True)
    names = ["first", "second", "third"]
    return m.select("user_id",
                    *[F.col(f"step{i + 1}_login_id").alias(f"{names[i]}_login_id") for i in range(3)],
                    *[F.col(f"step{i + 1}_ip").alias(f"{names[i]}_ip") for i in range(3)],
                    F.col("step1_ts").alias("first_ms"), F.col(f"step{steps}_ts").alias("last_ms"))


# DuckDB statements of the results (the tests compare the jobs with them).
_ACTIONS = "SELECT DISTINCT action_id, user_id, action, ts_ms FROM user_actions"
_CLICKS = f"SELECT action_id AS click_id, user_id, ts_ms AS click_ms FROM ({_ACTIONS}) WHERE action = 'click'"
_BROWSES = f"SELECT action_id AS browse_id, user_id, ts_ms AS browse_ms FROM ({_ACTIONS}) WHERE action = 'browse'"

INTERVAL_JOIN_CLICK_BROWSE_SQL = f"""
SELECT c.click_id, b.browse_id, c.user_id, c.click_ms, b.browse_ms
FROM ({_CLICKS}) c JOIN ({_BROWSES}) b
  ON c.user_id = b.user_id AND b.browse_ms BETWEEN c.click_ms - 600000 AND c.click_ms"""

CLICK_BROWSE_COUNTS_SQL = f"""
SELECT c.click_id, c.user_id, c.click_ms, count(b.browse_id) AS browses
FROM ({_CLICKS}) c LEFT JOIN ({_BROWSES}) b
  ON c.user_id = b.user_id AND b.browse_ms BETWEEN c.click_ms - 600000 AND c.click_ms
GROUP BY c.click_id, c.user_id, c.click_ms"""

WINDOW_JOIN_CLICK_BROWSE_SQL = f"""
SELECT c.click_id, b.browse_id, c.user_id, c.click_ms - ((c.click_ms % 10000) + 10000) % 10000 AS window_start_ms
FROM ({_CLICKS}) c JOIN ({_BROWSES}) b
  ON c.user_id = b.user_id
 AND c.click_ms - ((c.click_ms % 10000) + 10000) % 10000 = b.browse_ms - ((b.browse_ms % 10000) + 10000) % 10000"""

WATERMARK_MULTI_INPUT_SQL = f"""
WITH a AS (SELECT * FROM ({_ACTIONS}) WHERE action IN ('click', 'browse')),
m AS (SELECT *,
        max(CASE WHEN action = 'click' THEN ts_ms END) OVER (ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l,
        max(CASE WHEN action = 'browse' THEN ts_ms END) OVER (ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
      FROM a)
SELECT action_id, user_id, action, CASE WHEN l IS NOT NULL AND r IS NOT NULL THEN least(l, r) - 1 END AS wm_ms
FROM m"""

LOGIN_FAIL_SEQUENCE_SQL = """
WITH e AS (SELECT DISTINCT login_id, user_id, event_type, ip, event_ms FROM login_events WHERE user_id IS NOT NULL),
s AS (SELECT *,
        lead(event_type, 1) OVER w AS t2, lead(event_type, 2) OVER w AS t3,
        lead(login_id, 1) OVER w AS id2, lead(login_id, 2) OVER w AS id3,
        lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3,
        lead(event_ms, 2) OVER w AS ms3
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, login_id))
SELECT user_id, login_id AS first_login_id, id2 AS second_login_id, id3 AS third_login_id,
       ip AS first_ip, ip2 AS second_ip, ip3 AS third_ip, event_ms AS first_ms, ms3 AS last_ms
FROM s WHERE event_type = 'fail' AND t2 = 'fail' AND t3 = 'fail' AND ms3 - event_ms < 10000"""

USER_VISIT_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_actions WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, action_id) > 600000, true) AS new
      FROM a),
v AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY user_id ORDER BY ts_ms, action_id) AS visit FROM g)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS actions,
       count(*) FILTER (action = 'browse') AS browses, count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'cart') AS carts
FROM v GROUP BY user_id, visit"""
