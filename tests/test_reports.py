"""Silences, attacks and outliers against DuckDB and small rows made for the test."""

import random

import pytest
from oracle import assert_same
from tables import readings_rows, write_tables

from tidemark.plans import addresses, reports, words

LOGIN = "login_id bigint, user_id string, event_type string, ip string, event_ms bigint"


@pytest.mark.parametrize("job, sql", [
    (reports.sensor_silence_report, reports.SENSOR_SILENCE_REPORT_SQL),
    (reports.login_attack_report, reports.LOGIN_ATTACK_REPORT_SQL),
    (reports.temperature_outliers, reports.TEMPERATURE_OUTLIERS_SQL),
    (words.trending_words, words.TRENDING_WORDS_SQL),
])
def test_same_as_sql(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


def test_one_attack_over_many_buckets(spark, tmp_path):
    # Made-up logins: 400 fails without a break, ended by a success; then two fails that are no attack.
    rows = [(i, "ann", "fail", f"10.0.0.{i % 7}", 4000 * i) for i in range(400)]
    rows += [(400, "ann", "success", None, 1_600_000), (401, "ann", "fail", None, 1_600_001), (402, "ann", "fail", None, 1_600_002)]
    spark.createDataFrame(rows + rows[:3], LOGIN).write.parquet(str(tmp_path / "login_events.parquet"))
    found = reports.login_attack_report(spark, str(tmp_path))
    assert [tuple(row) for row in found.collect()] == [("ann", 0, 0, 1_596_000, 400, 7, 400, None)]
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_address_attacks_same_as_sql(spark, sf_mid, tmp_path):
    """Made-up logins: few addresses, so that attacks overlap, meet and end in the same millisecond."""
    draw = random.Random(8)
    rows = [(i, f"u{draw.randrange(6)}", draw.choice(["fail", "fail", "success"]), draw.choice(["::1", "10.0.0.1", None]),
             draw.randrange(400) * 600_000) for i in range(500)]
    spark.createDataFrame(rows + rows[:40], LOGIN).write.parquet(str(tmp_path / "login_events.parquet"))
    for folder in (str(tmp_path), sf_mid):
        found = addresses.address_attack_report(spark, folder)
        least = 5 if folder == str(tmp_path) else 0
        assert assert_same(found, addresses.ADDRESS_ATTACK_REPORT_SQL, folder) >= least


def test_an_attack_goes_on_while_its_spans_share_a_fail(spark, tmp_path):
    # Made-up logins: the span from 0 has three users, and so has the one from 1,800,000, which holds the last fail.
    rows = [(i, user, "fail", "10.0.0.1", at) for i, (user, at) in
            enumerate([("a", 0), ("b", 1_800_000), ("c", 3_599_999), ("d", 5_000_000)])]
    rows += [(9, "b", "success", "10.0.0.1", 8_599_999), (10, "c", "success", "10.0.0.1", 8_600_000)]
    spark.createDataFrame(rows, LOGIN).write.parquet(str(tmp_path / "login_events.parquet"))
    found = addresses.address_attack_report(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in found] == [("10.0.0.1", 0, 5_000_000, 4, 4, 1)]


def test_outliers_of_odd_readings(spark, tmp_path):
    """Made-up readings: a sensor without an id, one with an empty id, copies, times before 1970 and missing values."""
    draw = random.Random(5)
    odd = [None, float("nan"), float("inf"), -999.0, 90.0, 20.0]
    rows = []
    for sensor in (None, "", "a"):
        points = [(draw.randrange(-1_500_000, 1_500_000, 500), draw.choice(odd) if draw.random() < 0.1 else draw.gauss(20, 1))
                  for _ in range(900)]
        rows += readings_rows([*points, (None, 90.0)], sensor, len(rows) + 1)
    for name, some in (("full", rows + rows[::3]), ("empty", [])):
        folder = write_tables(spark, tmp_path / name, readings=some)
        found = assert_same(reports.temperature_outliers(spark, folder), reports.TEMPERATURE_OUTLIERS_SQL, folder)
        assert found > 20 if some else found == 0
