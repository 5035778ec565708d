import random

import pytest
from tables import readings_rows, write_tables

from tidemark.operators.timers import ARM, CANCEL, NEUTRAL, REARM, one_row_per_millisecond
from tidemark.plans import alerts as Al


def rising_model(points, hold=1000, zero_resets=False):
    """Sequential model: points are (ts, temp) of one sensor, in order."""
    out, prev, pending = [], None, None
    for t, v in points:
        if pending is not None and t >= pending:
            out.append(pending)
            pending = None
        if prev is not None:
            if zero_resets and prev == 0.0:
                pending = None
            elif v > prev:
                if pending is None:
                    pending = t + hold
            elif v < prev:
                pending = None
        prev = v
    if pending is not None:
        out.append(pending)
    return out


def periodic_model(times, period=10000):
    out, pending = [], None
    times = sorted(times)
    for i, t in enumerate(times):
        if pending is not None and t >= pending:
            out.append((pending, i))
            pending = None
        if pending is None:
            pending = t + period
    if pending is not None:
        out.append((pending, len(times)))
    return out


@pytest.mark.parametrize("points,expected,zero", [
    ([(0, 10), (100, 11), (600, 11), (1200, 12), (1500, 9), (1600, 10)], [1100, 2600], False),
    ([(0, -1), (100, 0), (200, 1)], [1100], False),
    ([(0, -1), (100, 0), (200, 1)], [], True),
    ([(0, 1), (100, 2), (1100, 1)], [1100], False),
])
def test_rising_examples(spark, tmp_path, points, expected, zero):
    d = write_tables(spark, tmp_path, readings=readings_rows([(t, float(v)) for t, v in points]))
    got = sorted(r.alert_ms for r in Al.rising_temperature_alert(spark, d, zero_resets=zero).collect())
    assert got == expected == sorted(rising_model(points, zero_resets=zero))


def test_rising_matches_sequential_model(spark, tmp_path):
    rnd = random.Random(11)
    rows, expected = [], []
    first = 1
    for sensor in ["sensor_1", "sensor_2", None]:
        n = 1500 if sensor == "sensor_1" else 200
        ts = sorted(rnd.randint(0, 200_000) for _ in range(n))
        pts = [(t, float(rnd.choice([20, 21, 22, 21, 20, 23]))) for t in ts]
        rows += readings_rows(pts, sensor=sensor, first_id=first)
        first += n
        expected += [(sensor, a) for a in rising_model(pts)]
    rows += rows[:20]  # re-delivered copies
    d = write_tables(spark, tmp_path, readings=rows)
    got = sorted(((r.sensor_id or ""), r.alert_ms) for r in Al.rising_temperature_alert(spark, d).collect())
    assert got == sorted(((s or ""), a) for s, a in expected)


@pytest.mark.parametrize("times,expected", [
    ([0, 4000, 9000, 12000, 30000], [(10000, 3), (22000, 4), (40000, 5)]),
])
def test_periodic_example(spark, tmp_path, times, expected):
    d = write_tables(spark, tmp_path, readings=readings_rows([(t, 1.0) for t in times]))
    got = sorted((r.report_ms, r["count"]) for r in Al.periodic_count_report(spark, d).collect())
    assert got == expected


def test_periodic_matches_sequential_model(spark, tmp_path):
    rnd = random.Random(5)
    times = sorted(rnd.randint(0, 400_000) for _ in range(800)) + [900_000, 950_000]
    rows = readings_rows([(t, 1.0) for t in times]) + readings_rows([(5, 1.0)], sensor="sensor_2", first_id=5000)
    d = write_tables(spark, tmp_path, readings=rows + rows[:10])
    got = sorted((r.report_ms, r["count"]) for r in Al.periodic_count_report(spark, d).collect())
    assert got == periodic_model(times)


@pytest.mark.parametrize("chunk_periods", [1, 3, 256])
def test_periodic_chunked_matches_model(spark, tmp_path, chunk_periods):
    from tidemark.operators.timers import periodic_reports
    rnd = random.Random(chunk_periods)
    times = sorted(rnd.choice([rnd.randint(0, 300_000), rnd.randint(500_000, 520_000)]) for _ in range(700))
    times += [10 ** 6, 10 ** 6 + 25_000]
    rows = readings_rows([(t, 1.0) for t in times])
    d = write_tables(spark, tmp_path, readings=rows)
    df = spark.read.parquet(f"{d}/readings.parquet")
    got = sorted((r.report_ms, r["count"]) for r in
                 periodic_reports(df, "sensor_id", "ts_ms", "reading_id", 10_000, chunk_periods=chunk_periods).collect())
    assert got == periodic_model(times)


@pytest.mark.parametrize("chunk_periods", [1, 4])
def test_rising_long_run_in_small_chunks(spark, tmp_path, chunk_periods):
    from tidemark.operators.timers import rising_alerts
    rnd = random.Random(3)
    pts, temp, t = [], 0.0, 0
    for i in range(1500):
        t += rnd.choice([70, 150, 400, 1000])
        temp += rnd.choice([0.5, 0.5, 0.5, 0.0]) if i != 900 else -5.0
        pts.append((t, temp))
    d = write_tables(spark, tmp_path, readings=readings_rows(pts))
    df = spark.read.parquet(f"{d}/readings.parquet")
    got = sorted(r.alert_ms for r in rising_alerts(df, "sensor_id", "ts_ms", "temperature", "reading_id",
                                                   chunk_periods=chunk_periods).collect())
    assert got == sorted(rising_model(pts))


def test_timers_on_dirty_tables_match_models(spark, odd_dir):
    import pandas as pd
    raw = pd.read_parquet(f"{odd_dir}/readings.parquet").drop_duplicates("reading_id")
    rising = raw.dropna(subset=["ts_ms", "temperature"])
    expected = []
    for sensor, g in rising.groupby("sensor_id", dropna=False):
        g = g.sort_values(["ts_ms", "reading_id"])
        pts = list(zip(g["ts_ms"].astype("int64"), g["temperature"]))
        key = None if sensor is None or sensor != sensor else sensor
        expected += [(key or "", a) for a in rising_model(pts)]
    got = [((r.sensor_id or ""), r.alert_ms) for r in Al.rising_temperature_alert(spark, odd_dir).collect()]
    assert sorted(got) == sorted(expected) and got

    one = raw[(raw["sensor_id"] == "sensor_1") & raw["ts_ms"].notna()]
    want = periodic_model(list(one["ts_ms"].astype("int64")))
    got = sorted((r.report_ms, r["count"]) for r in Al.periodic_count_report(spark, odd_dir).collect())
    assert got == want and got


def test_rising_random_in_one_period_chunks(spark, tmp_path):
    from tidemark.operators.timers import rising_alerts
    rnd = random.Random(17)
    t, pts = 0, []
    for _ in range(1200):
        t += rnd.choice([0, 50, 200, 700, 1300])
        pts.append((t, float(rnd.choice([1, 2, 2, 3, 4]))))
    d = write_tables(spark, tmp_path, readings=readings_rows(pts))
    df = spark.read.parquet(f"{d}/readings.parquet")
    got = sorted(r.alert_ms for r in rising_alerts(df, "sensor_id", "ts_ms", "temperature", "reading_id",
                                                   chunk_periods=1).collect())
    assert got == sorted(rising_model(pts))


def test_chains_hold_one_row_per_millisecond(spark):
    kinds = [(1, ARM), (2, CANCEL), (3, ARM), (4, NEUTRAL)]
    rows = [("s", t, 4 * i + tb, kind, 4 * i + tb) for t in (5, 6) for i in range(200) for tb, kind in kinds]
    rows += [("s", 7, 1, ARM, 900), ("s", 7, 2, CANCEL, 901), ("s", 8, 1, NEUTRAL, 902), ("s", 9, 1, ARM, 903)]
    df = spark.createDataFrame(rows, "key string, _t long, _tb long, _kind int, _idx long")
    found = sorted((r._t, r._kind, r._n) for r in one_row_per_millisecond(df, ["key"]).collect())
    assert found == [(5, REARM, 800), (6, REARM, 800), (7, CANCEL, 2), (8, NEUTRAL, 1), (9, ARM, 1)]


def test_rising_with_many_readings_in_each_millisecond(spark, tmp_path):
    rnd = random.Random(5)
    points = sorted((rnd.randrange(0, 60) * 50, rnd.choice([1.0, 2.0, 3.0])) for _ in range(400))
    rnd.shuffle(points)
    points.sort(key=lambda point: point[0])
    d = write_tables(spark, tmp_path, readings=readings_rows(points))
    found = sorted(r.alert_ms for r in Al.rising_temperature_alert(spark, d, hold_ms=40).collect())
    assert found == rising_model(points, hold=40) and len(found) > 10
