import pytest
from oracle import assert_same
from tables import readings_rows, write_tables

from tidemark.plans import readings as Rd


@pytest.mark.parametrize("job,sql", [
    (Rd.running_min, Rd.RUNNING_MIN_SQL),
    (Rd.running_reduce, Rd.RUNNING_REDUCE_SQL),
    (Rd.late_rows_report, Rd.LATE_ROWS_REPORT_SQL),
    (Rd.latest_temperature_snapshot, Rd.LATEST_TEMPERATURE_SNAPSHOT_SQL),
])
def test_against_duckdb(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


def test_running_literal(spark, tmp_path):
    rows = readings_rows([(1000, 30.0), (2000, 10.0), (4000, 20.0), (6000, 40.0)])
    d = write_tables(spark, tmp_path, readings=rows + [rows[1]])
    got = sorted(tuple(r) for r in Rd.running_min(spark, d).collect())
    assert [(r[2], r[3]) for r in got] == [(1000, 30.0), (1000, 10.0), (1000, 10.0), (1000, 10.0)]
    got = sorted(tuple(r) for r in Rd.running_reduce(spark, d).collect())
    assert [(r[2], r[3]) for r in got] == [(1000, 30.0), (0, 10.0), (0, 10.0), (0, 10.0)]


def test_running_min_spans_buckets(spark, tmp_path):
    # many rows of one hot sensor so the scan cuts it into many buckets
    import random
    rnd = random.Random(7)
    pts = [(i * 10, float(rnd.randint(-50, 50))) for i in range(400)]
    rows = readings_rows(pts) + readings_rows(pts[:50], sensor="sensor_2", first_id=1000)
    rows.append((5000, None, 1, 3.0, rows[0][4]))
    d = write_tables(spark, tmp_path, readings=rows)
    assert assert_same(Rd.running_min(spark, d), Rd.RUNNING_MIN_SQL, d) == len(rows)
    assert assert_same(Rd.running_reduce(spark, d), Rd.RUNNING_REDUCE_SQL, d) == len(rows)
