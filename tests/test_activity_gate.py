import random

import pytest
from oracle import assert_same
from tables import readings_rows, write_tables

from tidemark.operators import scan
from tidemark.operators.patterns import sequence_match
from tidemark.plans import activity as A
from tidemark.plans import gating as G


@pytest.mark.parametrize("job,sql", [
    (A.interval_join_click_browse, A.INTERVAL_JOIN_CLICK_BROWSE_SQL),
    (A.click_browse_counts, A.CLICK_BROWSE_COUNTS_SQL),
    (A.window_join_click_browse, A.WINDOW_JOIN_CLICK_BROWSE_SQL),
    (A.user_visit_report, A.USER_VISIT_REPORT_SQL),
    (A.watermark_multi_input, A.WATERMARK_MULTI_INPUT_SQL),
    (A.login_fail_sequence, A.LOGIN_FAIL_SEQUENCE_SQL),
    (G.control_gate, G.CONTROL_GATE_SQL),
    (G.gated_tumbling_avg, G.GATED_TUMBLING_AVG_SQL),
])
def test_against_duckdb(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


def actions(rows):
    return [(i + 1, user, action, ts) for i, (user, action, ts) in enumerate(rows)]


def test_interval_join_and_counts_literal(spark, tmp_path):
    rows = actions([("1", "click", 3600_000), ("1", "click", 3800_000), ("1", "browse", 3300_000),
                    ("1", "browse", 3600_000), ("1", "browse", 3000_000), ("1", "browse", 2000_000),
                    (None, "click", 3600_000), (None, "browse", 3600_000)])
    d = write_tables(spark, tmp_path, user_actions=rows + rows[:2])
    pairs = sorted((r.click_ms // 1000, r.browse_ms // 1000) for r in A.interval_join_click_browse(spark, d).collect())
    assert pairs == [(3600, 3000), (3600, 3300), (3600, 3600), (3800, 3300), (3800, 3600)]
    counts = sorted((r.click_id, r.browses) for r in A.click_browse_counts(spark, d).collect())
    assert counts == [(1, 3), (2, 2), (7, 0)]


def test_window_join_literal(spark, tmp_path):
    rows = actions([("a", "click", 1000), ("a", "click", 2000), ("a", "browse", 3000), ("a", "browse", 4000),
                    ("a", "browse", 12000)])
    d = write_tables(spark, tmp_path, user_actions=rows)
    assert A.window_join_click_browse(spark, d).count() == 4


def test_multi_input_watermark_literal(spark, tmp_path):
    rows = actions([("u", "click", 10_000), ("u", "browse", 1000), ("u", "click", 20_000),
                    ("u", "browse", 2000), ("u", "click", 30_000)])
    d = write_tables(spark, tmp_path, user_actions=rows)
    got = [r.wm_ms for r in A.watermark_multi_input(spark, d).orderBy("action_id").collect()]
    assert got == [None, None, 999, 999, 1999]


def logins(spec):
    return [(i + 1, user, kind, f"0.0.0.{i + 1}", ms) for i, (user, kind, ms) in enumerate(spec)]


@pytest.mark.parametrize("spec,expected", [
    ([("user_1", "fail", 1000), ("user_1", "fail", 2000), ("user_1", "fail", 3000),
      ("user_2", "success", 4000)], 1),
    ([("u", "fail", 1000), ("u", "fail", 2000), ("u", "fail", 3000), ("u", "fail", 4000)], 2),
    ([("u", "fail", 1000), ("u", "fail", 2000), ("u", "success", 3000), ("u", "fail", 4000)], 0),
    ([("u", "fail", 1000), ("u", "fail", 2000), ("u", "fail", 11000)], 0),
])
def test_login_sequences(spark, tmp_path, spec, expected):
    d = write_tables(spark, tmp_path, login_events=logins(spec))
    got = A.login_fail_sequence(spark, d).collect()
    assert len(got) == expected
    if expected == 1:
        assert (got[0].first_ip, got[0].second_ip, got[0].third_ip) == ("0.0.0.1", "0.0.0.2", "0.0.0.3")


def test_login_sequences_across_buckets(spark, tmp_path):
    # long runs of one busy user so matches straddle the scan's time buckets
    spec = []
    for i in range(600):
        spec.append(("busy", "fail" if i % 7 else "success", i * 700))
        spec.append(("quiet", "fail", i * 3000))
    d = write_tables(spark, tmp_path, login_events=logins(spec))
    assert assert_same(A.login_fail_sequence(spark, d), A.LOGIN_FAIL_SEQUENCE_SQL, d) > 100


def test_sequences_do_not_depend_on_the_number_of_buckets(spark):
    # Made-up logins: a bucket for almost each event, so that a sequence spans several.
    rows = [("u", "fail" if i % 5 else "success", i, i * 900) for i in range(700)]
    events = spark.createDataFrame(rows + rows[:50], "user string, kind string, id long, ms long")
    expected = [i for i in range(698) if i % 5 in (1, 2)]
    for buckets in (1, 8, 600):
        found = sequence_match(events, "user", "ms", "id", "kind", ["fail"] * 3, 10_000, ["id"], buckets,
                               distinct_rows=True)
        assert sorted((r.step1_id, r.step3_id) for r in found.collect()) == [(i, i + 2) for i in expected]


def test_gate_overlap_example(spark, tmp_path):
    pts = [(t, 20.0) for t in (1000, 9000, 11000, 13000, 16000, 23000)]
    rows = readings_rows(pts, sensor="sensor_2")
    switches = [(1, "sensor_2", 0, 10000), (2, "sensor_2", 5000, 10000), (3, "sensor_2", 12000, 10000),
                (3, "sensor_2", 12000, 10000), (4, "sensor_9", 0, 100000), (5, "sensor_2", 0, None)]
    d = write_tables(spark, tmp_path, readings=rows, switches=switches)
    assert sorted(r.ts_ms for r in G.control_gate(spark, d).collect()) == [1000, 9000, 13000]
    assert assert_same(G.control_gate(spark, d), G.CONTROL_GATE_SQL, d) == 3


@pytest.mark.parametrize("rows_per_bucket", [1, 40, 10_000])
def test_gates_stay_open_over_many_buckets(spark, tmp_path, monkeypatch, rows_per_bucket):
    """Made-up readings and switches: few times, so that edges and readings meet, copies, and sensors without an id."""
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", rows_per_bucket)
    draw = random.Random(3)
    rows = []
    for sensor in ("a", "b", "", None):
        points = [(draw.choice([None, *range(0, 900_000, 1000)]), draw.choice([None, 20.0, 30.0])) for _ in range(250)]
        rows += readings_rows(points, sensor, len(rows) + 1)
    switches = [(i, draw.choice(["a", "b", "c", ""]), draw.randrange(0, 900_000, 1000),
                 draw.choice([None, -5000, 0, 1000, 7000, 200_000])) for i in range(40)]
    d = write_tables(spark, tmp_path, readings=rows + rows[::4], switches=switches + switches[::3])
    assert assert_same(G.control_gate(spark, d), G.CONTROL_GATE_SQL, d) > 50
    assert assert_same(G.gated_tumbling_avg(spark, d), G.GATED_TUMBLING_AVG_SQL, d) > 20


def test_no_gate_opens_without_switches(spark, tmp_path):
    d = write_tables(spark, tmp_path, readings=readings_rows([(1000, 20.0), (2000, 21.0)]), switches=[])
    assert G.control_gate(spark, d).count() == G.gated_tumbling_avg(spark, d).count() == 0


def test_pause_of_exactly_the_limit_stays_in_the_visit(spark, tmp_path):
    rows = actions([("1", "cart", 1_200_001), ("1", "click", 600_000), ("1", "browse", 0), (None, "click", 5)])
    found = A.user_visit_report(spark, write_tables(spark, tmp_path, user_actions=rows)).collect()
    assert sorted(map(tuple, found)) == [("1", 0, 600_000, 2, 1, 1, 0), ("1", 1_200_001, 1_200_001, 1, 0, 0, 1)]
