import pytest
from oracle import assert_same
from tables import event_line_rows, write_tables

from tidemark.plans import events as E
from tidemark.plans import words as Wd


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,sql", [
    (E.parse_event_lines, E.PARSE_EVENT_LINES_SQL),
    (E.watermark_ascending, E.WATERMARK_ASCENDING_SQL),
    (E.watermark_bounded, E.WATERMARK_BOUNDED_SQL),
    (E.late_row_split, E.LATE_ROW_SPLIT_SQL),
    (E.event_time_window_count, E.EVENT_TIME_WINDOW_COUNT_SQL),
    (E.late_window_redirect, E.LATE_WINDOW_REDIRECT_SQL),
    (E.late_window_update, E.LATE_WINDOW_UPDATE_SQL),
    (E.watermark_periodic, E.WATERMARK_PERIODIC_SQL),
    (E.early_window_results, E.EARLY_WINDOW_RESULTS_SQL),
    (E.event_time_timer, E.EVENT_TIME_TIMER_SQL),
    (E.processing_time_timer, E.PROCESSING_TIME_TIMER_SQL),
    (Wd.tokenize_lines, Wd.TOKENIZE_LINES_SQL),
    (Wd.running_word_count, Wd.RUNNING_WORD_COUNT_SQL),
    (Wd.windowed_word_count, Wd.WINDOWED_WORD_COUNT_SQL),
])
def test_against_duckdb(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


def lines_dir(spark, tmp_path, seconds, received=None):
    return write_tables(spark, tmp_path, event_lines=event_line_rows([f"a {s}" for s in seconds], received))


def test_bounded_watermark_and_window_count(spark, tmp_path):
    d = lines_dir(spark, tmp_path, [1, 2, 15, 3, 12, 25])
    assert [r.wm_ms for r in E.watermark_bounded(spark, d).orderBy("line_id").collect()] == [
        None, -4000, -3000, 10000, 10000, 10000]
    assert rows(E.event_time_window_count(spark, d)) == [
        ("a", 0, 10000, 2), ("a", 10000, 20000, 2), ("a", 20000, 30000, 1)]


def test_ascending_redirect_and_split(spark, tmp_path):
    d = lines_dir(spark, tmp_path, [1, 8, 2, 11, 3])
    audit = E.watermark_ascending(spark, d).orderBy("line_id").collect()
    assert [r.wm_ms for r in audit] == [None, 999, 7999, 7999, 10999]
    assert [r.is_late for r in audit] == [False, False, True, False, True]
    assert rows(E.late_window_redirect(spark, d)) == [("a", 0, 10000, 3), ("a", 10000, 20000, 1)]


def test_periodic_watermark(spark, tmp_path):
    d = lines_dir(spark, tmp_path, [1, 30, 2, 3], received=[0, 10, 20, 70])
    assert rows(E.watermark_periodic(spark, d)) == [("a", 0, 10000, 2), ("a", 30000, 40000, 1)]


def test_late_update(spark, tmp_path):
    d = lines_dir(spark, tmp_path, [1, 2, 10, 3, 15, 4])
    assert rows(E.late_window_update(spark, d)) == [
        ("a", 0, 5000, 0, 2, False), ("a", 0, 5000, 1, 3, True),
        ("a", 10000, 15000, 0, 1, False), ("a", 15000, 20000, 0, 1, False)]


def test_early_results_and_timers(spark, tmp_path):
    d = write_tables(spark, tmp_path, event_lines=event_line_rows(["a 1", "a 1", "a 11", "b x", "a"]))
    assert rows(E.event_time_timer(spark, d)) == [("a", 11000), ("a", 21000)]
    parsed = rows(E.parse_event_lines(spark, d))
    assert [r[3] for r in parsed] == [True, True, True, False, False]


def test_parse_examples(spark, tmp_path):
    lines = ["a 1 x", "a\t1", "a", "a x", "a  1", " a 1", "a 1.5", "\t7", "k -3",
             "k 99999999999999999", "k 9223372036854775", "k +2"]
    d = write_tables(spark, tmp_path, event_lines=event_line_rows(lines))
    got = [(r.key, r.event_ms, r.accepted) for r in E.parse_event_lines(spark, d).orderBy("line_id").collect()]
    assert got == [("a", 1000, True), ("a", 1000, True), (None, None, False), (None, None, False),
                   (None, None, False), (None, None, False), (None, None, False), ("", 7000, True),
                   ("k", -3000, True), (None, None, False), ("k", 9223372036854775000, True),
                   ("k", 2000, True)]


def test_word_count_literal(spark, tmp_path):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)
    d = write_tables(spark, tmp_path, word_lines=[(1, t0, "hello world"), (2, t0, "hello world"),
                                                  (3, t0, "hello world"), (4, t0, " a  b  "), (5, t0, "")])
    got = rows(Wd.running_word_count(spark, d))
    assert got[:6] == [(1, 0, "hello", 1), (1, 1, "world", 1), (2, 0, "hello", 2), (2, 1, "world", 2),
                       (3, 0, "hello", 3), (3, 1, "world", 3)]
    assert got[6:] == [(4, 0, "", 1), (4, 1, "a", 1), (4, 2, "", 2), (4, 3, "b", 1), (5, 0, "", 3)]


def test_early_window_results_example(spark, tmp_path):
    # Lines carry whole seconds, so the operator is driven with millisecond times directly.
    from tidemark.operators.lateness import early_and_final_counts
    df = spark.createDataFrame([("a", 1234), ("a", 1500), ("a", 3200), ("a", 12000)], "key string, event_ms long")
    got = sorted((r.emit_ms, r["count"], r.is_final) for r in early_and_final_counts(df, ["key"], "event_ms", 10_000).collect())
    assert got == [(2000, 2, False), (4000, 3, False), (10000, 3, True), (13000, 1, False), (20000, 1, True)]
