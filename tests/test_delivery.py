import json
import os

import pytest
from fakes import FolderClient, read_calls
from oracle import assert_same, duckdb_rows, normalise

from tidemark.plans import delivery as D


@pytest.mark.parametrize("job,sql", [
    (D.write_topic_messages, D.WRITE_TOPIC_MESSAGES_SQL),
    (D.readings_text_export, D.READINGS_TEXT_EXPORT_SQL),
    (D.cache_latest_temperature, D.CACHE_LATEST_TEMPERATURE_SQL),
    (D.upsert_sensor_temperatures, D.UPSERT_SENSOR_TEMPERATURES_SQL),
    (D.read_topic_messages, D.READ_TOPIC_MESSAGES_SQL),
    (D.ingest_sensor_messages, D.INGEST_SENSOR_MESSAGES_SQL),
])
def test_against_duckdb(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert assert_same(job(spark, folder), sql, folder) > 0


@pytest.mark.parametrize("job,sql,json_col", [
    (D.alarms_to_topic, D.ALARMS_TO_TOPIC_SQL, 2),
    (D.index_readings, D.INDEX_READINGS_SQL, 3),
])
def test_json_jobs_against_duckdb(spark, sf_mid, odd_dir, job, sql, json_col):
    for folder in (sf_mid, odd_dir):
        got = [list(r) for r in job(spark, folder).collect()]
        _, want = duckdb_rows(sql, folder)
        want = [list(r) for r in want]
        for rows in (got, want):
            for r in rows:
                r[json_col] = json.dumps(json.loads(r[json_col]), sort_keys=True)
        assert normalise(got) == normalise(want)
        assert got


def test_writers_deliver_every_row_once(spark, sf_small, tmp_path):
    folder = str(tmp_path / "store")
    msgs = D.write_topic_messages(spark, sf_small)
    D.deliver_messages(msgs, lambda: FolderClient(folder), "readings-out")
    calls = read_calls(folder)
    assert sorted(c[3] for c in calls) == sorted(r.value for r in msgs.collect())
    assert {c[1] for c in calls} == {"readings-out"}

    folder2 = str(tmp_path / "hash")
    entries = D.cache_latest_temperature(spark, sf_small)
    D.deliver_hash(entries, lambda: FolderClient(folder2))
    D.deliver_hash(entries, lambda: FolderClient(folder2))  # a replay
    final = {}
    for _, h, f, v in read_calls(folder2):
        final[(h, f)] = v
    assert final == {(r.hash, r.field): r.value for r in entries.collect()}


def test_jdbc_upsert_on_embedded_derby(spark, sf_small, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    from tidemark.sinks import jdbc
    jdbc.execute_statement(spark, url, "CREATE TABLE temperatures (sensor VARCHAR(256) PRIMARY KEY, temp DOUBLE)")
    jdbc.execute_statement(spark, url, "INSERT INTO temperatures VALUES ('gone', 1.0), ('sensor_1', -5.0)")
    D.upsert_latest_jdbc(spark, sf_small, url)
    D.upsert_latest_jdbc(spark, sf_small, url)  # replaying changes nothing
    got = spark.read.jdbc(url, "temperatures")
    expected = D.upsert_sensor_temperatures(spark, sf_small)
    stored = spark.read.parquet(os.path.join(sf_small, "temperatures.parquet"))
    # the store started with a different table, so compare on the sensors with readings
    readers = expected.join(stored.select("sensor"), "sensor", "left_anti")
    assert sorted(tuple(r) for r in got.join(readers.select("sensor"), "sensor").collect()) == \
        sorted(tuple(r) for r in readers.collect())
    assert got.where("sensor = 'gone'").count() == 1
    assert got.count() == got.select("sensor").distinct().count()


def test_printed_forms_literal(spark, tmp_path):
    from tables import readings_rows, write_tables
    pts = [(1000, 30.0), (2000, 10.0), (4000, 20.0), (6000, 40.0)]
    d = write_tables(spark, tmp_path, readings=readings_rows(pts), temperatures=[("sensor_1", 1.0)])
    docs = sorted(D.index_readings(spark, d).collect(), key=lambda r: r.reading_id)
    assert json.loads(docs[0].document) == {"data": "SensorReading(sensor_1,1000,30.0)"}
    assert len(docs) == 4
    entries = [tuple(r) for r in D.cache_latest_temperature(spark, d).collect()]
    assert entries == [("sensor", "sensor_1", "40.0")]
    assert [tuple(r) for r in D.upsert_sensor_temperatures(spark, d).collect()] == [("sensor_1", 40.0)]
