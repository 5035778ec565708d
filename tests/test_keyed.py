"""Keyed logic on streams: the same rows as over tables, across batches and stops."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans import alerts, gating, hooks, reports
from tidemark.streaming import keyed, stateful


@pytest.fixture(scope="module")
def parts(spark, sf_mid):
    """The readings in three parts, in order of arrival."""
    readings = spark.read.parquet(f"{sf_mid}/readings.parquet")
    part = readings.withColumn("part", F.ntile(3).over(Window.orderBy("reading_id")))
    return [part.where(F.col("part") == i).drop("part") for i in (1, 2, 3)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_periodic_counts_go_on_after_a_stop(spark, parts, tmp_path):
    folder, location = str(tmp_path / "data"), str(tmp_path / "job")
    for i, part in enumerate(parts):
        part.repartition(2).write.mode("append").parquet(f"{folder}/readings.parquet")
        found = stateful.stream_periodic_count_report(
            spark, folder, location=location, closing=i == 2, max_files_per_trigger=1)
    assert rows(found) == rows(alerts.periodic_count_report(spark, folder))


def test_a_silence_is_told_before_it_ends(spark, parts, tmp_path):
    folder, location = str(tmp_path / "data"), str(tmp_path / "job")
    parts[0].write.parquet(f"{folder}/readings.parquet")
    early = stateful.sensor_silence_stream(spark, folder, location=location, closing=False)
    parts[1].unionByName(parts[2]).write.mode("append").parquet(f"{folder}/readings.parquet")
    found = stateful.sensor_silence_stream(spark, folder, location=location)
    assert early.count() < found.count()
    ended = found.where("silent_to_ms IS NOT NULL")
    told = found.where("silent_to_ms IS NULL")
    wanted = reports.sensor_silence_report(spark, folder)
    assert rows(ended) == rows(wanted.where("NOT ongoing").drop("ongoing")) != []
    assert set(rows(wanted.select("sensor_id", "silent_from_ms"))) <= set(rows(told.select("sensor_id", "silent_from_ms")))


def test_gate_and_hooks_equal_the_table(spark, sf_mid, odd_dir, tmp_path):
    for folder in (sf_mid, odd_dir):
        wanted = gating.control_gate(spark, folder)
        assert rows(stateful.stream_control_gate(spark, folder)) == rows(wanted) != []
        assert hooks.udf_co_process(spark, folder).agg(F.sum("passed")).first()[0] == wanted.count()


def test_callers_logic_with_a_timer(spark, sf_mid):
    found = hooks.udf_keyed_process(spark, sf_mid)
    assert found.count() > found.where("warmer_by > 0").count() - 1 > 0
    assert found.where("warmer_by <= 0").count() == 0


def test_rows_of_a_key_travel_as_one_value():
    batch = pa.RecordBatch.from_pydict({
        "sensor_id": ["a", None, "b", "a"] * 500, "reading_id": [2**62 + i for i in range(1999)] + [None],
        keyed.TIME: list(range(2000, 0, -1))})
    found = pa.Table.from_batches(keyed._packed_by_key(["sensor_id"])(iter([batch] * 3)))
    assert sorted(map(str, found["sensor_id"].to_pylist())) == ["None", "a", "b"]
    rows = keyed._from_packs(found[keyed.PACK].to_pylist())
    columns = ["sensor_id", "reading_id", keyed.TIME]
    wanted = [row for row in batch.select(columns).to_pylist() for _ in range(3)]
    assert sorted(rows.select(columns).to_pylist(), key=str) == sorted(wanted, key=str)


def test_rows_have_their_values_by_name_without_a_search():
    table = pa.table({"count": [1, None], "name": ["a", None], "share": [None, float("inf")], "big": [2**62 + 1, None]})
    columns = [keyed._values(x) for x in table.columns]
    assert columns == [x.to_pylist() for x in table.columns]
    assert [type(x) for x in columns[3]] == [int, type(None)]
    kind = keyed._row_type(table.column_names)
    row = tuple.__new__(kind, next(zip(*columns)))
    assert isinstance(vars(kind)["name"], property)
    assert row == Row(count=1, name="a", share=None, big=2**62 + 1)
    assert (row.name, row["count"], row.asDict()) == ("a", 1, dict(zip(table.column_names, row)))


def test_alerts_are_the_same_across_stops(spark, parts, tmp_path):
    folder, location = str(tmp_path / "data"), str(tmp_path / "job")
    for i, part in enumerate(parts[:2]):
        part.write.mode("append").parquet(f"{folder}/readings.parquet")
        found = stateful.stream_rising_temperature_alert(spark, folder, location=location, closing=i == 1)
        assert found.count() > 0
    assert rows(found) == rows(stateful.stream_rising_temperature_alert(spark, folder))


def test_rows_put_out_take_little_memory(spark):
    schema = T.StructType.fromDDL("name string, big bigint, share double, last bigint")
    wanted = [("a", 2**62 + i, i / 2, None if i % 2 else i) for i in range(60_000)] + [(None, 1, float("nan"), None)]
    found = list(keyed._as_columns(iter(wanted), schema))
    assert [len(x.big) for x in found] == [50_000, 10_001]
    assert found[0].big.nbytes == found[0].share.nbytes == 400_000
    plain = [row for x in found for row in zip(*(y.tolist() if isinstance(y, np.ndarray) else y for y in x))]
    assert plain[:-1] == wanted[:-1] and str(plain[-1]) == str(wanted[-1])


class EveryRowTwice(keyed.KeyedLogic):
    def on_row(self, key, state, row, timers):
        yield key[0], row.at_ms, row.share
        yield key[0], None, None


def test_a_key_may_be_a_null_number_and_values_may_be_missing(spark, tmp_path):
    given = [(None, 1, 0.5), (2**62 + 1, 2, float("nan")), (2**62 + 1, 3, None), (None, 4, float("inf"))]
    folder = str(tmp_path / "given")
    spark.createDataFrame(given, "key bigint, at_ms bigint, share double").write.parquet(folder)
    stream = spark.readStream.schema("key bigint, at_ms bigint, share double").parquet(folder)
    found = keyed.run_keyed(stream, str(tmp_path / "job"), lambda x: keyed.process_stream(
        x, ["key"], "at_ms", EveryRowTwice(), "key bigint, at_ms bigint, share double", 0), "at_ms")
    assert list(map(str, rows(found))) == sorted(map(str, [*given, *((x[0], None, None) for x in given)]))
