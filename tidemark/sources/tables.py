"""Loading the feed tables and removing re-delivered copies.

Every table of the sensor and activity feeds is one Parquet dataset named after
the table inside a data folder. Re-deliveries are exact copies that share the
record id, so "count each record once" is a de-duplication on that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns that identify a queue record.
MESSAGE_COORDINATES = ["topic", "msg_partition", "msg_offset"]

SCHEMAS = {
    "readings": "reading_id bigint, sensor_id string, ts_ms bigint, "
                "temperature double, ingest_ts timestamp",
    "sensor_messages": "topic string, msg_partition int, msg_offset bigint, "
                       "msg_ts timestamp, msg_key string, value string",
    "temperatures": "sensor string, temp double",
    "switches": "switch_id bigint, sensor_id string, switch_ms bigint, duration_ms bigint",
    "user_actions": "action_id bigint, user_id string, action string, ts_ms bigint",
    "login_events": "login_id bigint, user_id string, event_type string, ip string, event_ms bigint",
    "word_lines": "line_id bigint, received_ts timestamp, line string",
    "event_lines": "line_id bigint, received_ts timestamp, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, data_dir: str, name: str) -> int:
    """Partitions for an exchange of a table's rows: more rows make more tasks and not larger ones. The files know how
    many rows they hold."""
    rows = read_table(spark, data_dir, name).count()
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def distinct_by_id(df: DataFrame, id_cols: str | list[str], tasks: int | None = None) -> DataFrame:
    """Keep one row per record id.

    Re-deliveries are identical rows sharing the id, so removing duplicate
    rows is removing duplicate ids. The explicit hash-repartition on the id
    makes the exchange uniform whatever the key skew of the data; the row
    de-duplication that follows needs no second exchange (the id partitioning
    already clusters equal rows) and runs as a hash aggregate.
    """
    cols = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    return (df.repartition(tasks, *cols) if tasks else df.repartition(*cols)).distinct()


def distinct_within(df: DataFrame, keys: list[str], id_col: str, parts: int = 8, tasks: int | None = None) -> DataFrame:
    """Keep one row per record id, with the rows of each group of ``keys`` in ``parts`` places at most.

    Copies are identical rows, so they share their keys and the part that their id falls into. An aggregate by ``keys``
    that follows has one partial result for each place: only those cross another exchange, and none with one part."""
    if parts == 1:
        return distinct_by_id(df, keys, tasks)
    placed = df.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
    return distinct_by_id(placed, [*keys, "_part"], tasks).drop("_part")


def _load(spark: SparkSession, data_dir: str, name: str, ids, distinct: bool,
          columns: list[str] | None) -> DataFrame:
    """Read a table, keep ``columns`` (all by default) and drop re-delivered
    copies. Copies are identical rows, so they stay identical on any subset of
    columns: projecting first narrows both the scan and the de-duplication
    shuffle."""
    df = read_table(spark, data_dir, name)
    if columns is not None:
        id_list = [ids] if isinstance(ids, str) else list(ids)
        df = df.select(*dict.fromkeys([*id_list, *columns]))
    return distinct_by_id(df, ids, tasks_for(spark, data_dir, name)) if distinct else df


def readings(spark: SparkSession, data_dir: str, distinct: bool = True,
             columns: list[str] | None = None) -> DataFrame:
    return _load(spark, data_dir, "readings", "reading_id", distinct, columns)


def user_actions(spark: SparkSession, data_dir: str, distinct: bool = True,
                 columns: list[str] | None = None) -> DataFrame:
    return _load(spark, data_dir, "user_actions", "action_id", distinct, columns)


def login_events(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, "login_events")
    return distinct_by_id(df, "login_id") if distinct else df


def switches(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, "switches")
    return distinct_by_id(df, "switch_id") if distinct else df


def sensor_messages(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, data_dir, "sensor_messages")
    return distinct_by_id(df, MESSAGE_COORDINATES) if distinct else df


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines")


def temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperatures")
