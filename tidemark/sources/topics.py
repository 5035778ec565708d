"""Message-queue topics as DataFrames.

``read_kafka`` and ``read_kafka_stream`` use Spark's Kafka connector (the
``spark-sql-kafka`` package must be on the classpath). ``topic_values`` gives
the same shape from a table of already landed queue records, one row per
record (topic, partition, offset), which is how the feed's records are kept
at rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import distinct_by_id


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", group_id: str | None = None) -> DataFrame:
    """Subscribe to ``topic``; values as text with their coordinates. Progress
    is committed to the query's checkpoint, so a restart does not re-emit
    records."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return _kafka_shape(reader.load())


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The retained records of ``topic`` as a batch."""
    df = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return _kafka_shape(df)


def _kafka_shape(df: DataFrame) -> DataFrame:
    return df.select(F.col("topic"), F.col("partition").alias("msg_partition"),
                     F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"),
                     F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """Values of one topic exactly as stored, each record once."""
    one = records.where(F.col("topic") == F.lit(topic)).select("msg_partition", "msg_offset", "value")
    return distinct_by_id(one, ["msg_partition", "msg_offset"])
