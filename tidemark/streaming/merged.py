"""Keyed tables that micro-batches add to, and the record numbers that they have seen.

Both are kept as versions: a micro-batch writes below its own number and reads what the one before it left, so a batch
that is run again after a failure starts from the same rows and replaces its own output. No batch reads more than the
time slices that its rows fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGES = {"sum": F.sum, "min": F.min, "max": F.max}
OFFSETS_TOGETHER = 1 << 16


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The number of the last ``batch_id=N`` folder below ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(x.partition("=")[2]) for x in names if x.startswith("batch_id=")), default=None)


class MergedTable:
    """One row per key, whose values add up over the batches.

    ``keys`` and ``values`` are column declarations; ``merges`` says how each value of two rows becomes one: sum, min or
    max. ``time`` is the key column, in epoch ms, by whose slices of ``slice_ms`` the table is kept."""

    def __init__(self, path: str, keys: str, values: str, merges: list[str], time: str, slice_ms: int = 1_800_000):
        self.path, self.time, self.slice = path.rstrip("/"), time, slice_ms
        self.keys = T.StructType.fromDDL(keys).fieldNames()
        self.values = dict(zip(T.StructType.fromDDL(values).fieldNames(), merges, strict=True))
        self.schema = T.StructType.fromDDL(f"{keys}, {values}")

    def _newest(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The batch that holds each slice's rows, after ``batch_id``."""
        schema = "slice bigint, version bigint"
        if batch_id is None or batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/newest/batch_id={batch_id}")

    def _rows(self, spark: SparkSession, newest: list) -> DataFrame:
        paths = [f"{self.path}/rows/batch_id={x.version}/slice={x.slice}" for x in newest]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def before(self, spark: SparkSession, batch_id: int, slices: list[int]) -> DataFrame:
        """Rows of some slices as the batch before ``batch_id`` left them."""
        newest = self._newest(spark, batch_id - 1)
        return self._rows(spark, newest.where(F.col("slice").isin(slices)).collect())

    def slices_of(self, rows: DataFrame) -> list[int]:
        """The slices that rows fall into: few, as they count time and not rows."""
        return [x.slice for x in rows.select(self._slice().alias("slice")).distinct().collect()]

    def _slice(self) -> Column:
        return F.floor(F.col(self.time) / F.lit(self.slice)).cast("bigint")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Add rows, of which several may share a key."""
        spark, slices = rows.sparkSession, self.slices_of(rows)
        every = self.before(spark, batch_id, slices).unionByName(rows.select(self.schema.fieldNames()))
        merged = every.groupBy(*self.keys).agg(*(MERGES[how](x).alias(x) for x, how in self.values.items()))
        target = f"{self.path}/rows/batch_id={batch_id}"
        merged.withColumn("slice", self._slice()).repartition("slice").write.mode("overwrite").partitionBy("slice").parquet(target)
        kept = self._newest(spark, batch_id - 1).where(~F.col("slice").isin(slices))
        touched = spark.createDataFrame([(x, batch_id) for x in slices], "slice bigint, version bigint")
        kept.unionByName(touched).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/newest/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table after the last batch."""
        return self._rows(spark, self._newest(spark, last_batch(spark, f"{self.path}/newest")).collect())


class SeenOffsets:
    """Which records of each queue partition came before, as ranges of offsets.

    Queues number their records without gaps, so there are about as many ranges as partitions."""

    PARTITION = ["topic", "msg_partition"]
    SCHEMA = "topic string, msg_partition int, first bigint, last bigint"

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _ranges(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], self.SCHEMA)
        return spark.read.schema(self.SCHEMA).parquet(f"{self.path}/batch_id={batch_id}")

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records that no earlier batch had, each once."""
        once = batch.dropDuplicates([*self.PARTITION, "msg_offset"]).alias("r")
        seen = self._ranges(batch.sparkSession, batch_id - 1).alias("s")
        same = [F.col(f"r.{x}").eqNullSafe(F.col(f"s.{x}")) for x in self.PARTITION]
        return once.join(seen, [*same, F.col("msg_offset").between(F.col("first"), F.col("last"))], "left_anti")

    def add(self, new: DataFrame, batch_id: int) -> None:
        """Remember records: neighbours become ranges block by block, and then ranges that touch become one."""
        block = F.floor(F.col("msg_offset") / OFFSETS_TOGETHER)
        place = F.row_number().over(Window.partitionBy(*self.PARTITION, "block").orderBy("msg_offset"))
        found = (new.select(*self.PARTITION, "msg_offset", block.alias("block"))
                 .withColumn("run", F.col("msg_offset") - place)
                 .groupBy(*self.PARTITION, "block", "run")
                 .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).drop("block", "run"))
        by_first = Window.partitionBy(*self.PARTITION).orderBy("first")
        starts = F.coalesce(F.col("first") > F.lag("last").over(by_first) + 1, F.lit(True))
        (self._ranges(new.sparkSession, batch_id - 1).unionByName(found)
         .withColumn("starts", starts.cast("int"))
         .withColumn("run", F.sum("starts").over(by_first))
         .groupBy(*self.PARTITION, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))
