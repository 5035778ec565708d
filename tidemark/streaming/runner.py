"""Running streaming queries to completion and keyed upsert sinks.

Bounded runs use ``trigger(availableNow=True)``: the query processes every
file present at start, in as many micro-batches as its rate limits allow, and
stops. With the same checkpoint folder a later run resumes where the last one
stopped, so a job can be stopped and restarted without recounting.

Sinks that must survive replays write each micro-batch into its own
``batch_id=N`` folder with overwrite semantics: a replayed batch rewrites the
same folder, so the sink is idempotent. Readers reduce the log to the latest
row per key (:func:`read_latest`), which also serves as the upsert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import SCHEMAS, table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed table read as a file stream with its declared schema.

    A table stored as a folder is streamed file by file as files land in it;
    a table stored as a single file is streamed from its parent folder."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def run_available(df: DataFrame, checkpoint: str, sink: str | None = None,
                  output_mode: str = "append", foreach_batch: Callable | None = None,
                  timeout_s: int | None = None, query_name: str | None = None) -> None:
    """Process everything available now, however long it takes, then stop.

    Raises on failure, and after ``timeout_s`` seconds if the caller sets a limit."""
    writer = (df.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink)
    query = writer.start()
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def batch_log_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to
    ``path/batch_id=N``, replacing that folder if the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def not_landed(batch: DataFrame, log: str, keys: list[str], batch_id: int) -> DataFrame:
    """The batch's rows with new ``keys``, each once: repeated deliveries are
    found among the rows that other batches have landed in ``log``, however
    long ago, so no horizon drops a late first delivery."""
    fresh = batch.dropDuplicates(keys)
    if not is_directory(batch.sparkSession, log):
        return fresh
    landed = batch.sparkSession.read.parquet(log).where(F.col("batch_id") != batch_id)
    return fresh.join(landed.select(*keys), keys, "left_anti")


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The latest row per key of a batch log written by :func:`batch_log_writer`."""
    log = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
