"""Newline-delimited text as rows, from a folder of files, in batch or as a
stream (files landing in the folder become micro-batches).

Each row gets the line, the file it came from and the file's modification
time, which serves as the arrival time when the source gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _shape(df: DataFrame) -> DataFrame:
    return df.select(F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("received_ts"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files in ``folder``."""
    return _shape(spark.read.text(folder))


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _shape(reader.load(folder))
