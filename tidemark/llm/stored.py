"""Intermediate tables in the shared folder, so that later steps survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import fresh_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df below the folder in spark.checkpoint.dir and read it back, which also cuts its lineage."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
