"""Build tiny feed tables in a scratch folder so whole jobs run on hand-made rows."""

from __future__ import annotations

import datetime as dt

from tidemark.sources.tables import SCHEMAS

BASE_INGEST = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)


def write_tables(spark, folder, **tables) -> str:
    """Write each ``name=rows`` as ``folder/name.parquet`` with the feed schema."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def readings_rows(points, sensor="sensor_1", first_id=1):
    """(ts_ms, temperature) pairs to reading rows with rising ids."""
    return [(first_id + i, sensor, ts, temp, BASE_INGEST + dt.timedelta(milliseconds=i))
            for i, (ts, temp) in enumerate(points)]


def event_line_rows(lines, received=None):
    """Text lines to event_lines rows in arrival order."""
    out = []
    for i, line in enumerate(lines):
        at = received[i] if received else i
        out.append((i + 1, BASE_INGEST + dt.timedelta(seconds=at), line))
    return out
