"""Writing rows to an external system through a caller's client, one
connection per task.

``client_factory`` is a picklable zero-argument callable that opens a
connection inside the task; the returned object needs the method the sink
calls (``send``, ``hset``, ``bulk``, ...) and may have ``flush`` and
``close``. Rows are handed over in batches, so a remote store sees one request
per batch instead of one per row. Retried tasks resend their rows, so the
sinks below write idempotently (keyed upserts, stable document ids).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame


def _batches(rows: Iterable, size: int) -> Iterator[list]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def for_each_partition(df: DataFrame, client_factory: Callable, write_batch: Callable,
                       batch_size: int = 500) -> None:
    """Open one client per task, pass it each batch of rows, then flush and
    close it (also when the task fails)."""

    def run(rows):
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                write_batch(client, batch)
            flush = getattr(client, "flush", None)
            if flush:
                flush()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def send_messages(df: DataFrame, client_factory: Callable, topic: str,
                  key: str = "msg_key", value: str = "value", batch_size: int = 500) -> None:
    """Send each row as a message ``(key, value)`` to ``topic``; the client
    needs ``send(topic, key, value)``."""
    cols = df.select(key, value)

    def write(client, batch):
        for row in batch:
            client.send(topic, row[0], row[1])

    for_each_partition(cols, client_factory, write, batch_size)


def set_hash_fields(df: DataFrame, client_factory: Callable, hash_col: str = "hash",
                    field_col: str = "field", value_col: str = "value", batch_size: int = 500) -> None:
    """Set ``field -> value`` in key-value hashes; the client needs
    ``hset_many(hash, {field: value, ...})``. Replays set the same values."""
    cols = df.select(hash_col, field_col, value_col)

    def write(client, batch):
        grouped: dict = {}
        for h, f, v in batch:
            grouped.setdefault(h, {})[f] = v
        for h, mapping in grouped.items():
            client.hset_many(h, mapping)

    for_each_partition(cols, client_factory, write, batch_size)


def index_documents(df: DataFrame, client_factory: Callable, index_col: str = "index",
                    id_col: str = "doc_id", doc_col: str = "document", batch_size: int = 500) -> None:
    """Bulk-index documents under stable ids; the client needs
    ``bulk([(index, doc_id, document), ...])``. A retried batch overwrites the
    same documents instead of adding new ones."""
    cols = df.select(index_col, id_col, doc_col)

    def write(client, batch):
        client.bulk([tuple(r) for r in batch])

    for_each_partition(cols, client_factory, write, batch_size)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str,
                key: str = "msg_key", value: str = "value") -> None:
    """Publish through Spark's Kafka connector (needs the connector package
    on the classpath)."""
    (df.selectExpr(f"CAST({key} AS STRING) AS key", f"CAST({value} AS STRING) AS value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
