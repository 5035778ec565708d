"""A file-backed client for the writer hooks: one JSON-lines file per
partition in a folder the executors share.

It stands in for a remote store where none is configured (dry runs, local
sessions) and shows the client protocol the sinks expect. The folder must be
on a file system mounted at the same path on every executor.
"""

from __future__ import annotations

import json
import os


class JsonLinesClient:
    """``send``/``hset_many``/``bulk``/``write_rows`` append JSON lines to
    ``folder/part-<partition>-<attempt>.jsonl``; an attempt writes
    a hidden file, which takes the partition's place when it is closed, so a
    retried task leaves the rows of its last attempt only."""

    def __init__(self, folder: str):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"part-{part:05d}.jsonl")
        self.written = os.path.join(folder, f".part-{part:05d}-{attempt}.jsonl")
        self.out = open(self.written, "w")

    def write_rows(self, rows: list[dict]) -> None:
        for row in rows:
            self.out.write(json.dumps(row, default=str) + "\n")

    def send(self, topic, key, value) -> None:
        self.write_rows([{"topic": topic, "key": key, "value": value}])

    def hset_many(self, name, mapping) -> None:
        self.write_rows([{"hash": name, "field": f, "value": v} for f, v in mapping.items()])

    def bulk(self, actions) -> None:
        self.write_rows([{"index": i, "doc_id": d, "document": doc} for i, d, doc in actions])

    def flush(self) -> None:
        self.out.flush()

    def close(self) -> None:
        if not self.out.closed:
            self.out.close()
            os.replace(self.written, self.path)
