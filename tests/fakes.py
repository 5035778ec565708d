"""Stand-ins for remote stores, made up for the tests: each client writes
its calls as JSON lines to a per-task file in a shared folder."""

import glob
import json
import os

class FolderClient:
    """A stand-in for a remote store: appends each call as a JSON line to a
    per-task file in a shared folder."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        from pyspark import TaskContext
        ctx = TaskContext.get()
        self.path = os.path.join(folder, f"part-{ctx.partitionId()}-{ctx.attemptNumber()}.jsonl")
        self.out = open(self.path, "a")

    def send(self, topic, key, value):
        self.out.write(json.dumps(["send", topic, key, value]) + "\n")

    def hset_many(self, name, mapping):
        for f, v in mapping.items():
            self.out.write(json.dumps(["hset", name, f, v]) + "\n")

    def bulk(self, actions):
        for a in actions:
            self.out.write(json.dumps(["index", *a]) + "\n")

    def close(self):
        self.out.close()


def read_calls(folder):
    calls = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p) as f:
            calls += [json.loads(line) for line in f]
    return calls


