import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm.centroids import subtree_sums
from tidemark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, weight string"


def brute_force(rows, more=()):
    """Every start of every conversation, and all starts below it."""
    turns = defaultdict(list, {conv: [] for conv in more})
    order = [(row[0], row[1] is not None, row[1] or 0, row[2] or "", row[3] or "") for row in rows if row[0] is not None]
    for conv, _, _, role, text in sorted(order):
        turns[conv].append((role, text))
    members = defaultdict(list)
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:depth])].append(conv)
    found = []
    for start, convs in members.items():
        under = [x for x in members if x[: len(start)] == start]
        leaves = [x for x in under if not any(len(y) == len(x) + 1 and y[:-1] == x for y in under)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x)
        ends = ",".join(str(conv) for conv in convs if len(turns[conv]) == len(start))
        children = sum(len(x) == len(start) + 1 for x in under)
        above = members[start[:-1]][0] if start else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((convs[0], len(start), above, len(convs), children, len(leaves), saved, digest))
    return sorted(found, key=str)


@pytest.mark.parametrize("most", [50_000, 9])
def test_same_as_all_starts(spark, most):
    # Made-up turns of few different texts, so that many starts are shared; one long conversation, and many equal ones.
    random = np.random.default_rng(2)
    rows = [(c, t, "user", "é" * int(random.integers(3)), "", "") for c in range(60) for t in range(random.integers(1, 7))]
    rows += [(100, t, "user", "é", "", "") for t in range(70)]
    rows += [(c, t, "assistant", "same", "", "") for c in range(200, 230) for t in range(3)]
    rows += [(-5, None, None, None, "", ""), (-5, 0, "user", "x", "", ""), (-5, 0, "user", "x", "", ""), (None, 0, "user", "x", "", "")]
    more = spark.createDataFrame([(7,), (900,), (901,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), more, most)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, [900, 901])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    assert [row.n_convs for row in prefix_trie(empty, spark.range(3).withColumnRenamed("id", "conv_id")).collect()] == [3]


def test_subtree_sums_of_any_forest():
    random = np.random.default_rng(1)
    for size in range(0, 120, 3):
        parent = np.array([random.integers(max(0, i - 4), i) if i and random.random() < 0.9 else -1 for i in range(size)], int)
        weight, values = np.ones(size, int), random.integers(-9, 10, (size, 2))
        sums = values.copy()
        for i in range(size - 1, -1, -1):
            if parent[i] >= 0:
                sums[parent[i]] += sums[i]
                weight[parent[i]] += weight[i]
        assert (subtree_sums(parent, weight, values) == sums).all()
