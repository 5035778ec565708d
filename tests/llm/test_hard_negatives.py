import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, score string"


def brute_force(rows, anchors, positives, negatives, low, high):
    """Every score of every anchor, sorted."""
    found = []
    for anchor, label, vector, *_ in rows:
        if anchor not in anchors:
            continue
        scores = sorted((-int(np.dot(vector, other)), i, own) for i, own, other, *_ in rows if i != anchor)
        for best, positive, _ in [x for x in scores if x[2] == label][:positives]:
            near = [x for x in scores if x[2] != label and -low * best <= -100 * x[0] <= -high * best][:negatives]
            found += [(anchor, positive, n, i, -best, -score) for n, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 60])
def test_same_as_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr("tidemark.llm.vector_blocks.BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    random = np.random.default_rng(3)
    vectors = random.integers(-9, 10, (200, 20)).astype(float)
    vectors[100:150] = vectors[7]  # one vector many times: ties
    rows = [(i, int(random.integers(3)), vector.tolist(), "x", "x") for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 10 = 0"), 4, 6, (20, 80))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, range(0, 200, 10), 4, 6, 20, 80)


def test_odd_rows(spark):
    good = [(1, 0, [2.0, 2.0], "", ""), (2, 0, [5.0], "", ""), (3, 1, [1.0, 1.0], "", ""), (4, 1, [9.0, 9.0], "", "")]
    odd = [(5, None, [1.0, 1.0], "", ""), (6, 1, None, "", ""), (7, 1, [1.0, None], "", ""), (8, 1, [float("nan"), 1.0], "", "")]
    table = spark.createDataFrame(good + good[:3] + odd, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 3, 10, 4), (2, 1, 1, 3, 10, 5)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.mine_hard_negatives(table, table.where(F.lit(False))).count() == 0
    alone = table.where("vec_id IN (1, 3)")
    assert hard_negatives.mine_hard_negatives(alone, alone).count() == 0
