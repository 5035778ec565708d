"""Vector searches against brute force, and reply trees read back. All rows are made up."""

import numpy as np
import pytest

from tidemark.llm import chat, exact_search, rotated_codes


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(600, 40)).round(2)
    rows[10:20] = rows[0]  # ties
    table = [(i, row.tolist()) for i, row in enumerate(rows)]
    table += [(700, None), (720, [1.0, None]), (740, [float("nan"), 1.0]), (760, [0.0] * 40)]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>"), rows


def nearest(rows, query, k):
    scores = rows @ rows[query]
    order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query]
    return order[:k], scores[order[:k]]


def test_exact_search(spark, vectors):
    table, rows = vectors
    whole = table.selectExpr("vec_id", "transform(embedding, x -> round(x * 100)) AS embedding").where("vec_id < 750")
    found = exact_search.search_whole_vectors(whole, whole.where("vec_id % 50 = 0"), 7).toPandas()
    assert set(found.query_id) == set(range(0, 600, 50))
    for query, own in found.sort_values("rank").groupby("query_id"):
        ids, scores = nearest((rows * 100).round(), query, 7)
        assert own.vec_id.tolist() == ids and own.score.tolist() == scores.tolist()
    assert exact_search.search_whole_vectors(whole.limit(0), whole.limit(0), 3).count() == 0


def test_rotated_codes_find_the_nearest(spark, vectors):
    table, rows = vectors
    index = rotated_codes.encode_vectors(table)
    assert index.count() == 600
    found = rotated_codes.search_codes(index, index.where("vec_id % 20 = 0"), 10).toPandas()
    hits = [len(set(own.vec_id) & set(nearest(rows, query, 10)[0])) for query, own in found.groupby("query_id")]
    assert np.sum(hits) >= 0.9 * 300
    assert rotated_codes.search_codes(index.limit(0), index.limit(0), 3).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    control = "<|im_end|><\\|x <|im_start|>"
    rows = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "low", 0.1), (1, 3, 1, "assistant", control, 0.9),
        (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "end", 0.0), (1, 5, 4, "assistant", "end", 0.0),
        (2, 1, 99, "user", "orphan", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0),
    ]
    kind = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    table = spark.createDataFrame(rows, kind)
    found = chat.format_reply_trees(table)
    turns = found.select("tree_id", chat.read_turns(found["formatted"]).alias("turns")).collect()
    read = {r.tree_id: [tuple(x) for x in r.turns] for r in turns}
    assert read == {
        1: [("user", "hi"), ("assistant", control), ("user", ""), ("assistant", "end")],
        2: [("user", "orphan")],
    }
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(table).collect()}
    assert digests == {1: (4, len(control) + 3), 2: (1, 0)}
    assert chat.format_reply_trees(table, branches=2).where("tree_id = 1").count() == 2
    assert chat.format_reply_trees(table.limit(0)).count() == 0
