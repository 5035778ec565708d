"""The trie of turns that conversations share from their start, with sums over its subtrees.

A node is a sequence of first turns. It is named by the joint hash of its turns and their places, so that equal starts
meet without any comparison of texts. Sums over subtrees come from a centroid decomposition: Spark splits components
with many nodes, each at its centroid, and the parts that are small enough are finished many at a time in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.centroids import subtree_sums
from tidemark.llm.stored import stored

LEAST_SPLIT = 50_000
NODE, PARENT, TOP = ["a", "b"], ["up_a", "up_b"], ["top_a", "top_b"]
SUMS = ["n_leaves", "saved_tokens"]


def _same(left: list[str], right: list[str]):
    return (F.col(left[0]) == F.col(right[0])) & (F.col(left[1]) == F.col(right[1]))


def _as(columns: list[str], names: list[str]) -> list:
    return [F.col(column).alias(name) for column, name in zip(columns, names, strict=True)]


def conversation_nodes(turns: DataFrame) -> DataFrame:
    """Each conversation's path from the root: a row per depth, with its node, the node above and the path's last depth."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    hashed = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("depth", F.row_number().over(by_turn).cast("long"))
        .select(
            "conv_id",
            "depth",
            F.octet_length("text").cast("long").alias("bytes"),
            F.xxhash64("depth", "role", "text").alias("own_a"),
            F.xxhash64("text", "role", "depth").alias("own_b"),
        )
        .withColumns({x: F.bit_xor(f"own_{x}").over(by_depth) for x in NODE})
        .withColumn("last", F.max("depth").over(Window.partitionBy("conv_id")))
    )
    at_root = F.when(F.col("depth") == 1, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    above = {f"up_{x}": F.col(x).bitwiseXOR(F.col(f"own_{x}")) for x in NODE}
    zero = F.lit(0).cast("long")
    return (
        hashed.withColumns(above)
        .withColumn("root", F.explode(at_root))
        .select(
            "conv_id",
            "last",
            *(F.when(F.col("root"), zero).otherwise(F.col(x)).alias(x) for x in ("depth", "bytes", *NODE)),
            *(F.when(~F.col("root"), F.col(x)).alias(x) for x in PARENT),
        )
    )


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in rising order, of the conversations that end at each node.

    Ids are joined in runs of bounded size; then one hash reads a node's runs in order and keeps none of them.
    """
    bound_batches()
    run = F.shiftright("conv_id", 16)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    runs = paths.where("depth = last").groupBy(*NODE, run.alias("run")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = digests = None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"], strict=True):
                if node == (a, b):
                    digests.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digests.hexdigest()))
                node, digests = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, digests.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
    return ordered.mapInPandas(digest, "a long, b long, ends_sha256 string")


def split_once(nodes: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take the centroid out of every component; returns the sums it adds, by node, and the other nodes.

    nodes have their component's top, and weight sums over their subtree there. The representative conv_id of a node
    leads from the root through all nodes above it, which tells the nodes below the centroid and those above.
    """
    whole = nodes.groupBy(*TOP).agg(F.max("weight").alias("whole"))
    heavy = nodes.join(whole, TOP).where(2 * F.col("weight") > F.col("whole"))
    names = ["c_conv", "c_depth", "c_a", "c_b", "c_weight"]
    values = F.struct(*_as(["conv_id", "depth", *NODE, "weight"], names))
    centroids = stored(heavy.groupBy(*TOP).agg(F.min_by(values, "weight").alias("c")).select(*TOP, "c.*"), "centroids")

    levels = centroids.select((F.col("c_depth") + 1).alias("depth")).distinct()
    under = paths.join(levels, "depth", "left_semi").select(
        "conv_id",
        (F.col("depth") - 1).alias("c_depth"),
        *_as(NODE, ["n_a", "n_b"]),
        *_as(PARENT, ["n_up_a", "n_up_b"]),
    )
    way = paths.join(centroids, (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") < F.col("c_depth")))
    way = way.select(*TOP, *NODE, F.lit(True).alias("above"))
    is_centroid = _same(NODE, ["c_a", "c_b"])
    below = (F.col("depth") > F.col("c_depth")) & _same(["n_up_a", "n_up_b"], ["c_a", "c_b"])
    flags = {
        "taken": is_centroid,
        "below": F.coalesce(below, F.lit(False)),
        "above": F.coalesce("above", F.lit(False)),
    }
    marked = nodes.join(centroids, TOP).join(under, ["conv_id", "c_depth"], "left").join(way, [*TOP, *NODE], "left")
    marked = stored(marked.withColumns(flags), "marked-nodes")
    total = marked.where("taken OR below").groupBy(*TOP).agg(*(F.sum(x).alias(x) for x in SUMS))
    added = marked.where("taken OR above").select(*TOP, *NODE).join(total, TOP).select(*NODE, *SUMS)
    left = marked.where("NOT taken").withColumns(
        {top: F.when(F.col("below"), F.col(f"n_{x}")).otherwise(F.col(top)) for top, x in zip(TOP, NODE, strict=True)}
        | {"weight": F.col("weight") - F.when(F.col("above"), F.col("c_weight")).otherwise(0)}
    )
    return added, left.select(nodes.columns)


def finished(nodes: DataFrame, size: int) -> DataFrame:
    """Subtree sums within components that fit into a task, about `size` nodes of them at a time."""
    groups = -(-nodes.count() // size) or 1

    def add_up(some: pd.DataFrame) -> pd.DataFrame:
        place = pd.DataFrame({"up_a": some["a"], "up_b": some["b"], "top_a": some["top_a"], "top_b": some["top_b"]})
        found = some[[*PARENT, *TOP]].merge(place.assign(at=np.arange(len(some))), "left", [*PARENT, *TOP])["at"]
        parent = np.where(some["a"].eq(some["top_a"]) & some["b"].eq(some["top_b"]), -1, found.fillna(-1)).astype(int)
        sums = subtree_sums(parent, some["weight"].to_numpy(), some[SUMS].to_numpy())
        return pd.concat([some[NODE], pd.DataFrame(sums, some.index, SUMS)], axis=1)

    group = F.pmod(F.xxhash64(*TOP), F.lit(groups))
    return nodes.groupBy(group).applyInPandas(add_up, "a long, b long, n_leaves long, saved_tokens long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = LEAST_SPLIT) -> DataFrame:
    """A row for each different start that conversations have, the empty one included.

    turns has conv_id, turn, role and text; conversations may name more conv_ids, which have no turns. Other columns are
    ignored. Turns are taken in the order of turn, nulls first, then role and text; repeated rows are turns of their own.
    A null role or text counts as empty; rows with a null conv_id are left out. Empty tables give no rows.

    conv_id, the smallest that starts so, and depth name a node, parent_conv_id the node above it; n_convs counts the
    conversations that start so and n_children the nodes right below. Over the node and all below it, n_leaves counts
    those without children, and saved_tokens sums (n_convs - 1) times the bytes of the node's last text: what a cache of
    starts saves. ends_sha256 is the digest of the comma-joined conv_ids, in rising order, that end here.

    Components of more than `most` nodes are split by Spark.
    """
    paths = stored(conversation_nodes(turns.where("conv_id IS NOT NULL")), "conversation-paths")
    members = paths
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        empty = ids.join(paths.where("depth = 0"), "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        members = paths.unionByName(
            empty.select("conv_id", *(zero.alias(x) for x in ("last", "depth", "bytes", *NODE))), allowMissingColumns=True
        )
    starts = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("last") - F.col("depth") + 1).alias("weight"),
        *(F.max(x).alias(x) for x in ("depth", "bytes", *PARENT)),
    )
    starts = stored(starts, "trie-nodes")
    children = starts.where("depth > 0").groupBy(*_as(PARENT, NODE)).agg(F.count("*").alias("n_children"))
    starts = stored(starts.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    left = starts.select(
        *NODE,
        *PARENT,
        "conv_id",
        "depth",
        "weight",
        *(F.lit(0).cast("long").alias(x) for x in TOP),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    sums = []
    while True:
        large = left.groupBy(*TOP).count().where(F.col("count") > most).select(TOP)
        if large.isEmpty():
            break
        large = stored(large, "large-components")
        sums.append(finished(left.join(large, TOP, "left_anti"), most))
        added, left = split_once(left.join(large, TOP), paths)
        sums.append(added)
    sums.append(finished(left, most))
    total = sums[0]
    for more in sums[1:]:
        total = total.unionByName(more)
    total = total.groupBy(*NODE).agg(*(F.sum(x).alias(x) for x in SUMS))

    above = starts.select(*_as(NODE, PARENT), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        starts.join(total, NODE)
        .join(end_digests(members), NODE, "left")
        .join(above, PARENT, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *SUMS,
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )
