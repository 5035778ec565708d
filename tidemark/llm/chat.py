"""Format the best branches of reply trees as conversations for chat training.

Everything here is a DataFrame operation. Paths are found by joining the replies with themselves: each join doubles
how far back a message looks, so the number of joins follows the logarithm of the longest thread. Messages that have
reached their root take no part in later joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
KEY = ["tree_id", "message_id"]


def escaped(text: Column) -> Column:
    """The text without any "<|": a backslash goes between the two, one more if some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def path_messages(messages: DataFrame, branches: int) -> DataFrame:
    """tree_id, leaf_id, message_id and depth of each message on the best branches of each root."""
    ids = messages.select(*KEY)
    parents = ids.withColumnRenamed("message_id", "up")
    linked = messages.select(*KEY, F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
    level = stored(
        linked.join(parents.withColumn("known", F.lit(True)), ["tree_id", "up"], "left").select(
            *KEY,
            F.when(F.col("known"), F.col("up")).alias("up"),
            F.when(F.col("known").isNull(), F.col("message_id")).alias("root"),
            "total",
            F.lit(1).alias("depth"),
        ),
        "reply-paths",
    )
    jumps = []
    longest = ids.count()
    finished, climbing = level.where("up IS NULL"), level.where("up IS NOT NULL")
    while (1 << len(jumps)) <= longest and not climbing.isEmpty():
        jumps.append(climbing.select(*KEY, "up"))
        above = finished.union(climbing).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"),
            F.col("total").alias("more"), F.col("depth").alias("further"),
        )
        moved = stored(
            climbing.join(above, ["tree_id", "up"]).select(
                *KEY,
                F.col("next").alias("up"),
                F.col("top").alias("root"),
                (F.col("total") + F.col("more")).alias("total"),
                (F.col("depth") + F.col("further")).alias("depth"),
            ),
            "reply-paths",
        )
        finished, climbing = finished.union(moved.where("up IS NULL")), moved.where("up IS NOT NULL")
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    best = Window.partitionBy("tree_id", "root").orderBy(F.desc("total"), "message_id")
    chosen = (
        finished.join(answered, KEY, "left_anti")
        .withColumn("branch", F.row_number().over(best))
        .where(F.col("branch") <= branches)
    )
    found = chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id")
    for jump in reversed(jumps):
        earlier = found.join(jump, KEY).select("tree_id", "leaf_id", F.col("up").alias("message_id"))
        found = stored(found.union(earlier), "reply-paths")
    return found.join(finished.select(*KEY, "depth"), KEY)


def format_reply_trees(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One conversation for each of the best branches of each root: tree_id, leaf_id, formatted, segments.

    messages has tree_id, message_id, parent_id, role, text and score; other columns are ignored. A branch is a
    path from a root to a leaf, ranked by the sum of its scores, then by the smaller leaf id. A message without a
    parent among the messages of its tree is a root. Rows that repeat a message id count once, the least of them;
    rows without a tree or message id, and messages that answer each other in a circle, belong to no branch. A
    null role or text is empty, a null score 0. An empty table gives no rows. formatted is the joint text of
    segments, an array of (text, loss) in which loss marks what learned_role says. Control strings within roles
    and texts are escaped.
    """
    columns = [F.col(x) for x in ("parent_id", "role", "text", "score")]
    single = (
        messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
        .groupBy(*KEY)
        .agg(F.min(F.struct(*columns)).alias("row"))
        .select(*KEY, "row.*")
    )
    turns = path_messages(single, branches).join(single.select(*KEY, "role", "text"), KEY)
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        "depth",
        F.concat(F.lit(START), escaped(role), F.lit(BODY)).alias("head"),
        escaped(text).alias("text"),
        (role == learned_role).alias("loss"),
    )

    def parts(x: Column) -> Column:
        named = ((x["head"], F.lit(False)), (x["text"], x["loss"]), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in named])

    gathered = turns.groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    segments = gathered.select("tree_id", "leaf_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.select("tree_id", "leaf_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""

    def turn(x: Column) -> Column:
        role = F.substring_index(x, BODY, 1)
        return F.struct(
            unescaped(F.replace(role, F.lit(START), F.lit(""))).alias("role"),
            unescaped(F.replace(x, F.concat(role, F.lit(BODY)), F.lit(""))).alias("text"),
        )

    pieces = F.split(formatted, r"<\|im_end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Digests of each conversation, and of what is learned from it, read back from its formatted text."""
    learned = F.array_join(F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescaped(x["text"])), "")
    read = format_reply_trees(messages).select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned.alias("learned"),
    )
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
