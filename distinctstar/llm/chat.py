"""Training conversations from reply trees.

Messages point to the message they answer.  Root-to-leaf paths are found by
self-joins that double the distance climbed each time, so a thread of a
thousand messages takes ten joins.  Paths are ranked by the scores of their
messages, and each chosen one becomes one formatted conversation with the
spans that training may learn from.

Control strings inside texts and roles are escaped, so the format can be read
back exactly and a text cannot open or close a turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distinctstar.llm.frames import stored

OPEN, SAYS, CLOSE = "<|turn|>", "<|says|>", "<|end|>"
#: What follows "<" or "[" in the control strings of this and other common chat formats: <|...|>, <s>, <<SYS>>, [INST].
CONTROL = r"(?=\||/?s>|/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with one backslash more after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def as_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with one branch.

    Each row answers the one before it by turn; a missing turn comes last, and
    equal turns are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(*[F.asc_nulls_last(c) for c in ("turn", "role", "text")])
    return turns.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"), "role", "text"
    ).withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(0.0))


def _keyed(rows: DataFrame) -> DataFrame:
    """``rows`` with the tree inside a struct, so that joins match a null tree with itself."""
    return rows.withColumn("tree", F.struct("tree"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, message, height): the messages on each path from a leaf (height 0) to its root.

    Needs tree, message (unique in its tree) and parent.  A message whose
    parent is null or not in the tree is a root.  Null is a tree of its own.
    """
    messages = _keyed(messages)
    nodes = messages.select("tree", "message")
    links = messages.select("tree", "message", "parent")
    up = stored(links.join(nodes.select("tree", F.col("message").alias("parent")), ["tree", "parent"])
                .select("tree", "message", F.col("parent").alias("above")))
    leaves = nodes.join(up.select("tree", F.col("above").alias("message")), ["tree", "message"], "left_anti")
    parts = [stored(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("height")))]
    most = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    climbed = 1
    while not up.isEmpty():
        if climbed > most:
            raise ValueError("the replies of a tree form a circle")
        paths = reduce(DataFrame.unionByName, parts)
        parts.append(stored(paths.join(up, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("height") + climbed).alias("height"))))
        further = up.select("tree", F.col("message").alias("above"), F.col("above").alias("top"))
        up = stored(up.join(further, ["tree", "above"]).select("tree", "message", F.col("top").alias("above")))
        climbed *= 2
    return reduce(DataFrame.unionByName, parts).withColumn("tree", F.col("tree.tree"))


def format_threads(messages: DataFrame, per_tree: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The best ``per_tree`` paths of each reply tree, each formatted as one conversation.

    Needs tree, message, parent, score, role and text.  A path's score is the
    sum of its messages' scores (null as 0); ties go to the smaller leaf.  Null
    roles and texts count as empty, and null is a tree of its own.  Returns tree, leaf, score, formatted and
    loss_spans: start (from 0) and length in characters of each text whose role
    is ``learn_from``.
    """
    paths = _keyed(reply_paths(messages)).join(
        _keyed(messages).select("tree", "message", F.coalesce("score", F.lit(0.0)).alias("score"),
                        escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")),
        ["tree", "message"],
    )
    best = Window.partitionBy("tree").orderBy(F.desc("path_score"), "leaf")
    chosen = (
        paths.groupBy("tree", "leaf").agg(F.sum("score").alias("path_score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree).drop("rank")
    )
    head, tail = F.concat(F.lit(OPEN), "role", F.lit(SAYS)), F.lit(CLOSE + "\n")
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    turns = paths.join(chosen, ["tree", "leaf"]).withColumn("turn", F.concat(head, "text", tail)).withColumn(
        "start", F.coalesce(F.sum(F.char_length("turn")).over(so_far), F.lit(0)) + F.char_length(head))
    span = F.struct(F.col("start").alias("start"), F.char_length("text").cast("long").alias("length"))
    return turns.groupBy("tree", "leaf").agg(
        F.first("path_score").alias("score"),
        F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("at"), "turn"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"),
    ).select("tree.tree", "leaf", "score", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.array_remove(F.split(formatted, r"<\|turn\|>"), "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, SAYS, -1), CLOSE, 1)).alias("text"),
    ))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    ), "")
