"""Format the branches of reply trees as conversations for chat training.

A message names the message it replies to. Every path from a root message to a
leaf is one possible conversation; a tree's best-scored paths are kept and each
is written as one string with a loss mask over what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import materialize

OPEN, CLOSE = "<turn:", "</turn>\n"


def escape(text: Column) -> Column:
    """Take every '<' and '>' out of a text, so that it cannot hold a turn mark."""
    for mark, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(mark), F.lit(name))
    return text


def unescape(text: Column) -> Column:
    for mark, name in (("<", "&lt;"), (">", "&gt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(name), F.lit(mark))
    return text


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of unbranched conversations: each row answers the row before it.

    Rows stand in the order of `turn`, ties in that of role and text; repeated rows
    stay repeated. Rows without conv_id form one conversation of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = F.row_number().over(order)
    prefix = F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.lit(":"))
    return conversations.select("conv_id", "role", "text", nth.alias("nth")).select(
        F.col("conv_id").alias("tree_id"),
        F.concat(prefix, F.col("nth").cast("string")).alias("message_id"),
        F.when(F.col("nth") > 1, F.concat(prefix, (F.col("nth") - 1).cast("string"))).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def _cycle_starts(reach: list[DataFrame]) -> DataFrame:
    """The smallest message of every cycle of replies, given links that reach 1, 2, 4, ... up.

    The farthest links are longer than any path without a cycle, so they end in cycles and
    cover them. Each message of a cycle then learns the smallest one above it, step by step.
    """
    least = reach[-1].select(F.col("above").alias("message_id"), F.col("above").alias("least")).distinct()
    for links in reach:
        higher = least.select(F.col("message_id").alias("above"), F.col("least").alias("higher"))
        seen = least.join(links, "message_id").join(higher, "above")
        least = materialize(seen.select("message_id", F.least("least", "higher").alias("least")), "cycles")
    return least.where("message_id = least").select("message_id")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(leaf_id, message_id, up): every message on the path above each leaf.

    Where replies lead round in a cycle, its smallest message counts as a root.

    Self-joins double the reach of the links each time (parent, grandparent, four
    up, ...), so a chain of n messages takes log2(n) joins, not n. The paths are then
    filled in from the farthest reach down. Every step is written once.
    """
    nodes = messages.select("message_id", "parent_id")
    known = nodes.select(F.col("message_id").alias("parent_id"))
    links = nodes.join(known, "parent_id", "left_semi")
    reach = [materialize(links.select("message_id", F.col("parent_id").alias("above")), "reach")]
    longest = messages.count()
    while not reach[-1].isEmpty():
        if 1 << (len(reach) - 1) > longest:
            starts = materialize(_cycle_starts(reach), "cycle-starts").withColumn("_start", F.lit(True))
            parent = F.when(F.col("_start").isNull(), F.col("parent_id")).alias("parent_id")
            return root_to_leaf_paths(nodes.join(starts, "message_id", "left").select("message_id", parent))
        longer = reach[-1].alias("a").join(reach[-1].alias("b"), F.col("a.above") == F.col("b.message_id"))
        reach.append(materialize(longer.select("a.message_id", "b.above"), "reach"))
    answered = nodes.select(F.col("parent_id").alias("message_id"))
    paths = nodes.join(answered, "message_id", "left_anti").select(
        F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("up")
    )
    for level in range(len(reach) - 2, -1, -1):
        higher = paths.join(reach[level], "message_id").select(
            "leaf_id", F.col("above").alias("message_id"), (F.col("up") + (1 << level)).alias("up")
        )
        paths = materialize(paths.unionByName(higher), "paths")
    return paths


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One conversation for each of a tree's `branches` best paths.

    messages: tree_id, message_id (unique), parent_id (null or unknown: a root),
    role, text, score. Paths rank by mean score (null: 0), ties by smaller leaf id.
    Returns tree_id, leaf_id, rank, formatted and loss_spans: the byte ranges (start
    from 0, length) of what `trained_role` said. Null roles and texts read as empty,
    other columns are ignored, and an empty table gives no conversation. Where replies
    form a cycle, its smallest message_id is taken as their root.
    """
    messages = materialize(messages, "messages")
    paths = root_to_leaf_paths(messages)
    scores = messages.select("message_id", "tree_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    scored = paths.join(scores, "message_id").groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).drop("score")
    said = messages.select(
        "message_id",
        F.concat(F.lit(OPEN), escape(F.coalesce("role", F.lit(""))), F.lit(">")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"),
    )
    before = Window.partitionBy("leaf_id").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("head") + F.octet_length("body") + len(CLOSE)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.octet_length("head")
    turns = (
        paths.join(chosen, "leaf_id")
        .join(said, "message_id")
        .withColumn("start", start)
        .groupBy("tree_id", "leaf_id", "rank")
        .agg(F.array_sort(F.collect_list(F.struct("start", "head", "body", "trained"))).alias("turns"))
    )
    trained = F.filter("turns", lambda t: t["trained"])
    return turns.select(
        "tree_id",
        "leaf_id",
        "rank",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform(
            trained, lambda t: F.struct(t["start"].alias("start"), F.octet_length(t["body"]).alias("length"))
        ).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were said."""
    marked = F.filter(F.split(formatted, CLOSE), lambda t: t != "")
    return F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(OPEN) + 1, F.length(t)), ">", 1)).alias("role"),
            unescape(F.substring(t, F.instr(t, ">") + 1, F.length(t))).alias("text"),
        ),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and report what can be read back from the result."""
    out = format_branches(linear_messages(conversations))
    raw = F.col("formatted").cast("binary")
    under_mask = F.transform(
        "loss_spans", lambda s: unescape(F.substring(raw, s["start"].cast("int") + 1, s["length"]).cast("string"))
    )
    digest_text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        out.withColumns({"turns": read_turns(F.col("formatted")), "loss_text": F.array_join(under_mask, "")})
        .select(
            F.col("tree_id").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(digest_text, ""), 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
