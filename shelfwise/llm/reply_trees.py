"""Training conversations from trees of replies.

A message names the message it answers, so a tree of replies holds one
conversation per leaf.  Self-joins that double their reach each time give every
message its depth and the score of its branch, and then all ancestors of the
chosen leaves.  Each chosen path becomes one formatted text whose turns are marked,
with the spans that a model should learn to write.  Everything runs as
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.textual import stored

# Marks of a turn: before the role, before the text, and after the text.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    """Make a text free of the string that starts every mark."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("\\l|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def as_replies(conversations: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Turn plain conversations into messages that answer the one before.

    Turns that share a number, or have none (first), follow in order of role
    and text; repeated rows stay.
    """
    plain = conversations.select(*[F.col(c).alias(name) for c, name in (
        (conv_col, "tree_id"), (turn_col, "turn"), (role_col, "role"), (text_col, "text"))])
    order = Window.partitionBy("tree_id").orderBy("turn", "role", "text")
    return plain.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        "tree_id", "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def _paths(messages: DataFrame, branches: int) -> DataFrame:
    """``tree_id, leaf_id, message_id, depth`` for the chosen leaves' paths."""
    # Each message knows one ancestor, and steps and score on the way there.
    ids = messages.select("tree_id", F.col("message_id").alias("above")).distinct()
    reach = (messages.select("tree_id", "message_id", F.col("parent_id").alias("above"), "score")
             .join(ids.withColumn("known", F.lit(True)), ["tree_id", "above"], "left")
             .select("tree_id", "message_id",
                     F.when(F.col("known") & (F.col("above") < F.col("message_id")), F.col("above"))
                     .alias("above"),
                     F.lit(1).cast("long").alias("steps"),
                     F.coalesce("score", F.lit(0.0)).alias("score")).checkpoint())
    # A parent that was not accepted does not make the named message an inner one.
    inner = reach.where("above is not null").select("tree_id", F.col("above").alias("message_id")).distinct()
    leaf = reach.select("tree_id", "message_id").join(inner, ["tree_id", "message_id"], "left_anti")
    jumps = []
    while reach.where("above is not null").limit(1).count():
        jumps.append(reach.where("above is not null")
                     .select("tree_id", F.col("message_id").alias("from"), F.col("above").alias("to")))
        further = reach.select("tree_id", F.col("message_id").alias("above"),
                               F.col("above").alias("next"), F.col("steps").alias("more"),
                               F.col("score").alias("extra"))
        # Messages that have reached their root are done and join no more.
        moved = (reach.where("above is not null").join(further, ["tree_id", "above"])
                 .select("tree_id", "message_id", F.col("next").alias("above"),
                         (F.col("steps") + F.col("more")).alias("steps"),
                         (F.col("score") + F.col("extra")).alias("score")))
        reach = reach.where("above is null").unionByName(moved).checkpoint()
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("steps"), "message_id")
    path = (leaf.join(reach, ["tree_id", "message_id"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
            .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                    F.col("steps").alias("depth"), "rank").checkpoint())
    for k, jump in enumerate(jumps):
        above = path.join(jump, (path.tree_id == jump.tree_id) & (path.message_id == jump["from"])).select(
            path.tree_id, "leaf_id", F.col("to").alias("message_id"),
            (F.col("depth") - 2**k).alias("depth"), "rank")
        # Each round reads the last one twice: without a stored copy the plan
        # would double every time.
        path = path.unionByName(above).checkpoint()
    return path


def format_replies(messages: DataFrame, *, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """Format the best branches of each reply tree as conversations.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``;
    message ids are unique in a tree.  Branches rank by the sum of their
    scores, then by length, then by leaf.  Returns ``tree_id, leaf_id, rank,
    n_turns, formatted`` and ``loss_spans``: start (from 1) and length of each
    text by ``learn_role`` in ``formatted``, in characters.  Null roles and
    texts count as empty.  A message is a root unless its parent is in the tree
    and has a smaller id, so one that names itself or a later message is a root.
    Messages without a ``tree_id`` form one tree.
    """
    # Inside a struct, a null tree meets its own messages in joins.
    messages = stored(messages.withColumn("tree_id", F.struct("tree_id")), "messages")
    path = _paths(messages, branches)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = (path.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
             .withColumn("head", F.concat(F.lit(TURN), escape(role), F.lit(SAYS)))
             .withColumn("body", escape(text))
             .withColumn("learn", role == learn_role))
    order = Window.partitionBy("tree_id", "leaf_id", "rank").orderBy("depth")
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("start", F.sum(size).over(order) - F.length("body") - len(END) + 1)
    parts = F.sort_array(F.collect_list(F.struct(
        "depth", F.concat("head", "body", F.lit(END)).alias("turn"), "start",
        F.length("body").cast("long").alias("length"), "learn")))
    return (placed.groupBy("tree_id", "leaf_id", "rank").agg(parts.alias("parts"))
            .select("tree_id.tree_id", "leaf_id", "rank", F.size("parts").cast("long").alias("n_turns"),
                    F.array_join(F.col("parts.turn"), "").alias("formatted"),
                    F.transform(F.filter("parts", lambda p: p["learn"]),
                                lambda p: F.struct(p["start"], p["length"])).alias("loss_spans")))


def read_back(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    marked = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.length(formatted))
    return F.transform(marked, lambda turn: F.struct(
        unescape(F.substring_index(turn, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(turn, SAYS, -1), END, 1)).alias("text")))


def learnt_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """The texts under the loss mask, joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"], s["length"]))), "")


def digests(made: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, read back from
    the formatted text: of all turns (role and text, each followed by a line
    feed) and of the texts under the loss mask."""
    turns = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (made.withColumns({"turns": read_back(), "learnt": learnt_text()})
            .select("tree_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
