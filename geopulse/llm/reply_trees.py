"""Chat training texts from reply trees.

Messages name the message that they answer, so a conversation is a tree whose
branches are alternative courses of the talk.  The job ranks the branches of
each conversation by the scores of their messages and writes the best ones as
one chat text each.

Paths are followed by joins that double their reach: round k joins every
message to its ancestor 2**k replies up.  A chain of a thousand replies takes
ten rounds, and each round moves ids and sums only, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.session import stored


START, END = "<|im_start|>", "<|im_end|>"
#: Any ``<|`` inside a text gets a backslash between its characters, and one more where it has some.
_OPENING, _ESCAPED_OPENING = r"<(\\*)\|", r"<\\(\\*)\|"


def escape(text: Column) -> Column:
    """``text`` without control strings of the template; ``unescape`` restores it exactly."""
    return F.regexp_replace(text, _OPENING, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_OPENING, "<$1|")


def ranked_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths: (conv_id, branch, depth, message_id).

    ``messages`` has conv_id, message_id (unique in its conversation),
    parent_id and score.  A message whose parent is null or missing is a root.
    Branches rank by the sum of their scores (null counts as 0), then by
    length, then by the smaller id of the leaf; ``branch`` starts at 1.
    Messages that answer each other in a ring hang on no root and are left out.
    """
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    known = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    step = stored(
        nodes.join(known, ["conv_id", "parent_id"], "left").select(
            "conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
            F.lit(1).cast("long").alias("length"), "score",
        ),
        "replies",
    )
    leaves = step.join(
        step.select("conv_id", F.col("up").alias("message_id")).where("message_id IS NOT NULL").distinct(),
        ["conv_id", "message_id"], "left_anti",
    ).select("conv_id", "message_id")
    # jumps[k] leads each message 2**k replies up.
    jumps, reach, total = [step], 1, None
    while not jumps[-1].where("up IS NOT NULL").isEmpty():
        total = step.count() if total is None else total
        if reach > total:
            break
        here, there = jumps[-1].where("up IS NOT NULL").alias("a"), jumps[-1].alias("b")
        jumps.append(
            stored(
                here.join(
                    there, (F.col("a.conv_id") == F.col("b.conv_id")) & (F.col("a.up") == F.col("b.message_id"))
                ).select(
                    "a.conv_id", "a.message_id", "b.up",
                    (F.col("a.length") + F.col("b.length")).alias("length"),
                    (F.col("a.score") + F.col("b.score")).alias("score"),
                ).unionByName(jumps[-1].where("up IS NULL")),  # these have reached their root
                "replies",
            )
        )
        reach *= 2
    order = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("length"), "message_id")
    found = (
        jumps[-1].where("up IS NULL").join(leaves, ["conv_id", "message_id"])
        .withColumn("branch", F.row_number().over(order))
        .where(F.col("branch") <= branches)
        .select("conv_id", "branch", F.col("length").alias("depth"), "message_id")
    )
    for k in reversed(range(len(jumps) - 1)):
        found = stored(found, "branches")
        up = jumps[k].where("up IS NOT NULL").select("conv_id", "message_id", "up")
        found = found.unionByName(
            found.join(up, ["conv_id", "message_id"]).select(
                "conv_id", "branch", (F.col("depth") - 2**k).alias("depth"), F.col("up").alias("message_id")
            )
        )
    return found


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One chat text for each chosen branch: (conv_id, branch, formatted, segments).

    ``messages`` has conv_id, message_id, parent_id, role, text and score; other
    columns are not read.  ``segments`` cuts ``formatted`` into pieces of text
    with a flag ``train``: the loss counts on the texts of ``trained_role``
    and on nothing else.  Null roles and texts count as empty.  Line ends in a
    role are escaped, since a line end closes the role.  Rows that repeat a
    message are not told apart from it: remove them first or give them ids.
    """
    parts = messages.select(
        "conv_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    header = F.replace(F.replace(escape(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    turn = F.struct(
        "depth",
        F.concat(F.lit(START), header, F.lit("\n")).alias("before"),
        escape(F.col("text")).alias("text"),
        (F.col("role") == trained_role).alias("train"),
    )
    pieces = F.flatten(
        F.transform(
            F.sort_array(F.collect_list(turn)),
            lambda t: F.array(
                F.struct(t["before"].alias("text"), F.lit(False).alias("train")),
                F.struct(t["text"].alias("text"), t["train"].alias("train")),
                F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("train")),
            ),
        )
    )
    return (
        ranked_branches(messages, branches)
        .join(parts, ["conv_id", "message_id"])
        .groupBy("conv_id", "branch")
        .agg(pieces.alias("segments"))
        .select("conv_id", "branch", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def turns_of(formatted: Column) -> Column:
    """The turns of a chat text, read back from it: array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 2 - len(END))
        # A doubled backslash is one; what is left of ``\n`` after hiding the doubled ones is a line end.
        hidden = F.replace(role, F.lit("\\\\"), F.lit("\n"))
        role = F.array_join(
            F.transform(F.split(hidden, "\n"), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\"
        )
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def linked_by_turn(messages: DataFrame) -> DataFrame:
    """A plain chat log as a reply tree: each row answers the row before it in its conversation.

    Rows follow ``turn`` (null first), then role and text, so repeated rows
    and ties keep a fixed order and none is lost.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return messages.select(
        "conv_id", "role", "text", number.alias("message_id")
    ).select("conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
             "role", "text", F.lit(0.0).alias("score"))
