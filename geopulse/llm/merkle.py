"""A manifest that proves each row of a dataset: hash trees by group, built by a butterfly exchange.

The rows of a group stand in order, and every ``FANOUT`` consecutive nodes become
one node above, until one is left: the group's root.  The roots of all
groups make a tree of their own in the same way.

The leaves are dealt into aligned blocks of ``BLOCK`` rows.  Each block hashes its
own subtree.  Then the blocks exchange subtree roots in rounds: in round r, the
``FANOUT`` blocks whose numbers differ only in digit r (base ``FANOUT``) swap
theirs, and each hashes their common ancestor for itself.  So after the
last round every block knows the root and all siblings on its way up, and
nothing has to be sent down again.  A group's last run may lack blocks to
swap with; those that it has then answer for the missing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.session import stored


FANOUT = 8
LEVELS = 4
BLOCK = FANOUT**LEVELS
#: A step of a proof: how many siblings stand before the node, and all its siblings.
STEP = "struct<place:int,siblings:array<string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values in an unambiguous form: ``-`` for null, else the byte count, ``:`` and the value."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined_digest(digests: Column) -> Column:
    """SHA-256 of an array of digests, joined as text."""
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the steps of its proof lead to."""

    def up(node: Column, step: Column) -> Column:
        siblings, place = step["siblings"], step["place"]
        after = F.slice(siblings, place + 1, F.greatest(F.size(siblings) - place, F.lit(0)))
        return joined_digest(F.concat(F.slice(siblings, F.lit(1), place), F.array(node), after))

    return F.aggregate(proof, leaf, up)


def _steps(nodes: Column, place: Column) -> Column:
    """One step of a proof: the run ``nodes`` without the node at ``place``."""
    others = F.filter(nodes, lambda _, i: i != place)
    return F.struct(place.cast("int").alias("place"), others.alias("siblings"))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with ``pos``, their 0-based place in their group, and the group's ``total``.

    Rows are sorted in ranges, numbered inside each, and moved on by what the ranges before hold of their group.
    """
    order = ["group", "rank", "leaf"]
    ranges = stored(
        leaves.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "manifest-leaves"
    )
    held = ranges.groupBy("group", "range").agg(F.count(F.lit(1)).alias("rows"))
    own = Window.partitionBy("group")
    before = F.sum("rows").over(own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("group", "range", F.coalesce(before, F.lit(0)).alias("start"), F.sum("rows").over(own).alias("total"))
    inside = F.row_number().over(Window.partitionBy("group", "range").orderBy("rank", "leaf"))
    return (
        ranges.withColumn("inside", inside)
        .join(starts, ["group", "range"])
        .select("group", "total", (F.col("start") + F.col("inside") - 1).alias("pos"), "leaf", "kept")
    )


def _level_above(below: Column) -> Column:
    """The digest of every ``FANOUT`` consecutive nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: joined_digest(F.slice(below, i * FANOUT + 1, FANOUT)))


def _block_trees(leaves: DataFrame) -> DataFrame:
    """One row for each block: its leaves in order, and the nodes of each level of its subtree.

    A block of a larger group hashes all ``LEVELS`` levels, since even a single node is hashed on while the
    group has others; a group of one block stops at its root.
    """
    member = F.struct("pos", "leaf", "kept")
    blocks = leaves.groupBy("group", "total", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(member)).alias("members")
    )
    blocks = blocks.select(
        "group", "total", "block", F.col("members.kept").alias("members"), F.transform("members", lambda m: m["leaf"]).alias("level0")
    )
    for level in range(LEVELS):
        below = F.col(f"level{level}")
        goes_on = (F.size(below) > 1) | (F.col("total") > BLOCK)
        blocks = blocks.withColumn(f"level{level + 1}", F.when(goes_on, _level_above(below)))
    levels = [F.col(f"level{i}") for i in range(LEVELS, -1, -1)]
    return blocks.withColumn("node", F.coalesce(*levels)[0])


def _exchange(blocks: DataFrame, largest: int) -> DataFrame:
    """(group, block, root, upper): the root of each block's group, and the steps from the block up to it."""
    known = blocks.select(
        "group", "block", F.ceil(F.col("total") / BLOCK).alias("blocks"), "node", F.array().cast(f"array<{STEP}>").alias("upper")
    )
    span = 1  # blocks under a node
    while span * BLOCK < largest:
        wide = span * FANOUT
        first = F.floor(F.col("block") / span) * span
        size = F.least(F.lit(span), F.col("blocks") - first)
        rises = F.col("blocks") > span  # smaller groups have their root already
        # The lanes that a block serves: its own, and in a short run those of missing blocks.
        own = F.col("block") - first
        lanes = F.when(rises, F.sequence(own, F.lit(span - 1).cast("long"), size)).otherwise(F.array(own))
        sent = known.withColumn("lane", F.explode(lanes)).withColumn("upper", F.when(F.col("lane") == own, F.col("upper")))
        swap = Window.partitionBy("group", F.floor(F.col("block") / wide), "lane")
        met = F.transform(
            F.array_sort(F.collect_list(F.struct(F.floor(F.col("block") / span).alias("digit"), "node")).over(swap)),
            lambda x: x["node"],
        )
        place = F.floor(F.col("block") / span) % FANOUT
        known = (
            sent.withColumn("met", met)
            .where(F.col("lane") == own)
            .select(
                "group",
                "block",
                "blocks",
                F.when(rises, joined_digest(F.col("met"))).otherwise(F.col("node")).alias("node"),
                F.when(rises, F.concat("upper", F.array(_steps(F.col("met"), place)))).otherwise(F.col("upper")).alias("upper"),
            )
        )
        span = wide
    return known.select("group", "block", F.col("node").alias("root"), "upper")


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of (group, rank, leaf, kept) with their subtrees, and what each block learns by the exchange."""
    blocks = stored(_block_trees(_numbered(leaves)), "manifest-blocks")
    largest = blocks.agg(F.max("total")).first()[0] or 0
    return blocks, _exchange(blocks, largest)


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str, kept: list[str]) -> DataFrame:
    """Prove each row: (kept columns, leaf, subroot, root, proof).

    ``leaf`` is the column with a row's digest (see ``row_digest``).  Each value of
    ``group`` (a string) has its own tree, with its rows by rising ``order``; equal ones are
    ordered by digest, so repeated rows are proved one by one.  Nulls are a group or an order of their
    own and come first.  ``root`` covers all groups by rising name.  ``proof`` holds the
    steps from the leaf to ``root``; ``fold`` checks them.  An empty table has no rows to prove.
    Other columns than those in ``kept`` are dropped and may have any name.
    """
    leaves = stored(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("group"),
            F.col(order).alias("rank"),
            F.col(leaf).alias("leaf"),
            F.struct(*kept).alias("kept"),
        ),
        "manifest-digests",
    )
    blocks, reached = _trees(leaves)
    found = stored(reached, "manifest-exchanged")
    roots = found.where("block = 0").select(
        F.lit("").alias("group"), F.col("group").alias("rank"), F.col("root").alias("leaf"), F.struct("group").alias("kept")
    )
    above = _proved(*_trees(roots)).select(F.col("kept.group").alias("group"), "root", F.col("proof").alias("over"))
    upper = found.withColumnRenamed("root", "subroot").join(stored(above, "manifest-groups"), "group").select(
        "group", "block", "subroot", "root", F.concat("upper", "over").alias("upper")
    )
    proved = _proved(blocks, upper, "subroot")
    return proved.select("kept.*", "leaf", "subroot", "root", "proof")


def _proved(blocks: DataFrame, reached: DataFrame, *more: str) -> DataFrame:
    """One row for each leaf, with the steps inside its block followed by those of the block."""

    def step(i: Column, level: int) -> Column:
        """The step of leaf ``i`` from ``level`` up; none if the subtree ends there."""
        nodes, at = F.col(f"level{level}"), F.floor(i / FANOUT**level).cast("int")
        run = F.slice(nodes, F.floor(at / FANOUT).cast("int") * FANOUT + 1, FANOUT)
        none = F.array().cast(f"array<{STEP}>")
        return F.when(F.col(f"level{level + 1}").isNotNull(), F.array(_steps(run, at % FANOUT))).otherwise(none)

    proofs = F.transform(
        "members",
        lambda kept, i: F.struct(
            F.get("level0", i).alias("leaf"), kept.alias("kept"), F.concat(*[step(i, level) for level in range(LEVELS)]).alias("inner")
        ),
    )
    rows = blocks.join(reached, ["group", "block"]).select("root", *more, "upper", F.explode(proofs).alias("one"))
    return rows.select(
        "one.kept", "one.leaf", "root", *more, F.concat("one.inner", "upper").alias("proof")
    )
