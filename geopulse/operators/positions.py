"""Row positions (0-based rank by a unique order key) without a global sort task.

A plain ``row_number()`` over the whole table runs in one task.  Instead rows
are numbered inside ranges of the order key of one fixed width.  The key is
unique, so a range never holds more rows than its width, however large the
table is.  Each range then adds the number of rows in the ranges before it.
That running sum has two levels, so it stays small for sparse keys too.  The
result does not depend on how the input is split or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values of the order key in a range, and ranges in a group of the running sum.
RANGE_WIDTH = 1_000_000
GROUP_WIDTH = 10_000


def _before(window) -> object:
    """Rows counted in all earlier entries of ``window``; 0 for the first."""
    return F.coalesce(F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def with_positions(
    df: DataFrame,
    order_col: str,
    pos_col: str = "pos",
    range_width: int = RANGE_WIDTH,
) -> tuple[DataFrame, int]:
    """``ranked`` rows, and how many there are; for samples, which need the number."""
    return ranked(df, order_col, pos_col, range_width), df.count()


def ranked(df: DataFrame, order_col: str, pos_col: str = "pos", range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``pos_col``, the 0-based rank of each row by ``order_col``.

    ``order_col`` must be a unique integer and not null, as a file's row number is.
    """
    keyed = df.withColumn("_range", F.floor(F.col(order_col) / range_width))
    sizes = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_group", F.floor(F.col("_range") / GROUP_WIDTH)
    )
    # One row for each GROUP_WIDTH * range_width values of the key: few enough for one task.
    groups = sizes.groupBy("_group").agg(F.sum("_rows").alias("_rows")).select(
        "_group", _before(Window.orderBy("_group")).alias("_base")
    )
    inside = Window.partitionBy("_group").orderBy("_range")
    offsets = sizes.withColumn("_offset", _before(inside)).join(groups, "_group").select(
        "_range", (F.col("_base") + F.col("_offset")).alias("_offset")
    )
    numbered = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    positioned = numbered.join(offsets, "_range").withColumn(
        pos_col, (F.col("_offset") + F.col("_rank") - 1).cast("bigint")
    )
    return positioned.drop("_range", "_rank", "_offset")


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: str,
    right_order: str,
    pos_col: str = "pos",
) -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right`` (inner: as long as the shorter side).

    No key is compared; positions are ranks by each side's order column.
    Column names shared by both sides must be renamed by the caller first.
    """
    return ranked(left, left_order, pos_col).join(ranked(right, right_order, pos_col), pos_col, "inner")
