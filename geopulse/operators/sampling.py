"""Reproducible sampling with replacement, and head/tail rows in file order.

A draw's position is ``pmod(xxhash64(seed, draw_id), rows)``: a function of
the seed and the draw number alone, so the sample is the same under any
partitioning and for any executor that recomputes it.  Draw ids come from
``spark.range``, which is split across tasks, and drawn rows are attached
by an equi-join on position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.operators.positions import with_positions


def draw_positions(spark, n: int, rows: int, seed: int) -> DataFrame:
    """``draw_id`` 0..n-1 and a uniformly drawn ``pos`` in [0, rows) for each."""
    draws = spark.range(0, n).withColumnRenamed("id", "draw_id")
    return draws.withColumn(
        "pos", F.pmod(F.xxhash64(F.lit(int(seed)), F.col("draw_id")), F.lit(int(rows))).cast("bigint")
    )


def sample_positioned(positioned: DataFrame, rows: int, n: int, seed: int, pos_col: str = "pos") -> DataFrame:
    """Draw ``n`` rows with replacement from a table that already carries positions 0..rows-1."""
    if rows == 0 or n <= 0:
        return positioned.limit(0).withColumn("draw_id", F.lit(None).cast("bigint"))
    draws = draw_positions(positioned.sparkSession, n, rows, seed).withColumnRenamed("pos", pos_col)
    return draws.join(positioned, pos_col, "inner")


def sample_with_replacement(df: DataFrame, order_col: str, n: int, seed: int) -> DataFrame:
    """``n`` rows drawn uniformly and independently with replacement, with ``draw_id`` and ``pos``.

    Positions are ranks by ``order_col``.  An empty table gives no rows.
    """
    positioned, rows = with_positions(df, order_col)
    return sample_positioned(positioned, rows, n, seed)


def edge_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` first (``edge = head``) and last (``edge = tail``) rows by ``order_col``.

    Each side is a distributed top-n (every task keeps n rows), never a
    full sort.
    """
    head = df.orderBy(F.col(order_col).asc()).limit(n).select(F.lit("head").alias("edge"), *df.columns)
    tail = df.orderBy(F.col(order_col).desc()).limit(n).select(F.lit("tail").alias("edge"), *df.columns)
    return head.unionByName(tail)
