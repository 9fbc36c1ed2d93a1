"""Table summaries: row count, and per column its type and non-null values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, data_type, row_count, non_null``.

    All counts come from a single aggregation pass; types come from the
    schema, in lower-case SQL form (``bigint``, ``string``).
    """
    names = df.columns
    counted = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{n}`")).alias(f"_nn{i}") for i, n in enumerate(names)],
    )
    entries = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(df.schema[n].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, n in enumerate(names)
    ]
    exploded = counted.select("_rows", F.explode(F.array(*entries)).alias("_c"))
    return exploded.select(
        "_c.column_name",
        "_c.data_type",
        F.col("_rows").alias("row_count"),
        F.col("_c.non_null").cast("bigint").alias("non_null"),
    )
