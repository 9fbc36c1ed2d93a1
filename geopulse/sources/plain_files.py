"""Plain delimited files: row positions and column types from the files alone.

Such a file carries no row numbers, and Spark reads it in many pieces at once.
A row's place follows from two things that each piece knows: the rows that
the pieces before it hold, and the row's place inside its own piece.  So a file of
any size is numbered without sorting its rows or passing them through one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.encode import encode_line
from geopulse.session import stored

#: Types that a column can have, the narrowest first, and what their cells look like.
#: Numbers have no needless leading zero, so a day label such as 09.20 stays text.
WHOLE_NUMBER = r"\A-?(0|[1-9][0-9]*)\z"
NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
LOCAL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TYPES = ("bigint", "double", "timestamp_ntz")
TEXT = "string"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file, or of a folder of files in order of their names, as ``pos, value``; ``pos`` counts from 0.

    Lines end at newlines only, and empty ones are left out.
    """
    file = F.col("_metadata.file_path")
    lines = (
        spark.read.text(path, lineSep="\n")
        .select("value", file.alias("file"), F.col("_metadata.file_block_start").alias("start"))
        .where(F.length("value") > 0)
        # Ids rise by one from line to line of a piece; the stored table keeps them as they are.
        .withColumn("id", F.monotonically_increasing_id())
    )
    lines = stored(lines, "plain-lines")
    pieces = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    # One row for each piece of a file, about 128 MB of text.  Longer names come later: part-100000 follows part-99999.
    before = Window.orderBy(F.length("file"), "file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("file", "start", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("moved"))
    return lines.join(offsets, ["file", "start"]).select((F.col("id") + F.col("moved")).alias("pos"), "value")


def read_plain_file(spark: SparkSession, path: str, sep: str = ";", infer: bool = False, pos: str = "pos") -> DataFrame:
    """The rows of a delimited file with their 0-based position ``pos``; its first line names the columns.

    Cells are read verbatim, without quotes, and an empty or missing cell is null.  They are text unless ``infer``
    asks for the narrowest type that fits all cells of a column (see ``column_types``).  An empty file has no columns but ``pos``.
    """
    lines = numbered_lines(spark, path)
    header = lines.where("pos = 0").first()
    names = header["value"].split(sep) if header else []
    cells = F.split("value", rf"\Q{sep}\E", -1)
    rows = lines.where("pos > 0").select(
        (F.col("pos") - 1).alias(pos), *[F.nullif(F.get(cells, F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)]
    )
    if not (infer and names):
        return rows
    types = {r["column_name"]: r["data_type"] for r in column_types(rows, pos).collect()}
    return rows.select(pos, *[F.col(f"`{n}`").cast(types[n]).alias(n) for n in names])


def _fits(cell: Column) -> list[Column]:
    """Whether a filled cell is of each of ``TYPES``."""
    return [
        cell.rlike(WHOLE_NUMBER) & cell.try_cast("bigint").isNotNull(),
        cell.rlike(NUMBER),
        cell.rlike(LOCAL_TIME) & cell.try_cast("timestamp_ntz").isNotNull(),
    ]


def column_types(rows: DataFrame, pos: str = "pos") -> DataFrame:
    """The narrowest type that fits every cell of each text column, and the rows that decide it.

    Returns ``column_name, data_type, filled, first_gap, settled_at``: the number of filled cells, the position of
    the first null or empty one, and the position from which on the type no longer changes when the file is read
    from the top.  A column without filled cells is text.  All columns are judged in one aggregation of
    minima and counts, so the result is the same however the rows are split.
    """
    names = [c for c in rows.columns if c != pos]
    judged = []
    for i, name in enumerate(names):
        cell = F.col(f"`{name}`")
        filled = cell.isNotNull() & (cell != "")
        judged += [
            F.count(F.when(filled, 1)).alias(f"filled{i}"),
            F.min(F.when(filled, F.col(pos))).alias(f"first{i}"),
            F.min(F.when(~filled, F.col(pos))).alias(f"gap{i}"),
            *[F.min(F.when(filled & ~fit, F.col(pos))).alias(f"not{t}_{i}") for t, fit in enumerate(_fits(cell))],
        ]
    whole = rows.agg(*judged)
    found = []
    for i, name in enumerate(names):
        misfits = [F.col(f"not{t}_{i}") for t in range(len(TYPES))]
        # A type holds if nothing speaks against it; then those before it have each met their first misfit.
        kind = reduce(lambda rest, t: F.when(misfits[t].isNull(), TYPES[t]).otherwise(rest), reversed(range(len(TYPES))), F.lit(TEXT))
        given_up = [F.when(F.exists(F.array(*misfits[: t + 1]), lambda m: m.isNull()), None).otherwise(misfits[t]) for t in range(len(TYPES))]
        settled = F.greatest(F.col(f"first{i}"), *given_up)
        found.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(F.col(f"filled{i}") > 0, kind).otherwise(TEXT).alias("data_type"),
                F.col(f"filled{i}").alias("filled"),
                F.col(f"gap{i}").alias("first_gap"),
                settled.alias("settled_at"),
            )
        )
    return whole.select(F.inline(F.array(*found)))


def write_plain_file(table: DataFrame, path: str, order: str, sep: str = ";") -> None:
    """Write a table as a folder of unquoted text files, a header first and then its rows by ``order``, which isn't written."""
    names = [c for c in table.columns if c != order]
    header = table.sparkSession.createDataFrame([(sep.join(names),)], "value string")
    lines = table.orderBy(order).select(encode_line(names, sep, "").alias("value"))
    header.union(lines).write.text(path, lineSep="\n")
