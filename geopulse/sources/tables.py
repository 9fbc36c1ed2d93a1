"""Batch readers: Parquet tables and delimited extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.encode import encode_line
from geopulse.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``).

    Known tables are read with their declared schema, so a file whose
    columns drift fails loudly instead of being inferred differently.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";", header: bool = True) -> DataFrame:
    """A delimited extract file with the columns of ``schema``.

    Rows end at newlines only.  Cells are read verbatim: no quotes, no
    trimming, carriage returns kept.  An empty cell, a missing one or one that isn't of its type is null.
    With ``header``, lines that give the column names are skipped, as are blank lines.
    """
    lines = spark.read.text(path, lineSep="\n").where(F.length("value") > 0)
    if header:
        lines = lines.where(F.col("value") != sep.join(schema.names))
    cells = F.split("value", rf"\Q{sep}\E", -1)
    return lines.select(
        *[F.nullif(F.get(cells, F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)]
    )


def write_delimited(df: DataFrame, path: str, sep: str = ";", header: bool = True, null: str = "") -> None:
    """Write a table as an unquoted delimited extract (one folder of part files, the header in the first)."""
    lines = df.select(encode_line(df.columns, sep, null).alias("value"))
    if header:
        lines = df.sparkSession.createDataFrame([(sep.join(df.columns),)], "value string").union(lines)
    lines.write.mode("errorifexists").text(path, lineSep="\n")
