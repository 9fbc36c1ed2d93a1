"""Line stream sources.

A line stream is a streaming DataFrame with one ``value STRING`` column.
Files are the default source because a file stream can be replayed from
its checkpoint; a TCP socket source is available for live demos but keeps
no history, so a restarted query cannot recover what it missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from geopulse.schemas import LINE


def read_line_stream(spark: SparkSession, format: str = "text", path: str | None = None, **options) -> DataFrame:
    """A stream of lines: ``format="text"`` reads new files under ``path``; ``"socket"`` reads host:port.

    Text files are split on ``\\n`` only, so a carriage return before the
    newline stays part of the line.
    """
    if format == "socket":
        return spark.readStream.format("socket").options(**options).load()
    reader = spark.readStream.schema(LINE).options(**options)
    return reader.text(path, lineSep=options.get("lineSep", "\n"))


def replay_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The lines of every file under ``path``, each delivered once, ``files_per_batch`` files per batch."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    return read_line_stream(spark, "text", path, **options)


def preview_stream(df: DataFrame, n: int = 10) -> DataStreamWriter:
    """Print the first ``n`` rows of every batch to the console (for watching a job)."""
    return df.writeStream.format("console").option("numRows", n).option("truncate", "false")
