"""Replay a stored delimited extract into a line stream, exactly once and in file order.

The extract is stored the way its delimited file holds it: a header line,
then one unquoted line per row in ``row_no`` order.  At scale the "file" is
a folder of ordered chunk files (``chunk=<n>``), each holding a contiguous
run of lines, so no task ever writes or reads the whole extract.

The stream reads each chunk whole (``wholetext``), many chunks side by side in
a micro-batch, and splits it into lines with their index inside the chunk.
A file sink records every delivered line exactly once, also across
restarts.  Sequence numbers are rebuilt afterwards from the chunk sizes: a
line's ``seq`` is the number of lines in earlier chunks plus its index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.encode import encode_line
from geopulse.operators.positions import with_positions
from geopulse.schemas import LINE
from geopulse.streaming.replay import drain, state_partitions

# Header line of the stored weekly event extract file.
EXTRACT_HEADER = "dataset;subscriber;TAC;type;timestamp;unix;latitude;longitude"

# Lines that one task holds at a time, and chunks that a micro-batch reads.
LINES_PER_CHUNK = 100_000
CHUNKS_PER_BATCH = 10_000


def write_extract_file(extract: DataFrame, path: str, lines_per_chunk: int = LINES_PER_CHUNK) -> int:
    """Write the extract as its delimited file (header, then rows by ``row_no``); return the line count.

    Null cells are written as empty fields, other text unchanged.
    """
    spark = extract.sparkSession
    positioned, rows = with_positions(extract, "row_no")
    body = positioned.select(
        (F.col("pos") + 1).alias("seq"), encode_line(L.EVENT_FIELDS, null="").alias("value")
    )
    header = spark.createDataFrame([(0, EXTRACT_HEADER)], "seq bigint, value string")
    numbered = header.unionByName(body).withColumn("chunk", F.floor(F.col("seq") / lines_per_chunk))
    ordered = numbered.repartition("chunk").sortWithinPartitions("chunk", "seq")
    ordered.select("chunk", "value").write.partitionBy("chunk").text(path)
    return rows + 1


def chunk_lines(chunks: DataFrame) -> DataFrame:
    """Split whole chunk files into ``chunk, idx, value`` rows (lines without their newline)."""
    chunk = F.regexp_extract(F.col("_metadata.file_path"), r"chunk=([0-9]+)", 1).cast("bigint")
    pieces = F.split(F.col("value"), "\n", -1)
    complete = F.when(
        F.col("value").endswith("\n"), F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    ).otherwise(pieces)
    return chunks.select(chunk.alias("chunk"), F.posexplode(complete).alias("idx", "value"))


def stream_extract_file(
    spark: SparkSession, path: str, out: str, checkpoint: str, chunks_per_batch: int = CHUNKS_PER_BATCH
) -> None:
    """Deliver every line of the stored file into the sink at ``out``; safe to run again."""
    chunks = (
        spark.readStream.schema(LINE)
        .option("maxFilesPerTrigger", chunks_per_batch)
        .text(path, wholetext=True)
        .select("value", "_metadata")
    )
    writer = chunk_lines(chunks).writeStream.format("parquet").option("path", out)
    drain(writer, checkpoint, state_partitions(spark))


def delivered_lines(spark: SparkSession, out: str) -> DataFrame:
    """Delivered lines with their ``seq`` in the file (0 for the header)."""
    lines = spark.read.parquet(out)
    sizes = lines.groupBy("chunk").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("chunk", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    # One row per chunk file: bounded by lines / LINES_PER_CHUNK.
    return lines.join(F.broadcast(offsets), "chunk").select(
        (F.col("_offset") + F.col("idx")).cast("bigint").alias("seq"), "value"
    )
