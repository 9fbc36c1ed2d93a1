"""Exact deduplication of a growing table with streaming state.

A stream reads the files of the table and keeps one entry for each distinct
text on disk (RocksDB), without expiry: the digest as its key, the largest
document id seen so far, the file that holds that document, and the number of
copies.  New files only touch the entries of their own texts, and a restart
goes on from the checkpoint.

Where a digest was hit more than once, the full bytes are compared, so two
different texts with one digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.session import stored, work_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Longer than any file has existed, so none is too old to be read.
MAX_FILE_AGE = "73000d"
ENTRY = "digest string, keep_id long, located_in string, copies long, batch long"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def follow_texts(
    spark: SparkSession,
    path: str,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
    max_bytes: int = 64 << 30,
) -> DataFrame:
    """Bring the state in ``folder`` up to date with the Parquet table at ``path``; return its entries.

    Files that earlier calls with the same ``folder`` have read are not read
    again.  The entries are (digest, keep_id, located_in, copies).  ``max_bytes``
    bounds one batch of the stream.  A folder is bound to its number of
    shuffle partitions, as all streaming state is.
    """
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
        # Without this, every state partition reserves megabytes of disk, however small it is.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }.items():
        session.conf.set(name, value)
    schema = T.StructType([f for f in spark.read.parquet(path).schema if f.name in (key, text)])
    pattern = f"{path[:-1]}[{path[-1]}]"  # as a pattern, the path may also be a single file
    rows = (
        session.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes))
        # By default, new files that are dated a week before the newest one read are ignored.
        .option("maxFileAge", MAX_FILE_AGE).parquet(pattern)
    )
    entries = (
        rows.select(
            digest(F.coalesce(F.col(text), F.lit(""))).alias("digest"),
            F.struct(F.col(key).alias("keep_id"), F.col("_metadata.file_path").alias("located_in")).alias("place"),
        )
        .groupBy("digest")
        .agg(F.max("place").alias("place"), F.count(F.lit(1)).alias("copies"))
    )
    changed = f"{folder}/entries"

    def keep(batch: DataFrame, number: int) -> None:
        # A batch that runs again after a failure replaces its own earlier attempt.
        batch.select("digest", "place.*", "copies", F.lit(number).cast("long").alias("batch")).write.mode(
            "overwrite"
        ).parquet(f"{changed}/batch={number:09d}")

    query = (
        entries.writeStream.outputMode("update").foreachBatch(keep)
        .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    batches = spark.read.schema(ENTRY).option("recursiveFileLookup", "true").parquet(changed)
    newest = F.max_by(F.struct("keep_id", "located_in", "copies"), "batch")
    return batches.groupBy("digest").agg(newest.alias("e")).select("digest", "e.*")


def exact_duplicates(
    spark: SparkSession,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
    folder: str | None = None,
) -> DataFrame:
    """The group of equal texts of every row at ``path``: (key, digest, keep_id, group_size, kept).

    Texts are equal byte by byte; a null text counts as empty.  The row with
    the largest key of a group is kept.  An empty table gives no rows.  Other
    columns are not read.  ``folder`` keeps the state for later calls; without
    it, each call starts anew in the shared working folder.
    """
    entries = stored(follow_texts(spark, path, folder or work_dir(spark, "texts"), key, text, digest), "texts")
    full = F.coalesce(F.col(text), F.lit(""))
    rows = spark.read.parquet(path).select(F.col(key).alias("key"), full.alias("text"), digest(full).alias("digest"))

    # Every hit is compared in full. Texts are grouped before they are matched with anything, so
    # the copies of a text collapse in the tasks that read them, however many there are.
    def by_text(some: DataFrame) -> DataFrame:
        return some.groupBy("digest", "text").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("copies"))

    shared = stored(
        by_text(rows).groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"),
        "shared-digests",
    )
    plain = rows.select("key", "digest").join(shared, "digest", "left_anti").join(
        entries.select("digest", "keep_id", "copies"), "digest"
    )
    apart = rows.join(shared, "digest", "left_semi")
    split = apart.join(by_text(apart), ["digest", "text"]).select("digest", "key", "keep_id", "copies")
    return plain.unionByName(split).select(
        F.col("key").alias(key), "digest", "keep_id", F.col("copies").alias("group_size"),
        (F.col("key") == F.col("keep_id")).alias("kept"),
    )
