"""Prepare a corpus for training: filter, clean, deduplicate, mix and encode the documents table.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/encoded")

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before
it kept.  Stages but the last return the columns of ``docs``.  Every result is
written to the shared working folder and read back, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.line_frequency import drop_frequent_lines
from geopulse.llm.near_dedup import near_duplicates
from geopulse.llm.piece_index import encode_pieces
from geopulse.llm.queries import TOXIC_FROM, piece_model, toxic_model
from geopulse.llm.source_mixing import read_mixed
from geopulse.llm.tables import matched
from geopulse.llm.toxicity import score_toxicity
from geopulse.session import stored
from geopulse.sources.tables import read_table


#: Column that tells rows apart inside a stage.
MARK = "_corpus_mark"


def keep_harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted toxic, by the labelled documents of ``data_dir``.

    The text alone decides, so equal texts share their fate, and null or repeated ids play no part.
    """
    marked = docs.withColumn(MARK, F.sha2(F.col("text").cast("binary"), 256))
    toxic = score_toxicity(marked, toxic_model(spark, data_dir), key=MARK).where(F.col("score") >= TOXIC_FROM)
    return _without(marked, toxic)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that over a thousandth of their source repeats."""
    return _measured(drop_frequent_lines(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without words stay.

    Rows get numbers of their own first, stored so that they hold, since ids may be null or stand on several rows.
    """
    marked = stored(docs.withColumn(MARK, F.monotonically_increasing_id()), "numbered")
    return _without(marked, near_duplicates(marked, key=MARK).where("NOT kept"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix reads, one row for each time it reads them."""
    return read_mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every row as piece ids; null and repeated ids are carried along."""
    return encode_pieces(docs, piece_model())


def _without(marked: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``marked`` whose mark isn't in ``dropped``, without their marks."""
    marks = stored(dropped.select(MARK).distinct(), "dropped")
    return matched(marked, marks, MARK, "left_anti").drop(MARK)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` after a change of the text."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


STAGES = [
    ("toxicity", keep_harmless),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_one_of_each),
    ("source mixing", mix_by_weight),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
