"""Each text job over a whole folder of tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.byte_pairs import decode_bytes, encode_bytes
from geopulse.llm.language_id import identify_languages, language_samples
from geopulse.llm.line_frequency import drop_frequent_lines
from geopulse.llm.merkle import build_manifest, fold, joined_digest, row_digest
from geopulse.llm.near_dedup import near_duplicates
from geopulse.llm.piece_index import encode_pieces
from geopulse.llm.reply_trees import format_branches, linked_by_turn, turns_of, unescape
from geopulse.llm.source_mixing import mix_sources
from geopulse.llm.stream_dedup import exact_duplicates
from geopulse.llm.token_attribution import VOCABULARY, count_tokens
from geopulse.llm.toxicity import ToxicModel, learn_toxicity, score_toxicity
from geopulse.llm.weak_quality import quality_verdicts
from geopulse.llm.whitening import whiten
from geopulse.sources.tables import read_table, table_path

TOXIC_FROM = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every document by the estimated trust in simple quality rules."""
    return quality_verdicts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that over a thousandth of their source's documents repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_frequent_lines(docs, counted="dropped_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return exact_duplicates(spark, table_path(data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Turns and trained text of each conversation, read back from its chat text.

    ``messages`` is a chat log (conv_id, turn, role, text).
    """
    chats = format_branches(linked_by_turn(messages))
    turns = turns_of(F.col("formatted"))
    trained = F.array_join(
        F.transform(F.filter("segments", lambda s: s["train"]), lambda s: unescape(s["text"])), ""
    )
    read = chats.select(
        "conv_id", turns.alias("turns"), trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles; the smallest id of each stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """A quarter of the documents, by their id, that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, language_samples(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxic_model(spark: SparkSession, data_dir: str) -> ToxicModel:
    """Toxicity as the labelled documents show it, without those held out."""
    return learn_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; from ``TOXIC_FROM`` on it is predicted toxic."""
    found = score_toxicity(read_table(spark, data_dir, "documents"), toxic_model(spark, data_dir))
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by section; a token across a border counts where it starts."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, each decoded again and compared with its text."""
    return encode_pieces(read_table(spark, data_dir, "documents"), piece_model())


def document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids, and the digest of the bytes that they decode to."""
    docs, ranks = read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return decode_bytes(encode_bytes(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def manifest_audit(docs: DataFrame, text_now: str) -> DataFrame:
    """Prove every document by its language's hash tree, and check the texts of ``text_now`` against the proofs."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    same = F.col("text").eqNullSafe(F.col(text_now))
    rows = docs.select(
        "doc_id",
        "lang",
        row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(~same, row_digest(*fields, F.col(text_now))).alias("changed"),
    )
    proved = build_manifest(rows, "leaf", "lang", "doc_id", ["doc_id", "changed"])
    siblings = F.flatten(F.col("proof.siblings"))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        joined_digest(siblings).alias("proof_sha256"),
        fold(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding, uncorrelated and of unit variance over the distinct embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
