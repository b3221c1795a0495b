"""The corpus operators applied to the tables of a folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, filter_audit, mixing, packing, piece_codec, quality, secret_scan, simhash_dedup, suffix_dedup, token_counts
from shoplens.llm.columns import whole_text
from shoplens.sources.tables import read_table

PIECE_MODEL, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, by content, page data and both, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scores = quality.score_documents(docs, model).withColumnRenamed("id", "doc_id")
    return scores.withColumn("kept", F.coalesce(F.col("quality") >= 0.5, F.lit(True)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"), with_digest=True)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.vocabulary(model_file())).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats earlier documents, and the digest of what is left."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.transform("removed", lambda s: (s["to"] - s["from"]).cast("long"))
    passages = suffix_dedup.repeated_passages(docs).select(
        F.col("id").alias("doc_id"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n).alias("removed"),
        F.size("removed").cast("long").alias("spans"),
        F.sha2("kept", 256).alias("kept"),
    )
    text = whole_text("text").cast("binary")
    known = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    # A document without a row copies an earlier one and repeats all of it, unless it is too short to repeat anything.
    # Documents without an id are not compared and stay as they are.
    all_gone = F.col("doc_id").isNotNull() & (F.col("n_bytes") >= suffix_dedup.LENGTH)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return known.join(passages, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.when(all_gone, F.col("n_bytes")).otherwise(0)).alias("n_removed"),
        F.coalesce("spans", all_gone.cast("long")).alias("n_spans"),
        F.coalesce("kept", F.when(all_gone, nothing).otherwise(F.col("sha256"))).alias("kept_sha256"),
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    encoded = piece_codec.encode_documents(read_table(spark, data_dir, "documents"), model_file())
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    groups = simhash_dedup.near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.scan_documents(read_table(spark, data_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, secret_scan.PATTERN_KINDS),
        _sha256(places(by_pattern)).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in a training sequence, and the checksum of their token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    return packing.pack_documents(read_table(spark, data_dir, "documents"), ranks).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from each language, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
