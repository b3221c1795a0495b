"""Exact deduplication by progressive refinement: length, prefix hash, full hash.

Each pass looks only at documents that the pass before could not tell apart.
What a pass hands to the next is the set of hash buckets that hold more than
one document. There are at most ``BUCKETS`` of them at any data size, so the
set is broadcast and no text is ever shuffled. A bucket shared by chance only
costs one more hash; the last pass groups by length and full hash, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import whole_text
from shoplens.operators.joins import join_spread
from shoplens.storage import shared_dir

BUCKETS = 2**20
PREFIX_CHARS = 64


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def _shared(rows: DataFrame, bucket: Column) -> DataFrame:
    """Buckets holding at least two rows: at most BUCKETS integers, so fit to broadcast."""
    return rows.select(bucket.alias("bucket")).groupBy("bucket").count().where("count > 1").select("bucket")


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_digest: bool = False
) -> DataFrame:
    """Per row: id, ``keep_id`` (largest id with the same text), ``group_size`` and ``kept``.

    Texts are equal when identical; missing ones count as empty. Rows are known
    by their id: those repeating an id and its text stay or go together, and a
    row without an id always stays (``keep_id`` is null where no copy has one).
    ``with_digest`` adds ``text_sha256``, for which every text is hashed in full.
    An empty table gives an empty result. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"))
    length, prefix = F.octet_length("text"), F.left(F.col("text"), F.lit(PREFIX_CHARS))

    same_length = _shared(texts, _bucket(length))
    by_length = texts.withColumn("bucket", _bucket(length)).join(F.broadcast(same_length), "bucket", "left_semi")
    same_prefix = _shared(by_length, _bucket(length, prefix)).withColumn("shared", F.lit(True))

    # Only texts whose length and prefix met another's are hashed in full.
    full = F.when(F.col("shared"), F.sha2("text", 256)).otherwise(F.concat(F.lit("alone "), F.xxhash64(length, prefix)))
    digest = {"text_sha256": F.sha2("text", 256)} if with_digest else {}
    keyed = (
        texts.withColumn("bucket", _bucket(length, prefix))
        .join(F.broadcast(same_prefix), "bucket", "left")
        .select("id", F.struct(length.alias("length"), full.alias("hash")).alias("content"), *[c.alias(n) for n, c in digest.items()])
        .checkpoint()
    )
    groups = keyed.groupBy("content").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Only real groups are joined, each dealt to several tasks: one text may fill a third of the table.
    joined = join_spread(keyed, groups.where("group_size > 1"), "content", "left")
    keep_id = F.coalesce("keep_id", "id")
    return joined.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("id").isNull() | (F.col("id") == keep_id)).alias("kept"),
        *digest,
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts the one with the largest id stays."""
    dropped = copy_groups(docs, id_col, text_col).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
