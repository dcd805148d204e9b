"""Exact duplicate texts through an extendible-hash index kept in shared files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.session import save_table

BUCKET_ENTRIES = 1 << 16
SPARE_BITS = 2


def directory_bits(entries: int, capacity: int = BUCKET_ENTRIES) -> int:
    """Key bits that the directory looks at: enough for `entries` evenly spread keys, and `SPARE_BITS` for uneven ones."""
    return min(40, SPARE_BITS + math.ceil(math.log2(max(1, entries / capacity))))


def cell(key: Column, bits: int) -> Column:
    """The first `bits` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - bits)


def bucket_directory(keys: DataFrame, bits: int, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """(cell, depth, bucket): the bucket that holds each cell of the key space.

    `keys` has the distinct keys in `key`. All start in one bucket; the directory doubles while
    a bucket holds more than `capacity` keys, so a cell ends in the shallowest bucket that is not
    overfull, or in one of its own after `bits` doublings.
    """
    cells = keys.groupBy(cell(F.col("key"), bits).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(bits)))
    prefix = F.expr(f"shiftright(cell, {bits} - depth)")
    by_level = cells.withColumn("depth", levels).withColumn("prefix", prefix)
    loads = by_level.groupBy("depth", "prefix").agg(F.sum("n").alias("load"))
    fits = (F.col("load") <= capacity) | (F.col("depth") == bits)
    chosen = by_level.join(loads, ["depth", "prefix"]).where(fits)
    chosen = chosen.groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("place"))
    bucket = F.expr(f"shiftleft(place.prefix, {bits} - place.depth)")
    return chosen.select("cell", F.col("place.depth").alias("depth"), bucket.alias("bucket"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, keep_id, group_size, kept, text_sha256.

    Texts are equal when their UTF-8 bytes are; null counts as empty. keep_id is the largest id
    of the equal texts and kept marks its row. Ids must be unique and not null. Other columns
    are ignored; an empty table gives an empty result.

    The directory tells each text's bucket from its key. The tasks that own the buckets chain the
    texts of one key and compare their bytes, after each reading task has combined its own
    copies, so that a text with very many of them reaches its owner as a few rows. The index then has
    an entry per different text, which every document looks up in its bucket.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("key", F.xxhash64("text"))
    keyed = save_table(texts.select("id", "key", F.sha2("text", 256).alias("digest")), "text-keys")
    keys = save_table(keyed.select("key").distinct(), "distinct-keys")
    bits = directory_bits(keys.count())
    directory = save_table(bucket_directory(keys, bits), "index-directory").select("cell", "bucket")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("cell", cell(F.col("key"), bits)).join(directory, "cell").drop("cell")

    entries = placed(texts).groupBy("bucket", "key", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    index = save_table(entries.select("bucket", "key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"), "index")
    return placed(keyed).join(index, ["bucket", "key", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
