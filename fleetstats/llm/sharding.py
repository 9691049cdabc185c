"""Assignment of records to weighted shards by rendezvous hashing.

Each shard draws a score for a record from a hash of the record's key and the
shard's number, and the highest score wins. A new shard can only win records
for itself, so growing the set moves the smallest possible share of records,
and a shard's weight sets its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Buckets per shard in which records are numbered in parallel.
SLOT_BUCKETS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; ``weights`` holds one positive weight per shard.

    Equal keys go to the same shard. A NULL key is a key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("give at least one shard, and only positive weights")
    text = F.coalesce(key.cast("string"), F.lit("\x00"))

    def score(shard: int, weight: float) -> Column:
        # 53 bits of the hash, moved off both ends of the open interval (0, 1)
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(k, w) for k, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, shard_col: str, key_col: str, slot_col: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps within each shard.

    Rows of a shard are spread over hash buckets, numbered within their bucket, and
    shifted by the sizes of the buckets before it, so no task holds a whole shard.
    """
    bucket = F.pmod(F.xxhash64(key_col), F.lit(SLOT_BUCKETS)).cast("int")
    dealt = rows.select(F.struct("*").alias("row"), F.col(shard_col).alias("s"), bucket.alias("b"), F.col(key_col).alias("k"))
    before = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    # At most SLOT_BUCKETS rows per shard, whatever the number of records.
    offsets = (
        dealt.groupBy("s", "b").count().select("s", "b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(Window.partitionBy("s", "b").orderBy("k")) - 1
    numbered = dealt.select("row", "s", "b", within.alias("n")).join(F.broadcast(offsets), ["s", "b"])
    return numbered.select("row.*", (F.col("first") + F.col("n")).cast("long").alias(slot_col))


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard among ``shards`` equal ones, its place there, and its shard if one more is added."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
