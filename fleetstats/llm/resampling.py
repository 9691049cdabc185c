"""Draws the documents that look most like a target corpus, with weights from hashed word n-grams.

Every n-gram falls into one of a fixed number of buckets. A bucket that is more
common in the target than in the documents gains, and a document's weight is the
mean gain of its n-grams. Adding a Gumbel-distributed number to each weight and
taking the highest scores draws documents without replacement, with chances that
follow their weights. The number depends on the document's id alone, so the same
draw can be repeated.

Words are found in UTF-8 bytes: one table lower-cases A-Z and blanks all that
separates words. A checksum that goes on from that of the words before it gives
the bucket of a longer n-gram.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetstats.llm.common import stored
from fleetstats.llm.tokens import text_slices

BUCKETS = 10_000
SEED = 2024

# Digits, letters and all bytes of characters beyond ASCII make up words.
_WORD_BYTES = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_TO_WORDS).split()


def hashed_ngrams(words: Sequence[bytes], longest: int) -> Iterator[int]:
    """The checksum of every run of 1 to ``longest`` words joined by single spaces, repeats included."""
    sums = list(map(zlib.crc32, words))
    yield from sums
    for n in range(1, longest):
        sums = list(map(zlib.crc32, words[n:], map(zlib.crc32, repeat(b" "), sums)))
        yield from sums


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            yield rows, pc.fill_null(rows.column("text"), "").cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, "i8")
        for _, found in _texts(batches):
            counts: Counter[int] = Counter()
            for text in found:
                counts.update(hashed_ngrams(words_of(text), longest))
            sums, times = (np.fromiter(x, "i8", len(counts)) for x in (counts.keys(), counts.values()))
            np.add.at(totals, sums % buckets, times)
        used = np.nonzero(totals)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    totals = np.zeros(buckets, "i8")
    # At most one row per bucket.
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, with one n-gram added to each."""
    size = float(len(source))
    all_source, all_target = float(source.sum()) + size, float(target.sum()) + size
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        "i8",
    )


def gumbel_thousandths(seed: int, key: object) -> int:
    """A Gumbel-distributed number in thousandths, drawn by the hash of ``key``."""
    draw = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of each document (default all) as struct ``row``, with n_words, n_features, weight and score.

    ``target`` holds texts in a column of the same name. A NULL or empty text has no n-grams and
    weighs 0. Rows that repeat an id get the same random number, rows without an id that of an empty one.
    """
    counts = [bucket_counts(df, text_col, longest, buckets) for df in (docs, target)]
    gains = bucket_gains(*counts).tolist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            measures = []
            for key, text in zip(rows.column("id").to_pylist(), texts, strict=True):
                words = words_of(text)
                features = [gains[x % buckets] for x in hashed_ngrams(words, longest)]
                weight = sum(features) // len(features) if features else 0
                measures.append((len(words), len(features), weight, weight + gumbel_thousandths(seed, key)))
            columns = [pa.array(x, pa.int64()) for x in zip(*measures, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("row"), *columns], ["row", *names])

    names = ["n_words", "n_features", "weight", "score"]
    row = F.struct(*(F.col(c) for c in (docs.columns if keep is None else keep)))
    read = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([read.schema["row"], *(StructField(n, LongType()) for n in names)])
    return read.mapInArrow(score, schema)


def draw(scored: DataFrame, percent: int = 10, min_words: int = 20, id_col: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the drawn documents, highest score first, and NULL for all others.

    Drawn are ``percent`` of the documents that have ``min_words`` words or more. Ties go to the smaller id.
    """
    scored = stored(scored, "importance-scores")
    long_enough = F.col("n_words") >= min_words
    # Scores are whole numbers within a narrow range, so there are few of them, however many documents.
    sizes = scored.where(long_enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select(F.col("score").alias("s"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"))
    wanted = scored.where(long_enough).count() * percent // 100
    placed = scored.join(places.where(F.col("above") < wanted), long_enough & (F.col("score") == F.col("s")), "left")
    within = Window.partitionBy("score").orderBy(F.col(f"row.{id_col}").asc_nulls_last())
    rank = F.col("above") + F.row_number().over(within)
    columns = [*scored.columns, "rank"]
    near = placed.where(F.col("above").isNotNull()).withColumn("rank", rank)
    near = near.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).select(columns)
    return near.unionByName(placed.where(F.col("above").isNull()).withColumn("rank", F.lit(None).cast("bigint")).select(columns))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 2) -> DataFrame:
    """The drawn documents, with all their columns."""
    return draw(importance_scores(docs, target, longest), percent, min_words).where(F.col("rank").isNotNull()).select("row.*")


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by single words, and the rank of the tenth drawn by it."""
    docs, target = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    scored = importance_scores(docs, target, keep=["doc_id"])
    return draw(scored).select("row.doc_id", "n_features", "weight", "score", "rank")
