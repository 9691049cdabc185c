"""Removal of evaluation passages from training text.

Every benchmark item is cut into windows of ``WINDOW`` words. The hashes of
these windows are sent to all tasks, each training text is scanned window by
window, and a hash hit counts only when the words themselves agree. Where there
are too many hashes to send, those of the training texts are shuffled instead,
and words are fetched only for the documents with a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import plain_words, row_key, stored

WINDOW = 13
# Most windows whose hashes are sent to every task; with more, the hashes of the training text are shuffled to them.
BROADCAST_WINDOWS = 2_000_000


def _window_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(length)])


def item_windows(items: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    """Distinct windows of all items: length, hash, words and the ids of the items that hold them.

    An item with fewer than ``width`` words is one window; an item without words has none.
    """
    words = items.select(
        F.col(item_col).cast("string").alias("item"), plain_words(F.coalesce(F.col(text_col), F.lit(""))).alias("words")
    ).where(F.size("words") > 0)
    length = F.least(F.lit(width), F.size("words"))
    starts = words.select(
        "item", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at")
    )
    return (
        starts.select("item", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
        .groupBy("length", "window")
        .agg(F.collect_set("item").alias("items"))
    )


def find_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW,
) -> DataFrame:
    """Per document with a hit: ``key``, ``spans`` of hit words (start, end; from 0, end excluded) and ``items``.

    ``key`` is the document's ``row_key``, so ids may be NULL or repeat.
    Items without an id still mark words, but appear in no list of items.
    """
    windows = stored(item_windows(items, item_col, item_text_col, width).withColumn("hash", F.xxhash64("window")), "item-windows")
    counts = dict(windows.groupBy("length").count().collect())  # at most ``width`` rows
    few = sum(counts.values()) <= BROADCAST_WINDOWS
    words = docs.select(
        row_key(id_col, text_col).alias("key"), plain_words(F.coalesce(F.col(text_col), F.lit(""))).alias("words")
    )
    met = words.where(F.lit(False)).selectExpr("key", "0 AS at", "0 AS length", "0L AS hash", "words AS window")
    places = met.selectExpr("0L AS place", "at", "length", "hash")
    for length in sorted(counts):
        hashes = windows.where(F.col("length") == length).select("hash").distinct()
        last = F.size("words") - length
        starts = words.select(
            "key", "words", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at")
        ).where(F.col("at").isNotNull())
        starts = starts.select("*", F.lit(length).alias("length"), _window_hash(F.col("words"), F.col("at"), length).alias("hash"))
        if few:
            near = starts.join(F.broadcast(hashes), "hash", "left_semi")
            met = met.unionByName(near.select("key", "at", "length", "hash", F.slice("words", F.col("at") + 1, length).alias("window")))
        else:
            small = starts.select(F.xxhash64("key").alias("place"), "at", "length", "hash")
            places = places.unionByName(small.join(hashes, "hash", "left_semi"))
    if not few:
        # Documents that share a place get each other's hits, which the comparison of words then drops.
        by_place = places.groupBy("place").agg(F.collect_set(F.struct("at", "length", "hash")).alias("hits"))
        rows = words.withColumn("place", F.xxhash64("key")).join(by_place, "place")
        met = rows.select("key", "words", F.explode("hits").alias("hit")).select(
            "key", "hit.*", F.slice("words", F.col("hit.at") + 1, F.col("hit.length")).alias("window")
        )
    found = met.join(windows, ["hash", "length", "window"]).select(
        "key", F.struct("at", (F.col("at") + F.col("length")).alias("end")).alias("span"), "items"
    )
    return found.groupBy("key").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """Number of words in the union of spans sorted by start."""

    def step(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["at"]))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["end"], span["end"]).alias("end"))

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.coalesce(F.aggregate(spans, start, step, lambda done: done["n"]), F.lit(0))


def _judged(docs: DataFrame, items: DataFrame, min_percent: int) -> DataFrame:
    """The rows of ``contamination`` with the ``key`` of each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", row_key("doc_id", "text").alias("key"), F.size(plain_words(text)).cast("long").alias("n_words"))
    joined = counted.join(find_hits(docs, items), "key", "left")
    n_hit, found = covered_words(F.col("spans")), F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "key",
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * min_percent)).alias("contaminated"),
    )


def contamination(docs: DataFrame, items: DataFrame, min_percent: int = 5) -> DataFrame:
    """One row per document: words, hit words, items found, and whether hits reach ``min_percent`` of the words.

    A document without text has no words and is clean.
    """
    return _judged(docs, items, min_percent).drop("key")


def drop_contaminated(docs: DataFrame, items: DataFrame, min_percent: int = 5) -> DataFrame:
    """``docs`` without the documents that hits make up ``min_percent`` of."""
    bad = _judged(docs, items, min_percent).where("contaminated").select("key")
    return docs.join(bad, row_key("doc_id", "text") == bad["key"], "left_anti").select(*docs.columns)


def remove_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with only the hit words cut out of the texts; the gap after a cut word goes with it."""
    hits = find_hits(docs, items).select("key", "spans")
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    joined = rows.join(hits, "key", "left")
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    lead = F.regexp_extract(F.col("row.text"), r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)

    def outside(_: Column, k: Column) -> Column:
        return ~F.exists("spans", lambda s: (k >= s["at"]) & (k < s["end"]))

    kept = F.filter(F.regexp_extract_all(F.col("row.text"), F.lit(word), F.lit(0)), outside)
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of every document of the corpus by the benchmark items."""
    return contamination(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
