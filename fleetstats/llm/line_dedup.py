"""Removal of lines that many sites share.

A HyperLogLog sketch of sites is kept for the hash of every line, and
aggregation merges the sketches. Lines clearly above the threshold are
boilerplate; for lines near it, the distinct sites are counted exactly. The
document with the smallest id that holds a boilerplate line keeps it, so no
text is lost from the corpus; all others lose it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import has_word, stored, where_computed

# Estimates this close to the threshold are counted exactly: over six standard errors of a sketch of 2^12 registers.
NEAR = 0.1
SKETCH_BITS = 12


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of lines found on ``min_sites`` sites or more, with the smallest id that holds each.

    ``lines`` has one row per line: hash, site, id. A NULL site counts as one site.
    """
    named = lines.select("hash", "id", F.coalesce(F.col("site").cast("string"), F.lit("\x00")).alias("site"))
    spread = (
        named.groupBy("hash")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("id").alias("first_id"))
        .select("hash", "first_id", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - NEAR))
    )
    spread = stored(spread, "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("hash", "first_id")
    exact = (
        named.join(near, "hash").groupBy("hash", "first_id").agg(F.countDistinct("site").alias("n"))
        .where(F.col("n") >= min_sites)
        .select("hash", "first_id")
    )
    return spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("hash", "first_id").unionByName(exact)


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` less the sorted positions ``gone``, as the stretches between them."""
    ends = F.concat(gone, F.array(F.size(lines)))

    def stretch(end: Column, k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(gone, k - 1) + 1)
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(ends, stretch))


def remove_shared_lines(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with cleaned text, beside ``n_lines`` and ``n_removed``.

    Lines without a word are ignored. NULL and empty texts stay as they are. A row only loses lines of
    its own, also where rows share an id or have none; equal rows count as one document and keep the same lines.
    A row without an id comes after all others when it is decided which keeps a line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    lines = (
        docs.select(key.alias("id"), F.col(site_col).alias("site"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
        .where(has_word(F.col("line")))
        .select("id", "site", "at", _line_hash(F.col("line")).alias("hash"))
    )
    gone = (
        lines.join(shared_lines(lines, min_sites), "hash")
        .where(F.col("id") != F.col("first_id"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("at")).alias("gone"))
        .withColumnRenamed("id", "gone_id")
    )
    rows = docs.select(F.struct("*").alias("row"), key.alias("id"))
    joined = rows.join(gone, F.col("id") == F.col("gone_id"), "left").select(
        "row", "gone", F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n").alias("lines")
    )
    clean = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(_without(F.col("lines"), F.col("gone")), "\n")
    )
    return joined.select(
        F.col("row").withField(text_col, clean).alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def dedup_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``docs`` without shared lines; a document that held nothing else is dropped, as others hold all of its text."""
    cleaned = remove_shared_lines(docs, min_sites)
    left = has_word(F.coalesce("row.text", F.lit("")))
    return where_computed(cleaned, (F.col("n_removed") == 0) | left).select("row.*")


def document_lines_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the corpus without the lines that ten or more sources share."""
    cleaned = remove_shared_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "row.text")
