"""Templates of request paths, learned from which of their parts vary.

Paths are read part by part, as a tree. Where few texts follow the same
beginning, all of them stay; where many do, only the common ones stay and the
rest become a wildcard. All work is on distinct paths, and paths that became
alike are joined at once, so ids in paths shrink the data at every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import count_if
from fleetstats.sinks.warehouse import ensure_checkpoint_dir

WILDCARD = "*"
MOST_TEXTS = 20
COMMON_PERCENT = 5
_SUMS = ["path_cnt", "req_cnt", "err5xx_cnt"]


def _summed(rows: DataFrame, *by: str | Column) -> DataFrame:
    return rows.groupBy(*by).agg(*(F.sum(c).cast("bigint").alias(c) for c in _SUMS))


def url_templates(requests: DataFrame, most_texts: int = MOST_TEXTS, common_percent: int = COMMON_PERCENT) -> DataFrame:
    """One row per template of the paths in ``requests`` (url, status): template, path_cnt, req_cnt, err5xx_cnt.

    A path is the URL up to its first question mark; rows without a URL are ignored. After the same
    template so far, a part keeps its text if at most ``most_texts`` different ones occur there, or if at
    least ``common_percent`` of the requests with a further part have it. Text is compared exactly.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    paths = (
        requests.where(F.col("url").isNotNull())
        .groupBy(F.substring_index("url", "?", 1).alias("rest"))
        .agg(F.count(F.lit(1)).alias("req_cnt"), count_if(F.col("status") >= 500).alias("err5xx_cnt"))
    )
    # ``template`` is what has been decided, each part after a slash, and ``rest`` what follows.
    open_paths = paths.select(F.lit("").alias("template"), "rest", F.lit(1).cast("bigint").alias("path_cnt"), "req_cnt", "err5xx_cnt")
    done: DataFrame | None = None
    while True:
        open_paths = open_paths.checkpoint()
        # Where few different endings are left, no later part can have more texts than that, so all of them stay.
        endings = open_paths.groupBy("template").agg(F.count(F.lit(1)).alias("endings"))
        wide = endings.where(F.col("endings") > most_texts).select("template")
        settled = open_paths.join(wide, "template", "left_anti").select(
            F.concat("template", F.lit("/"), "rest").alias("template"), *_SUMS
        )
        done = settled if done is None else done.unionByName(settled)
        open_paths = open_paths.join(wide, "template")
        if open_paths.isEmpty():
            # The first part follows a slash of its own.
            return _summed(done, F.substring("template", 2, 2**31 - 1).alias("template"))
        cut = F.instr("rest", "/")
        parts = open_paths.select(
            "template",
            F.substring_index("rest", "/", 1).alias("part"),
            F.when(cut > 0, F.substring(F.col("rest"), cut + 1, F.length("rest"))).alias("rest"),
            *_SUMS,
        )
        texts = parts.groupBy("template", "part").agg(F.sum("req_cnt").alias("having"))
        totals = texts.groupBy("template").agg(F.count(F.lit(1)).alias("texts"), F.sum("having").alias("total"))
        stays = (F.col("texts") <= most_texts) | (F.col("having") * 100 >= F.col("total") * common_percent)
        kept = texts.join(totals, "template").where(stays).select("template", "part", F.col("part").alias("text"))
        decided = parts.join(kept, ["template", "part"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.coalesce("text", F.lit(WILDCARD)))
        )
        decided = _summed(decided, "template", "rest").checkpoint()
        done = done.unionByName(decided.where(F.col("rest").isNull()).select("template", *_SUMS))
        open_paths = decided.where(F.col("rest").isNotNull())
