"""Storage of a table so that lookups by either of two columns read few files.

Rows are written along a curve that visits neighbouring values of both columns
together. Each file then covers a short range of either column, and readers skip
the files whose ranges, kept in their footers, cannot hold what they look for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.sinks.warehouse import Warehouse, ensure_checkpoint_dir

# Each column's values are dealt into two to this power ranges of about equally many rows.
CURVE_BITS = 8


def _ranges(df: DataFrame, column: str, place: str) -> DataFrame:
    """Every value of a column with the number of the range that it falls into, by rows up to it."""
    sizes = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # One row per value.
    upto = F.sum("n").over(Window.orderBy(F.col(column).asc_nulls_first())) - F.col("n") / 2
    total = F.sum("n").over(Window.partitionBy())
    return sizes.select(F.col(column).alias(f"{place}_value"), F.floor(upto * (1 << CURVE_BITS) / total).cast("int").alias(place))


def _interleaved(a: Column, b: Column) -> Column:
    """The bits of two numbers in turn: where a point lies on the curve."""
    total = F.lit(0)
    for k in range(CURVE_BITS):
        total = total + F.shiftright(a, k).bitwiseAND(1) * (2 << 2 * k) + F.shiftright(b, k).bitwiseAND(1) * (1 << 2 * k)
    return total


def write_along_curve(store: Warehouse, df: DataFrame, table: str, first: str, second: str, files: int = 128) -> DataFrame:
    """Replaces ``table`` by the rows of ``df`` in up to ``files`` files of similar size, each with short ranges of both columns.

    A value with very many rows is spread over several files. NULLs come before all other values.
    """
    places = [(_ranges(df, column, place), column, place) for column, place in ((first, "_a"), (second, "_b"))]
    dealt = df
    for ranges, column, place in places:
        dealt = dealt.join(ranges, dealt[column].eqNullSafe(ranges[f"{place}_value"])).drop(f"{place}_value")
    curve = _interleaved(F.col("_a"), F.col("_b"))
    rest = F.xxhash64(*df.columns)
    ordered = dealt.withColumn("_curve", curve).repartitionByRange(files, "_curve", first, second, rest)
    return store.replace(ordered.sortWithinPartitions("_curve", first, second).select(*df.columns), table)


def files_per_lookup(stored: DataFrame, columns: list[str]) -> DataFrame:
    """For each value of the columns: lookup_by, lookup_value, its rows, the files that may hold it, and all files.

    A file may hold a value that lies between its smallest and largest one.
    """
    file = F.col("_metadata.file_path").alias("file")
    ensure_checkpoint_dir(stored.sparkSession)
    marks = None
    for c in columns:
        # One row per file and value that it holds, stored: Spark sorts rows to find the smallest text, and would sort the whole table.
        held = stored.groupBy(file, F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
        spans = held.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
        total = spans.agg(F.count(F.lit(1)).alias("total_file_cnt"))
        values = held.where(F.col("value").isNotNull()).groupBy("value").agg(F.sum("n").alias("row_cnt"))
        # Files open at their smallest value and close after their largest.
        parts = [
            values.select("value", F.lit(1).alias("turn"), F.lit(0).alias("open"), "row_cnt"),
            *(
                spans.select(F.col(end).alias("value"), F.lit(turn).alias("turn"), F.lit(step).alias("open"), F.lit(None).cast("bigint").alias("row_cnt"))
                for end, turn, step in (("low", 0, 1), ("high", 2, -1))
            ),
        ]
        for part in parts:
            part = part.select(F.lit(c).alias("lookup_by"), F.col("value").cast("string").alias("lookup_value"), "turn", "open", "row_cnt")
            marks = part if marks is None else marks.unionByName(part)
    in_order = Window.partitionBy("lookup_by").orderBy("lookup_value", "turn").rowsBetween(Window.unboundedPreceding, 0)
    # One row per value and two per file.
    counted = marks.where(F.col("lookup_value").isNotNull()).withColumn("file_cnt", F.sum("open").over(in_order))
    return counted.where("turn = 1").join(F.broadcast(total)).select("lookup_by", "lookup_value", "row_cnt", "file_cnt", "total_file_cnt")
