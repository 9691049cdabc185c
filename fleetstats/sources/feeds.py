"""Readers for the raw operations feeds.

Feeds arrive as Parquet folders, headered CSV files, or files exported by log
and metric collectors (JSON lines, Parquet). Every reader applies the feed's
declared schema so that a delivery whose values do not fit fails loudly
instead of silently turning into NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetstats.schemas import FEED_SCHEMAS

# Date-time text without a zone suffix, with optional fractional seconds.
ZONELESS_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def feed_path(source_dir: str, name: str) -> str:
    """Location of a Parquet feed inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet feed with its declared schema.

    A delivery that lacks a declared column is refused at once, and one whose
    column types differ when it is scanned, so mismatched deliveries stop the job.
    """
    path = feed_path(source_dir, name)
    missing = set(FEED_SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)


def require_csv_columns(spark: SparkSession, path: str, name: str, *, delimiter: str = ",") -> None:
    """Refuse a headered CSV file that lacks a declared column of its feed."""
    missing = set(FEED_SCHEMAS[name].names) - set(spark.read.csv(path, header=True, sep=delimiter).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")


def read_csv_feed(
    spark: SparkSession,
    path: str,
    name: str,
    *,
    delimiter: str = ",",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
) -> DataFrame:
    """Read a headered CSV delivery of a feed with its declared schema, failing on any row or header that does not fit.

    An empty field is NULL and a pair of quotes is empty text. Quotes within quoted fields are
    doubled. Since fields may hold line breaks, a file is read by one task: deliver large feeds in many files.
    """
    return (
        spark.read.schema(FEED_SCHEMAS[name])
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", delimiter)
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("nullValue", "\x00")  # no field holds it, which leaves "" to mean empty text
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", timestamp_format)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, *, delimiter: str = ",") -> DataFrame:
    """Read a headered CSV file letting Spark infer column types from the values.

    Inference scans the data an extra time; use it to explore a new feed, not
    in scheduled jobs. Only zone-less date-times are taken as timestamps;
    text with an offset suffix stays a string.
    """
    return (
        spark.read.option("header", True)
        .option("sep", delimiter)
        .option("inferSchema", True)
        .option("preferDate", False)
        .option("timestampFormat", ZONELESS_TIMESTAMP)
        .option("timestampNTZFormat", ZONELESS_TIMESTAMP)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def load_export(
    spark: SparkSession,
    path: str,
    fmt: str,
    name: str,
    columns: Mapping[str, str | Column] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Land files written by a collector and map their fields onto a feed's columns.

    ``columns`` maps each feed column to a field name or expression of the
    export; unmapped feed columns come through under their own name. The
    result always has the feed's declared schema, in the feed's column order.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.format(fmt).load(path)
    target = FEED_SCHEMAS[name]
    mapping = dict(columns or {})
    projected = []
    for field in target.fields:
        source = mapping.get(field.name, field.name)
        expr = F.col(source) if isinstance(source, str) else source
        projected.append(expr.cast(field.dataType).alias(field.name))
    return raw.select(*projected)


def load_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a monitoring or business database table over JDBC.

    With a numeric ``partition_column`` and its bounds, the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Project a frame onto the given columns, in that order."""
    return df.select(*[F.col(n) for n in names])


def inferred_type_name(dtype) -> str:
    """Coarse name of an inferred column type: bigint, double, timestamp or string."""
    from pyspark.sql import types as T

    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "double"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return "string"


def inferred_schema_report(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row (feed, column_name, position, inferred_type) per column of each inferred frame.

    Only the schemas travel to the Spark driver: a handful of rows per feed.
    """
    rows = [
        (feed, field.name, position, inferred_type_name(field.dataType))
        for feed, df in frames.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "feed string, column_name string, position int, inferred_type string")


def land_inferred(spark: SparkSession, path: str, *, delimiter: str = ",") -> DataFrame:
    """Read a headered CSV file with inferred types, timestamps kept as zone-less wall clock.

    Inference is run once to fix the column types; the file is then read with
    that schema, timestamp columns as ``timestamp_ntz`` so that values are not
    shifted by the session time zone.
    """
    from pyspark.sql import types as T

    inferred = read_csv_inferred(spark, path, delimiter=delimiter).schema
    fields = [
        T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType, True)
        for f in inferred.fields
    ]
    return (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("sep", delimiter)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", ZONELESS_TIMESTAMP)
        .option("encoding", "UTF-8")
        .csv(path)
    )
