"""Building blocks for the streaming jobs.

Streams read a feed folder with Structured Streaming's file source and its
declared schema. Results are written by ``foreachBatch`` into a *batch log*:
a Parquet folder partitioned by micro-batch id. Each batch writes only its
own partition with dynamic partition overwrite, so a batch replayed after a
failure replaces exactly what its first attempt wrote: together with the
query's checkpoint (offsets and commits) this gives exactly-once results.
Aggregating streams log mergeable partial aggregates (counts, sums, maxima)
and the current result is a re-aggregation of the log, so a late row simply
adds a partial to its group, however late it arrives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetstats.schemas import FEED_SCHEMAS
from fleetstats.sinks.versioned import VersionedTable
from fleetstats.sinks.warehouse import Warehouse, checkpoint_base, source_slug


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a feed at ``path`` (a file or a folder), oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class StreamJob:
    """A streaming query ready to start, and how to read its current result.

    ``run_until_caught_up`` processes everything available and stops (for
    scheduled runs); ``start`` keeps the query running with a processing-time
    trigger (for continuous operation). Both resume from the same checkpoint.
    """

    def __init__(self, writer: DataStreamWriter, checkpoint: str, result: Callable[[], DataFrame]):
        self.writer = writer
        self.checkpoint = checkpoint
        self.result = result

    def run_until_caught_up(self) -> DataFrame:
        run_until_caught_up(self.writer, self.checkpoint)
        return self.result()

    def start(self, processing_time: str = "1 minute") -> StreamingQuery:
        return self.writer.option("checkpointLocation", self.checkpoint).trigger(processingTime=processing_time).start()


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


class StreamLocations:
    """Checkpoint and output folders of one streaming job for one source."""

    def __init__(self, spark: SparkSession, source: str, job: str):
        self.store = Warehouse.for_source(spark, source, "streams")
        self.job = job
        # The checkpoint records what has been written to the outputs, so it
        # belongs to one generation of them: a token stored beside the outputs
        # names the checkpoint, and outputs that were removed (no token) start
        # a new generation with a fresh checkpoint instead of resuming one
        # whose writes are gone.
        owner = source_slug(self.store.root)
        token = self._generation(spark)
        self.checkpoint = f"{checkpoint_base(spark).rstrip('/')}/fleetstats/{owner}/{job}/{token}"

    def _generation(self, spark: SparkSession) -> str:
        marker = self.store.path(f"{self.job}__generation")
        try:
            return spark.read.text(marker).first()[0]
        except AnalysisException:
            token = uuid.uuid4().hex
            spark.createDataFrame([(token,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
            return spark.read.text(marker).first()[0]

    def table(self, name: str) -> str:
        return self.store.path(f"{self.job}__{name}")


class BatchLog:
    """A Parquet folder that holds what each micro-batch added; batch ``b`` is rewritten as a whole on replay.

    With a ``merge`` function (partials in, partials of the same schema out) the log stays short however long
    the stream runs: every so many batches, all that came before is merged into a base, of which the last two
    versions are kept, and later batches take the places of those that the base holds.
    """

    # Batches that have a place of their own in a log with a merge function.
    PLACES = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.base = VersionedTable(spark, self.path + "__base")

    def write(self, df: DataFrame, batch_id: int) -> None:
        numbered = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        if self.merge is not None:
            numbered = numbered.withColumn("place", F.lit(batch_id % self.PLACES))
        (
            numbered.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id" if self.merge is None else "place")
            .parquet(self.path)
        )

    def _merged_upto(self, before: int | None) -> int:
        """The last batch that the newest base (below ``before`` if given) holds, or -1."""
        versions = self.base.slots() if self.merge is not None else ()
        return max((v for v in versions if before is None or v < before), default=-1)

    def _logged(self, after: int, before: int | None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        df = df.where(F.col("batch_id") > F.lit(int(after)))
        return (df if before is None else df.where(F.col("batch_id") < F.lit(int(before)))).drop("batch_id", "place")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Logged rows (of batches before ``before`` if given), without the batch id; None if nothing is logged."""
        upto = self._merged_upto(before)
        df = self._logged(upto, before)
        if upto >= 0:
            base = self.base.read(before=upto + 1)
            df = base if df is None else base.unionByName(df)
        if df is None and self.schema is not None:
            return self.spark.createDataFrame([], self.schema)
        return df

    def compact(self, upto: int) -> None:
        """Merge all batches up to ``upto`` into a new version of the base."""
        if self.merge is None:
            raise ValueError("this log has no merge function")
        rows = self._logged(self._merged_upto(upto), upto + 1)
        if rows is not None:
            self.base.upsert(rows, self.merge, version=upto)

    def compact_and_write(self, df: DataFrame, batch_id: int, every: int) -> None:
        """Log a batch; once the base is ``every`` batches behind, merge those before this one first.

        Batches without rows are not logged, so numbers can leap; merging first frees the place that the batch takes.
        """
        if not 0 < every <= self.PLACES // 2:
            raise ValueError(f"merge every 1 to {self.PLACES // 2} batches")
        if batch_id - self._merged_upto(batch_id) > every:
            self.compact(batch_id - 1)
        self.write(df, batch_id)


def batch_writer(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a per-batch handler for ``foreachBatch``; empty batches are skipped."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        handler(batch, batch_id)

    return run
