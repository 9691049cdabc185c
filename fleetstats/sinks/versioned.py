"""Current-state tables that are replaced as a whole and keep the state before.

Parquet files cannot be updated in place, and a job must not overwrite the
table it reads. Such a table therefore holds two snapshots in two slots. An
upsert reads the newest snapshot, merges the new rows into it and writes the
result over the older one, so a failed upsert leaves the state it started from
readable, and storage never grows beyond two snapshots. Writing version ``n``
again (a replayed micro-batch) starts from the version before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A current-state table at ``path``, stored as its last two versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def slots(self) -> dict[int, int]:
        """The stored versions and the slot of each. A snapshot without rows counts as none."""
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException:
            return {}
        return {r["v"]: r["slot"] for r in stored.groupBy("slot").agg(F.max("v").alias("v")).collect()}

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest state, or the newest below version ``before``; None if there is none."""
        slots = {v: slot for v, slot in self.slots().items() if before is None or v < before}
        if not slots:
            return None
        return self.spark.read.parquet(self.path).where(F.col("slot") == slots[max(slots)]).drop("slot", "v")

    def upsert(
        self, updates: DataFrame, merge: Callable[[DataFrame], DataFrame], version: int | None = None
    ) -> DataFrame:
        """Store ``merge(previous state and updates)`` as a new version and return it.

        ``version`` names the version (for replayable micro-batches); by default it follows the newest.
        """
        slots = self.slots()
        if version is None:
            version = max(slots, default=-1) + 1
        earlier = [v for v in slots if v < version]
        previous = self.read(before=version)
        rows = updates if previous is None else previous.select(*updates.columns).unionByName(updates)
        free = 1 - slots[max(earlier)] if earlier else 0
        (
            merge(rows)
            .withColumns({"v": F.lit(int(version)).cast("bigint"), "slot": F.lit(free)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(self.path)
        )
        state = self.read()
        return updates.limit(0) if state is None else state.select(*updates.columns)
