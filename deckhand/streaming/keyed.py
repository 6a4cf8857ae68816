"""A table of the current rows of each key, fed by a stream and merged as it grows.

A micro-batch first lands in a small folder of changes.  Every ``MERGE_EVERY`` batches, the
snapshot, the changes since then and the new batch are merged into a new snapshot.  There are
two places for snapshots and changes, used in turn and overwritten, so the table takes as
much room as its current rows and a few batches, however long the stream runs.

A batch only writes where no earlier one that is still needed has written.  So it can be
repeated after a stop, and the stream's checkpoint tells readers which batch is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGE_EVERY = 10


def latest_batch(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keep the row of each key that the latest batch wrote."""
    def merge(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*(c for c in rows.columns if c not in keys)), "batch_id").alias("row")
        return rows.groupBy(*keys).agg(row).select(*keys, "row.*")
    return merge


@dataclass(frozen=True)
class KeyedTable:
    """The table in ``folder``; ``merge`` reduces rows of several batches to the current ones.

    Rows have a ``batch_id``.  Merging merged rows again with newer ones must give the same
    as merging all at once.
    """

    folder: str
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = MERGE_EVERY

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def _parts(self, batch: int) -> list[str]:
        """The folders that hold the table after ``batch``: a snapshot and the changes since."""
        turn, changes = divmod(batch, self.merge_every)
        place = f"{self.folder}/{'ab'[turn % 2]}"
        return [f"{place}/snapshot", *(f"{place}/changes-{i}" for i in range(1, changes + 1))]

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add a micro-batch; for ``foreachBatch``."""
        rows = rows.withColumn("batch_id", F.lit(batch).cast("long"))
        if batch % self.merge_every == 0:
            if batch:
                rows = rows.sparkSession.read.schema(rows.schema).parquet(*self._parts(batch - 1)).unionByName(rows)
            rows = self.merge(rows)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self._parts(batch)[-1])

    def start(self, stream: DataFrame, mode: str = "update", available_now: bool = True) -> StreamingQuery:
        """Follow ``stream``; with ``available_now``, stop once everything that is there has been read."""
        writer = stream.writeStream.outputMode(mode).foreachBatch(self.write).option(
            "checkpointLocation", self.checkpoint)
        trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
        return writer.trigger(**trigger).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows as of the last complete batch."""
        done = spark.read.text(f"{self.checkpoint}/commits").select(
            F.max(F.col("_metadata.file_name").cast("long"))).first()[0]
        return self.merge(spark.read.parquet(*self._parts(done))).drop("batch_id")
