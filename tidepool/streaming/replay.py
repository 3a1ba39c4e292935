"""Feed logs to the stream jobs: live ones as they come, stored ones as a replay.

A replay cuts the log into ordered slices, one for each micro-batch.  Slices
follow log order within each partition (offset ranges) or record time (shared
time cuts, so two logs replayed together stay aligned).  Re-delivered copies
are placed one slice after their original, as a restart would deliver them.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import make_folder, move_folder

POSITION = ["log_partition", "log_offset"]


def offset_slices(log: DataFrame, batches: int) -> DataFrame:
    """Add ``_slice``: offset ranges per log partition, copies one slice later."""
    ends = log.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("_end"))
    sliced = log.join(F.broadcast(ends), "log_partition").withColumn(
        "_slice", F.floor(F.col("log_offset") * batches / F.col("_end")).cast("int")).drop("_end")
    nth = F.row_number().over(Window.partitionBy(*POSITION).orderBy(F.lit(1)))
    return sliced.withColumn("_slice", F.when(nth > 1, F.least(F.col("_slice") + 1, F.lit(batches - 1)))
                             .otherwise(F.col("_slice")))


def time_slices(log: DataFrame, batches: int, bounds: tuple[int, int], ts_col: str = "record_ts") -> DataFrame:
    """Add ``_slice``: equal record-time ranges over ``bounds`` (epoch ms, inclusive)."""
    lo, hi = bounds
    width = F.lit(max(hi - lo + 1, 1))
    return log.withColumn("_slice", F.floor((F.unix_millis(ts_col) - F.lit(lo)) * batches / width).cast("int"))


class Replay:
    """A stored log as a stream, one slice per micro-batch.

    All slices are written at once, each by many tasks into many files, and
    then moved one by one to where the stream looks for new files.
    """

    def __init__(self, sliced: DataFrame, folder: str):
        self.spark, self.folder = sliced.sparkSession, folder.rstrip("/")
        self.schema = sliced.drop("_slice").schema
        sliced.write.partitionBy("_slice").parquet(f"{self.folder}/staged")

    def publish(self, number: int) -> None:
        """Make a slice visible to the stream."""
        move_folder(self.spark, f"{self.folder}/staged/_slice={number}", f"{self.folder}/published/slice={number:05d}")

    def stream(self) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/published")
        return self.spark.readStream.schema(self.schema).parquet(f"{self.folder}/published/*").select(*self.schema.fieldNames())


def run_stream(logs: list[DataFrame], each: Callable[[DataFrame, int], None], work: str, batches: int,
               slices: Callable[[DataFrame, int], DataFrame] = offset_slices,
               prepare: Callable[..., DataFrame] = lambda log: log, mode: str = "append") -> None:
    """Feed logs to ``each(batch, batch_id)``, going on from the checkpoint under ``work``.

    Live logs (streaming DataFrames) are read until their sources have nothing new; calling again with
    the same ``work`` goes on with what has come since.  Stored logs are replayed in ``batches`` slices, and
    the query stops and restarts after each of them.  ``prepare`` turns the streams into the one to process.
    """
    def run(streams: list[DataFrame]) -> None:
        query = (prepare(*streams).writeStream.outputMode(mode).foreachBatch(each)
                 .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    if all(log.isStreaming for log in logs):
        run(logs)
        return
    replays = [Replay(slices(log, batches), f"{work}/replay-{k}") for k, log in enumerate(logs)]
    for number in range(batches):
        for replay in replays:
            replay.publish(number)
        run([replay.stream() for replay in replays])
