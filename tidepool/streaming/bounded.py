"""Bounded reads of a stream: stop after the first ``n`` records.

Update-mode and ``foreachBatch`` queries reject ``limit``, so the bound is kept
by the sink: each micro-batch writes at most the records still missing, in
log order, and the query is stopped once ``n`` have been written.  The count
so far is read back from the written batches (at most ``n`` rows), so a
restarted query keeps the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.streaming.versions import BatchOutput


def first_records(spark: SparkSession, stream: DataFrame, n: int, work: str,
                  order: tuple[str, ...] = ("log_partition", "log_offset")) -> DataFrame:
    """Run ``stream`` until ``n`` records are written; returns them."""
    output = BatchOutput(spark, f"{work}/first")
    schema = stream.schema

    def written() -> int:
        return output.read(schema).count() if output.paths() else 0

    def each(batch: DataFrame, batch_id: int) -> None:
        missing = n - written()
        if missing > 0:
            output.write(batch_id, batch.orderBy(*order).limit(missing))

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(processingTime="1 second").start())
    try:
        while query.isActive and written() < n:
            query.awaitTermination(2)
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            if not query.status["isDataAvailable"] and not query.status["isTriggerActive"]:
                break
    finally:
        query.stop()
    return output.read(schema)
