"""tidepool: keyed event-log analytics on Apache Spark.

Operators are plain ``DataFrame -> DataFrame`` functions over landed log tables
(an envelope of log_partition, log_offset, record_ts and record_key plus a typed
payload).  Jobs in :mod:`tidepool.plans` compose them into the batch reports and
:mod:`tidepool.streaming` runs the same logic as restartable Structured
Streaming queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
