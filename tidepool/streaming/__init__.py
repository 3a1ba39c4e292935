"""Structured Streaming jobs that survive stops, restarts and retried batches.

Stateful jobs run their per-batch logic in ``foreachBatch``.  State that must
outlive a batch -- a partition's stream time and offset high-water mark, a
device table, running window totals -- is a small table written per batch id
under the job's folder (see :mod:`tidepool.streaming.versions`).  A retried
batch rebuilds its version from the versions before it, so re-running a batch
changes nothing; outputs are written per batch id with overwrite, so each
record reaches the output exactly once.
"""
