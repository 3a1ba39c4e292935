import random

from tidepool.streaming.positions import PARTITION_STATE, advance, fresh_records


def test_records_out_of_order_are_taken_once(spark):
    """Made-up deliveries of three partitions: out of order, repeated, and with gaps that never fill."""
    rng = random.Random(6)
    positions = [(p, o) for p in range(3) for o in range(200) if o % 41]
    state, taken = spark.createDataFrame([], PARTITION_STATE), []
    left = positions[:]
    rng.shuffle(left)
    for size in (150, 200, len(left)):
        now, left = left[:size], left[size:]
        now += rng.choices([*taken, *now], k=60)
        batch = spark.createDataFrame(now, "log_partition int, log_offset bigint").selectExpr("*", "timestamp_seconds(log_offset) AS record_ts")
        fresh = fresh_records(batch, state)
        taken += [tuple(r) for r in fresh.select("log_partition", "log_offset").collect()]
        state = spark.createDataFrame(advance(state, fresh).select("log_partition", "seen", "stream_ms").collect(), PARTITION_STATE)
    assert sorted(taken) == positions
    # Offsets 0, 41, 82, 123 and 164 are missing, so five ranges are left of each partition.
    assert [[tuple(r) for r in row.seen] for row in state.orderBy("log_partition").collect()] == [[(1, 40), (42, 81), (83, 122), (124, 163), (165, 199)]] * 3
    assert {row.stream_ms for row in state.collect()} == {199_000}
