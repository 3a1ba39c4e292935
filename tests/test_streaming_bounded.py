from tidepool.session import run_dir
from tidepool.sources.logs import read_table
from tidepool.streaming.bounded import first_records
from tidepool.streaming.replay import Replay, offset_slices, run_stream


def test_bounded_stream_stops_after_its_first_records(spark, sf_small):
    work = run_dir(spark, "bounded-test")
    sliced = offset_slices(read_table(spark, sf_small, "sensor_readings"), 4)
    replay = Replay(sliced, f"{work}/replay")
    for number in range(4):
        replay.publish(number)
    got = first_records(spark, replay.stream(), 100, work)
    assert got.count() == 100
    assert got.join(sliced, ["log_partition", "log_offset"], "left_anti").count() == 0


def test_live_streams_go_on_where_they_stopped(spark, sf_small):
    work, seen = run_dir(spark, "live-test"), []
    log = read_table(spark, sf_small, "sensor_readings")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions would become one file
    try:
        replay = Replay(offset_slices(log, 3), f"{work}/source")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for number in range(3):
        replay.publish(number)
        assert len(spark.read.parquet(f"{work}/source/published/slice={number:05d}").inputFiles()) > 1
        run_stream([replay.stream()], lambda batch, _: seen.append(batch.count()), f"{work}/query", 1)
    assert len(seen) == 3 and sum(seen) == log.count()
