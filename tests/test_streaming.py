"""Streaming views against the batch jobs over every delivered row."""

import datetime as dt
import re

import pytest
from brute_force import assert_same_rows
from pyspark.sql import functions as F
from topic_builder import T0, Topic, key, snapshot

from tapewire.operators import metrics, moving_avg
from tapewire.plans import jobs, streams
from tapewire.sources.topic import read_topic, read_topic_stream
from tapewire.streaming.windowed import ROCKSDB_STATE, maintain_windowed_view, read_windowed_view


def both_deliveries(spark, folder):
    return read_topic(spark, [f"{folder}/{jobs.TOPIC_TABLE}", f"{folder}/{jobs.REPLAY_TABLE}"])


def same(actual_df, expected_df):
    assert_same_rows([r.asDict() for r in actual_df.collect()], [r.asDict() for r in expected_df.collect()], expected_df.columns)


def test_ingest_keeps_every_delivered_row(spark, odd_dir):
    same(streams.ingest_topic(spark, odd_dir), both_deliveries(spark, odd_dir))


def test_materialized_snapshots(spark, odd_dir):
    same(streams.materialize_snapshots(spark, odd_dir), jobs.snapshot_records(both_deliveries(spark, odd_dir)))


def test_materialized_trades(spark, odd_dir):
    same(streams.materialize_trades(spark, odd_dir), jobs.trade_records(both_deliveries(spark, odd_dir)))


def test_materialized_instruments(spark, odd_dir):
    from tapewire.operators import decode

    stored = decode.parse_instrument_rows(streams.materialize_instruments(spark, odd_dir))
    batch = decode.parse_instrument_rows(decode.instrument_rows_as_json(jobs.instrument_records(both_deliveries(spark, odd_dir))))
    same(stored, batch)


@pytest.mark.parametrize(
    "job, view",
    [
        (streams.snapshot_view_stream, jobs.snapshot_view_of),
        (streams.trade_view_stream, jobs.trade_view_of),
        (streams.position_view_stream, jobs.position_view_of),
    ],
    ids=["snapshot", "trade", "position"],
)
def test_view_streams_equal_batch(spark, odd_dir, job, view):
    stored = job(spark, odd_dir)
    assert "event_date" not in stored.columns
    same(stored, view(both_deliveries(spark, odd_dir)))


@pytest.mark.parametrize(
    "job, metric, view",
    [
        (streams.cash_1min_stream, metrics.cash_1min, jobs.snapshot_view_of),
        (streams.pnl_1min_stream, metrics.pnl_1min, jobs.snapshot_view_of),
        (streams.traded_value_15min_stream, metrics.traded_value_15min, jobs.trade_view_of),
        (streams.traded_value_30min_stream, metrics.traded_value_30min, jobs.trade_view_of),
        (streams.market_value_1min_stream, metrics.market_value_1min, jobs.position_view_of),
        (streams.traded_value_by_direction_stream, metrics.traded_value_by_direction, jobs.trade_view_of),
        (streams.position_1min_stream, metrics.position_1min, jobs.position_view_of),
    ],
    ids=["cash", "pnl", "traded15", "traded30", "market_value", "direction", "position"],
)
def test_windowed_stream_equals_batch(spark, odd_dir, job, metric, view):
    same(job(spark, odd_dir), metric(view(both_deliveries(spark, odd_dir))))


def test_watermarked_stream_leaves_out_rows_that_come_too_late(spark, odd_dir):
    """After the first delivery, rows count only in windows that end after its latest event time less ten minutes."""
    first, replay = (jobs.snapshot_view_of(read_topic(spark, f"{odd_dir}/{t}")) for t in (jobs.TOPIC_TABLE, jobs.REPLAY_TABLE))
    closed = first.agg(F.max("event_time") - F.expr("interval 10 minutes")).first()[0]
    in_time = replay.where(F.date_trunc("minute", "event_time") + F.expr("interval 1 minute") > F.lit(closed))
    assert 0 < in_time.count() < replay.where("event_time is not null").count()
    same(streams.cash_1min_watermarked(spark, odd_dir), metrics.cash_1min(first.union(in_time)))


def test_each_delivery_logs_its_micro_batches(spark, odd_dir, caplog):
    """Both deliveries report their batches, every delivered row, and the windows kept in state."""
    import logging

    with caplog.at_level(logging.INFO, logger=streams.__name__):
        stored = streams.traded_value_15min_stream(spark, odd_dir)
    runs = {r.delivery: r.progress for r in caplog.records if getattr(r, "job", None) == "traded_value_15min_stream"}
    assert set(runs) == {"first", "after_restart"}
    first_rows = spark.read.parquet(f"{odd_dir}/{jobs.TOPIC_TABLE}").count()
    replay_rows = spark.read.parquet(f"{odd_dir}/{jobs.REPLAY_TABLE}").count()
    assert runs["first"]["input_rows"] == first_rows
    assert runs["after_restart"]["input_rows"] == replay_rows
    for progress in runs.values():
        assert progress["batches"] == len(progress["batch_ms"]) >= 1
    # No watermark: every window ever seen stays in state, one row per stored window.
    assert runs["after_restart"]["state_rows_total"] == stored.count()


def test_cash_ratio_stream(spark, odd_dir):
    same(streams.cash_ratio_stream(spark, odd_dir), metrics.cash_ratio(metrics.cash_1min(jobs.snapshot_view_of(both_deliveries(spark, odd_dir)))))


def test_moving_avg_stream_equals_batch(spark, odd_dir):
    batch = moving_avg.market_value_moving_avg(jobs.snapshot_view_of(both_deliveries(spark, odd_dir)))
    same(streams.market_value_moving_avg_stream(spark, odd_dir), batch)


def write_segment(spark, folder, name, topic):
    topic.frame(spark).coalesce(1).write.parquet(f"{folder}/{name}")


def run_segments(spark, folder, segments_per_run, start):
    checkpoint = f"{folder}/checkpoint"
    for segments in segments_per_run:
        start(read_topic_stream(spark, folder, segments), checkpoint).awaitTermination()


def test_late_row_revises_its_window_across_a_restart(spark, tmp_path):
    folder = str(tmp_path)
    first = Topic()
    first.add(key("account_snapshot"), snapshot(instance="a", event_time=T0, cash=1, total_value=1))
    first.add(key("account_snapshot"), snapshot(instance="a", event_time=T0 + 6_000_000, cash=2, total_value=1))
    late = Topic()
    late.next_offset = {0: 2}
    late.add(key("account_snapshot"), snapshot(instance="a", event_time=T0 + 1000, cash=10, total_value=1))
    write_segment(spark, folder, "seg-0", first)
    write_segment(spark, folder, "seg-1", late)

    def summed(view):
        return metrics.tumbling(view, "1 minute", ["instance"], [metrics.F.sum("cash").alias("cash")])

    def run(table, watermark):
        def start(raw, checkpoint):
            return maintain_windowed_view(jobs.snapshot_view_of(raw), summed, table, checkpoint + table[-3:],
                                          {"availableNow": True}, watermark)
        run_segments(spark, folder, [["seg-0"], ["seg-0", "seg-1"]], start)
        return {r.time: r.cash for r in read_windowed_view(spark, table, ["time", "instance"], ["time", "instance", "cash"]).collect()}

    t0 = dt.datetime(2024, 1, 1)
    open_state = run(f"{folder}/no_wm", None)
    assert open_state[t0] == 11.0
    assert open_state[t0 + dt.timedelta(seconds=6000)] == 2.0
    bounded = run(f"{folder}/w1m", "1 minute")
    assert bounded[t0] == 1.0


def test_restart_without_new_data_changes_nothing(spark, tmp_path):
    folder = str(tmp_path)
    t = Topic().add(key("account_snapshot"), snapshot(instance="a", event_time=T0, cash=4, total_value=2))
    write_segment(spark, folder, "seg-0", t)
    table = f"{folder}/table"

    def start(raw, checkpoint):
        return maintain_windowed_view(jobs.snapshot_view_of(raw), metrics.cash_1min, table, checkpoint, {"availableNow": True})

    run_segments(spark, folder, [["seg-0"], ["seg-0"], ["seg-0"]], start)
    got = read_windowed_view(spark, table, ["time", "instance", "market_type"], ["cash", "total_value"]).collect()
    assert [(r.cash, r.total_value) for r in got] == [(4.0, 2.0)]


def test_state_is_kept_in_rocksdb_and_the_session_unchanged(spark, tmp_path):
    write_segment(spark, str(tmp_path), "seg-0", Topic().add(key("account_snapshot"), snapshot(instance="a", event_time=T0)))
    before = {name: spark.conf.get(name, None) for name in ROCKSDB_STATE}
    view = jobs.snapshot_view_of(read_topic_stream(spark, str(tmp_path), ["seg-0"]))
    query = maintain_windowed_view(view, metrics.cash_1min, f"{tmp_path}/table", f"{tmp_path}/checkpoint", {"availableNow": True})
    assert {name: spark.conf.get(name, None) for name in ROCKSDB_STATE} == before
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress.stateOperators[0].customMetrics)


def test_moving_avg_stream_across_days_with_sparse_instances(spark, tmp_path):
    """Made-up snapshots over four days, delivered in three segments, the last one late."""
    from tapewire.streaming.moving_avg import maintain_moving_avg, read_moving_avg

    folder = str(tmp_path)
    day_ms = 86_400_000
    segments = [Topic(), Topic(), Topic()]
    offsets = {}

    def add(segment, instance, ms, value):
        part = {"dense": 0, "sparse": 1, "new": 2}[instance]
        offsets[part] = offsets.get(part, 0) + 1
        segment.next_offset = {part: offsets[part]}
        segment.add(key("account_snapshot"), snapshot(instance=instance, event_time=T0 + ms, market_value=value), partition=part)

    for day in range(4):
        for i in range(40):
            add(segments[0 if day < 2 else 1], "dense", day * day_ms + i * 60_000, float(day * 100 + i))
        add(segments[0 if day < 2 else 1], "sparse", day * day_ms + 5, float(day))
    for i in range(5):
        add(segments[2], "dense", 1 * day_ms + i * 60_000 + 1, -1.0 * i)  # late rows inside day 1
    add(segments[2], "sparse", 2 * day_ms + 7, 99.0)  # late row for a sparse instance
    add(segments[2], "new", 3 * day_ms, 5.0)
    all_rows = []
    for n, seg in enumerate(segments):
        write_segment(spark, folder, f"seg-{n}", seg)
        all_rows += seg.rows

    base = f"{folder}/mavg"

    def start(raw, checkpoint):
        return maintain_moving_avg(jobs.snapshot_view_of(raw), base, checkpoint, {"availableNow": True})

    run_segments(spark, folder, [["seg-0"], ["seg-0", "seg-1"], ["seg-0", "seg-1", "seg-2"]], start)
    from tapewire.sources.topic import RAW_SCHEMA

    batch = moving_avg.market_value_moving_avg(jobs.snapshot_view_of(spark.createDataFrame(all_rows, RAW_SCHEMA)))
    same(read_moving_avg(spark, base), batch)


def test_a_wrong_event_time_opens_only_the_nearest_days(spark, tmp_path):
    """Made-up snapshots of 20 a day for five days, then one with event time 0."""
    from tapewire.streaming.moving_avg import count_days, near_rows, read_moving_avg, revised_rows, store_points
    from tapewire.streaming.upserts import write_batch

    day = 86_400_000
    good, bad = Topic(), Topic()
    for i in range(100):
        good.add(key("account_snapshot"), snapshot(instance="a", event_time=T0 + i // 20 * day + i % 20 * 1000, market_value=i))
    bad.next_offset = {0: 100}
    bad.add(key("account_snapshot"), snapshot(instance="a", event_time=0, market_value=7))
    for batch_id, topic in [(0, good), (1, bad), (1, bad)]:  # the second batch is retried
        points = moving_avg.snapshot_points(jobs.snapshot_view_of(topic.frame(spark)))
        store_points(points, str(tmp_path), batch_id)
        day_counts = count_days(points, str(tmp_path), batch_id)
        revised = revised_rows(spark, str(tmp_path), batch_id, day_counts)
        write_batch(revised, f"{tmp_path}/table", batch_id)
    plan = near_rows(spark, str(tmp_path), batch_id, day_counts)._jdf.queryExecution().executedPlan().toString()
    opened = re.findall(r"PartitionFilters: \[[^\]]*event_day#\d+L? IN \(([^)]*)\)", plan)
    assert opened and all(set(days.split(",")) == {"0", str(T0 // day)} for days in opened)
    assert revised.count() == 16
    good.rows += bad.rows
    same(read_moving_avg(spark, str(tmp_path)), moving_avg.market_value_moving_avg(jobs.snapshot_view_of(good.frame(spark))))


def test_chosen_buckets_match_their_definition(spark):
    """Random bucket counts: emit and context sets against a brute-force statement."""
    import random

    from tapewire.streaming.moving_avg import _chosen_buckets

    rng = random.Random(5)
    rows, layout = [], {}
    for instance in ["a", "b", "c"]:
        buckets = sorted(rng.sample(range(200), 60))
        layout[instance] = []
        for b in buckets:
            count = rng.choice([1, 1, 2, 3, 7, 14, 15, 16])
            new = rng.random() < 0.08
            layout[instance].append((b, count, new))
            rows += [(instance, b, 9 if (new and i == 0) else 1) for i in range(count)]
    df = spark.createDataFrame(rows, "instance string, _bucket long, batch_id int")
    got = {(r.instance, r._bucket): r._emit for r in _chosen_buckets(df, 9, 15).collect()}
    expected = {}
    for instance, buckets in layout.items():
        def between(i, k, buckets=buckets):
            return sum(c for _, c, _ in buckets[i + 1:k])

        for j, (b, _, new_j) in enumerate(buckets):
            emit = new_j or any(buckets[i][2] and between(i, j) < 15 for i in range(j))
            context = any(buckets[k][2] and between(j, k) < 15 for k in range(j + 1, len(buckets)))
            if emit or context:
                expected[(instance, b)] = emit
    assert got == expected
