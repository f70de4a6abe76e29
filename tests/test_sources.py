"""Source readers: raw schema, Kafka options, stream replay across a restart."""

from tapewire.plans import jobs
from tapewire.sources.topic import RAW_COLUMNS, SCAN_PARTITIONS_CONF, kafka_options, read_topic, read_topic_stream


def test_kafka_options_come_from_the_caller():
    # Made-up broker and credentials for the test.
    opts = kafka_options("broker:9092", "telemetry", {"security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "PLAIN"}, 64)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "telemetry",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "minPartitions": "64",
    }


def test_batch_read_keeps_raw_columns(spark, odd_dir):
    df = read_topic(spark, f"{odd_dir}/{jobs.TOPIC_TABLE}")
    assert df.columns == RAW_COLUMNS
    assert df.rdd.getNumPartitions() == 1
    spark.conf.set(SCAN_PARTITIONS_CONF, "5")
    try:
        assert read_topic(spark, f"{odd_dir}/{jobs.TOPIC_TABLE}").rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(SCAN_PARTITIONS_CONF)


def test_stream_restart_reads_only_new_segments(spark, odd_dir, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    counts = []
    for segments in ([jobs.TOPIC_TABLE], [jobs.TOPIC_TABLE, jobs.REPLAY_TABLE], [jobs.TOPIC_TABLE, jobs.REPLAY_TABLE]):
        stream = read_topic_stream(spark, odd_dir, segments)
        q = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        q.awaitTermination()
        counts.append(spark.read.parquet(out).count())
    first = spark.read.parquet(f"{odd_dir}/{jobs.TOPIC_TABLE}").count()
    replay = spark.read.parquet(f"{odd_dir}/{jobs.REPLAY_TABLE}").count()
    assert counts == [first, first + replay, first + replay]


def test_spark_options_reach_the_kafka_source():
    opts = kafka_options("b:1", "t", {"security.protocol": "SSL"}, source_options={"maxOffsetsPerTrigger": "1000"})
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["kafka.security.protocol"] == "SSL"


def test_backlog_runs_in_bounded_batches(spark, odd_dir, tmp_path):
    segments = [jobs.TOPIC_TABLE, jobs.REPLAY_TABLE]
    stream = read_topic_stream(spark, odd_dir, segments, bytes_per_batch=1)
    query = (
        stream.writeStream.format("parquet").option("path", str(tmp_path / "t"))
        .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 2
    both = read_topic(spark, [f"{odd_dir}/{s}" for s in segments])
    assert spark.read.parquet(str(tmp_path / "t")).count() == both.count()
