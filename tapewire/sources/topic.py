"""The message topic as a raw table of undecoded bytes.

Every reader here yields the same raw shape, so the decoders and views work on
a live Kafka topic, on a replay of stored topic segments, and on batch reads
alike:

    src_partition int, src_offset bigint, key binary, value binary, broker_ts timestamp

``src_partition`` and ``src_offset`` (rather than Kafka's ``partition`` and
``offset``) keep the source position apart from the trade payload's own
``offset`` and ``value`` fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

RAW_SCHEMA = StructType(
    [
        StructField("src_partition", IntegerType(), False),
        StructField("src_offset", LongType(), False),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("broker_ts", TimestampType(), False),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA]


# Topic bytes that a micro-batch reads at most, unless a single file is larger.
BATCH_BYTES = 64 << 30
# Session setting: tasks over which batch scans are dealt out before decoding.
SCAN_PARTITIONS_CONF = "tapewire.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out by source position over as many tasks as the session asks for.

    Parquet splits only at row-group boundaries, so a large file written as one
    row group is decoded by one task.  For such inputs set
    ``tapewire.scan.partitions``; it shuffles the payloads once.  Unset, as by
    default, the scan's own splits are used.
    """
    tasks = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(tasks), "src_partition", "src_offset") if tasks else df


def read_topic(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Batch read of stored raw topic rows (Parquet files or folders)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spread(spark.read.schema(RAW_SCHEMA).parquet(*paths).select(*RAW_COLUMNS))


def read_topic_stream(
    spark: SparkSession, base_dir: str, segments: Sequence[str], bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Streaming read of stored topic segments under ``base_dir``.

    ``segments`` are file or folder names (globs allowed) below ``base_dir``.
    The file source records every file it has consumed in the query's
    checkpoint, so restarting with more segments listed reads only the new
    ones: a restart continues the topic without reading a row twice.
    ``bytes_per_batch`` bounds a micro-batch, so that a backlog is worked off in
    steps; each step takes one file at least.
    """
    # Always a glob, so a single segment file is matched below base_dir rather
    # than read as the stream's root folder.
    pattern = "{" + ",".join(segments) + "}"
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("basePath", base_dir)
        .parquet(f"{base_dir.rstrip('/')}/{pattern}")
        .select(*RAW_COLUMNS)
    )


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    client_options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
    source_options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic from the earliest offset.

    ``client_options`` are Kafka client settings such as
    ``security.protocol``, ``sasl.mechanism`` or ``sasl.jaas.config``; they
    are passed through with Spark's ``kafka.`` prefix.  Credentials always come
    from the caller.  ``min_partitions`` lets Spark split a topic partition's
    offset range over several tasks, so decoding is not capped by the topic's
    partition count.  ``source_options`` are Spark's own options for the source,
    such as ``maxOffsetsPerTrigger``, which bounds a micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    for k, v in (client_options or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts | dict(source_options or {})


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows to the raw topic shape."""
    return df.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("key"),
        F.col("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Live topic from Kafka (needs the spark-sql-kafka package on the classpath)."""
    return from_kafka_records(spark.readStream.format("kafka").options(**dict(options)).load())


def read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Batch read of a Kafka topic, earliest to latest offsets."""
    return from_kafka_records(spark.read.format("kafka").options(**dict(options)).load())
