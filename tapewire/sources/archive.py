"""Stored instrument reports of an older system, rows kept as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire.sources.topic import spread

ARCHIVE_DDL = (
    "src_partition int, src_offset bigint, ds bigint, instance string, market_type string, "
    "event_time bigint, log_time bigint, columns array<string>, rows array<string>"
)


def read_instrument_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived reports: one row per report, each instrument row a JSON object."""
    return spread(spark.read.schema(ARCHIVE_DDL).parquet(path))
