"""Where jobs keep their tables, checkpoints and stream state.

Everything lives under one shared folder read from the session:

1. ``tapewire.warehouse.dir`` if the session sets it, else
2. ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder), with a
   ``tapewire`` subfolder.

Only a local-mode session (tests, a laptop) with neither setting gets a fresh
private temporary folder; on a cluster a missing setting is an error, because
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "tapewire.warehouse.dir"
# Partition column of row-level tables: the UTC date of the row's event time.
DATE_PARTITION = "event_date"
SECONDS_PER_DAY = 86400
_local_roots: dict[int, str] = {}


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if shared:
        return _join(shared, "tapewire")
    if spark.sparkContext.master.startswith("local"):
        key = id(spark.sparkContext)
        if key not in _local_roots:
            _local_roots[key] = tempfile.mkdtemp(prefix="tapewire-")
        return _local_roots[key]
    raise RuntimeError(
        f"Set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder for tables and checkpoints"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder under the warehouse if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_join(warehouse_root(spark), "rdd-checkpoints"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable (shared-storage) checkpoint: materializes ``df`` and cuts its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``; earlier runs are left as they are."""
    path = _join(warehouse_root(spark), name, f"run-{uuid.uuid4().hex[:12]}")
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # A partitioned table without rows has no file to read the schema from.
    stored = StructType([f for f in df.schema if f.name not in (partition_by or [])])
    return df.sparkSession.read.schema(stored).parquet(path)


def utc_date(time: str) -> Column:
    """UTC calendar date of timestamp column ``time``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def store(spark: SparkSession, df: DataFrame, name: str, date_of: str | None = None) -> DataFrame:
    """Write ``df`` as job ``name``'s table in a fresh run folder; return the stored table.

    With ``date_of`` (a timestamp column) the table is partitioned by that
    column's UTC date (``event_date=YYYY-MM-DD`` folders; NULL times go to
    Spark's default partition), so a reader of some days opens only their
    folders.  Each write task sorts its own rows by date; nothing is shuffled.
    The returned table leaves the partition column out, keeping ``df``'s columns.
    """
    path = _join(run_dir(spark, name), "table")
    if date_of is None:
        return write_table(df, path)
    dated = df.withColumn(DATE_PARTITION, utc_date(date_of))
    return write_table(dated, path, [DATE_PARTITION]).select(*df.columns)
