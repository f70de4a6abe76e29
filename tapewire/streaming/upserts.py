"""Tables whose rows are replaced, on plain Parquet, written by ``foreachBatch``.

A stored view whose rows change (a window revised by a late row) is a Parquet
table partitioned by micro-batch: ``batch_id=N`` holds the rows that batch N
changed.  Writing a batch overwrites its own partition only, so a retried batch
replaces its earlier attempt.  Readers take, for every key, the row of the highest
batch; no row needs deleting because a key, once present, stays present.  Where a
late row must not replace a newer one, ``newest_by`` names the columns that decide.

Reads grow with the number of batches.  ``compact`` is a batch job that copies what
is current to a new table, from which the stream then goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
# Batch that holds what a table begins with; the stream's own batches count from 0.
FIRST = -1


def _partition(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store one micro-batch's changed rows, replacing any earlier attempt of it."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(_partition(table, batch_id))


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Let an empty table stand at ``table``, unless there is one."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(_partition(table, FIRST))


def read_batches(spark: SparkSession, table: str, schema: str | None = None, before: int | None = None) -> DataFrame:
    """All stored rows with their ``batch_id``, or those of the batches before ``before``.

    ``schema`` (partition columns included) is needed where no batch may have left a file.
    """
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(table)
    return rows if before is None else rows.where(F.col(BATCH_COLUMN) < before)


def latest(rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str] = (BATCH_COLUMN,)) -> DataFrame:
    """Per key, the version with the highest ``newest_by``: by default, of the highest batch id.

    Keys compare exactly, NULL equal to NULL, as grouping does.
    """
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*newest_by)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.`{v}`").alias(v) for v in values])


def read_upserted(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    newest_by: Sequence[str] = (BATCH_COLUMN,),
    before: int | None = None,
) -> DataFrame:
    """The latest stored version of each key, now or before batch ``before``."""
    return latest(read_batches(spark, table, before=before), keys, newest_by).drop(BATCH_COLUMN)


def compact(spark: SparkSession, table: str, target: str, keys: Sequence[str], newest_by: Sequence[str] = (BATCH_COLUMN,)) -> None:
    """Begin a new table at ``target`` with the latest version of each key in ``table``, which stays as it is.

    Stop the stream before, then start it with its checkpoint and the new table.
    A batch that it has to repeat replaces its rows as usual.
    """
    read_upserted(spark, table, keys, newest_by).write.parquet(_partition(target, FIRST))


def upsert_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's changed rows in ``table``."""
    return lambda batch, batch_id: write_batch(batch, table, batch_id)
