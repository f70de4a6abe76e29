"""Views in their declared order, with the order made visible as a rank.

``rank`` is 1 plus the number of rows that sort strictly before a row, so
rows equal in every sort key share a rank (SQL ``rank()``).  A window with no
partition would move every row into one task; instead the rank is computed
the way Spark numbers rows in ``zipWithIndex``:

1. ``repartitionByRange`` + ``sortWithinPartitions`` give a global order spread
   over many tasks.  A hash of the whole row breaks ties, so rows that are equal
   in every sort key can be spread too.
2. ``mapInArrow`` ranks rows inside each partition in one ordered pass.  The
   result is checkpointed together with the partition's number, so later steps do
   not depend on how Spark arranges its tasks.
3. One small job gives each partition's row count and its first and last keys.
   From these (one row per partition) follow the rank at which each partition
   starts, and the rank of ties that began in an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapewire.functions.shipping import ship_package
from tapewire.plans.storage import checkpoint


def _same_as_previous(column: pa.Array, carried: pa.Array | None) -> np.ndarray:
    """Per row, whether the value equals the previous row's, NULL equal to NULL."""
    n = len(column)
    if carried is None:
        previous = pa.concat_arrays([pa.nulls(1, column.type), column.slice(0, n - 1)])
    else:
        previous = pa.concat_arrays([carried, column.slice(0, n - 1)])
    both_null = pc.and_(pc.is_null(column), pc.is_null(previous))
    equal = pc.fill_null(pc.equal(column, previous), False)
    same = pc.or_(both_null, equal).to_numpy(zero_copy_only=False).copy()
    if carried is None:
        same[0] = False
    return same


def _rank_within(keys: Sequence[str]):
    def rank(batches):
        seen = 0
        carried = None
        current_rank = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            same = np.ones(n, dtype=bool)
            for k in keys:
                col = batch.column(k)
                same &= _same_as_previous(col, None if carried is None else carried[k])
            index = np.arange(n)
            starts = np.maximum.accumulate(np.where(~same, index, -1))
            ranks = np.where(starts >= 0, seen + starts + 1, current_rank)
            current_rank = int(ranks[-1])
            seen += n
            carried = {k: batch.column(k).slice(n - 1, 1) for k in keys}
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(ranks, pa.int64())],
                names=list(batch.schema.names) + ["_rank"],
            )

    return rank


def ranked_in_order(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` plus ``rank`` by ``keys`` ascending, NULLs last, in rank order."""
    order = [*(F.asc_nulls_last(k) for k in keys), F.xxhash64(*df.columns)]
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning first samples its input with a job of its own; the
    # input is persisted so that sampling and shuffling evaluate it once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ordered.withColumn("_part", F.spark_partition_id())
    schema = StructType([*numbered.schema.fields, StructField("_rank", LongType(), False)])
    stored = checkpoint(numbered.mapInArrow(_rank_within(list(keys)), schema))
    source.unpersist()
    key = F.array(*(F.col(k).cast("string") for k in keys))
    ends = stored.groupBy("_part").agg(
        F.count("*").alias("rows"), F.max("_rank").alias("last_rank"), F.min_by(key, "_rank").alias("first"), F.max_by(key, "_rank").alias("last")
    )
    starts, seen, tied, previous = [], 0, 0, None
    for part in ends.orderBy("_part").collect():  # a row for each partition
        first = tied if part["first"] == previous else seen + 1
        starts.append((part["_part"], seen, first))
        tied = first if part["last_rank"] == 1 else seen + part["last_rank"]
        previous, seen = part["last"], seen + part["rows"]
    offsets = F.broadcast(spark.createDataFrame(starts, "_part int, _seen long, _first long"))
    rank = F.when(F.col("_rank") == 1, F.col("_first")).otherwise(F.col("_seen") + F.col("_rank"))
    return stored.join(offsets, "_part").select(*df.columns, rank.alias("rank"))
