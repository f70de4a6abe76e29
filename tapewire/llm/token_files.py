"""Finding the documents in flat token files that have no index.

Such a file is one long run of token ids in which an end token closes each
document.  It is read in blocks that know nothing of documents.  Each block finds
its own end tokens; a prefix scan over the blocks' summaries then tells each
block how many documents ended before it and where its first one began.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.llm.tokens import token_ids
from tapewire.plans.storage import checkpoint

BLOCK_TOKENS = 1 << 18
# Bytes of token files that a task reads, one block at a time.
TASK_BYTES = 128 << 20
# Blocks of one file whose summaries are scanned together.
STRIDE = 4096


def token_stream(docs: DataFrame, tokenizer: str, end_id: int, text_column: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Texts as flat token files: ``file, block, start, ids``.

    Each partition of ``docs`` makes one file, cut into blocks of ``block_tokens``
    ids (little-endian, 32 bits) wherever they fall; ``start`` is the number of
    ids before the block.  NULL texts consist of the end token only.
    """
    ship_package(docs.sparkSession)
    end, size = end_id.to_bytes(4, "little"), 4 * block_tokens

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, buffer = TaskContext.get().partitionId(), 0, bytearray()

        def row(data: bytes) -> pa.RecordBatch:
            columns = [pa.array([x], t) for x, t in ((file, pa.int64()), (block, pa.int64()), (block * block_tokens, pa.int64()), (data, pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, names=["file", "block", "start", "ids"])

        for batch in batches:
            for text in batch.column(0):
                buffer += token_ids(text.as_py(), tokenizer) + end
                while len(buffer) >= size:
                    yield row(bytes(buffer[:size]))
                    del buffer[:size]
                    block += 1
        if buffer:
            yield row(bytes(buffer))

    text = docs.select(F.col(text_column).cast("binary").alias("text"))
    return text.mapInArrow(write, "file long, block long, start long, ids binary")


def read_token_files(spark: SparkSession, path: str, id_bytes: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The token files in ``path`` (a file, folder or pattern) as ``file, block, start, ids``, ready for ``find_documents``.

    The files hold little-endian ids of ``id_bytes`` (2 or 4) and nothing else;
    ``ids`` has 32 bits each.  Files are only listed at first.  Each task then opens
    them by ``pyarrow.fs`` and reads its own blocks, so a file may be of any size.
    An empty file has no blocks; one that ends within an id raises an error.
    """
    ship_package(spark)
    size = id_bytes * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    tasks = -(-(files.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    last = F.floor((F.col("length") - 1) / size)
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")).repartition(tasks, "file", "block")

    def ids(names: pa.Array, numbers: pa.Array) -> pa.Array:
        read = []
        for name, number in zip(names.to_pylist(), numbers.to_pylist()):
            system, place = fs.FileSystem.from_uri(quote(name, safe=":/@"))
            with system.open_input_file(place) as file:
                data = file.read_at(size, number * size)
            if len(data) % id_bytes:
                raise ValueError(f"{name} ends within an id of {id_bytes} bytes")
            read.append(np.frombuffer(data, f"<u{id_bytes}").astype("<u4").tobytes())
        return pa.array(read, pa.binary())

    return blocks.select("file", "block", (F.col("block") * block_tokens).alias("start"), F.arrow_udf(ids, "binary")("file", "block").alias("ids"))


def find_documents(blocks: DataFrame, end_id: int) -> DataFrame:
    """``file, document, start, length`` for each document in ``blocks(file, block, start, ids)``.

    ``document`` counts from 0 in each file; ``start`` is the number of ids before
    the document and ``length`` includes the end token.  Ids after a file's last
    end token are a document without an end, whose ``closed`` is false.  NULL or
    empty blocks hold nothing.  Each block must occur once.
    """
    ship_package(blocks.sparkSession)

    def ends(data: pa.Array) -> pa.Array:
        found = (np.flatnonzero(np.frombuffer(b.as_py() or b"", "<u4") == end_id) for b in data)
        return pa.array(list(found), pa.list_(pa.int64()))

    found = F.arrow_udf(ends, "array<long>")("ids")
    size = F.floor(F.coalesce(F.octet_length("ids"), F.lit(0)) / 4)
    summaries = checkpoint(
        blocks.select("file", "block", "start", size.alias("size"), found.alias("ends"))
        .withColumn("stop", F.col("start") + F.try_element_at("ends", F.lit(-1)) + 1)
        .withColumn("stride", F.floor(F.col("block") / STRIDE))
    )

    def scanned(rows: DataFrame, within: list[str], order: str) -> DataFrame:
        """Documents ended, and the last end, in all earlier rows."""
        before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("earlier", F.coalesce(F.sum("closed").over(before), F.lit(0))).withColumn(
            "began", F.coalesce(F.max("stop").over(before), F.lit(0))
        )

    counted = summaries.withColumn("closed", F.size("ends"))
    strides = counted.groupBy("file", "stride").agg(F.sum("closed").alias("closed"), F.max("stop").alias("stop"))
    before_stride = checkpoint(
        scanned(strides, ["file"], "stride").select(
            F.col("file").alias("f"), F.col("stride").alias("s"), F.col("earlier").alias("more"), F.col("began").alias("since")
        )
    )
    stitched = (
        scanned(counted, ["file", "stride"], "block")
        .join(before_stride, (F.col("file") == F.col("f")) & (F.col("stride") == F.col("s")))
        .withColumn("earlier", F.col("earlier") + F.col("more"))
        .withColumn("began", F.greatest("began", "since"))
    )
    stops = stitched.select("file", "earlier", "began", "start", "ends", F.posexplode("ends").alias("nth", "at"))
    from_here = F.when(F.col("nth") == 0, F.col("began")).otherwise(F.col("start") + F.col("ends")[F.col("nth") - 1] + 1)
    whole = stops.select(
        "file",
        (F.col("earlier") + F.col("nth")).alias("document"),
        from_here.alias("start"),
        (F.col("start") + F.col("at") + 1 - from_here).alias("length"),
        F.lit(True).alias("closed"),
    )
    files = summaries.groupBy("file").agg(
        F.sum(F.size("ends")).alias("document"), F.coalesce(F.max("stop"), F.lit(0)).alias("start"), F.max(F.col("start") + F.col("size")).alias("to")
    )
    rest = files.where(F.col("to") > F.col("start")).select(
        "file", "document", "start", (F.col("to") - F.col("start")).alias("length"), F.lit(False).alias("closed")
    )
    return whole.union(rest)
