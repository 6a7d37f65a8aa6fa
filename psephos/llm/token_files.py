"""Count the tokens of documents in flat token files that have no index.

A file is a run of fixed-width token ids in which an end-of-document id closes
each document. Blocks of a file are searched for that id on their own; running
sums and maxima over the blocks then give the documents' numbers and starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 19


def read_blocks(spark: SparkSession, path: str, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, block, content) of all files under ``path``, which may be in any store Spark reads.

    A file passes through one task and can have up to 2 GB, the most that
    Spark's binary reader takes; a longer one is an error.
    """
    size = block_tokens * width
    whole = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content", "length")
    last = F.floor((F.col("length") - 1) / size).cast("int")
    return (whole.select(F.col("path").alias("file"), "content", F.explode(F.sequence(F.lit(0), last)).alias("block"))
            .select("file", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("content")))


def document_tokens(blocks: DataFrame, end: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, tokens) of every document; ``tokens`` leaves the end id out.

    ``blocks`` holds (file, block, content) with ``block_tokens`` ids in all
    blocks of a file but the last. Two ends in a row enclose a document of 0
    tokens. Ids behind the last end are a document too, with ``closed`` false.
    A file whose size is no multiple of ``width`` raises an error.
    """
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("block").to_pylist()
            ends, sizes = [], []
            for number, content in zip(numbers, batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), kind)
                ends.append(np.flatnonzero(ids == end) + number * block_tokens)
                sizes.append(number * block_tokens + len(ids))
            offsets = np.append(0, np.cumsum([len(e) for e in ends])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ends)))],
                names=["file", "block", "upto", "ends"])

    found = blocks.select("file", "block", "content").mapInArrow(search, "file string, block int, upto long, ends array<long>")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select(
        "file", "ends",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("number"),
        F.when(F.lead("block").over(order).isNull(), F.col("upto")).alias("total"))
    # an open document at the end of the file is closed by its length
    last = F.coalesce(F.array_max("ends"), F.col("previous"))
    ends = F.when(F.col("total") > last + 1, F.concat("ends", F.array("total"))).otherwise(F.col("ends"))
    return (scanned.withColumn("ends", ends)
            .select("file", "number", "previous", "ends", "total", F.posexplode("ends").alias("place", "stop"))
            .withColumn("start", F.when(F.col("place") == 0, F.col("previous")).otherwise(
                F.get("ends", F.col("place") - 1)) + 1)
            .select("file", (F.col("number") + F.col("place")).alias("document"), "start",
                    (F.col("stop") - F.col("start")).alias("tokens"),
                    (F.col("total").isNull() | (F.col("stop") < F.col("total"))).alias("closed")))
