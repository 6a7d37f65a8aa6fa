"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.sources.store import shared_dir


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor rereads files instead of repeating
    the work) and gives the planner the measured size of the table.
    """
    path = os.path.join(shared_dir(df.sparkSession), "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove what :func:`stored` wrote for ``table``, once nothing reads it any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` (long, not null) is in ``keys``.

    A bitmap of hashed keys goes first, so that hardly any other rows are
    shuffled. It has 2**26 bits (8 MB) whatever the number of keys; when that is
    too few it lets more rows pass to the join, which decides.
    """
    place = F.pmod(F.xxhash64(on), F.lit(1 << 26))
    bitmap = stored(keys.groupBy(F.shiftright(place, 15).alias("_part"))
                    .agg(F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place.bitwiseAND(32767), 3).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.floor(byte.cast("int") / F.pow(F.lit(2), place.bitwiseAND(7))) % 2
    return (df.join(F.broadcast(bitmap), F.shiftright(place, 15) == F.col("_part"))
            .where(bit == 1).select(*df.columns).join(keys, on, "left_semi"))


def beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` of the documents, with their columns, while none but the usual ones go by their own names.

    So no column that ``step`` adds meets one of the same name.
    """
    usual = ("doc_id", "text", "lang", "source", "n_chars")
    names = [c if c in usual else f"column_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) of a folder."""
    return spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
