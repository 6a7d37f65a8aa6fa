"""Layer storage: Parquet tables under a warehouse folder, appended or replaced.

Tables live at ``<root>/<layer>/<table>``. Appends add files. A replacement is
written in full beside the old table before it takes its place. Parquet gives no
transactions, so one writer per table is assumed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, a fresh local folder is
    created and registered; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="psephos-"))
    return sc.getCheckpointDir()


def new_warehouse(spark: SparkSession, label: str) -> str:
    """A new, empty warehouse folder for one run, under the shared folder."""
    return os.path.join(shared_dir(spark), "warehouse", f"{label}-{uuid.uuid4().hex[:12]}")


def materialized(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that later steps don't compute it again."""
    path = new_warehouse(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a stored table with the columns of all its files, or None when it does not exist yet."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException:
        return None


def row_count(spark: SparkSession, path: str) -> int | None:
    df = read_table(spark, path)
    return None if df is None else df.count()


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append rows (creating the table when missing); return the table's total row count.

    The count comes from the footers of the table's files; no column is read.
    (An ``Observation`` would count while writing, but a session that has used one
    cannot predict with a forest fitted in it: the model holds the session.)
    """
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table with ``df``; return its row count as written.

    A write that fails leaves the old table as it was. The old table is kept as
    ``<path>.before-<id>``; nothing removes it.
    """
    version = uuid.uuid4().hex[:12]
    new = f"{path}.new-{version}"
    rows = append_table(df, new, partition_by)
    context = df.sparkSession.sparkContext
    to_path = context._jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(context._jsc.hadoopConfiguration())
    moves = [(path, f"{path}.before-{version}")] if fs.exists(to_path(path)) else []
    for source, target in [*moves, (new, path)]:
        if not fs.rename(to_path(source), to_path(target)):
            raise OSError(f"cannot rename {source} to {target}")
    return rows


def replace_years(df: DataFrame, path: str) -> None:
    """Replace the years that occur in ``df`` in a table partitioned by year; other years stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def stored(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """A stored table with its columns in the declared order (partition columns move last on disk).

    Passing the written schema keeps partition columns at their declared type
    instead of a type inferred from folder names.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)
