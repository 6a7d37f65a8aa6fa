"""Idempotent bronze appends keyed by candidacy.

A batch adds only lines whose candidacy key is not in the table yet, the
first line per key winning. Re-running a batch adds nothing, and a run that
stopped part-way (some files committed) is completed by running it again,
because committed keys are skipped.

The table is bucketed by a digest of the key. A batch is dealt to the same
buckets, so its lines meet the stored keys where these lie: only the batch is
shuffled, however large the table has become.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.operators.curate import CANDIDACY_KEY, dedup_keep_first
from psephos.sources.store import row_count

ORDER = ("landed_at", "source_file", "line_no")
KEY = "candidacy_key"
BUCKETS = 64  # of a new table; the number stays with the table


def keyed_table(spark: SparkSession, path: str, columns: DataFrame, buckets: int = BUCKETS) -> str:
    """The session's name for the bucketed table at ``path``, made with the columns of a frame where it is missing."""
    name = f"keyed_{hashlib.md5(path.encode()).hexdigest()}_{buckets}"
    fields = ", ".join(f"`{column}` {kind}" for column, kind in columns.dtypes)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet CLUSTERED BY ({KEY}) INTO {buckets} BUCKETS"
              " LOCATION {path}", path=path)
    spark.catalog.refreshTable(name)
    return name


def new_key_rows(batch: DataFrame, existing: DataFrame | None, buckets: int = BUCKETS) -> DataFrame:
    """The first batch line per candidacy key (null equals null) that ``existing`` lacks, with the key's digest."""
    dealt = batch.withColumn(KEY, F.md5(F.to_json(F.struct(*CANDIDACY_KEY)))).repartition(buckets, KEY)
    first = dedup_keep_first(dealt, [KEY], [F.col(c).asc_nulls_last() for c in ORDER])
    return first if existing is None else first.join(existing.select(KEY), KEY, "left_anti").select(first.columns)


def append_new_keys(batch: DataFrame, path: str, buckets: int = BUCKETS) -> tuple[int, int]:
    """Append the batch's new-key lines to the table at ``path``; return (loaded, skipped).

    A table keeps the number of ``buckets`` that it began with. One writer per
    table is assumed.
    """
    spark = batch.sparkSession
    table = keyed_table(spark, path, new_key_rows(batch, None, buckets), buckets)
    before = spark.table(table).count()
    new_key_rows(batch, spark.table(table), buckets).write.insertInto(table)
    loaded = row_count(spark, path) - before
    return loaded, batch.count() - loaded
