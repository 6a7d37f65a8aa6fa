"""The layer graph over one folder of raw tables, materialized once per application.

``Layers`` turns raw tables into bronze, silver and gold tables. Each layer
is written on first use as a Parquet table under the cluster's shared
checkpoint folder and read back from there, so every job of the application
that needs silver results or gold features reads the stored table instead of
re-running curation (and re-parsing stored pages). A written layer also cuts
the lineage: a lost executor recomputes from the stored layer, not from raw.

Layers belong to one state of the raw folder: once files arrive or change there,
the next job builds them again from all files.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from psephos.operators import analytics, curate, features, name_search
from psephos.sources import bronze, html, raw, store

log = logging.getLogger(__name__)

_SHARED: dict[tuple, "Layers"] = {}
_LOCK = threading.Lock()

# The column by which layer tables are partitioned, so that filters on it prune files.
_PARTED = {("silver", "results"): "year", ("gold", "features"): "year", ("gold", "features_all"): "year",
           ("gold", "explorer"): "range_no"}


# The JVM never compiles methods of more than 8000 bytes of code, as curation's wide projections become in one
# piece. Beyond this limit Spark splits them up.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


class Layers:
    """Bronze, silver and gold tables over the raw tables in ``source_dir``."""

    def __new__(cls, spark: SparkSession, source_dir: str):
        key = (spark.sparkContext.applicationId, source_dir, raw.table_state(spark, source_dir))
        with _LOCK:
            if key not in _SHARED:
                obj = super().__new__(cls)
                obj._init(spark, source_dir)
                _SHARED[key] = obj
            return _SHARED[key]

    def _init(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.source_dir = source_dir
        if spark.conf.get(_METHOD_LIMIT) == "65535":  # Spark's default; a limit of the user's own stays
            spark.conf.set(_METHOD_LIMIT, "8000")
        tag = hashlib.sha1(source_dir.encode()).hexdigest()[:10]
        self.root = store.new_warehouse(spark, f"layers-{tag}")
        self._tables: dict[tuple[str, str], DataFrame] = {}
        self._lock = threading.RLock()

    def __init__(self, spark: SparkSession, source_dir: str):
        pass

    def raw(self, name: str) -> DataFrame:
        return raw.read_raw(self.spark, self.source_dir, name)

    def _stored(self, layer: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        key = (layer, table)
        with self._lock:
            if key not in self._tables:
                df = build()
                path = store.table_path(self.root, layer, table)
                rows = store.append_table(df, path, [_PARTED[key]] if key in _PARTED else None)
                log.info("%s %s holds %d rows", layer, table, rows)
                self._tables[key] = store.stored(self.spark, path, df.columns, df.schema)
            return self._tables[key]

    # bronze
    @property
    def bronze_results(self) -> DataFrame:
        return self._stored("bronze", "results",
                            lambda: bronze.bronze_results(self.raw("poll_results")))

    @property
    def result_lines(self) -> DataFrame:
        """The rows of bronze results: of the stored table, or typed as they are read while no job has asked for it.

        Silver needs half of its columns; only those are read and typed then.
        """
        stored = self._tables.get(("bronze", "results"))
        return bronze.bronze_results(self.raw("poll_results")) if stored is None else stored

    @property
    def affidavit_lines(self) -> DataFrame:
        """The rows of bronze affidavits, like :attr:`result_lines`."""
        stored = self._tables.get(("bronze", "affidavits"))
        return bronze.bronze_affidavits(self.raw("affidavit_rows"), self.crawl) if stored is None else stored

    @property
    def bronze_census(self) -> DataFrame:
        return self._stored("bronze", "census",
                            lambda: bronze.bronze_census(self.raw("census_rows")))

    @property
    def crawl_links(self) -> DataFrame:
        return self._stored("bronze", "crawl_links",
                            lambda: html.html_links(self.raw("result_pages")))

    @property
    def crawl_records(self) -> DataFrame:
        return self._stored("bronze", "crawl_records",
                            lambda: html.html_table_records(self.raw("result_pages")))

    @property
    def crawl(self) -> DataFrame:
        return html.assemble_crawl(self.crawl_links, self.crawl_records)

    @property
    def bronze_affidavits(self) -> DataFrame:
        return self._stored("bronze", "affidavits",
                            lambda: bronze.bronze_affidavits(self.raw("affidavit_rows"),
                                                             self.crawl))

    # silver
    @property
    def candidacies(self) -> DataFrame:
        """The bronze lines that silver results keep, cleaned, with all their columns."""
        return curate.kept_results(self.result_lines)

    @property
    def silver_results(self) -> DataFrame:
        return self._stored("silver", "results",
                            lambda: curate.silver_results(self.result_lines))

    @property
    def silver_census(self) -> DataFrame:
        return self._stored("silver", "census", lambda: curate.silver_census(self.bronze_census))

    @property
    def silver_affidavits(self) -> DataFrame:
        return self._stored("silver", "affidavits",
                            lambda: curate.silver_affidavits(self.affidavit_lines))

    # gold
    @property
    def gold_features(self) -> DataFrame:
        return self._stored("gold", "features", lambda: features.gold_features(
            self.silver_affidavits, self.silver_results, self.silver_census))

    @property
    def explorer(self) -> DataFrame:
        """Gold features in ranges of the explorer's order."""
        return self._stored("gold", "explorer", lambda: analytics.in_ranges(self.gold_features))

    @property
    def explorer_names(self) -> DataFrame:
        """The explorer's names by trigram."""
        return self._stored("gold", "explorer_names", lambda: name_search.trigram_index(self.explorer))

    @property
    def gold_features_all(self) -> DataFrame:
        return self._stored("gold", "features_all", lambda: features.gold_features_all(
            self.silver_results, self.silver_affidavits, self.silver_census))

    @property
    def affidavit_outcomes(self) -> DataFrame:
        return features.affidavit_outcomes(self.silver_affidavits, self.silver_results)
