"""Raw census, affidavit and open-data files, each with its own layout, into the bronze tables.

``files`` holds path and content, as Spark's binary file source gives them.
Each loader appends to its bronze table in ``warehouse`` and returns the table.
Files that cannot be read are logged and listed in ``bronze/unreadable_files``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.functions.vocab import AFFIDAVIT_HEADER_ALIASES, CENSUS_HEADER_ALIASES
from psephos.sources import bronze, open_data, store
from psephos.sources.csv_files import csv_grid
from psephos.sources.files import file_grid, grid_table, header_names

log = logging.getLogger(__name__)

CENSUS_LINE = ("state_code", "district_code", "level", "name_raw", *bronze.CENSUS_COUNT_COLUMNS)
AFFIDAVIT_LINE = tuple(c for c in bronze.AFFIDAVIT_COLUMNS if c not in ("source_file", "line_no", "source_url"))


def _readable_grid(files: DataFrame, warehouse: str) -> DataFrame:
    return _readable(store.materialized(file_grid(files), "grid"), warehouse)


def _readable(grid: DataFrame, warehouse: str) -> DataFrame:
    unreadable = grid.where("row_no is null").select("file", F.col("cells")[0].alias("reason"))
    count = unreadable.count()
    if count:
        path = store.table_path(warehouse, "bronze", "unreadable_files")
        store.append_table(unreadable, path)
        log.error("%d files could not be read; they are listed in %s", count, path)
    return grid.where("row_no is not null")


def _appended(table: DataFrame, warehouse: str, name: str) -> DataFrame:
    path = store.table_path(warehouse, "bronze", name)
    store.append_table(table, path)
    return store.read_table(table.sparkSession, path)


def load_census_workbooks(files: DataFrame, warehouse: str) -> DataFrame:
    """District lines of census workbooks, whose header may stand below title rows."""
    grid = _readable_grid(files, warehouse)
    lines = grid_table(grid, header_names(grid, CENSUS_HEADER_ALIASES), {c: c for c in CENSUS_LINE})
    return _appended(bronze.census_districts(lines), warehouse, "census")


def load_affidavit_exports(files: DataFrame, warehouse: str) -> DataFrame:
    """Lines of affidavit exports; absent columns are null, and unknown ones are kept under their header.

    An unknown header that differs from another column in case alone gets a ``_`` behind it.
    """
    grid = _readable_grid(files, warehouse)
    headers = store.materialized(header_names(grid, AFFIDAVIT_HEADER_ALIASES), "headers")
    columns = {c: c for c in AFFIDAVIT_LINE}
    taken = {c.lower() for c in bronze.AFFIDAVIT_COLUMNS}
    found = {r[0] for r in headers.select(F.explode("names")).distinct().collect()}
    for name in sorted(found - set(columns) - {None, ""}):
        column = name
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        columns[column] = name
    return _appended(bronze.bronze_affidavit_exports(grid_table(grid, headers, columns)), warehouse, "affidavits")


def export_grid(spark: SparkSession, folder: str, workbooks: str = "*.[xX][lL][sS]*") -> DataFrame:
    """The cells of all CSV files and workbooks below ``folder``: file, row_no, cells."""
    books = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter=workbooks).load(folder)
    return csv_grid(spark, folder).drop("encoding").unionByName(file_grid(books))


def load_open_data_exports(grid: DataFrame, warehouse: str, resource: str = "") -> DataFrame:
    """Downloaded open-data exports of any layout, beside the records of the API.

    ``grid`` comes from :func:`export_grid`; ``resource`` stands before the file name in the resource's id.
    """
    path = store.table_path(warehouse, "bronze", "open_data")
    grid = store.materialized(grid, "grid")
    open_data.store_by_resource(open_data.export_records(_readable(grid, warehouse), resource), path)
    table = store.read_table(grid.sparkSession, path)
    log.info("the open-data table holds %d rows", table.count())
    return table
