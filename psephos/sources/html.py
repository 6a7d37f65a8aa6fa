"""Stored affidavit web pages: index links, candidate tables, and the crawl that joins them.

Pages are parsed on the executors with the standard library's ``html.parser``
inside ``mapInArrow`` (one Arrow batch of pages per call); everything else -
picking the latest fetch, resolving links, joining links to their pages - is
DataFrame work.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from psephos.functions.vocab import CONSTITUENCY_LINK_MARKER

# The page parsers travel to the executors by value, so Python workers need
# only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_SCHEMA = "page_id bigint, link_no int, name string, href string"
TABLE_SCHEMA = "page_id bigint, table_no int, row_no int, keys array<string>, vals array<string>"


class _PageParser(HTMLParser):
    """Collects anchors (href and text) and tables (rows of th/td cells with text fragments)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.anchors: list[tuple[str | None, list[str]]] = []
        self.tables: list[list[list[tuple[str, list[str]]]]] = []
        self._open_anchor: list[str] | None = None
        self._table_stack: list[tuple] = []  # number of the table, row and cell around it
        self._row: list[tuple[str, list[str]]] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self) -> None:
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = dict(attrs).get("href")
            self._open_anchor = []
            self.anchors.append((href, self._open_anchor))
        elif tag == "table":
            self._table_stack.append((len(self.tables), self._row, self._cell))
            self._close_row()
            self.tables.append([])
        elif tag == "tr" and self._table_stack:
            self._close_row()
            self._row = []
            self.tables[self._table_stack[-1][0]].append(self._row)
        elif tag in ("td", "th") and self._table_stack:
            if self._row is None:
                self._row = []
                self.tables[self._table_stack[-1][0]].append(self._row)
            self._cell = []
            self._row.append((tag, self._cell))

    def handle_endtag(self, tag):
        if tag == "a":
            self._open_anchor = None
        elif tag == "table" and self._table_stack:
            _, self._row, self._cell = self._table_stack.pop()
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self._open_anchor is not None:
            self._open_anchor.append(data)
        if self._cell is not None:
            self._cell.append(data)


def _parse(html: str) -> _PageParser:
    p = _PageParser()
    # browsers skip sections such as "<![x[", at which this parser would stop
    p.feed(re.sub(r"<!\[(?!CDATA\[)[^>]*>?", "", html or ""))
    p.close()
    return p


def _cell_text(fragments: list[str]) -> str:
    return "".join(f.strip() for f in fragments)


_LINK_ARROW = pa.schema([("page_id", pa.int64()), ("link_no", pa.int32()),
                         ("name", pa.string()), ("href", pa.string())])
_TABLE_ARROW = pa.schema([("page_id", pa.int64()), ("table_no", pa.int32()),
                          ("row_no", pa.int32()), ("keys", pa.list_(pa.string())),
                          ("vals", pa.list_(pa.string()))])


def _links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"page_id": [], "link_no": [], "name": [], "href": []}
        cols = batch.to_pydict()
        for page_id, html in zip(cols["page_id"], cols["html"]):
            n = 0
            for href, text in _parse(html).anchors:
                if href is None or CONSTITUENCY_LINK_MARKER not in href:
                    continue
                out["page_id"].append(page_id)
                out["link_no"].append(n)
                out["name"].append("".join(text).strip())
                out["href"].append(href)
                n += 1
        yield pa.RecordBatch.from_pydict(out, schema=_LINK_ARROW)


def _tables_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"page_id": [], "table_no": [], "row_no": [], "keys": [], "vals": []}
        cols = batch.to_pydict()
        for page_id, html in zip(cols["page_id"], cols["html"]):
            for table_no, rows in enumerate(_parse(html).tables):
                if len(rows) < 2:
                    continue
                first = rows[0]
                if not any(k in "".join(_cell_text(f) for _, f in first).lower()
                           for k in ("candidate", "party")):
                    continue
                headers = [_cell_text(f) for _, f in first]
                for row_no, row in enumerate(rows[1:], start=1):
                    cells = [_cell_text(f) for tag, f in row if tag == "td"]
                    if len(cells) < len(headers):
                        continue
                    record = dict(zip(headers, cells[:len(headers)]))
                    out["page_id"].append(page_id)
                    out["table_no"].append(table_no)
                    out["row_no"].append(row_no)
                    out["keys"].append(list(record.keys()))
                    out["vals"].append(list(record.values()))
        yield pa.RecordBatch.from_pydict(out, schema=_TABLE_ARROW)


def latest_fetch(pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of the latest fetch of each url; reads no page bodies."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (pages.select("url", "fetched_at", "page_id")
            .withColumn("_n", F.row_number().over(w)).where("_n = 1")
            .select("url", "page_id"))


def html_links(pages: DataFrame) -> DataFrame:
    """Constituency links on index pages (url ending ``/``), latest fetch per url.

    ``url`` is the href when absolute, else the page url without trailing
    slashes, ``/`` and the href.
    """
    index = pages.where(F.col("url").endswith("/"))
    links = index.select("page_id", "html").mapInArrow(_links_of, LINK_SCHEMA)
    latest = latest_fetch(index)
    base = F.regexp_replace(F.col("page_url"), "/+$", "")
    return (links.join(latest.withColumnRenamed("url", "page_url"), on="page_id")
            .select("page_url", "link_no", "name",
                    F.when(F.col("href").startswith("http"), F.col("href"))
                    .otherwise(F.concat(base, F.lit("/"), F.col("href"))).alias("url")))


def html_table_records(pages: DataFrame) -> DataFrame:
    """Candidate table rows of constituency pages as header-to-cell maps, latest fetch per url."""
    detail = pages.where(~F.col("url").endswith("/"))
    rows = detail.select("page_id", "html").mapInArrow(_tables_of, TABLE_SCHEMA)
    latest = latest_fetch(detail)
    return (rows.join(latest, on="page_id")
            .select("url", "table_no", "row_no",
                    F.map_from_arrays("keys", "vals").alias("record")))


CRAWL_FIELDS = (
    ("candidate_name", ("Candidate", "Name")),
    ("party", ("Party",)),
    ("criminal_cases", ("Criminal Cases",)),
    ("serious_criminal_cases", ("Serious Criminal Cases",)),
    ("education", ("Education",)),
    ("total_assets", ("Total Assets",)),
    ("total_liabilities", ("Liabilities", "Total Liabilities")),
)


def assemble_crawl(links: DataFrame, records: DataFrame) -> DataFrame:
    """Follow index links to their pages' records; tag each with constituency, url and year."""
    year = F.regexp_extract(F.col("page_url"), r"/(?:ls|LokSabha)(\d{4})", 1)
    rec = F.col("record")
    fields = [F.coalesce(*[F.try_element_at(rec, F.lit(h)) for h in headers]).alias(name)
              for name, headers in CRAWL_FIELDS]
    joined = links.join(records, on="url", how="inner")
    return joined.select(
        F.when(year != "", year.cast("int")).alias("year"),
        F.col("name").alias("constituency_name"),
        fields[0], *fields[1:],
        F.col("url").alias("source_url"))
