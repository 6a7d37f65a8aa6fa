"""Stored page parsing on hand-written pages (made up for the test)."""

import datetime

import pyarrow as pa

from psephos.sources import html

T0 = datetime.datetime(2025, 1, 1)
INDEX = ('<html><body><a href="/">Home</a><ul>'
         '<li><a href="index.php?action=show_candidates&amp;constituency_id=1">SEAT&nbsp;ONE</a></li>'
         '<li><a href="https://x.org/ls2009/z/index.php?action=show_candidates&constituency_id=2">'
         '<b>Seat</b> Two </a></li></ul></body></html>')
DETAIL = ('<html><body><table><tr><th>Sno</th><th>Candidate</th><th>Party</th><th>Party</th></tr>'
          '<tr><td>1</td><td><a>Asha Rao</a> <b>Winner</b></td><td>A</td><td>B</td></tr>'
          '<tr><td>2</td><td>Short</td></tr>'
          '<tr><td>3</td><td>Long</td><td>C</td><td>D</td><td>extra</td></tr></table>'
          '<table><tr><td>Disclaimer</td></tr><tr><td>x</td></tr></table>'
          '<table><tr><td>Candidate list</td></tr></table></body></html>')


def pages(spark):
    return spark.createDataFrame([
        (1, "https://x.org/ls2009/z/", T0, INDEX),
        (2, "https://x.org/ls2009/z/index.php?action=show_candidates&constituency_id=1", T0,
         "<html>old</html>"),
        (3, "https://x.org/ls2009/z/index.php?action=show_candidates&constituency_id=1",
         T0 + datetime.timedelta(days=7), DETAIL),
    ], "page_id bigint, url string, fetched_at timestamp, html string")


def test_links(spark):
    links = sorted(html.html_links(pages(spark)).collect(), key=lambda r: r["link_no"])
    assert [(r["link_no"], r["name"]) for r in links] == [(0, "SEAT\xa0ONE"), (1, "Seat Two")]
    assert links[0]["url"] == ("https://x.org/ls2009/z/index.php?action=show_candidates"
                               "&constituency_id=1")


def test_table_records_use_latest_fetch(spark):
    recs = sorted(html.html_table_records(pages(spark)).collect(), key=lambda r: r["row_no"])
    assert [r["row_no"] for r in recs] == [1, 3]
    assert recs[0]["record"] == {"Sno": "1", "Candidate": "Asha RaoWinner", "Party": "B"}
    assert recs[1]["record"]["Party"] == "D"


def test_crawl_tags_year_and_constituency(spark):
    p = pages(spark)
    crawl = html.assemble_crawl(html.html_links(p), html.html_table_records(p)).collect()
    assert {(r["year"], r["constituency_name"], r["candidate_name"]) for r in crawl} == {
        (2009, "SEAT\xa0ONE", "Asha RaoWinner"), (2009, "SEAT\xa0ONE", "Long")}


def test_tables_within_cells_and_odd_sections_lose_no_rows():
    # a page made up for the test
    page = ('<table><tr><th>Candidate</th><th>Party</th></tr>'
            '<tr><td>Asha<table><tr><td>photo</td></tr></table></td><td>A</td></tr>'
            '<![x[ odd ]><tr><td>Bina</td><td>B</td></tr></table>')
    found = pa.Table.from_batches(html._tables_of(iter([
        pa.RecordBatch.from_pydict({"page_id": [1], "html": [page]})])))
    assert found["vals"].to_pylist() == [["Asha", "A"], ["Bina", "B"]]
