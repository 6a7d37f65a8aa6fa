"""Raw files of differing layouts into bronze, and deliveries that refresh the years they touch."""

import io
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from psephos.operators import curate, features
from psephos.plans import raw_files, refresh
from psephos.plans.layers import Layers
from psephos.sources import bronze

SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(*rows):
    """A workbook made up for the test; cells that are None are left out."""
    cells = "".join(
        "<row>" + "".join(f'<c r="{chr(65 + n)}{k}" t="inlineStr"><is><t>{c}</t></is></c>'
                          for n, c in enumerate(row) if c is not None) + "</row>" for k, row in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{SHEET}" xmlns:r="{LINKS}"><sheets>'
                                         '<sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" '
                                                    'Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{SHEET}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_census_workbooks_below_titles_and_under_other_headers(spark, tmp_path):
    files = spark.createDataFrame([
        ("x/a.xlsx", workbook(["Census"], [" Level ", "State", "District", "Name", "TOT_P", "P_LIT"],
                              ["STATE", "01", "000", "KERALA", "500", "400"],
                              ["DISTRICT", "01", "007", "Idukki", "100", None],
                              ["DISTRICT", "01", "000", "Total", "500", "400"])),
        ("x/b.xlsx", workbook(["State Code", "District Code", "Level", "Name", "Total Population"],
                              ["01", "008", "District", "Kollam", "NA"])),
        ("x/c.xls", b"made up for the test: no workbook")], "path string, content binary")
    got = raw_files.load_census_workbooks(files, str(tmp_path))
    assert {(r.state_code, r.district_code, r.state_name, r.district_name, r.total_population, r.total_literate,
             r.source_file) for r in got.collect()} == {
        ("01", "007", "KERALA", "Idukki", 100, None, "a.xlsx"), ("01", "008", "KERALA", "Kollam", None, None, "b.xlsx")}
    assert spark.read.parquet(f"{tmp_path}/bronze/unreadable_files").first()["file"] == "c.xls"


def test_affidavit_exports_by_their_own_headers(spark, tmp_path):
    files = spark.createDataFrame([
        ("a.csv", 'Candidate,"Criminal\nCases",Total Assets,Remark,party,education,year\n'
                  "José,2.0,1.5 Crore,late,INC,B.A.,2019\n,,,,,,\n".encode("latin-1")),
        ("b.xlsx", workbook([" Name ", "Party", "Liabilities", "YEAR"], ["Asha", "BJP", "Rs. 500", "x"]))],
        "path string, content binary")
    got = raw_files.load_affidavit_exports(files, str(tmp_path))
    assert {(r.candidate_name, r.party, r.criminal_cases, r.total_assets, r.total_liabilities, r.year, r.Remark,
             r.YEAR_) for r in got.collect()} == {
        ("José", "INC", 2, 15_000_000, None, 2019, "late", None), (None,) * 8,
        ("Asha", "BJP", None, None, 500, None, None, "x")}
    assert raw_files.load_affidavit_exports(files, str(tmp_path)).count() == 6  # a second load appends


def test_refreshed_years_equal_a_full_build(spark, small_dir, tmp_path):
    lay, root = Layers(spark, small_dir), str(tmp_path)
    lines = lay.raw("poll_results")
    late = (F.col("Year") == "2019") & (F.col("line_no") % 2 == 0)
    for delivery in (lines.where(~late), lines.where(late)):
        years = refresh.refresh_results(delivery, lay.silver_affidavits, lay.silver_census, root)
    assert years == [2019]
    assert refresh.refresh_results(lines.where("false"), lay.silver_affidavits, lay.silver_census, root) == []
    silver = curate.silver_results(bronze.bronze_results(lines))
    gold = features.gold_features(lay.silver_affidavits, silver, lay.silver_census)
    for stored, full in zip(refresh.stored_features(spark, root), (silver, gold)):
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()
    assert [r.year for r in refresh.rows_by_year(spark, root, years).where("refreshed").collect()] == [2019]
