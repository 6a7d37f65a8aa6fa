"""Silver layers are built from the raw lines, or from bronze once that is stored."""

from psephos.operators import curate
from psephos.plans.layers import Layers


def test_silver_does_not_wait_for_stored_bronze(spark, small_dir):
    lay = Layers(spark, small_dir + "/.")  # its own layers, which no other test has built
    silver = {"results": lay.silver_results, "affidavits": lay.silver_affidavits}
    assert not {("bronze", table) for table in silver} & set(lay._tables)
    again = {"results": curate.silver_results(lay.bronze_results),
             "affidavits": curate.silver_affidavits(lay.bronze_affidavits)}
    for table, rows in silver.items():
        assert rows.count() == again[table].count() > 0
        assert rows.exceptAll(again[table]).isEmpty()
    assert lay.result_lines is lay.bronze_results
