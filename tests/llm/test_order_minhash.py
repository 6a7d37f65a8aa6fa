"""Fingerprints of texts with repeated passages."""

from pyspark.sql import functions as F

from psephos.llm.order_minhash import likeness, signature


def test_fingerprints_tell_how_often_a_line_repeats(spark):
    line = "the same line again\n"
    table = spark.createDataFrame([(line * 3, line * 3000), (line * 3000, line * 2990)], "a string, b string")
    few, many = (r[0] for r in table.select(likeness(signature(F.col("a")), signature(F.col("b")))).collect())
    assert few < 0.2 and many > 0.8
