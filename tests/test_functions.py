"""Scalar cleaning and parsing functions against worked examples and Python's own rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from psephos.functions import numbers, text


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case_matches_python(spark):
    values = ["a.k. o'neil-rao (sc)", "uttar pradesh", "ÉMILE d'arc", "x1y", "  tab\tname"]
    got = one(spark, text.title_case, values)
    assert got == [v.title() for v in values]


def test_strip_unicode_white_space(spark):
    values = ["  Rao\t", " a  b ", "　x"]
    assert one(spark, text.strip_ws, values) == [v.strip() for v in values]


def test_white_space_is_what_regular_expressions_call_so(spark):
    chars = [chr(i) for i in range(0x10000) if not 0xd800 <= i < 0xe000]
    df = spark.createDataFrame([(c,) for c in chars], "c string").withColumn("x", F.concat("c", F.lit("a"), "c", F.lit("b"), "c"))
    wrong = df.where(text.strip_ws("x") != F.regexp_replace("x", r"(?U)^\s+|\s+$", ""))
    assert wrong.collect() == []
    assert df.where(text.strip_ws("x") == F.concat(F.lit("a"), "c", F.lit("b"))).count() == 25


def test_plain_numbers_and_names_read_like_all_others(spark):
    values = ["12", "12\n", "12\u2028", " 12", "+12", "-12.7", "12.7", "12.", "9" * 30, "１２", "12d", "", None]
    assert one(spark, numbers.decimal_int, values) == [12, 12, 12, 12, 12, -12, 12, None, None, None, None, None, None]
    assert one(spark, numbers.decimal_double, values) == [12, 12, 12, 12, 12, -12.7, 12.7, None, 1e30, None, None, None, None]
    assert one(spark, text.title_case, ["asha RAO", "asha\nrao", "", " a  b"]) == ["Asha Rao", "Asha\nRao", "", " A  B"]


def test_result_names(spark):
    assert one(spark, text.clean_result_name, ["uttar_pradesh", None]) == ["Uttar Pradesh", None]
    assert one(spark, lambda c: text.clean_result_name(c, underscores=False),
               ["a.k. o'neil-rao"]) == ["A.K. O'Neil-Rao"]


def test_scraped_names_and_constituency(spark):
    assert one(spark, text.clean_scraped_name,
               ["ASHA RAO&nbsp;&nbspWinner", "Ram Deposit Lost", "Asha RaoWinner",
                "S.D. Devrun PandrolWinner"]) == ["Asha Rao", "Ram", "Asha Rao",
                                                   "S.D. Devrun Pandrol"]
    assert one(spark, text.normalize_constituency, ["DAMAN_AND  DIU"]) == ["Daman & Diu"]


def test_party_and_state(spark):
    assert one(spark, text.canonical_party, ["B.J.P.", "AITC", "bjp", " INC ", None]) == [
        "BJP", "TMC", "bjp", "INC", None]
    states = one(spark, lambda c: text.canonical_state(text.clean_place_name(c)),
                 ["ORISSA", "NCT of Delhi", "DAMAN_AND  DIU"])
    assert states == ["Odisha", "Delhi", "Daman And Diu"]
    # Results names keep inner spacing, so the doubled space stays and the name is unmapped.
    assert one(spark, lambda c: text.canonical_state(text.clean_result_name(c)),
               ["DAMAN_AND  DIU"]) == ["Daman And  Diu"]


def test_yes_no(spark):
    assert one(spark, text.parse_yes_no, ["YES", "0", "true", "y", " yes", None]) == [
        True, False, None, None, None, None]


@pytest.mark.parametrize("raw,amount,legacy", [
    ("Rs 1,23,456", 123456, 123456),
    ("2 Crore", 20000000, 20000000),
    ("3 Lakh", 300000, 300000),
    ("Nil", None, None),
    ("1.5 Crore", 15000000, 150000000),
    ("2.5 Lakh", 250000, 2500000),
    ("Rs. 500", 500, 0),
    ("5 Lacs", 500000, None),
    ("Rs 1,23,45,678 ~ 1 Crore+", 12345678, None),
    ("Rs 29,58,084~ 29 Lacs+", 2958084, None),
])
def test_money(spark, raw, amount, legacy):
    assert one(spark, numbers.money_amount, [raw]) == [amount]
    assert one(spark, numbers.money_amount_legacy, [raw]) == [legacy]


def test_education_buckets(spark):
    assert one(spark, text.bucket_education,
               ["Graduate Professional", "Higher Secondary", "Literate", None, "undergraduate",
                "B.Com Mumbai"]) == ["Graduate", "12th Pass", "Others", "Others", "Graduate",
                                     "Post Graduate"]


def test_strict_numbers(spark):
    assert one(spark, lambda c: numbers.decimal_int(c, "bigint"),
               ["12,345", "123.0", "-3.7", " 42 ", "abc", "inf", "", "1e3"]) == [
        None, 123, -3, 42, None, None, None, None]
    assert one(spark, numbers.decimal_double, ["12.50", "NaN", "12d"]) == [12.5, None, None]


def test_round_even_on_binary_value(spark):
    values = [1.015, 2.675, 0.125, 0.135, -1.005]
    assert one(spark, lambda c: numbers.round_even(c, 2), values,
               "double") == [float(np.round(v, 2)) for v in values]
