"""Cell decoding: numbers, German-formatted text, markers, blanks and junk."""

import pytest
from tidystats.functions.text import utrim

CASES = [
    # (text, num, value, flag)
    ("/", None, None, "not_publishable"),
    ("x", None, None, "not_applicable"),
    (" ... ", None, None, "not_available"),
    (".", None, None, "unknown"),
    ("-", None, None, "nil"),
    ("\xa0\t", None, None, "missing"),
    (None, None, None, "missing"),
    ("", None, None, "missing"),
    ("keine Angabe", None, None, "unparsed"),
    ("1.048.576", None, 1048576.0, None),
    ("0,375", None, 0.375, None),
    ("-18.5", -18.5, -18.5, None),
    (None, 96.0, 96.0, None),
    ("\t-1.234,5 ", None, -1234.5, None),
    ("4.8", None, 48.0, None),
    ("X", None, None, "unparsed"),
    ("..", None, None, "unparsed"),
    ("1,2,3", None, None, "unparsed"),
    ("1 000", None, None, "unparsed"),
    ("1d", None, None, "unparsed"),
    ("nan", None, None, "unparsed"),
    ("inf", None, None, "unparsed"),
    ("1_000", None, None, "unparsed"),
    ("0x1p3", None, None, "unparsed"),
    ("k.A.", None, None, "unparsed"),
    ("1,5e3", None, 1500.0, None),
    (" 0 ", None, 0.0, None),
]


YEARS = [("2023", 2023), (" 2023 ", 2023), ("2022/23", None), ("2023.0", None), ("", None),
         (None, None), (" 2024\t", 2024), ("99999999999", None), ("-2023", None)]


def test_unicode_trim(spark):
    df = spark.createDataFrame([("　\t a b  \n",), (None,)], "t string")
    assert [r[0] for r in df.select(utrim("t")).collect()] == ["a b", None]
