"""Column functions on hand-computed values: boundary counts, ages, number parsing, code sets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from perinatal.functions.codes import matches_code_set, normalize_icd10
from perinatal.functions.parse import pressure_parts, to_decimal, to_int, to_whole
from perinatal.functions.time import age_years, hour_boundaries, minute_boundaries, month_boundaries


def _one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols.values())], names) if cols else spark.range(1)
    return df.select(expr.alias("x")).first()["x"]


def test_hour_boundaries_count_crossings(spark):
    a, b = dt.datetime(2023, 5, 1, 10, 59), dt.datetime(2023, 5, 1, 11, 1)
    assert _one(spark, hour_boundaries("a", "b"), a=a, b=b) == 1
    assert _one(spark, minute_boundaries("a", "b"), a=a, b=b) == 2


def test_month_boundaries(spark):
    a, b = dt.datetime(2023, 7, 31), dt.datetime(2023, 9, 1)
    assert _one(spark, month_boundaries("a", "b"), a=a, b=b) == 2
    a, b = dt.datetime(2023, 8, 1), dt.datetime(2023, 9, 30)
    assert _one(spark, month_boundaries("a", "b"), a=a, b=b) == 1


def test_age_on_leap_day_birthday(spark):
    birth, at = dt.datetime(2000, 2, 29), dt.datetime(2023, 2, 28)
    assert _one(spark, age_years("b", "t"), b=birth, t=at) == 23
    assert _one(spark, age_years("b", "t"), b=dt.datetime(2000, 3, 1), t=at) == 22


def test_numbers_from_text(spark):
    assert _one(spark, to_whole("v"), v="98.6") == Decimal(99)
    assert _one(spark, to_whole("v"), v=" 250.5 ") == Decimal(251)
    assert _one(spark, to_whole("v"), v="-2.5") == Decimal(-3)
    assert _one(spark, to_whole("v"), v="1,200") is None
    assert _one(spark, to_whole("v"), v="88 bpm") is None
    assert _one(spark, to_decimal("v"), v="<0.5") is None
    assert _one(spark, to_int("v"), v=" 120 ") == 120
    assert _one(spark, to_int("v"), v="120.5") is None


def test_pressure_parts(spark):
    def parts(text):
        s, d, st = pressure_parts(F.lit(text).cast("string"))
        row = spark.range(1).select(s.alias("s"), d.alias("d"), st.alias("st")).first()
        return row["s"], row["d"], row["st"]

    assert parts("120/80") == (120, 80, "ok")
    assert parts("120 / 80") == (120, 80, "ok")
    assert parts("120/") == (120, None, "bad_part")
    assert parts("refused") == (None, None, "no_slash")
    assert parts("  ") == (None, None, "empty")
    assert parts(None) == (None, None, "null")


def test_code_sets(spark):
    def hit(code, spec):
        return _one(spark, matches_code_set("c", spec), c=code)

    assert hit("O72.1", "O72.*") and not hit("O72", "O72.*")
    assert hit("I10", "I10+") and hit("I10.9", "I10+") and not hit("I109", "I10+")
    assert hit("O14.20", "O14.2*") and hit("O14.2", "O14.2*")
    assert not hit("O24.011", "E11.9 O24.0 O24.1 O24.3 O24.8")
    assert not hit("o72.1", "O72.1") and not hit("O721", "O72.1")
    assert _one(spark, normalize_icd10("c"), c=" o721 ") == "O72.1"
