"""Field splitting, measure parsing and name keys on hand-picked texts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from climetric.functions.text import (
    csv_fields, file_name, name_key, parse_measure, strip_carriage_return,
)


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("t"))).first()[0]


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", ["a", "b", "c"]),
    ("a,,c,", ["a", "", "c", ""]),
    ('2024-01-01,"Harbor, North",1.5', ["2024-01-01", "Harbor, North", "1.5"]),
    ('x,"say ""hi""",y', ["x", 'say "hi"', "y"]),
    ("#~~~~", ["#~~~~"]),
    ('2024-01-01,"Har,1,2', ["2024-01-01", '"Har', "1", "2"]),
    ('"A, B",x"y,3', ["A, B", 'x"y', "3"]),
    ('a"b,c"d,e', ['a"b,c"d', "e"]),
    ('"' + "x," * 50_000 + '",1', ["x," * 50_000, "1"]),
    ("", [""]),
])
def test_csv_fields(spark, line, fields):
    assert _one(spark, csv_fields, line) == fields


@pytest.mark.parametrize("text,value", [
    ("1.5", 1.5), ("-2", -2.0), ("+.5", 0.5), ("5.", 5.0), ("0.0", 0.0),
    ("NaN", "nan"), ("nan", None), ("-nan", None), ("NA", None), ("", None), ("abc", None),
    ("1e5", None), ("Infinity", None), (" 1", None), ("1 ", None), ("1033.8\r", None),
    ("1.2.3", None), ("--1", None), (None, None),
])
def test_parse_measure(spark, text, value):
    got = _one(spark, parse_measure, text)
    if value == "nan":
        assert got is not None and math.isnan(got)
    else:
        assert got == value


def test_small_text_helpers(spark):
    assert _one(spark, strip_carriage_return, "a,b\r") == "a,b"
    assert _one(spark, strip_carriage_return, "a\rb") == "a\rb"
    assert _one(spark, file_name, "/landing/weather/_x.csv") == "_x.csv"
    # Made-up names: composed and decomposed accents, spacing and case.
    names = ["  Marél   Rosan ", "MARÉL ROSAN", "mare\u0301l rosan", "Straße"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "t string")
            .select(name_key(F.col("t"))).collect()]
    assert keys[:3] == ["marél rosan"] * 3 and keys[3] == "strasse"
