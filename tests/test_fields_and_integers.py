"""Line splitting, the integer grammar, tags and line formatting."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions import field_count, integer_or_null, lenient_integer, parse_tags, split_fields

TAB = "\t"


@pytest.mark.parametrize(
    "line, fields",
    [
        ("1\ta\t5\tx", 4),
        ("1\ta\t5\tx\t\t", 4),  # trailing empty fields do not count
        ("1\ta\t5\t", 3),
        ("1\ta\t5\tx\ty", 5),
        ("\t\t\t", 0),
        ("", 0),
        ("\ta\t5\tx", 4),  # a leading empty field counts
        ("1\t\t5\tx", 4),  # so does an inner one
        ("1\ta\t5\tx\r", 4),  # a carriage return is text, not a terminator
    ],
)
def test_field_counts(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(field_count(split_fields("line"))).first()[0]
    assert got == fields


INTEGER_CASES = [
    ("7", 7),
    ("+007", 7),
    ("-5", -5),
    ("-0", 0),
    ("０３００", 300),  # full-width digits
    ("+０３", 3),
    ("٣", 3),  # Arabic-Indic digit three
    (" 7", None),
    ("7 ", None),
    ("7\r", None),
    ("7.0", None),
    ("", None),
    ("-", None),
    ("+", None),
    ("N/A", None),
    ("1e3", None),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808),
]


@pytest.mark.parametrize("text, value", INTEGER_CASES)
def test_integer_grammar_long(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(integer_or_null(F.col("t"), T.LongType())).first()[0]
    assert got == value


@pytest.mark.parametrize("text, value", [("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648)])
def test_integer_grammar_int_range(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(integer_or_null(F.col("t"), T.IntegerType())).first()[0]
    assert got == value


def test_lenient_defaults(spark):
    df = spark.createDataFrame([("-",), ("12",), ("2147483648",)], "t string")
    got = [r[0] for r in df.select(lenient_integer(F.col("t"), T.IntegerType(), -1)).collect()]
    assert got == [-1, 12, -1]


@pytest.mark.parametrize(
    "tags, pairs",
    [
        ("1:11,2:22", [(1, 11), (2, 22)]),
        ("", []),
        ("-", []),
        ("1:11,", [(1, 11)]),
        ("1:11,1:12,1:11", [(1, 11), (1, 12), (1, 11)]),
        ("1: 11,x:1,1:2:3,3:4", [(3, 4)]),
        ("1:99999999999,2:5", [(2, 5)]),
        ("０:1,2:2", [(2, 2)]),  # only ASCII digits count in tag lists
    ],
)
def test_parse_tags(spark, tags, pairs):
    got = spark.createDataFrame([(tags,)], "t string").select(parse_tags("t").alias("x")).first()["x"]
    assert [(p["tag_type"], p["tag_id"]) for p in got] == pairs
