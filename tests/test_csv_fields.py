"""Fields of single CSV lines, by hand-written cases."""

import pytest

from fuelstar.functions.values import parse_count, parse_price
from fuelstar.sources.csv_lines import csv_fields

CASES = {
    ",b,c": ["", "b", "c"],
    "a,,c": ["a", "", "c"],
    "a,b,": ["a", "b", ""],
    ",": ["", ""],
    "": [""],
    '"a,b",c': ["a,b", "c"],
    '"say ""x""",,"z"': ['say "x"', "", "z"],
}


@pytest.fixture(scope="module")
def fields(spark):
    df = spark.createDataFrame([(line,) for line in CASES], "line string")
    return {r.line: r.fields for r in df.select("line", csv_fields("line").alias("fields"))
            .collect()}


@pytest.mark.parametrize("line", CASES)
def test_fields_of_a_line(fields, line):
    assert fields[line] == CASES[line]


def test_numbers_with_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("6.10\n",), ("9223372036854775807",)], "x string")
    read = df.select(parse_price("x").alias("price"), parse_count("x").alias("count")).collect()
    assert read[0].price is None and read[1]["count"] == 9223372036854775807
