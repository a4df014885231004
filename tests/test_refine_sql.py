"""Refine-stage reports over decoded workbook rows against reference DuckDB statements."""

import pytest

from fuelstar.sources import workbooks as w
from tests.compare import assert_same

CASES = [
    ("sheet_filter", w.sheet_filter, w.SHEET_FILTER_SQL),
    ("header_detect", w.header_detect, w.HEADER_DETECT_SQL),
    ("column_census", w.column_census, w.COLUMN_CENSUS_SQL),
    ("header_mapping", w.header_mapping, w.HEADER_MAPPING_SQL),
    ("late_landings", w.late_landings, w.LATE_LANDINGS_SQL),
    ("ingest_rejects", w.ingest_rejects, w.INGEST_REJECTS_SQL),
    ("null_tokens", w.null_tokens, w.NULL_TOKENS_SQL),
    ("unparseable_values", w.unparseable_values, w.UNPARSEABLE_VALUES_SQL),
    ("silver_standardize", w.silver_standardize, w.SILVER_STANDARDIZE_SQL),
    ("workbook_to_raw_silver", w.workbook_to_raw_silver, w.WORKBOOK_TO_RAW_SILVER_SQL),
    ("bulletin_completeness", w.bulletin_completeness, w.BULLETIN_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_csv_silver_load_matches_reference_sql(spark, data_root, scale):
    from fuelstar.sources import csv_lines

    data_dir = f"{data_root}/{scale}"
    assert_same(csv_lines.csv_silver_load(spark, data_dir), data_dir,
                csv_lines.CSV_SILVER_LOAD_SQL)


def test_csv_fields_follow_rfc4180(spark):
    from fuelstar.sources.csv_lines import csv_fields

    df = spark.createDataFrame([('a,"b,c",,d',), ('"x ""y""",',), ('"",z',)], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [["a", "b,c", "", "d"], ['x "y"', ""], ["", "z"]]
