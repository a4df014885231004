"""Raw silver CSV files, stored line by line, loaded into typed silver.

Each file is one sheet of one bulletin: a header line (with a byte-order
mark), then records. Header spellings and column order differ between files,
so every file is aligned by its own header names, never by position. Records
whose field count differs from the header's (footers, notes) are dropped.

Lines are split into fields with one regular expression (RFC 4180 quoting:
fields in double quotes, doubled quotes inside), so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.sources import workbooks as _w
from fuelstar.sources.tables import read_table
from fuelstar.sources.workbooks import data_rows, text_values, typed_silver

BOM = "﻿"
# A quoted field (any text, doubled quotes inside) or a run without commas, which may be
# empty. It starts where the line starts or after a comma.
_FIELD = '("[^"]*(?:""[^"]*)*"|[^,]*)'
_FIELD_RE = f"(?<![^,]){_FIELD}"


def csv_fields(line) -> Column:
    """Split one CSV line into unquoted field texts."""
    col = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(col, F.lit(_FIELD_RE), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def csv_silver(lines: DataFrame) -> DataFrame:
    """Typed silver from CSV lines ``(path, line_no, line)``."""
    folder = F.element_at(F.split("path", "/"), -2)
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BOM}", "")).otherwise(
        F.col("line"))
    rows = lines.select(
        F.col("path").alias("file_path"), folder.alias("sheet_upper"),
        F.col("line_no").alias("row_no"), csv_fields(text).alias("cells"))
    headers = rows.where(F.col("row_no") == 1).select(
        "file_path", "sheet_upper", F.col("row_no").alias("header_row_no"),
        F.col("cells").alias("header"))
    data = data_rows(rows.where(F.col("row_no") > 1), headers, survey_only=False,
                     same_width=True)
    return typed_silver(text_values(data))


def csv_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver from raw CSV files of differing headers, aligned by name."""
    return csv_silver(read_table(spark, data_dir, "csv_lines"))


# ----------------------------------------------------------- reference SQL
# DuckDB statement stating the typed silver loaded from csv_lines.

_CSV_HEAD_SQL = f"""
WITH l AS (SELECT path, line_no, line FROM csv_lines),
rows AS (
  SELECT path AS file_path, string_split(path, '/')[-2] AS sheet, line_no AS row_no,
         list_transform(regexp_extract_all(
             ',' || CASE WHEN line_no = 1 THEN regexp_replace(line, '^{BOM}', '') ELSE line END,
             ',{_FIELD}', 1),
           lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS cells
  FROM l),
hdr AS (SELECT file_path, sheet, cells AS header FROM rows WHERE row_no = 1),
d AS (SELECT r.file_path, r.sheet, r.row_no, r.cells, h.header FROM rows r
      JOIN hdr h ON h.file_path = r.file_path AND h.sheet = r.sheet
      WHERE r.row_no > 1 AND len(r.cells) = len(h.header)
        AND list_bool_or(list_transform(r.cells, lambda x: x IS NOT NULL))),
"""

CSV_SILVER_LOAD_SQL = (_CSV_HEAD_SQL + _w._REFINE_TAIL_SQL
                       + _w.SILVER_STANDARDIZE_SQL[len(_w.REFINE_CTES_SQL):])
