"""Refine stage: decoded workbook rows to raw records and typed silver.

Input rows are ``(file_path, landed_at, sheet, row_no, cells)``, one per sheet
row of a landed workbook. The rules:

* only the first landing of a path counts; a later landing of the same path
  (a revised copy) and replayed identical rows are ignored;
* the five survey sheets are kept by upper-cased name;
* a sheet's header is the first row whose first cell is exactly
  ``DATA INICIAL``; rows before it are preamble, all rows after it that hold
  a non-null cell are data (footers included, their values fail to parse);
* headers map to canonical columns by folding accents and an alias map, so
  header drift never changes a value's column.

Header-level work (mapping names) happens once per distinct header row, however many
sheets repeat it, and the resulting column list is joined to the rows of those sheets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstar.functions.headers import HEADER_ALIASES, HEADER_MARKER, header_column, header_known
from fuelstar.functions.text import NULL_TOKENS, ascii_fold, strip_ws
from fuelstar.functions.values import parse_count, parse_date, parse_price
from fuelstar.operators.joins import Lookup, materialize
from fuelstar.session import data_set_dir, run_dir
from fuelstar.sources.sinks import path_exists, read_parquet, write_parquet
from fuelstar.sources.tables import read_table

SURVEY_SHEETS = ["CAPITAIS", "MUNICIPIOS", "ESTADOS", "REGIOES", "BRASIL"]

DATE_COLUMNS = ["data_inicial", "data_final"]
COUNT_COLUMNS = ["num_postos_pesquisados"]
PRICE_COLUMNS = ["preco_medio_revenda", "desvio_padrao_revenda", "preco_minimo_revenda",
                 "preco_maximo_revenda", "coef_variacao_revenda"]
TEXT_COLUMNS = ["pais", "regiao", "estado", "municipio", "produto", "unidade_medida"]

# Typed silver as produced by standardization, in output order.
STANDARD_COLUMNS = [
    ("source_file", T.StringType()), ("sheet", T.StringType()), ("row_no", T.LongType()),
    ("data_inicial", T.DateType()), ("data_final", T.DateType()),
    ("pais", T.StringType()), ("regiao", T.StringType()), ("estado", T.StringType()),
    ("municipio", T.StringType()), ("produto", T.StringType()),
    ("num_postos_pesquisados", T.LongType()), ("unidade_medida", T.StringType()),
    ("preco_medio_revenda", T.DecimalType(18, 6)), ("desvio_padrao_revenda", T.DecimalType(18, 6)),
    ("preco_minimo_revenda", T.DecimalType(18, 6)), ("preco_maximo_revenda", T.DecimalType(18, 6)),
    ("coef_variacao_revenda", T.DecimalType(18, 6)),
    ("extras", T.MapType(T.StringType(), T.StringType())),
]
STANDARD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STANDARD_COLUMNS])
KNOWN_COLUMNS = DATE_COLUMNS + TEXT_COLUMNS + COUNT_COLUMNS + PRICE_COLUMNS

# Largest tables that are sent to every executor. A sheet takes about 200 bytes (its path, a
# number and a hash), a layout about 3 kB.
BROADCAST_MAX_SHEETS = 250_000
BROADCAST_MAX_LAYOUTS = 20_000

_DATE_RE = r"(\d{4}-\d{2}-\d{2})"


def file_week(path_col: str, which: int) -> Column:
    """The first (1) or second (2) yyyy-MM-dd date in a path's file name."""
    name = F.element_at(F.split(F.col(path_col), "/"), -1)
    dates = F.regexp_extract_all(name, F.lit(_DATE_RE), 1)
    return F.try_to_date(F.try_element_at(dates, F.lit(which)), "yyyy-MM-dd")


def folder_number(path_col: str, from_end: int) -> Column:
    """Integer folder ``from_end`` levels above the file name (1 = parent)."""
    parts = F.split(F.col(path_col), "/")
    idx = F.size(parts) - from_end
    return F.when(idx >= 1, F.element_at(parts, idx)).try_cast("bigint")


# ------------------------------------------------------------- landings

@dataclass
class Landings:
    """First-landing rows of decoded workbooks.

    ``scanned``: every sheet row of each path's earliest landing, straight from the scan.
    Copies may remain, which minima and distinct counts ignore, so finding headers and
    judging sheets never shuffles cells.
    ``rows``: the same rows, copies removed at the first use.
    """

    scanned: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        return without_copies(self.scanned)


def without_copies(rows: DataFrame) -> DataFrame:
    """Sheet rows, each once however often it was replayed.

    Blocks of 64 row numbers are counted first, with one bit for each number seen. Only
    those with more rows than numbers can hold copies, so only their cells are shuffled.
    """
    keys = ["file_path", "landed_at", "sheet", "block"]
    rows = rows.withColumn("block", F.shiftright(F.col("row_no").cast("long"), 6))
    counted = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bit_count(F.expr("bit_or(shiftleft(1L, int(row_no & 63)))")).alias("n_numbers"))
    repeated = materialize({"repeated": counted.where("n_rows > n_numbers").select(*keys)})[
        "repeated"]
    if repeated.n_rows == 0:
        return rows.drop("block")
    once = rows.join(repeated.side(), keys, "left_anti")
    return once.unionAll(rows.join(repeated.side(), keys, "left_semi").distinct()) \
        .select(*[c for c in rows.columns if c != "block"])


def _is_marker() -> Column:
    return F.coalesce(F.try_element_at(F.col("cells"), F.lit(1)) == HEADER_MARKER, F.lit(False))


def landings(sheet_rows: DataFrame, exclude_paths: DataFrame | None = None) -> Landings:
    """Keep each path's earliest landing.

    The earliest landing per path is a small per-path table, materialized and
    broadcast when its checked size allows (joined by path and landing time
    otherwise, which spreads one path's landings). ``exclude_paths`` removes
    paths already ingested.
    """
    firsts = sheet_rows.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    if exclude_paths is not None:
        firsts = firsts.join(exclude_paths.select("file_path"), "file_path", "left_anti")
    lookup = materialize({"firsts": firsts}, persist=False)["firsts"]
    first = sheet_rows.select(*[c for c in ("file_path", "landed_at", "sheet", "row_no", "cells")]
                              ).join(lookup.side(), ["file_path", "landed_at"], "left_semi")
    return Landings(first)


def first_landing(sheet_rows: DataFrame) -> DataFrame:
    """Rows of each path's earliest landing, with replayed copies removed."""
    return landings(sheet_rows).rows


def sheet_decisions(rows: DataFrame) -> DataFrame:
    """Per (file_path, sheet): upper-cased name, whether it is kept, row count."""
    out = rows.groupBy("file_path", "sheet").agg(F.count_distinct("row_no").alias("n_rows"))
    upper = F.upper("sheet")
    return out.select("file_path", "sheet", upper.alias("sheet_upper"),
                      F.coalesce(upper.isin(SURVEY_SHEETS), F.lit(False)).alias("kept"), "n_rows")


def sheet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or skip decision for every sheet of every first landing."""
    return sheet_decisions(landings(read_table(spark, data_dir, "sheet_rows")).scanned)


def kept_rows(rows: DataFrame) -> DataFrame:
    upper = F.upper("sheet")
    return rows.where(upper.isin(SURVEY_SHEETS)).withColumn("sheet_upper", upper)


def find_headers(rows: DataFrame) -> DataFrame:
    """Header row number and cells of every kept sheet that has a marker row."""
    kept = kept_rows(rows)
    found = kept.where(_is_marker()).groupBy("file_path", "sheet_upper").agg(
        F.min(F.struct("row_no", "cells")).alias("_h"))
    return found.select("file_path", "sheet_upper", F.col("_h.row_no").alias("header_row_no"),
                        F.col("_h.cells").alias("header"))


def header_rows(rows: DataFrame) -> DataFrame:
    """Header row number, header cells and rows after it, per kept sheet."""
    kept = kept_rows(rows)
    headers = find_headers(rows)
    sheets = kept.select("file_path", "sheet_upper").distinct()
    with_header = sheets.join(headers, ["file_path", "sheet_upper"], "left")
    after = kept.join(headers.select("file_path", "sheet_upper", "header_row_no"),
                      ["file_path", "sheet_upper"]).where(
        F.col("row_no") > F.col("header_row_no")).groupBy("file_path", "sheet_upper").agg(
        F.count_distinct("row_no").alias("n_after"))
    return with_header.join(after, ["file_path", "sheet_upper"], "left").select(
        "file_path", "sheet_upper", "header_row_no", "header",
        F.coalesce(F.col("n_after"), F.lit(0)).cast("long").alias("n_after"))


def header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row of each kept sheet of each first landing."""
    return header_rows(landings(read_table(spark, data_dir, "sheet_rows")).scanned)


def header_layouts(headers: DataFrame) -> DataFrame:
    """Per ``header``: where each column's values sit in a data row.

    All header text work (folding, alias map) happens here:

    * ``_valid``: positions of non-blank header cells, a repeated header text
      keeping only its first position;
    * ``_pos_<column>``: valid positions mapping to each canonical column, in
      header order (usually one);
    * ``_extra_keys`` / ``_extra_pos``: unknown columns and their first position;
    * ``_record_keys``: the header texts at the valid positions.
    """
    h = F.col("header")
    positions = F.sequence(F.lit(1), F.size(h))
    valid = F.filter(positions, lambda i: F.element_at(h, i).isNotNull()
                     & (strip_ws(F.element_at(h, i)) != "")
                     & (F.array_position(h, F.element_at(h, i)) == i))
    step1 = headers.withColumns({
        "_valid": valid,
        "_columns": F.transform(h, lambda x: header_column(x)),
        "_known": F.transform(h, lambda x: header_known(x)),
    })
    cols, known = F.col("_columns"), F.col("_known")
    unknown = F.filter("_valid", lambda i: ~F.element_at(known, i))
    unknown_cols = F.transform(unknown, lambda i: F.element_at(cols, i))
    extra_pos = F.filter(unknown, lambda i: F.array_position(unknown_cols, F.element_at(cols, i))
                         == F.array_position(unknown, i))
    def positions_of(column: str) -> Column:
        return F.filter("_valid", lambda i: F.element_at(cols, i) == F.lit(column))

    layout = {f"_pos_{c}": positions_of(c) for c in KNOWN_COLUMNS}
    layout["_extra_pos"] = extra_pos
    layout["_record_keys"] = F.transform("_valid", lambda i: F.element_at(h, i))
    layout["_valid_columns"] = F.transform("_valid", lambda i: F.element_at(cols, i))
    step2 = step1.withColumns(layout)
    return step2.withColumn("_extra_keys", F.transform(
        "_extra_pos", lambda i: F.element_at(cols, i))).drop("_columns", "_known")


def data_rows(rows: DataFrame, headers: DataFrame, survey_only: bool = True,
              same_width: bool = False) -> DataFrame:
    """Rows after each sheet's header that hold a non-null cell, with the header's layout.

    ``survey_only`` keeps the five survey sheets (by upper-cased name); otherwise
    ``rows`` must already carry ``sheet_upper``. ``same_width`` keeps only rows
    with exactly as many cells as the header, the rule for CSV records.

    Sheets name their layout by a hash of the header, so the layouts are as many as the
    distinct headers, and what is kept for each sheet is small.
    """
    keys = ["file_path", "sheet_upper"]
    found = materialize({"headers": headers.where(F.col("header_row_no").isNotNull()).select(
        *keys, "header_row_no", "header",
        F.sha2(F.to_json("header"), 256).alias("layout"))})["headers"]
    layouts = materialize({"layouts": header_layouts(
        found.df.select("layout", "header").distinct())})["layouts"]
    sheets = Lookup(found.df.select(*keys, "header_row_no", "layout"), found.n_rows)
    kept = kept_rows(rows) if survey_only else rows
    if sheets.n_rows <= BROADCAST_MAX_SHEETS:
        joined = kept.join(sheets.side(), keys)
    else:
        # Too many sheets to broadcast: co-partition both sides by file only,
        # so the large side is shuffled once and never by the sheet name.
        joined = kept.repartition("file_path").join(sheets.df.repartition("file_path"), keys)
    joined = joined.where((F.col("row_no") > F.col("header_row_no"))
                          & F.array_max("cells").isNotNull()) \
        .join(layouts.side(BROADCAST_MAX_LAYOUTS), "layout")
    if same_width:
        joined = joined.where(F.size("cells") == F.size("header"))
    return joined.withColumnRenamed("sheet_upper", "sheet_name").select(
        "file_path", F.col("sheet_name").alias("sheet"), "row_no", "cells", "header",
        "_valid", "_valid_columns", "_record_keys", "_extra_pos", "_extra_keys",
        *[f"_pos_{c}" for c in KNOWN_COLUMNS])


def landed_data(landed: Landings) -> DataFrame:
    """Data rows of first landings, with their headers' layouts."""
    return data_rows(landed.rows, find_headers(landed.scanned))


def _cell(i: Column) -> Column:
    return F.try_element_at(F.col("cells"), i)


def _cleared(value: Column) -> Column:
    return F.when(~value.isin(NULL_TOKENS), value)


def raw_records(data: DataFrame) -> DataFrame:
    record = F.map_from_arrays(F.col("_record_keys"), F.transform("_valid", _cell))
    return data.select(
        "file_path", folder_number("file_path", 2).alias("year"),
        folder_number("file_path", 1).alias("month"), "sheet", "row_no",
        record.alias("record"))


def _first_value(column: str) -> Column:
    """First non-null value (null tokens cleared) among a column's positions.

    One position is the rule; only sheets whose headers map twice to the
    same column take the array path.
    """
    pos = F.col(f"_pos_{column}")
    single = _cleared(_cell(F.try_element_at(pos, F.lit(1))))
    several = F.try_element_at(F.filter(F.transform(pos, lambda i: _cleared(_cell(i))),
                                        lambda v: v.isNotNull()), F.lit(1))
    return F.when(F.size(pos) == 1, single).when(F.size(pos) > 1, several)


def text_values(data: DataFrame) -> DataFrame:
    """Data rows with one text value per canonical column, before casting."""
    def first_given(column: Column) -> Column:
        own = F.filter("_valid", lambda i, at: F.get("_valid_columns", at) == column)
        values = F.transform(own, lambda i: _cleared(_cell(i)))
        return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1))

    # Only a null makes the later positions of the same column matter.
    values = F.zip_with("_extra_pos", "_extra_keys",
                        lambda i, column: F.coalesce(_cleared(_cell(i)), first_given(column)))
    extras = F.when(F.size("_extra_pos") == 0, F.create_map().cast("map<string,string>")).otherwise(
        F.map_from_arrays(F.col("_extra_keys"), values))
    return data.select(
        F.col("file_path").alias("source_file"), "sheet", "row_no",
        *[_first_value(c).alias(c) for c in KNOWN_COLUMNS],
        extras.alias("extras"))


def typed_silver(texts: DataFrame) -> DataFrame:
    casts = {c: parse_date(c) for c in DATE_COLUMNS}
    casts.update({c: parse_count(c) for c in COUNT_COLUMNS})
    casts.update({c: parse_price(c) for c in PRICE_COLUMNS})
    return texts.select(*[(casts[n].cast(t) if n in casts else F.col(n).cast(t)).alias(n)
                          for n, t in STANDARD_COLUMNS])


def unparseable_cells(texts: DataFrame) -> DataFrame:
    """Cells of typed columns holding text that does not parse."""
    parsers = {**{c: parse_date for c in DATE_COLUMNS}, **{c: parse_count for c in COUNT_COLUMNS},
               **{c: parse_price for c in PRICE_COLUMNS}}
    bad = F.array(*[F.when(F.col(c).isNotNull() & parser(c).isNull(),
                           F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
                    for c, parser in parsers.items()])
    out = texts.select(F.col("source_file").alias("file_path"), "sheet", "row_no",
                       F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("_b"))
    return out.select("file_path", "sheet", "row_no", F.col("_b.column").alias("column"),
                      F.col("_b.value").alias("value"))


def standardize(landed: Landings) -> DataFrame:
    """Typed silver from first-landing rows."""
    return typed_silver(text_values(landed_data(landed)))


def silver_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver from the decoded workbook rows, stored by year, month and sheet."""
    landed = landings(read_table(spark, data_dir, "sheet_rows"))
    silver = standardize(landed).withColumns({
        "year": folder_number("source_file", 2), "month": folder_number("source_file", 1),
        "sheet_folder": F.col("sheet")})
    path = run_dir(spark, "silver_standardized")
    write_parquet(silver, path, partition_by=["year", "month", "sheet_folder"])
    return read_parquet(spark, path, STANDARD_SCHEMA)


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed cell whose text is not a null token yet does not parse."""
    landed = landings(read_table(spark, data_dir, "sheet_rows"))
    return unparseable_cells(text_values(landed_data(landed)))


def raw_silver_records(landed: Landings) -> DataFrame:
    return raw_records(landed_data(landed))


def workbook_to_raw_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of every kept sheet, appended by year, month and sheet.

    (file, sheet) pairs already present in the raw store are skipped, so a
    rerun adds only sheets of newly landed workbooks. The rejected sheets are
    reported in a table of their own, which each run replaces.
    """
    landed = landings(read_table(spark, data_dir, "sheet_rows"))
    write_parquet(rejected_items(landed, None),
                  data_set_dir(spark, "raw_silver_rejects", data_dir))
    records = raw_silver_records(landed)
    path = data_set_dir(spark, "raw_silver", data_dir)
    if path_exists(spark, path):
        done = spark.read.parquet(path).select("file_path", "sheet").distinct()
        records = records.join(done, ["file_path", "sheet"], "left_anti")
    write_parquet(records.withColumn("sheet_folder", F.col("sheet")), path,
                  partition_by=["year", "month", "sheet_folder"], mode="append")
    stored = spark.read.parquet(path)
    return stored.select("file_path", F.col("year").cast("long"), F.col("month").cast("long"),
                         "sheet", "row_no", "record")


# ---------------------------------------------------------- header reports

def header_census(headers: DataFrame) -> DataFrame:
    found = headers.where(F.col("header_row_no").isNotNull())
    cells = found.select("file_path", "sheet_upper", F.explode("header").alias("header")).where(
        F.col("header").isNotNull()).distinct()
    per_header = cells.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_sheets"),
        F.min(file_week("file_path", 1)).alias("first_week"),
        F.max(file_week("file_path", 1)).alias("last_week"))
    ordered = per_header.withColumn(
        "position", F.row_number().over(Window.orderBy("header")).cast("long"))
    return ordered.select("position", "header", "n_sheets", "first_week", "last_week")


def column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header texts of all detected headers, in code-point order."""
    return header_census(find_headers(landings(read_table(spark, data_dir, "sheet_rows")).scanned))


def header_map(census: DataFrame) -> DataFrame:
    return census.select("header", ascii_fold("header").alias("folded"),
                         header_column("header").alias("column"),
                         header_known("header").alias("known"))


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical silver column of each raw header spelling."""
    return header_map(column_census(spark, data_dir))


def token_counts(data: DataFrame) -> DataFrame:
    """Cells equal to a null token, counted per canonical column and token."""
    entries = F.transform("_valid", lambda i, k: F.struct(
        F.element_at(F.col("_valid_columns"), k + 1).alias("column"), _cell(i).alias("value")))
    tokens = F.filter(entries, lambda e: e["value"].isin(NULL_TOKENS))
    cells = data.where(F.exists("cells", lambda c: c.isin(NULL_TOKENS))).select(
        F.explode(tokens).alias("_e"))
    return cells.groupBy(F.col("_e.column").alias("column"), F.col("_e.value").alias("token")).agg(
        F.count(F.lit(1)).alias("n_cells"))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-token cells per silver column and token."""
    landed = landings(read_table(spark, data_dir, "sheet_rows"))
    return token_counts(landed_data(landed))


# ------------------------------------------------------- rejects, landings

def rejected_items(landed: Landings, fetch_log: DataFrame | None) -> DataFrame:
    decisions = sheet_decisions(landed.scanned)
    unknown = decisions.where(~F.col("kept")).select(
        "file_path", "sheet", F.lit("unknown_sheet").alias("reason"))
    no_header = decisions.where(F.col("kept")).join(
        find_headers(landed.scanned).select("file_path", "sheet_upper"),
        ["file_path", "sheet_upper"], "left_anti").select(
        "file_path", "sheet", F.lit("no_header").alias("reason"))
    out = unknown.unionByName(no_header)
    if fetch_log is not None:
        ok = fetch_log.where((F.col("status") == 200) & F.col("file_path").isNotNull())
        workbook = F.coalesce(F.lower("content_type").startswith("application/vnd.openxmlformats"),
                              F.lit(False))
        bad = ok.where(~workbook).select("file_path").distinct().select(
            "file_path", F.lit(None).cast("string").alias("sheet"),
            F.lit("not_a_workbook").alias("reason"))
        out = out.unionByName(bad)
    return out


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and sheets that ingestion skips, with the reason."""
    landed = landings(read_table(spark, data_dir, "sheet_rows"))
    rejects = rejected_items(landed, read_table(spark, data_dir, "fetch_log"))
    path = run_dir(spark, "ingest_rejects")
    write_parquet(rejects, path)
    return spark.read.parquet(path)


def completeness(sheet_rows: DataFrame, silver: DataFrame) -> DataFrame:
    files = sheet_rows.select("file_path").distinct()
    per_file = silver.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("sheet")).alias("sheets"))
    out = files.join(per_file, "file_path", "left").select(
        "file_path", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("sheets", F.array().cast("array<string>")).alias("sheets"))
    expected = F.array(*[F.lit(s) for s in sorted(SURVEY_SHEETS)])
    return out.withColumn("missing", F.array_except(expected, F.col("sheets"))).withColumn(
        "complete", F.size("missing") == 0)


def bulletin_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed bulletin delivered all five survey sheets with data."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return completeness(sheet_rows, standardize(landings(sheet_rows)))


def landing_delays(sheet_rows: DataFrame, max_delay_days: int = 7) -> DataFrame:
    per_path = sheet_rows.groupBy("file_path").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("landed_at").alias("n_landings"))
    week_end = file_week("file_path", 2)
    # Both sides in seconds since the epoch, so the session time zone never matters.
    seconds = F.unix_seconds("first_landed_at") - F.unix_date(week_end).cast("long") * 86400
    out = per_path.select(
        "file_path", week_end.alias("week_end"), "first_landed_at", "last_landed_at",
        "n_landings", F.floor(seconds / 86400).cast("long").alias("delay_days"))
    return out.where((F.col("delay_days") > max_delay_days) | (F.col("n_landings") > 1))


def late_landings(spark: SparkSession, data_dir: str, max_delay_days: int = 7) -> DataFrame:
    """Workbooks that landed long after their week, and paths landed more than once."""
    return landing_delays(read_table(spark, data_dir, "sheet_rows"), max_delay_days)



# ----------------------------------------------------------- reference SQL
# DuckDB statements stating each refine report's result over sheet_rows.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = "[\\x09-\\x0D\\x1C-\\x20]"


def _fold_sql(expr: str) -> str:
    folded = (f"replace(replace(replace(replace(replace(strip_accents({expr}), 'º', 'o'), "
              f"'ª', 'a'), '¹', '1'), '²', '2'), '³', '3')")
    ascii_only = f"regexp_replace({folded}, '[^\\x00-\\x7F]', '', 'g')"
    return f"regexp_replace({ascii_only}, '^{_WS}+|{_WS}+$', '', 'g')"


def _column_sql(expr: str) -> str:
    folded = _fold_sql(expr)
    cases = " ".join(f"WHEN {folded} = '{k}' THEN '{v}'" for k, v in HEADER_ALIASES.items())
    return (f"CASE {cases} ELSE replace(lower(regexp_replace({folded}, '^{_WS}+|{_WS}+$', '', "
            f"'g')), ' ', '_') END")


def _known_sql(expr: str) -> str:
    folded = _fold_sql(expr)
    return "(" + " OR ".join(f"{folded} = '{k}'" for k in HEADER_ALIASES) + ")"


_SHEETS_SQL = ", ".join(f"'{s}'" for s in SURVEY_SHEETS)

_REFINE_HEAD_SQL = f"""
WITH firsts AS (SELECT file_path, min(landed_at) AS la FROM sheet_rows GROUP BY file_path),
r AS (SELECT DISTINCT ON (s.file_path, s.sheet, s.row_no) s.file_path, s.sheet, s.row_no, s.cells
      FROM sheet_rows s JOIN firsts f ON s.file_path = f.file_path AND s.landed_at = f.la),
k AS (SELECT *, upper(sheet) AS su FROM r WHERE upper(sheet) IN ({_SHEETS_SQL})),
hm AS (SELECT file_path, su, min(row_no) AS hr FROM k WHERE cells[1] = 'DATA INICIAL'
       GROUP BY ALL),
hc AS (SELECT hm.*, k.cells AS header FROM hm JOIN k ON k.file_path = hm.file_path
       AND k.su = hm.su AND k.row_no = hm.hr),
d AS (SELECT k.file_path, k.su AS sheet, k.row_no, k.cells, hc.header FROM k
      JOIN hc ON k.file_path = hc.file_path AND k.su = hc.su
      WHERE k.row_no > hc.hr AND list_bool_or(list_transform(k.cells, lambda x: x IS NOT NULL))),
"""

_REFINE_TAIL_SQL = f"""
e AS (SELECT d.file_path, d.sheet, d.row_no, i AS pos, d.header[i] AS header,
             CASE WHEN i <= len(d.cells) THEN d.cells[i] END AS value
      FROM d, range(1, len(d.header) + 1) t(i)
      WHERE d.header[i] IS NOT NULL
        AND regexp_replace(d.header[i], '^{_WS}+|{_WS}+$', '', 'g') <> ''
        AND list_position(d.header, d.header[i]) = i),
hmap AS (SELECT h AS header, {_column_sql('h')} AS col, {_known_sql('h')} AS known
         FROM (SELECT DISTINCT header AS h FROM e) t),
m AS (SELECT e.*, hmap.col, hmap.known,
             CASE WHEN e.value IN ({_TOKENS_SQL}) THEN NULL ELSE e.value END AS v
      FROM e JOIN hmap ON hmap.header = e.header),
t AS (SELECT file_path, sheet, row_no,
""" + ",\n".join(
    f"  first(v ORDER BY pos) FILTER (WHERE col = '{c}' AND v IS NOT NULL) AS {c}"
    for c in KNOWN_COLUMNS) + """
  FROM m GROUP BY file_path, sheet, row_no),
x AS (SELECT file_path, sheet, row_no, map_from_entries(list((col, v) ORDER BY pos)) AS extras
      FROM (SELECT *, row_number() OVER (PARTITION BY file_path, sheet, row_no, col
                                         ORDER BY v IS NULL, pos) AS rk
            FROM m WHERE NOT known) q WHERE rk = 1 GROUP BY ALL)
"""

REFINE_CTES_SQL = _REFINE_HEAD_SQL + _REFINE_TAIL_SQL



def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( 00:00:00)?') "
            f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) "
            f"WHEN regexp_full_match({c}, '\\d{{1,7}}') "
            f"THEN CAST(DATE '1899-12-30' + CAST({c} AS INTEGER) AS DATE) END")


def _count_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?\\d+(\\.0+)?') "
            f"THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38, 18)) AS BIGINT) END")


def _price_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
            f"THEN TRY_CAST({c} AS DECIMAL(18, 6)) END")


def _typed_sql(c: str) -> str:
    if c in DATE_COLUMNS:
        return _date_sql(f"t.{c}")
    if c in COUNT_COLUMNS:
        return _count_sql(f"t.{c}")
    if c in PRICE_COLUMNS:
        return _price_sql(f"t.{c}")
    return f"t.{c}"


SILVER_STANDARDIZE_SQL = REFINE_CTES_SQL + "SELECT t.file_path AS source_file, t.sheet, t.row_no, " + ", ".join(
    f"{_typed_sql(c)} AS {c}" for c, _ in STANDARD_COLUMNS[3:-1]) + """,
  coalesce(x.extras, MAP {}) AS extras
FROM t LEFT JOIN x ON x.file_path = t.file_path AND x.sheet = t.sheet AND x.row_no = t.row_no"""

UNPARSEABLE_VALUES_SQL = REFINE_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT t.file_path, t.sheet, t.row_no, '{c}' AS \"column\", t.{c} AS value FROM t "
    f"WHERE t.{c} IS NOT NULL AND ({_typed_sql(c)}) IS NULL"
    for c in DATE_COLUMNS + COUNT_COLUMNS + PRICE_COLUMNS)

NULL_TOKENS_SQL = REFINE_CTES_SQL + f"""
SELECT col AS "column", value AS token, count(*) AS n_cells FROM m
WHERE value IN ({_TOKENS_SQL}) GROUP BY ALL"""

WORKBOOK_TO_RAW_SILVER_SQL = REFINE_CTES_SQL + """
SELECT file_path, TRY_CAST(string_split(file_path, '/')[-3] AS BIGINT) AS year,
       TRY_CAST(string_split(file_path, '/')[-2] AS BIGINT) AS month, sheet, row_no,
       map_from_entries(list((header, value) ORDER BY pos)) AS record
FROM e GROUP BY file_path, sheet, row_no"""

SHEET_FILTER_SQL = f"""
WITH firsts AS (SELECT file_path, min(landed_at) AS la FROM sheet_rows GROUP BY file_path)
SELECT s.file_path, s.sheet, upper(s.sheet) AS sheet_upper,
       coalesce(upper(s.sheet) IN ({_SHEETS_SQL}), false) AS kept,
       count(DISTINCT s.row_no) AS n_rows
FROM sheet_rows s JOIN firsts f ON s.file_path = f.file_path AND s.landed_at = f.la
GROUP BY s.file_path, s.sheet"""

HEADER_DETECT_SQL = REFINE_CTES_SQL + """
, sheets AS (SELECT DISTINCT file_path, su FROM k)
SELECT sheets.file_path, sheets.su AS sheet_upper, hc.hr AS header_row_no, hc.header,
       coalesce((SELECT count(DISTINCT k.row_no) FROM k WHERE k.file_path = sheets.file_path
                 AND k.su = sheets.su AND k.row_no > hc.hr), 0) AS n_after
FROM sheets LEFT JOIN hc ON hc.file_path = sheets.file_path AND hc.su = sheets.su"""

COLUMN_CENSUS_SQL = REFINE_CTES_SQL + """
, cells AS (SELECT DISTINCT file_path, su, unnest(header) AS header FROM hc),
per AS (SELECT header, count(*) AS n_sheets,
               min(TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'),
                   '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)) AS first_week,
               max(TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'),
                   '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)) AS last_week
        FROM cells WHERE header IS NOT NULL GROUP BY header)
SELECT row_number() OVER (ORDER BY header) AS position, header, n_sheets, first_week, last_week
FROM per"""

HEADER_MAPPING_SQL = COLUMN_CENSUS_SQL.replace(
    "SELECT row_number() OVER (ORDER BY header) AS position, header, n_sheets, first_week, "
    "last_week\nFROM per",
    f"SELECT header, {_fold_sql('header')} AS folded, {_column_sql('header')} AS \"column\", "
    f"{_known_sql('header')} AS known FROM per")

LATE_LANDINGS_SQL = """
SELECT * FROM (
  SELECT file_path,
         TRY_CAST(regexp_extract_all(regexp_extract(file_path, '[^/]*$'),
                  '(\\d{4}-\\d{2}-\\d{2})', 1)[2] AS DATE) AS week_end,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
         count(DISTINCT landed_at) AS n_landings,
         CAST(floor((epoch(min(landed_at)) - epoch(CAST(TRY_CAST(regexp_extract_all(
           regexp_extract(file_path, '[^/]*$'), '(\\d{4}-\\d{2}-\\d{2})', 1)[2] AS DATE)
           AS TIMESTAMP))) / 86400) AS BIGINT) AS delay_days
  FROM sheet_rows GROUP BY file_path) t
WHERE delay_days > 7 OR n_landings > 1"""

INGEST_REJECTS_SQL = REFINE_CTES_SQL + f"""
, dec AS (SELECT DISTINCT file_path, sheet, upper(sheet) AS su FROM r)
SELECT file_path, sheet, 'unknown_sheet' AS reason FROM dec
WHERE NOT coalesce(su IN ({_SHEETS_SQL}), false)
UNION ALL
SELECT dec.file_path, dec.sheet, 'no_header' FROM dec
WHERE dec.su IN ({_SHEETS_SQL})
  AND NOT EXISTS (SELECT 1 FROM hc WHERE hc.file_path = dec.file_path AND hc.su = dec.su)
UNION ALL
SELECT DISTINCT file_path, CAST(NULL AS VARCHAR), 'not_a_workbook' FROM fetch_log
WHERE status = 200 AND file_path IS NOT NULL
  AND NOT coalesce(starts_with(lower(content_type), 'application/vnd.openxmlformats'), false)"""

BULLETIN_COMPLETENESS_SQL = SILVER_STANDARDIZE_SQL.replace(
    "SELECT t.file_path AS source_file", ", silver AS (SELECT t.file_path AS source_file", 1) + f""")
, files AS (SELECT DISTINCT file_path FROM sheet_rows)
, per AS (SELECT source_file, count(*) AS n_rows, list_sort(list(DISTINCT sheet)) AS sheets
          FROM silver GROUP BY source_file)
SELECT files.file_path, coalesce(per.n_rows, 0) AS n_rows,
       coalesce(per.sheets, []) AS sheets,
       list_sort(list_filter([{", ".join(f"'{s}'" for s in sorted(SURVEY_SHEETS))}],
                             lambda x: NOT list_contains(coalesce(per.sheets, []), x))) AS missing,
       len(list_filter([{", ".join(f"'{s}'" for s in sorted(SURVEY_SHEETS))}],
                       lambda x: NOT list_contains(coalesce(per.sheets, []), x))) = 0 AS complete
FROM files LEFT JOIN per ON per.source_file = files.file_path"""
