"""Data-quality reports over silver and the star schema.

Audits return findings as DataFrames and never fail a build. Checks over
silver rows use grouped aggregation (partial aggregation first), so a hot
state or product is pre-reduced in every task before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstar.functions.text import (CAPITALS, NULL_TOKENS, capital_flag, clear_null_tokens,
                                     normalize_text)
from fuelstar.operators import facts as fact_ops
from fuelstar.operators.dimensions import (DIMENSION_DESCRIPTIONS, DIMENSION_IDS, DIMENSION_NAMES,
                                           Dimensions)
from fuelstar.plans.star import (STAR_CTES_SQL, fato_estado_sql, fato_municipio_sql, fato_pais_sql,
                                 fato_regiao_sql, load_model, norm_sql, write_star_schema)
from fuelstar.session import run_dir
from fuelstar.sources.sinks import GoldStore
from fuelstar.sources.tables import clean_silver, read_silver

SURVEY_SHEETS = ["CAPITAIS", "MUNICIPIOS", "ESTADOS", "REGIOES", "BRASIL"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- star audits

def primary_key_audit(dims: Dimensions) -> DataFrame:
    frames = []
    for name in DIMENSION_NAMES:
        key = DIMENSION_IDS[name]
        frames.append(dims[name].agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col(key)).alias("n_distinct_ids"),
            F.count_if(F.col(key).isNull()).alias("n_null_ids"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("id_column"),
                 "n_rows", "n_distinct_ids", "n_null_ids"))
    return _union(frames)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct non-null ids and null ids of each dimension."""
    _, dims = load_model(spark, data_dir)
    return primary_key_audit(dims)


def foreign_key_audit(dims: Dimensions) -> DataFrame:
    """Orphans: a child whose parent id is null or absent from the parent table.

    Written as anti-joins; ``NOT IN`` would silently keep null parents out.
    """
    regions = dims.side("dim_regiao").select(F.col("regiao_id").alias("_parent"))
    states = dims.side("dim_estado").select(F.col("estado_id").alias("_parent"))

    def orphans(check, child, child_id, desc, parent_col, parents):
        rows = child.select(F.col(child_id).alias("child_id"), F.col(desc).alias("descricao"),
                            F.col(parent_col).alias("parent_id"))
        missing = rows.join(parents, rows["parent_id"] == parents["_parent"], "left_anti")
        return missing.select(F.lit(check).alias("check"), "child_id", "descricao", "parent_id")

    return _union([
        orphans("estado_regiao", dims["dim_estado"], "estado_id", "estado_descricao",
                "regiao_id", regions),
        orphans("municipio_estado", dims["dim_municipio"], "municipio_id",
                "municipio_descricao", "estado_id", states),
        orphans("municipio_regiao", dims["dim_municipio"], "municipio_id",
                "municipio_descricao", "regiao_id", regions),
    ])


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan states and municipalities; a null parent id is an orphan."""
    _, dims = load_model(spark, data_dir)
    return foreign_key_audit(dims)


def description_audit(dims: Dimensions) -> DataFrame:
    return _union([
        dims[name].agg(F.count_if(F.col(col).isNull()).alias("n_null")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "n_null")
        for name, col in DIMENSION_DESCRIPTIONS.items()])


def audit_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null descriptions per dimension."""
    _, dims = load_model(spark, data_dir)
    return description_audit(dims)


def schema_rows(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """(table_name, position, column_name, data_type) for each column of each schema."""
    rows = [(name, pos + 1, f.name, f.dataType.simpleString())
            for name, schema in tables.items() for pos, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position bigint, column_name string, data_type string")


def audit_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of silver, the dimensions and the facts, as built."""
    silver, dims = load_model(spark, data_dir)
    tables = {"silver_prices": read_silver(spark, data_dir).schema}
    for name in DIMENSION_NAMES:
        tables[name] = dims[name].schema
    for name, builder in fact_ops.FACT_BUILDERS.items():
        tables[name] = builder(silver, dims).schema
    return schema_rows(spark, tables)


def audit_summary(dims: Dimensions) -> DataFrame:
    """One count per check: duplicate and null ids, orphans, null descriptions."""
    keys = primary_key_audit(dims).select(
        F.concat(F.lit("duplicate_ids:"), "table_name").alias("check"),
        (F.col("n_rows") - F.col("n_distinct_ids") - F.col("n_null_ids")).alias("n_issues"))
    nulls = primary_key_audit(dims).select(
        F.concat(F.lit("null_ids:"), "table_name").alias("check"),
        F.col("n_null_ids").alias("n_issues"))
    found = foreign_key_audit(dims).groupBy("check").count()
    checks = dims["dim_mes"].sparkSession.createDataFrame(
        [(c,) for c in ["estado_regiao", "municipio_estado", "municipio_regiao"]], "check string")
    orphans = checks.join(found, "check", "left").select(
        F.concat(F.lit("orphans:"), "check").alias("check"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n_issues"))
    descriptions = description_audit(dims).select(
        F.concat(F.lit("null_descriptions:"), "table_name").alias("check"),
        F.col("n_null").alias("n_issues"))
    return _union([keys, nulls, orphans, descriptions])


def gold_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit job: counts per check, with the detailed findings stored alongside."""
    from fuelstar.plans.jobs import audit_star
    _, dims = load_model(spark, data_dir)
    return audit_star(spark, dims)


def star_counts(spark: SparkSession, silver: DataFrame,
                measures: dict[str, dict[str, int]]) -> DataFrame:
    """``metric, value`` of silver and of the measures taken while the star schema was written."""
    rows = [("columns:silver_prices", len(silver.columns)), ("rows:silver_prices", silver.count())]
    rows += [(f"rows:{name}", seen["n_rows"]) for name, seen in measures.items()]
    rows += [("distinct_regions:fato_precos_regiao", measures["fato_precos_regiao"]["regions"]),
             ("distinct_countries:fato_precos_pais", measures["fato_precos_pais"]["countries"]),
             ("capitals:dim_municipio", measures["dim_municipio"]["capitals"])]
    return spark.createDataFrame(rows, "metric string, value bigint")


def gold_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per table and the other summary figures of the model job."""
    silver, dims = load_model(spark, data_dir)
    store = GoldStore(spark, run_dir(spark, "counted_star"))
    return star_counts(spark, read_silver(spark, data_dir), write_star_schema(silver, store, dims))


def fact_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First n rows of the state fact in its key order."""
    silver, dims = load_model(spark, data_dir)
    fact = fact_ops.fato_precos_estado(silver, dims)
    return fact.orderBy("data_inicial", "data_final", "produto_id", "unidade_id",
                        "regiao_id", "estado_id").limit(n)


# ----------------------------------------------------------- lookups, copies

# Sheets whose rows carry each looked-up column.
LOOKUP_SHEETS = {
    "estado": ["CAPITAIS", "MUNICIPIOS", "ESTADOS"],
    "municipio": ["CAPITAIS", "MUNICIPIOS"],
    "regiao": ["ESTADOS", "REGIOES"],
    "produto": None,
    "unidade": None,
}


def unmatched_values(silver_raw: DataFrame, dims: Dimensions) -> DataFrame:
    """``lookup, value, n_rows`` of the values without a dimension row, from one scan.

    Rows are counted per distinct value first, so names are normalized once per spelling.
    """
    columns = {"estado": "estado", "municipio": "municipio", "regiao": "regiao",
               "produto": "produto", "unidade": "unidade_medida"}
    looked_up = [F.when(F.col("sheet").isin(LOOKUP_SHEETS[lookup]) if LOOKUP_SHEETS[lookup]
                        else F.lit(True), F.struct(F.lit(lookup).alias("lookup"),
                                                   F.col(column).alias("value")))
                 for lookup, column in columns.items()]
    counted = silver_raw.select(F.explode(F.array_compact(F.array(*looked_up))).alias("v")) \
        .groupBy("v.lookup", "v.value").agg(F.count(F.lit(1)).alias("n_rows"))
    cleared = clear_null_tokens("value")
    key = F.when(F.col("lookup").isin("estado", "municipio"), normalize_text(cleared)) \
        .otherwise(cleared)
    names = {"estado": normalize_text("estado_descricao"),
             "municipio": normalize_text("municipio_descricao"),
             "regiao": F.col("regiao_descricao"), "produto": F.col("produto_descricao"),
             "unidade": F.col("unidade_descricao")}
    dims.prepare(*(f"dim_{lookup}" for lookup in names))
    known = _union([dims[f"dim_{lookup}"].select(F.lit(lookup).alias("lookup"), name.alias("_key"))
                    for lookup, name in names.items()])
    return counted.withColumn("_key", key).join(known, ["lookup", "_key"], "left_anti") \
        .select("lookup", "value", "n_rows")


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver values that find no dimension row in the fact lookups."""
    silver = read_silver(spark, data_dir)
    _, dims = load_model(spark, data_dir)
    return unmatched_values(silver, dims)


NATURAL_KEY = ["sheet", "data_inicial", "data_final", "pais", "regiao", "estado", "municipio",
               "produto", "unidade_medida"]


def duplicate_keys(silver_raw: DataFrame) -> DataFrame:
    # Two-level count: copies of one full row collapse first, so a key held by
    # a huge number of identical rows is reduced by partial aggregation.
    per_row = silver_raw.groupBy(*silver_raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(*NATURAL_KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("source_file").alias("n_files"),
    )
    return out.where(F.col("n_rows") >= 2).select(*NATURAL_KEY, "n_rows", "n_distinct", "n_files")


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations stored more than once under the same natural key."""
    return duplicate_keys(read_silver(spark, data_dir))


# ------------------------------------------------------------ name reports

def normalized_names(silver_raw: DataFrame) -> DataFrame:
    cols = ["estado", "municipio", "produto"]
    values = silver_raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])))
    distinct = values.where(F.col("value").isNotNull()).distinct()
    return distinct.withColumn("normalized", normalize_text("value"))


def normalize_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct state, municipality and product spelling with its folded form."""
    return normalized_names(read_silver(spark, data_dir))


def capital_flags(silver_raw: DataFrame, capitals: list[str] | None = None) -> DataFrame:
    names = silver_raw.where(F.col("municipio").isNotNull()).select("municipio").distinct()
    return names.withColumn("is_capital", capital_flag("municipio", capitals))


def capital_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct municipality spelling flagged when it is a capital's exact name."""
    return capital_flags(read_silver(spark, data_dir))


def namesakes(silver_clean: DataFrame) -> DataFrame:
    rows = silver_clean.where(F.col("municipio").isNotNull() & F.col("estado").isNotNull()).select(
        normalize_text("municipio").alias("municipio"), normalize_text("estado").alias("estado"))
    per_state = rows.groupBy("municipio", "estado").agg(F.count(F.lit(1)).alias("_n"))
    out = per_state.groupBy("municipio").agg(
        F.sort_array(F.collect_list("estado")).alias("states"),
        F.count(F.lit(1)).alias("n_states"),
        F.sum("_n").alias("n_rows"))
    return out.where(F.col("n_states") >= 2)


def namesake_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality names found in two or more states."""
    return namesakes(clean_silver(read_silver(spark, data_dir)))


def region_conflicts(silver_clean: DataFrame) -> DataFrame:
    rows = silver_clean.where(F.col("estado").isNotNull() & F.col("regiao").isNotNull()).select(
        normalize_text("estado").alias("estado"), "regiao")
    per_region = rows.groupBy("estado", "regiao").agg(F.count(F.lit(1)).alias("n"))
    out = per_region.groupBy("estado").agg(
        F.sort_array(F.collect_list(F.struct("regiao", "n"))).alias("_pairs"))
    return out.where(F.size("_pairs") >= 2).select(
        "estado",
        F.col("_pairs.regiao").alias("regions"),
        F.col("_pairs.n").cast("array<bigint>").alias("n_rows_by_region"))


def state_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """States filed under more than one region."""
    return region_conflicts(clean_silver(read_silver(spark, data_dir)))


def unit_pairs(silver_clean: DataFrame) -> DataFrame:
    rows = silver_clean.select(normalize_text("produto").alias("produto"), "unidade_medida")
    pairs = rows.groupBy("produto", "unidade_medida").agg(F.count(F.lit(1)).alias("n_rows"))
    per_product = Window.partitionBy("produto")
    n_units = F.size(F.collect_set("unidade_medida").over(per_product))
    return pairs.withColumn("multi_unit", n_units >= 2)


def product_unit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the units they are priced in; products with several units flagged."""
    return unit_pairs(clean_silver(read_silver(spark, data_dir)))


def spelling_groups(silver_clean: DataFrame) -> DataFrame:
    cols = ["estado", "municipio", "produto"]
    values = silver_clean.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])))
    per_value = values.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_value.withColumn("normalized", normalize_text("value")).groupBy(
        "column", "normalized").agg(
        F.sort_array(F.collect_list("value")).alias("variants"),
        F.sum("_n").alias("n_rows"))
    return out.where(F.size("variants") >= 2)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings that fold to the same name, which split dimension members."""
    return spelling_groups(clean_silver(read_silver(spark, data_dir)))


# ------------------------------------------------------- coverage, checks

def weeks_missing(silver_raw: DataFrame) -> DataFrame:
    dated = silver_raw.where(F.col("data_inicial").isNotNull())
    span = dated.agg(F.min("data_inicial").alias("lo"), F.max("data_inicial").alias("hi"))
    weeks = span.where(F.col("lo").isNotNull()).select(F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    grid = weeks.select(F.explode(F.array(*[F.lit(s) for s in SURVEY_SHEETS])).alias("sheet"),
                        "week_start")
    seen = dated.select("sheet", F.col("data_inicial").alias("week_start")).distinct()
    return grid.join(seen, ["sheet", "week_start"], "left_anti")


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey sheet, weeks inside the covered span with no silver row."""
    return weeks_missing(read_silver(spark, data_dir))


def series_gaps(silver_clean: DataFrame) -> DataFrame:
    rows = silver_clean.where(
        (F.col("sheet") == "MUNICIPIOS") & F.col("municipio").isNotNull()
        & F.col("estado").isNotNull() & F.col("produto").isNotNull()
        & F.col("data_inicial").isNotNull()).select(
        normalize_text("municipio").alias("municipio"), normalize_text("estado").alias("estado"),
        normalize_text("produto").alias("produto"), "data_inicial").distinct()
    key = ["municipio", "estado", "produto"]
    series = Window.partitionBy(*key)
    with_next = rows.select(
        *key, "data_inicial",
        F.min("data_inicial").over(series).alias("_first"),
        F.lead("data_inicial").over(series.orderBy("data_inicial")).alias("_next"))
    # The first 7-day step from the series' first week that lies after this
    # observation; every step before the next observation is a gap.
    offset = F.datediff("data_inicial", "_first")
    step_after = F.date_add("_first", (F.floor(offset / 7) + 1).cast("int") * 7)
    gaps = with_next.where(F.col("_next").isNotNull()).withColumn("_lo", step_after).where(
        F.col("_lo") < F.col("_next"))
    steps = gaps.select(*key, F.explode(F.sequence(
        "_lo", F.date_sub("_next", 1), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return steps


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality price series that skip weeks inside their observed span."""
    return series_gaps(clean_silver(read_silver(spark, data_dir)))


def consistency_violations(silver_raw: DataFrame, cv_tol: float = 0.002) -> DataFrame:
    mean, lo, hi = (F.col("preco_medio_revenda"), F.col("preco_minimo_revenda"),
                    F.col("preco_maximo_revenda"))
    sd, cv, n = F.col("desvio_padrao_revenda"), F.col("coef_variacao_revenda"), F.col(
        "num_postos_pesquisados")
    rules = [
        ("min_gt_max", lo > hi),
        ("mean_outside_range", (mean < lo) | (mean > hi)),
        ("nonpositive_price", (mean <= 0) | (lo <= 0) | (hi <= 0)),
        ("stations_not_positive", n < 1),
        ("single_station_spread", (n == 1) & (lo != hi)),
        ("cv_mismatch", (mean > 0) & (F.abs(cv - sd / mean) > F.lit(cv_tol))),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in rules]), lambda x: x.isNotNull())
    return silver_raw.select(
        F.explode(broken).alias("rule"), "source_file", "sheet", "data_inicial", "regiao",
        "estado", "municipio", "produto")


def measure_consistency(spark: SparkSession, data_dir: str, cv_tol: float = 0.002) -> DataFrame:
    """Silver rows whose measures contradict each other, one row per broken rule."""
    return consistency_violations(read_silver(spark, data_dir), cv_tol)


def sheet_station_reconciliation(silver_clean: DataFrame) -> DataFrame:
    name = F.element_at(F.split("source_file", "/"), -1)
    suffix = F.concat(F.lit("_"), F.col("sheet"), F.lit(".csv"))
    bulletin = F.when(name.endswith(suffix),
                      F.substring(name, F.lit(1), F.length(name) - F.length(suffix)))
    rows = silver_clean.where(F.col("sheet").isin("MUNICIPIOS", "ESTADOS")).select(
        bulletin.alias("bulletin"), normalize_text("estado").alias("estado"),
        normalize_text("produto").alias("produto"), "unidade_medida", "sheet",
        "num_postos_pesquisados")
    keys = ["bulletin", "estado", "produto", "unidade_medida"]
    rows = rows.na.drop(subset=keys)
    out = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("sheet") == "MUNICIPIOS", F.col("num_postos_pesquisados"))).alias(
            "muni_stations"),
        F.sum(F.when(F.col("sheet") == "ESTADOS", F.col("num_postos_pesquisados"))).alias(
            "state_stations"))
    return out.select(*keys, F.col("muni_stations").cast("long"),
                      F.col("state_stations").cast("long"),
                      (F.col("state_stations") - F.col("muni_stations")).cast("long").alias("diff"))


def sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations summed over municipality rows against the state row, per bulletin."""
    return sheet_station_reconciliation(clean_silver(read_silver(spark, data_dir)))


DEFAULT_KEYS = ["data_inicial", "data_final", "produto", "unidade_medida"]


def key_completeness(silver_raw: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or DEFAULT_KEYS
    text = {f.name for f in silver_raw.schema.fields if isinstance(f.dataType, T.StringType)}
    present = [F.col(k).isNotNull() & (~F.col(k).isin(NULL_TOKENS) if k in text else F.lit(True))
               for k in keys]
    complete = reduce(lambda a, b: a & b, present)
    out = silver_raw.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(complete, F.lit(False))).alias("n_complete"))
    return out.withColumn("n_dropped", F.col("n_rows") - F.col("n_complete"))


def complete_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet, rows that keep every key column after null tokens are cleared."""
    return key_completeness(read_silver(spark, data_dir))


# ------------------------------------------------------------- sketches

def approx_municipality_counts(silver_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = silver_clean.where(
        (F.col("sheet") == "MUNICIPIOS") & F.col("municipio").isNotNull()
        & F.col("estado").isNotNull() & F.col("data_inicial").isNotNull())
    return rows.groupBy(normalize_text("estado").alias("estado"), "data_inicial").agg(
        F.approx_count_distinct(normalize_text("municipio"), rsd).cast("double").alias(
            "n_municipalities"))


def approx_distinct_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct municipalities per state and week."""
    return approx_municipality_counts(clean_silver(read_silver(spark, data_dir)))


def approx_quartiles(silver_clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = silver_clean.where(
        (F.col("sheet") == "MUNICIPIOS") & F.col("preco_medio_revenda").isNotNull()
        & F.col("produto").isNotNull() & F.col("unidade_medida").isNotNull()
        & F.col("data_inicial").isNotNull())
    mean = F.col("preco_medio_revenda").cast("double")
    out = rows.groupBy(normalize_text("produto").alias("produto"), "unidade_medida",
                       "data_inicial").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(mean, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return out.select("produto", "unidade_medida", "data_inicial", "n",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of municipality mean prices per product and week."""
    return approx_quartiles(clean_silver(read_silver(spark, data_dir)))



# ----------------------------------------------------------- reference SQL
# DuckDB statements stating each report's result over the stored tables.

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_CAPS = ", ".join("'" + c + "'" for c in CAPITALS)
_DIM_KEYS = [("dim_produto", "produto_id"), ("dim_unidade", "unidade_id"),
             ("dim_tempo", "tempo_id"), ("dim_mes", "mes_id"), ("dim_pais", "pais_id"),
             ("dim_regiao", "regiao_id"), ("dim_estado", "estado_id"),
             ("dim_municipio", "municipio_id")]
_DESCRIPTIONS = [("dim_produto", "produto_descricao"), ("dim_unidade", "unidade_descricao"),
                 ("dim_mes", "mes_descricao"), ("dim_pais", "pais_descricao"),
                 ("dim_regiao", "regiao_descricao"), ("dim_estado", "estado_descricao"),
                 ("dim_municipio", "municipio_descricao")]

_PK_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS id_column, count(*) AS n_rows, "
    f"count(DISTINCT {k}) AS n_distinct_ids, count(*) FILTER (WHERE {k} IS NULL) AS n_null_ids "
    f"FROM {t}" for t, k in _DIM_KEYS)
_FK_ROWS = """
SELECT 'estado_regiao' AS "check", estado_id AS child_id, estado_descricao AS descricao,
       regiao_id AS parent_id
FROM dim_estado WHERE regiao_id IS NULL OR regiao_id NOT IN (SELECT regiao_id FROM dim_regiao)
UNION ALL
SELECT 'municipio_estado', municipio_id, municipio_descricao, estado_id
FROM dim_municipio WHERE estado_id IS NULL OR estado_id NOT IN (SELECT estado_id FROM dim_estado)
UNION ALL
SELECT 'municipio_regiao', municipio_id, municipio_descricao, regiao_id
FROM dim_municipio WHERE regiao_id IS NULL OR regiao_id NOT IN (SELECT regiao_id FROM dim_regiao)"""
_DESC_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS n_null FROM {t}" for t, c in _DESCRIPTIONS)

AUDIT_PRIMARY_KEYS_SQL = STAR_CTES_SQL + _PK_ROWS
AUDIT_FOREIGN_KEYS_SQL = STAR_CTES_SQL + _FK_ROWS
AUDIT_DESCRIPTIONS_SQL = STAR_CTES_SQL + _DESC_ROWS
GOLD_AUDIT_REPORT_SQL = STAR_CTES_SQL + f""", pk AS ({_PK_ROWS}), fk AS ({_FK_ROWS}),
checks AS (SELECT * FROM (VALUES ('estado_regiao'), ('municipio_estado'),
                                 ('municipio_regiao')) v(c)),
dd AS ({_DESC_ROWS})
SELECT 'duplicate_ids:' || table_name AS "check", n_rows - n_distinct_ids - n_null_ids AS n_issues
FROM pk
UNION ALL SELECT 'null_ids:' || table_name, n_null_ids FROM pk
UNION ALL SELECT 'orphans:' || c, (SELECT count(*) FROM fk WHERE fk."check" = checks.c)
FROM checks
UNION ALL SELECT 'null_descriptions:' || table_name, n_null FROM dd"""

GOLD_TABLE_COUNTS_SQL = STAR_CTES_SQL + f"""
, fm AS ({fato_municipio_sql(None, False)}), fe AS ({fato_estado_sql(None)}),
fr AS ({fato_regiao_sql(None)}), fp AS ({fato_pais_sql(None)})
SELECT 'rows:silver_prices' AS metric, count(*) AS value FROM silver_prices
UNION ALL SELECT 'columns:silver_prices', (SELECT count(*) FROM (DESCRIBE silver_prices))
""" + "".join(f"UNION ALL SELECT 'rows:{t}', count(*) FROM {t}\n" for t, _ in _DIM_KEYS) + """
UNION ALL SELECT 'rows:fato_precos_municipio', count(*) FROM fm
UNION ALL SELECT 'rows:fato_precos_estado', count(*) FROM fe
UNION ALL SELECT 'rows:fato_precos_regiao', count(*) FROM fr
UNION ALL SELECT 'rows:fato_precos_pais', count(*) FROM fp
UNION ALL SELECT 'distinct_regions:fato_precos_regiao', count(DISTINCT regiao_id) FROM fr
UNION ALL SELECT 'distinct_countries:fato_precos_pais', count(DISTINCT pais_id) FROM fp
UNION ALL SELECT 'capitals:dim_municipio', CAST(coalesce(sum(is_capital), 0) AS BIGINT)
FROM dim_municipio"""

FACT_PREVIEW_SQL = STAR_CTES_SQL + f", fe AS ({fato_estado_sql(None)})" + """
SELECT * FROM fe ORDER BY data_inicial, data_final, produto_id, unidade_id, regiao_id, estado_id
LIMIT 10"""

UNMATCHED_LOOKUPS_SQL = STAR_CTES_SQL + f"""
, raw AS (SELECT sheet, estado, municipio, regiao AS regiao_raw, produto, unidade_medida,
                 {norm_sql("CASE WHEN estado IN (" + _TOKENS + ") THEN NULL ELSE estado END")} AS ek,
                 {norm_sql("CASE WHEN municipio IN (" + _TOKENS + ") THEN NULL ELSE municipio END")} AS mk,
                 CASE WHEN regiao IN ({_TOKENS}) THEN NULL ELSE regiao END AS rk,
                 CASE WHEN produto IN ({_TOKENS}) THEN NULL ELSE produto END AS pk,
                 CASE WHEN unidade_medida IN ({_TOKENS}) THEN NULL ELSE unidade_medida END AS uk
          FROM silver_prices)
SELECT 'estado' AS lookup, estado AS value, count(*) AS n_rows FROM raw
WHERE sheet IN ('CAPITAIS', 'MUNICIPIOS', 'ESTADOS')
  AND (ek IS NULL OR ek NOT IN (SELECT k FROM estado_keys WHERE k IS NOT NULL)) GROUP BY ALL
UNION ALL
SELECT 'municipio', municipio, count(*) FROM raw WHERE sheet IN ('CAPITAIS', 'MUNICIPIOS')
  AND (mk IS NULL OR mk NOT IN (SELECT k FROM municipio_keys WHERE k IS NOT NULL)) GROUP BY ALL
UNION ALL
SELECT 'regiao', regiao_raw, count(*) FROM raw WHERE sheet IN ('ESTADOS', 'REGIOES')
  AND (rk IS NULL OR rk NOT IN (SELECT regiao_descricao FROM dim_regiao)) GROUP BY ALL
UNION ALL
SELECT 'produto', produto, count(*) FROM raw
WHERE pk IS NULL OR pk NOT IN (SELECT produto_descricao FROM dim_produto) GROUP BY ALL
UNION ALL
SELECT 'unidade', unidade_medida, count(*) FROM raw
WHERE uk IS NULL OR uk NOT IN (SELECT unidade_descricao FROM dim_unidade) GROUP BY ALL"""

DUPLICATE_OBSERVATIONS_SQL = """
SELECT sheet, data_inicial, data_final, pais, regiao, estado, municipio, produto, unidade_medida,
       count(*) AS n_rows, count(DISTINCT s) AS n_distinct, count(DISTINCT source_file) AS n_files
FROM (SELECT *, silver_prices AS s FROM silver_prices) t
GROUP BY sheet, data_inicial, data_final, pais, regiao, estado, municipio, produto, unidade_medida
HAVING count(*) >= 2"""

NORMALIZE_TEXT_SQL = f"""
SELECT DISTINCT c AS "column", v AS value, {norm_sql('v')} AS normalized FROM (
  SELECT 'estado' AS c, estado AS v FROM silver_prices UNION ALL
  SELECT 'municipio', municipio FROM silver_prices UNION ALL
  SELECT 'produto', produto FROM silver_prices) t WHERE v IS NOT NULL"""

CAPITAL_FLAG_SQL = f"""
SELECT DISTINCT municipio,
       CAST(CASE WHEN municipio IN ({_CAPS}) THEN 1 ELSE 0 END AS BIGINT) AS is_capital
FROM silver_prices WHERE municipio IS NOT NULL"""

MEASURE_CONSISTENCY_SQL = """
SELECT rule, source_file, sheet, data_inicial, regiao, estado, municipio, produto FROM (
  SELECT 'min_gt_max' AS rule, * FROM silver_prices
  WHERE preco_minimo_revenda > preco_maximo_revenda
  UNION ALL SELECT 'mean_outside_range', * FROM silver_prices
  WHERE preco_medio_revenda < preco_minimo_revenda OR preco_medio_revenda > preco_maximo_revenda
  UNION ALL SELECT 'nonpositive_price', * FROM silver_prices
  WHERE preco_medio_revenda <= 0 OR preco_minimo_revenda <= 0 OR preco_maximo_revenda <= 0
  UNION ALL SELECT 'stations_not_positive', * FROM silver_prices WHERE num_postos_pesquisados < 1
  UNION ALL SELECT 'single_station_spread', * FROM silver_prices
  WHERE num_postos_pesquisados = 1 AND preco_minimo_revenda <> preco_maximo_revenda
  UNION ALL SELECT 'cv_mismatch', * FROM silver_prices
  WHERE preco_medio_revenda > 0
    AND abs(CAST(coef_variacao_revenda AS DOUBLE)
            - CAST(desvio_padrao_revenda AS DOUBLE) / CAST(preco_medio_revenda AS DOUBLE)) > 0.002
) t"""

_CLEAN_SILVER = f"""
WITH c AS (SELECT sheet, source_file, data_inicial, num_postos_pesquisados,
  CASE WHEN estado IN ({_TOKENS}) THEN NULL ELSE estado END AS estado,
  CASE WHEN municipio IN ({_TOKENS}) THEN NULL ELSE municipio END AS municipio,
  CASE WHEN regiao IN ({_TOKENS}) THEN NULL ELSE regiao END AS regiao,
  CASE WHEN produto IN ({_TOKENS}) THEN NULL ELSE produto END AS produto,
  CASE WHEN unidade_medida IN ({_TOKENS}) THEN NULL ELSE unidade_medida END AS unidade_medida
  FROM silver_prices)"""

NAMESAKE_MUNICIPALITIES_SQL = _CLEAN_SILVER + f"""
SELECT m AS municipio, list_sort(list(DISTINCT e)) AS states, count(DISTINCT e) AS n_states,
       count(*) AS n_rows
FROM (SELECT {norm_sql('municipio')} AS m, {norm_sql('estado')} AS e FROM c
      WHERE municipio IS NOT NULL AND estado IS NOT NULL) t
GROUP BY m HAVING count(DISTINCT e) >= 2"""

STATE_REGION_CONFLICTS_SQL = _CLEAN_SILVER + f"""
, p AS (SELECT {norm_sql('estado')} AS estado, regiao, count(*) AS n FROM c
        WHERE estado IS NOT NULL AND regiao IS NOT NULL GROUP BY ALL)
SELECT estado, list(regiao ORDER BY regiao) AS regions,
       list(n ORDER BY regiao) AS n_rows_by_region
FROM p GROUP BY estado HAVING count(*) >= 2"""

PRODUCT_UNIT_PAIRS_SQL = _CLEAN_SILVER + f"""
, p AS (SELECT {norm_sql('produto')} AS produto, unidade_medida, count(*) AS n_rows FROM c
        GROUP BY ALL)
SELECT p.produto, p.unidade_medida, p.n_rows,
       coalesce((SELECT count(DISTINCT q.unidade_medida) FROM p q
                 WHERE q.produto IS NOT DISTINCT FROM p.produto), 0) >= 2 AS multi_unit
FROM p"""

SPELLING_VARIANTS_SQL = _CLEAN_SILVER + f"""
, v AS (SELECT 'estado' AS col, estado AS value FROM c WHERE estado IS NOT NULL UNION ALL
        SELECT 'municipio', municipio FROM c WHERE municipio IS NOT NULL UNION ALL
        SELECT 'produto', produto FROM c WHERE produto IS NOT NULL)
SELECT col AS "column", {norm_sql('value')} AS normalized,
       list_sort(list(DISTINCT value)) AS variants, count(*) AS n_rows
FROM v GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2"""

MISSING_WEEKS_SQL = """
WITH span AS (SELECT min(data_inicial) AS lo, max(data_inicial) AS hi FROM silver_prices
              WHERE data_inicial IS NOT NULL),
weeks AS (SELECT CAST(w AS DATE) AS week_start FROM span,
          generate_series(span.lo, span.hi, INTERVAL 7 DAY) g(w) WHERE span.lo IS NOT NULL),
sheets AS (SELECT * FROM (VALUES ('CAPITAIS'), ('MUNICIPIOS'), ('ESTADOS'), ('REGIOES'),
                                 ('BRASIL')) v(sheet))
SELECT sheets.sheet, weeks.week_start FROM sheets, weeks
WHERE NOT EXISTS (SELECT 1 FROM silver_prices s WHERE s.sheet = sheets.sheet
                  AND s.data_inicial = weeks.week_start)"""

COVERAGE_GAPS_SQL = _CLEAN_SILVER + f"""
, r AS (SELECT DISTINCT {norm_sql('municipio')} AS municipio, {norm_sql('estado')} AS estado,
               {norm_sql('produto')} AS produto, data_inicial FROM c
        WHERE sheet = 'MUNICIPIOS' AND municipio IS NOT NULL AND estado IS NOT NULL
          AND produto IS NOT NULL AND data_inicial IS NOT NULL),
sr AS (SELECT municipio, estado, produto, min(data_inicial) AS lo, max(data_inicial) AS hi
       FROM r GROUP BY ALL),
grid AS (SELECT municipio, estado, produto, CAST(w AS DATE) AS week_start FROM sr,
         generate_series(sr.lo + INTERVAL 7 DAY, sr.hi - INTERVAL 1 DAY, INTERVAL 7 DAY) g(w))
SELECT g.* FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.municipio = g.municipio AND r.estado = g.estado
    AND r.produto = g.produto AND r.data_inicial = g.week_start)"""

SHEET_RECONCILIATION_SQL = _CLEAN_SILVER + f"""
, r AS (SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'),
                              '_' || sheet || '\\.csv$', '') AS bulletin,
               {norm_sql('estado')} AS estado, {norm_sql('produto')} AS produto, unidade_medida,
               sheet, num_postos_pesquisados FROM c
        WHERE sheet IN ('MUNICIPIOS', 'ESTADOS')
          AND ends_with(regexp_extract(source_file, '[^/]*$'), '_' || sheet || '.csv'))
SELECT bulletin, estado, produto, unidade_medida,
       CAST(sum(num_postos_pesquisados) FILTER (WHERE sheet = 'MUNICIPIOS') AS BIGINT)
         AS muni_stations,
       CAST(sum(num_postos_pesquisados) FILTER (WHERE sheet = 'ESTADOS') AS BIGINT)
         AS state_stations,
       CAST(sum(num_postos_pesquisados) FILTER (WHERE sheet = 'ESTADOS')
            - sum(num_postos_pesquisados) FILTER (WHERE sheet = 'MUNICIPIOS') AS BIGINT) AS diff
FROM r WHERE bulletin IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL
  AND unidade_medida IS NOT NULL
GROUP BY ALL"""

COMPLETE_KEY_ROWS_SQL = f"""
SELECT sheet, count(*) AS n_rows,
       count(*) FILTER (WHERE data_inicial IS NOT NULL AND data_final IS NOT NULL
                        AND produto IS NOT NULL AND produto NOT IN ({_TOKENS})
                        AND unidade_medida IS NOT NULL AND unidade_medida NOT IN ({_TOKENS}))
         AS n_complete,
       count(*) - count(*) FILTER (WHERE data_inicial IS NOT NULL AND data_final IS NOT NULL
                        AND produto IS NOT NULL AND produto NOT IN ({_TOKENS})
                        AND unidade_medida IS NOT NULL AND unidade_medida NOT IN ({_TOKENS}))
         AS n_dropped
FROM silver_prices GROUP BY sheet"""
