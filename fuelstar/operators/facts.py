"""The four price facts of the star schema and their by-sheet corrections.

Every lookup is an equi-join against a materialized dimension whose row count
was checked (see ``Dimensions.side``), so silver is scanned once per fact and
never shuffled for a lookup. The state, region and country facts then
aggregate with partial (map-side) aggregation before their single shuffle, so
a state holding a large share of all rows is pre-reduced in every task.

By default facts read the rows of every sheet and municipalities match by
name alone, which keeps figures comparable with earlier builds of the star
schema. ``grain="sheet"`` reads only the fact's own sheet and
``match="name_state"`` also requires the state to match, so stations are
counted once and namesake municipalities keep their own prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstar.operators.dimensions import Dimensions

KEY_COLUMNS = ["data_inicial", "data_final", "ano", "mes_id", "semana",
               "produto_id", "unidade_id", "pais_id"]
MEASURE_COLUMNS = ["num_postos_pesquisados", "preco_medio_revenda", "preco_minimo_revenda",
                   "preco_maximo_revenda", "desvio_padrao_revenda", "coef_variacao_revenda"]

FACT_GEO_COLUMNS = {
    "fato_precos_municipio": ["regiao_id", "estado_id", "municipio_id", "is_capital"],
    "fato_precos_estado": ["regiao_id", "estado_id"],
    "fato_precos_regiao": ["regiao_id"],
    "fato_precos_pais": [],
}
FACT_NAMES = list(FACT_GEO_COLUMNS)

# Sheet each fact reads under grain="sheet".
FACT_SHEETS = {
    "fato_precos_municipio": "MUNICIPIOS",
    "fato_precos_estado": "ESTADOS",
    "fato_precos_regiao": "REGIOES",
    "fato_precos_pais": "BRASIL",
}


def fact_columns(name: str) -> list[str]:
    return KEY_COLUMNS + FACT_GEO_COLUMNS[name] + MEASURE_COLUMNS


def fact_schema(name: str) -> T.StructType:
    fields = []
    for c in fact_columns(name):
        if c in ("data_inicial", "data_final"):
            dtype = T.DateType()
        elif c in MEASURE_COLUMNS and c != "num_postos_pesquisados":
            dtype = T.DoubleType()
        else:
            dtype = T.LongType()
        fields.append(T.StructField(c, dtype))
    return T.StructType(fields)


def _by_grain(silver: DataFrame, fact: str, grain: str) -> DataFrame:
    if grain == "all":
        return silver
    if grain == "sheet":
        return silver.where(F.col("sheet") == FACT_SHEETS[fact])
    raise ValueError(f"unknown grain {grain!r}; use 'all' or 'sheet'")


def with_common_lookups(silver: DataFrame, dims: Dimensions) -> DataFrame:
    """Add produto_id, unidade_id, calendar parts of the week and pais_id = 1.

    Unmatched lookups leave nulls. The week matches null to null, because the
    week dimension keeps null date pairs as members.
    """
    dims.prepare("dim_produto", "dim_unidade", "dim_tempo")
    produto = dims.side("dim_produto").select(
        F.col("produto_descricao").alias("_produto"), "produto_id")
    unidade = dims.side("dim_unidade").select(
        F.col("unidade_descricao").alias("_unidade"), "unidade_id")
    tempo = dims.side("dim_tempo").select(
        F.col("data_inicial").alias("_d1"), F.col("data_final").alias("_d2"),
        "ano", "mes_id", "semana")
    out = (silver
           .join(produto, silver["produto"] == produto["_produto"], "left")
           .join(unidade, F.col("unidade_medida") == unidade["_unidade"], "left"))
    out = out.join(tempo, out["data_inicial"].eqNullSafe(tempo["_d1"])
                   & out["data_final"].eqNullSafe(tempo["_d2"]), "left")
    return out.drop("_produto", "_unidade", "_d1", "_d2").withColumn(
        "pais_id", F.lit(1).cast("long"))


def _measures_passthrough() -> list[Column]:
    return [F.col("num_postos_pesquisados").cast("long").alias("num_postos_pesquisados")] + [
        F.col(c).cast("double").alias(c) for c in MEASURE_COLUMNS[1:]]


def _mean(c: str) -> Column:
    # Summing decimals is exact and order-independent, so the mean does not
    # depend on partitioning; the division happens once, in double.
    return (F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))).alias(c)


def price_measures() -> list[Column]:
    """Stations summed (0 when all null), unweighted means, extreme prices."""
    return [
        F.coalesce(F.sum("num_postos_pesquisados"), F.lit(0)).cast("long").alias(
            "num_postos_pesquisados"),
        _mean("preco_medio_revenda"),
        F.min("preco_minimo_revenda").cast("double").alias("preco_minimo_revenda"),
        F.max("preco_maximo_revenda").cast("double").alias("preco_maximo_revenda"),
        _mean("desvio_padrao_revenda"),
        _mean("coef_variacao_revenda"),
    ]


def _aggregate(rows: DataFrame, name: str) -> DataFrame:
    keys = KEY_COLUMNS + FACT_GEO_COLUMNS[name]
    complete = rows.na.drop(subset=[k for k in keys if k != "pais_id"])
    return complete.groupBy(*keys).agg(*price_measures()).select(*fact_columns(name))


def fato_precos_municipio(silver_clean: DataFrame, dims: Dimensions, grain: str = "all",
                          match: str = "name") -> DataFrame:
    """Silver rows with their ids; no aggregation, repeated rows stay repeated.

    The state lookup adds no column but repeats a row once per state row of
    the same normalized name; the municipality lookup supplies the state,
    region and capital flag.
    """
    rows = _by_grain(silver_clean, "fato_precos_municipio", grain)
    rows = with_common_lookups(rows, dims)
    states = dims.side("state_names").select("estado")
    rows = rows.join(states, "estado", "left")
    if match == "name":
        rows = rows.join(dims.side("municipality_names"), "municipio", "left")
    elif match == "name_state":
        rows = rows.join(dims.side("municipality_state_names"), ["municipio", "estado"], "left")
    else:
        raise ValueError(f"unknown match {match!r}; use 'name' or 'name_state'")
    rows = rows.na.drop(subset=["regiao_id", "estado_id", "municipio_id"])
    return rows.select(*KEY_COLUMNS, "regiao_id", "estado_id", "municipio_id", "is_capital",
                       *_measures_passthrough())


def fato_precos_estado(silver_clean: DataFrame, dims: Dimensions, grain: str = "all") -> DataFrame:
    """Weekly prices per state: rows whose normalized state name is a dimension member."""
    rows = _by_grain(silver_clean, "fato_precos_estado", grain)
    rows = with_common_lookups(rows, dims).join(dims.side("state_names"), "estado", "inner")
    return _aggregate(rows, "fato_precos_estado")


def fato_precos_regiao(silver_clean: DataFrame, dims: Dimensions, grain: str = "all") -> DataFrame:
    """Weekly prices per region, from each row's own region spelled exactly."""
    rows = _by_grain(silver_clean, "fato_precos_regiao", grain)
    regiao = dims.side("dim_regiao").select(F.col("regiao_descricao").alias("regiao"), "regiao_id")
    rows = with_common_lookups(rows, dims).join(regiao, "regiao", "inner")
    return _aggregate(rows, "fato_precos_regiao")


def fato_precos_pais(silver_clean: DataFrame, dims: Dimensions, grain: str = "all") -> DataFrame:
    """Weekly national prices per product and unit."""
    rows = with_common_lookups(_by_grain(silver_clean, "fato_precos_pais", grain), dims)
    return _aggregate(rows, "fato_precos_pais")


FACT_BUILDERS = {
    "fato_precos_municipio": fato_precos_municipio,
    "fato_precos_estado": fato_precos_estado,
    "fato_precos_regiao": fato_precos_regiao,
    "fato_precos_pais": fato_precos_pais,
}


def combined_facts(silver_clean: DataFrame, dims: Dimensions) -> DataFrame:
    """The state, region and country facts from one scan and one shuffle of silver.

    Each silver row is tagged once per grain it feeds: the country always,
    its own region when that is a dimension member, and every state row of
    its normalized state name (looked up as one array per name, so the lookup
    table has one row per key). The tagged rows are aggregated together with
    partial aggregation, and each fact is a filter on the tag (``split_facts``).
    The splits equal ``fato_precos_estado``, ``fato_precos_regiao`` and
    ``fato_precos_pais``.
    """
    rows = with_common_lookups(silver_clean, dims)
    states = dims.bounded_side(
        dims["state_names"].groupBy("estado").agg(
            F.collect_list(F.struct("regiao_id", "estado_id")).alias("_states")),
        "state_names")
    regions = dims.side("dim_regiao").select(
        F.col("regiao_descricao").alias("regiao"), F.col("regiao_id").alias("_own_regiao"))
    rows = rows.join(states, "estado", "left").join(regions, "regiao", "left")
    null_id = F.lit(None).cast("long")
    grains = F.concat(
        F.array(F.struct(F.lit("pais").alias("grain"), null_id.alias("regiao_id"),
                         null_id.alias("estado_id"))),
        F.when(F.col("_own_regiao").isNotNull(), F.array(F.struct(
            F.lit("regiao").alias("grain"), F.col("_own_regiao").alias("regiao_id"),
            null_id.alias("estado_id")))).otherwise(F.array().cast(
                "array<struct<grain:string,regiao_id:bigint,estado_id:bigint>>")),
        F.coalesce(F.transform("_states", lambda s: F.struct(
            F.lit("estado").alias("grain"), s["regiao_id"].alias("regiao_id"),
            s["estado_id"].alias("estado_id"))), F.array().cast(
                "array<struct<grain:string,regiao_id:bigint,estado_id:bigint>>")))
    tagged = rows.select(*KEY_COLUMNS, *MEASURE_COLUMNS, F.inline(grains))
    complete = tagged.na.drop(subset=[k for k in KEY_COLUMNS if k != "pais_id"])
    return complete.groupBy("grain", *KEY_COLUMNS, "regiao_id", "estado_id").agg(
        *price_measures())


def split_facts(combined: DataFrame) -> dict[str, DataFrame]:
    """The three aggregated facts out of ``combined_facts``."""
    return {
        "fato_precos_estado": combined.where(F.col("grain") == "estado").select(
            *fact_columns("fato_precos_estado")),
        "fato_precos_regiao": combined.where(F.col("grain") == "regiao").select(
            *fact_columns("fato_precos_regiao")),
        "fato_precos_pais": combined.where(F.col("grain") == "pais").select(
            *fact_columns("fato_precos_pais")),
    }
