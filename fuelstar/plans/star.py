"""Model jobs: the star schema of dimensions and price facts, built from silver.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
survey's stored tables, and returns a lazy DataFrame. Dimensions and facts are
written to the shared gold folder (see ``fuelstar.session``) and
returned as stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.functions.text import CAPITALS, NULL_TOKENS
from fuelstar.operators import facts as fact_ops
from fuelstar.operators.dimensions import (DIMENSION_NAMES, DIMENSION_SCHEMAS, Dimensions,
                                           build_dimensions)
from fuelstar.session import data_set_dir, run_dir
from fuelstar.sources.sinks import (GoldStore, read_parquet, unsorted_writes, write_all,
                                    write_parquet)
from fuelstar.sources.tables import clean_silver, read_silver


def load_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Dimensions]:
    """Clean silver and its dimensions, which are built anew as the job uses them."""
    silver = clean_silver(read_silver(spark, data_dir))
    return silver, build_dimensions(spark, silver)


def _gold_path(spark: SparkSession, name: str) -> str:
    """A new folder for each result, so that no job overwrites what another one reads."""
    return run_dir(spark, f"gold/{name}")


def _stored_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, dims = load_model(spark, data_dir)
    path = _gold_path(spark, name)
    write_parquet(dims[name], path)
    return read_parquet(spark, path, DIMENSION_SCHEMAS[name])


# Matching by name repeats silver rows many times over, so the rows of these facts are
# written by the tasks that make them.
WRITTEN_IN_PLACE = {"fato_precos_municipio"}


def _stored_fact(spark: SparkSession, name: str, fact: DataFrame) -> DataFrame:
    path = _gold_path(spark, name)
    with unsorted_writes(spark):
        write_parquet(fact, path, partition_by=["ano"], gather=name not in WRITTEN_IN_PLACE)
    return read_parquet(spark, path, fact_ops.fact_schema(name))


def dim_produto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products numbered 1..n in code-point order."""
    return _stored_dimension(spark, data_dir, "dim_produto")


def dim_unidade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of measure numbered 1..n."""
    return _stored_dimension(spark, data_dir, "dim_unidade")


def dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey weeks (date pairs, nulls included) with calendar parts."""
    return _stored_dimension(spark, data_dir, "dim_tempo")


def dim_mes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve months."""
    return _stored_dimension(spark, data_dir, "dim_mes")


def dim_pais(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries numbered 1..n."""
    return _stored_dimension(spark, data_dir, "dim_pais")


def dim_regiao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions, null tokens cleared, numbered 1..n."""
    return _stored_dimension(spark, data_dir, "dim_regiao")


def dim_estado(spark: SparkSession, data_dir: str) -> DataFrame:
    """(state, region) pairs with the region's id."""
    return _stored_dimension(spark, data_dir, "dim_estado")


def dim_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """(municipality, state) pairs with state and region ids and the capital flag."""
    return _stored_dimension(spark, data_dir, "dim_municipio")


def fato_precos_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality fact, all sheets, matched by name alone; stored by year."""
    silver, dims = load_model(spark, data_dir)
    return _stored_fact(spark, "fato_precos_municipio",
                        fact_ops.fato_precos_municipio(silver, dims))


def fato_precos_estado(spark: SparkSession, data_dir: str) -> DataFrame:
    """State fact over every sheet whose state resolves; stored by year."""
    silver, dims = load_model(spark, data_dir)
    return _stored_fact(spark, "fato_precos_estado", fact_ops.fato_precos_estado(silver, dims))


def fato_precos_regiao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region fact over every row naming a known region; stored by year."""
    silver, dims = load_model(spark, data_dir)
    return _stored_fact(spark, "fato_precos_regiao", fact_ops.fato_precos_regiao(silver, dims))


def fato_precos_pais(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country fact over the rows of all sheets; stored by year."""
    silver, dims = load_model(spark, data_dir)
    return _stored_fact(spark, "fato_precos_pais", fact_ops.fato_precos_pais(silver, dims))


def fato_precos_municipio_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """MUNICIPIOS rows only, matched by municipality and state together."""
    silver, dims = load_model(spark, data_dir)
    return fact_ops.fato_precos_municipio(silver, dims, grain="sheet", match="name_state")


def fato_precos_estado_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """State fact from the ESTADOS sheet alone."""
    silver, dims = load_model(spark, data_dir)
    return fact_ops.fato_precos_estado(silver, dims, grain="sheet")


def fato_precos_regiao_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region fact from the REGIOES sheet alone."""
    silver, dims = load_model(spark, data_dir)
    return fact_ops.fato_precos_regiao(silver, dims, grain="sheet")


def fato_precos_pais_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country fact from the BRASIL sheet alone, each station counted once."""
    silver, dims = load_model(spark, data_dir)
    return fact_ops.fato_precos_pais(silver, dims, grain="sheet")


def capital_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality fact rows of municipalities flagged as capitals."""
    silver, dims = load_model(spark, data_dir)
    return fact_ops.fato_precos_municipio(silver, dims).where(F.col("is_capital") == 1)


def weekly_state_prices_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's weekly price per state, with names instead of ids."""
    silver, dims = load_model(spark, data_dir)
    return named_state_prices(fact_ops.fato_precos_estado(silver, dims), dims)


def named_state_prices(fact: DataFrame, dims: Dimensions) -> DataFrame:
    produto = dims.side("dim_produto").select("produto_id", F.col("produto_descricao").alias("produto"))
    unidade = dims.side("dim_unidade").select("unidade_id", F.col("unidade_descricao").alias("unidade"))
    estado = dims.side("dim_estado").select("estado_id", F.col("estado_descricao").alias("estado"))
    regiao = dims.side("dim_regiao").select("regiao_id", F.col("regiao_descricao").alias("regiao"))
    named = (fact.join(produto, "produto_id").join(unidade, "unidade_id")
             .join(estado, "estado_id").join(regiao, "regiao_id"))
    return named.select("data_inicial", "data_final", "produto", "unidade", "regiao", "estado",
                        *fact_ops.MEASURE_COLUMNS)


def write_star_schema(silver_clean: DataFrame, store: GoldStore, dims: Dimensions,
                      version: str | None = None,
                      further: dict[str, DataFrame] | None = None) -> dict[str, dict[str, int]]:
    """Write the twelve tables into a new gold version and publish them together.

    The facts look their ids up in the dimensions as stored. ``further`` tables become part
    of the same version. Returns each table's measures, taken while it was written.
    """
    store.begin(version)
    dims.prepare(*DIMENSION_NAMES)
    capitals = {"dim_municipio": {"capitals": F.sum("is_capital")}}
    measures = dict(zip(DIMENSION_NAMES, write_all(
        [lambda n=name: store.write(n, dims[n], **capitals.get(n, {}))
         for name in DIMENSION_NAMES])))
    dims = dims.replaced({name: store.table(name, DIMENSION_SCHEMAS[name])
                          for name in DIMENSION_NAMES})
    # The three aggregated facts share one scan and one shuffle of silver.
    combined = fact_ops.combined_facts(silver_clean, dims).persist(StorageLevel.MEMORY_AND_DISK)
    facts = fact_ops.split_facts(combined)
    facts["fato_precos_municipio"] = fact_ops.fato_precos_municipio(silver_clean, dims)
    # Regions and countries are few, so a set of their ids stays small.
    members = {"fato_precos_regiao": {"regions": F.size(F.collect_set("regiao_id"))},
               "fato_precos_pais": {"countries": F.size(F.collect_set("pais_id"))}}
    names = [*fact_ops.FACT_NAMES, *(further or {})]
    try:
        with unsorted_writes(silver_clean.sparkSession):
            measures |= dict(zip(names, write_all(
                [lambda n=name: store.write(n, facts[n], partition_by=["ano"],
                                            gather=n not in WRITTEN_IN_PLACE, **members.get(n, {}))
                 for name in fact_ops.FACT_NAMES]
                + [lambda n=name: store.write(n, further[n]) for name in further or {}])))
    finally:
        combined.unpersist()
    store.publish()
    return measures


def build_star_schema(spark: SparkSession, silver_clean: DataFrame, store: GoldStore,
                      dims: Dimensions | None = None) -> DataFrame:
    """Build and publish the star schema; ``table_name, n_rows`` of its twelve tables."""
    measures = write_star_schema(silver_clean, store, dims or build_dimensions(spark, silver_clean))
    return row_counts(spark, measures)


def row_counts(spark: SparkSession, measures: dict[str, dict[str, int]]) -> DataFrame:
    """``table_name, n_rows`` out of the measures of a written star schema."""
    return spark.createDataFrame([(name, measures[name]["n_rows"])
                                  for name in DIMENSION_NAMES + fact_ops.FACT_NAMES],
                                 "table_name string, n_rows bigint")


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model job: store the eight dimensions and four facts together; row counts."""
    silver, dims = load_model(spark, data_dir)
    store = GoldStore(spark, data_set_dir(spark, "star", data_dir))
    return build_star_schema(spark, silver, store, dims)


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views under their
# names) that state what the model queries return; the tests compare each
# query with its statement.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_CAPITALS_SQL = ", ".join("'" + c + "'" for c in CAPITALS)


def norm_sql(expr: str) -> str:
    """DuckDB form of the name fold for Latin text: accents and superscripts."""
    folded = (f"replace(replace(replace(replace(replace(strip_accents({expr}), 'º', 'o'), "
              f"'ª', 'a'), '¹', '1'), '²', '2'), '³', '3')")
    ascii_only = f"regexp_replace({folded}, '[^\\x00-\\x7F]', '', 'g')"
    return (f"upper(regexp_replace({ascii_only}, "
            f"'^[\\x09-\\x0D\\x1C-\\x20]+|[\\x09-\\x0D\\x1C-\\x20]+$', '', 'g'))")


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


STAR_CTES_SQL = f"""
WITH s AS (
  SELECT data_inicial, data_final, sheet, source_file, num_postos_pesquisados,
         preco_medio_revenda, preco_minimo_revenda, preco_maximo_revenda,
         desvio_padrao_revenda, coef_variacao_revenda,
         {_tok('pais')}, {_tok('regiao')}, {_tok('estado')}, {_tok('municipio')},
         {_tok('produto')}, {_tok('unidade_medida')}
  FROM silver_prices),
dim_produto AS (
  SELECT row_number() OVER (ORDER BY produto) AS produto_id, produto AS produto_descricao
  FROM (SELECT DISTINCT produto FROM s WHERE produto IS NOT NULL) t),
dim_unidade AS (
  SELECT row_number() OVER (ORDER BY unidade_medida) AS unidade_id,
         unidade_medida AS unidade_descricao
  FROM (SELECT DISTINCT unidade_medida FROM s WHERE unidade_medida IS NOT NULL) t),
dim_tempo AS (
  SELECT row_number() OVER (ORDER BY data_inicial NULLS LAST, data_final NULLS LAST) AS tempo_id,
         data_inicial, data_final, year(data_inicial) AS ano, month(data_inicial) AS mes_id,
         weekofyear(data_inicial) AS semana, day(data_inicial) AS dia
  FROM (SELECT DISTINCT data_inicial, data_final FROM s) t),
dim_mes AS (
  SELECT CAST(m AS BIGINT) AS mes_id, strftime(make_date(2000, CAST(m AS INTEGER), 1), '%B') AS mes_descricao
  FROM range(1, 13) r(m)),
dim_pais AS (
  SELECT row_number() OVER (ORDER BY pais) AS pais_id, pais AS pais_descricao
  FROM (SELECT DISTINCT pais FROM s WHERE pais IS NOT NULL) t),
dim_regiao AS (
  SELECT row_number() OVER (ORDER BY regiao) AS regiao_id, regiao AS regiao_descricao
  FROM (SELECT DISTINCT regiao FROM s WHERE regiao IS NOT NULL) t),
dim_estado AS (
  SELECT e.estado_id, e.estado_descricao, r.regiao_id
  FROM (SELECT row_number() OVER (ORDER BY estado, regiao) AS estado_id,
               estado AS estado_descricao, regiao
        FROM (SELECT DISTINCT estado, regiao FROM s
              WHERE estado IS NOT NULL AND regiao IS NOT NULL) t) e
  LEFT JOIN dim_regiao r ON r.regiao_descricao = e.regiao),
dim_municipio AS (
  SELECT row_number() OVER (ORDER BY m.municipio NULLS LAST, m.estado NULLS LAST,
                                     e.estado_id NULLS LAST) AS municipio_id,
         m.municipio AS municipio_descricao, e.regiao_id, e.estado_id,
         CAST(CASE WHEN m.municipio IN ({_CAPITALS_SQL}) THEN 1 ELSE 0 END AS BIGINT) AS is_capital
  FROM (SELECT DISTINCT municipio, estado FROM s WHERE municipio IS NOT NULL) m
  LEFT JOIN dim_estado e ON e.estado_descricao = m.estado),
base AS (
  SELECT s.*, p.produto_id, u.unidade_id, t.ano, t.mes_id, t.semana, CAST(1 AS BIGINT) AS pais_id,
         {norm_sql('s.estado')} AS estado_key, {norm_sql('s.municipio')} AS municipio_key
  FROM s
  LEFT JOIN dim_produto p ON p.produto_descricao = s.produto
  LEFT JOIN dim_unidade u ON u.unidade_descricao = s.unidade_medida
  LEFT JOIN dim_tempo t ON t.data_inicial IS NOT DISTINCT FROM s.data_inicial
                       AND t.data_final IS NOT DISTINCT FROM s.data_final),
estado_keys AS (
  SELECT estado_id, regiao_id, {norm_sql('estado_descricao')} AS k FROM dim_estado),
municipio_keys AS (
  SELECT m.municipio_id, m.estado_id, m.regiao_id, m.is_capital,
         {norm_sql('m.municipio_descricao')} AS k, {norm_sql('e.estado_descricao')} AS ek
  FROM dim_municipio m LEFT JOIN dim_estado e ON e.estado_id = m.estado_id)
"""

_KEYS = ("b.data_inicial, b.data_final, b.ano, b.mes_id, b.semana, b.produto_id, b.unidade_id, "
         "b.pais_id")
_MEASURES = """
  CAST(COALESCE(SUM(b.num_postos_pesquisados), 0) AS BIGINT) AS num_postos_pesquisados,
  CAST(SUM(b.preco_medio_revenda) AS DOUBLE) / NULLIF(COUNT(b.preco_medio_revenda), 0)
    AS preco_medio_revenda,
  CAST(MIN(b.preco_minimo_revenda) AS DOUBLE) AS preco_minimo_revenda,
  CAST(MAX(b.preco_maximo_revenda) AS DOUBLE) AS preco_maximo_revenda,
  CAST(SUM(b.desvio_padrao_revenda) AS DOUBLE) / NULLIF(COUNT(b.desvio_padrao_revenda), 0)
    AS desvio_padrao_revenda,
  CAST(SUM(b.coef_variacao_revenda) AS DOUBLE) / NULLIF(COUNT(b.coef_variacao_revenda), 0)
    AS coef_variacao_revenda"""
_PASS = """
  b.num_postos_pesquisados, CAST(b.preco_medio_revenda AS DOUBLE) AS preco_medio_revenda,
  CAST(b.preco_minimo_revenda AS DOUBLE) AS preco_minimo_revenda,
  CAST(b.preco_maximo_revenda AS DOUBLE) AS preco_maximo_revenda,
  CAST(b.desvio_padrao_revenda AS DOUBLE) AS desvio_padrao_revenda,
  CAST(b.coef_variacao_revenda AS DOUBLE) AS coef_variacao_revenda"""
_NOT_NULL_KEYS = ("b.data_inicial IS NOT NULL AND b.data_final IS NOT NULL AND b.ano IS NOT NULL "
                  "AND b.mes_id IS NOT NULL AND b.semana IS NOT NULL AND b.produto_id IS NOT NULL "
                  "AND b.unidade_id IS NOT NULL")


def _sheet(sheet: str | None) -> str:
    return f" AND b.sheet = '{sheet}'" if sheet else ""


def fato_municipio_sql(sheet: str | None, by_state: bool) -> str:
    join = ("JOIN municipio_keys m ON m.k = b.municipio_key AND m.ek = b.estado_key" if by_state
            else "JOIN municipio_keys m ON m.k = b.municipio_key")
    return f"""SELECT {_KEYS}, m.regiao_id, m.estado_id, m.municipio_id, m.is_capital, {_PASS}
FROM base b
LEFT JOIN estado_keys e ON e.k = b.estado_key
{join}
WHERE m.regiao_id IS NOT NULL AND m.estado_id IS NOT NULL{_sheet(sheet)}"""


def fato_estado_sql(sheet: str | None) -> str:
    return f"""SELECT {_KEYS}, e.regiao_id, e.estado_id, {_MEASURES}
FROM base b JOIN estado_keys e ON e.k = b.estado_key
WHERE {_NOT_NULL_KEYS} AND e.regiao_id IS NOT NULL{_sheet(sheet)}
GROUP BY ALL"""


def fato_regiao_sql(sheet: str | None) -> str:
    return f"""SELECT {_KEYS}, r.regiao_id, {_MEASURES}
FROM base b JOIN dim_regiao r ON r.regiao_descricao = b.regiao
WHERE {_NOT_NULL_KEYS}{_sheet(sheet)}
GROUP BY ALL"""


def fato_pais_sql(sheet: str | None) -> str:
    return f"""SELECT {_KEYS}, {_MEASURES}
FROM base b
WHERE {_NOT_NULL_KEYS}{_sheet(sheet)}
GROUP BY ALL"""


DIM_PRODUTO_SQL = STAR_CTES_SQL + "SELECT * FROM dim_produto"
DIM_UNIDADE_SQL = STAR_CTES_SQL + "SELECT * FROM dim_unidade"
DIM_TEMPO_SQL = STAR_CTES_SQL + "SELECT * FROM dim_tempo"
DIM_PAIS_SQL = STAR_CTES_SQL + "SELECT * FROM dim_pais"
DIM_REGIAO_SQL = STAR_CTES_SQL + "SELECT * FROM dim_regiao"
DIM_ESTADO_SQL = STAR_CTES_SQL + "SELECT * FROM dim_estado"
DIM_MUNICIPIO_SQL = STAR_CTES_SQL + "SELECT * FROM dim_municipio"
FATO_PRECOS_MUNICIPIO_SQL = STAR_CTES_SQL + fato_municipio_sql(None, False)
FATO_PRECOS_ESTADO_SQL = STAR_CTES_SQL + fato_estado_sql(None)
FATO_PRECOS_REGIAO_SQL = STAR_CTES_SQL + fato_regiao_sql(None)
FATO_PRECOS_PAIS_SQL = STAR_CTES_SQL + fato_pais_sql(None)
FATO_PRECOS_MUNICIPIO_BY_SHEET_SQL = STAR_CTES_SQL + fato_municipio_sql("MUNICIPIOS", True)
FATO_PRECOS_ESTADO_BY_SHEET_SQL = STAR_CTES_SQL + fato_estado_sql("ESTADOS")
FATO_PRECOS_REGIAO_BY_SHEET_SQL = STAR_CTES_SQL + fato_regiao_sql("REGIOES")
FATO_PRECOS_PAIS_BY_SHEET_SQL = STAR_CTES_SQL + fato_pais_sql("BRASIL")
CAPITAL_PRICES_SQL = (STAR_CTES_SQL + "SELECT * FROM (" + fato_municipio_sql(None, False)
                      + ") f WHERE is_capital = 1")
WEEKLY_STATE_PRICES_NAMED_SQL = STAR_CTES_SQL + f""", fact AS ({fato_estado_sql(None)})
SELECT f.data_inicial, f.data_final, p.produto_descricao AS produto,
       u.unidade_descricao AS unidade, r.regiao_descricao AS regiao,
       e.estado_descricao AS estado, f.num_postos_pesquisados, f.preco_medio_revenda,
       f.preco_minimo_revenda, f.preco_maximo_revenda, f.desvio_padrao_revenda,
       f.coef_variacao_revenda
FROM fact f
JOIN dim_produto p ON p.produto_id = f.produto_id
JOIN dim_unidade u ON u.unidade_id = f.unidade_id
JOIN dim_estado e ON e.estado_id = f.estado_id
JOIN dim_regiao r ON r.regiao_id = f.regiao_id"""
