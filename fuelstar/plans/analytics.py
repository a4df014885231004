"""Price analytics over the facts: changes, rankings, gaps, rolling and monthly views.

Windows partition by a series (state, product, unit) or by a (week, product,
unit) group; both are small aggregates of silver, so every window partition is
bounded by the number of weeks or states. The one report over unaggregated
rows, the ten cheapest municipalities, takes the top rows in two rounds (per
salted sub-group, then per group) so that a very large group never sorts in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.text import NULL_TOKENS, normalize_text
from fuelstar.operators import facts as fact_ops
from fuelstar.plans.star import (STAR_CTES_SQL, fato_estado_sql, fato_municipio_sql, fato_pais_sql,
                                 load_model, norm_sql)
from fuelstar.sources.tables import clean_silver, read_silver

SERIES = ["regiao_id", "estado_id", "produto_id", "unidade_id"]
WEEK_GROUP = ["data_inicial", "data_final", "produto_id", "unidade_id"]


def _day_number(c: str):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def price_changes(fact_estado: DataFrame) -> DataFrame:
    """Change of each series' mean against its latest earlier observed week."""
    rows = fact_estado.where(F.col("preco_medio_revenda").isNotNull()).select(
        *SERIES, "data_inicial", F.col("preco_medio_revenda").alias("mean"))
    earlier = (Window.partitionBy(*SERIES).orderBy(_day_number("data_inicial"))
               .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.max(F.struct(F.col("data_inicial"), F.col("mean"))).over(earlier)
    out = rows.withColumn("_prev", prev).select(
        *SERIES, "data_inicial", "mean",
        F.col("_prev.data_inicial").alias("prev_week_start"),
        F.col("_prev.mean").alias("prev_mean"))
    change = F.col("mean") - F.col("prev_mean")
    return out.withColumns({
        "change": change,
        "pct_change": F.when(F.col("prev_mean") != 0, change / F.col("prev_mean")),
    })


def weekly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of each state's mean price per product."""
    silver, dims = load_model(spark, data_dir)
    return price_changes(fact_ops.fato_precos_estado(silver, dims))


def rank_states(fact_estado: DataFrame) -> DataFrame:
    rows = fact_estado.where(F.col("preco_medio_revenda").isNotNull())
    group = Window.partitionBy(*WEEK_GROUP)
    return rows.select(
        *WEEK_GROUP, "regiao_id", "estado_id", "preco_medio_revenda",
        F.rank().over(group.orderBy("preco_medio_revenda")).cast("long").alias("rank"),
        F.count(F.lit(1)).over(group).alias("n_states"),
    )


def state_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked cheapest first per product and week (ties share a rank)."""
    silver, dims = load_model(spark, data_dir)
    return rank_states(fact_ops.fato_precos_estado(silver, dims, grain="sheet"))


def top_cheapest(rows: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The k cheapest rows per (week, product, unit), computed in two rounds.

    Round one keeps the k best of each (group, salt) sub-group, round two the
    k best of those per group. The k best of a group are always among the k
    best of their sub-group, so the result is exact while no task ever sorts
    more than one sub-group's rows.
    """
    order = [F.col("preco_medio_revenda").asc(), F.col("municipio_id").asc(),
             F.col("num_postos_pesquisados").desc()]
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salt_buckets)))
    local = Window.partitionBy(*WEEK_GROUP, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*WEEK_GROUP).orderBy(*order)
    return first.withColumn("position", F.row_number().over(final).cast("long")).where(
        F.col("position") <= k).select(
        *WEEK_GROUP, "position", "municipio_id", "estado_id", "preco_medio_revenda",
        "num_postos_pesquisados")


def cheapest_municipalities_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest municipality observations for each product and week."""
    silver, dims = load_model(spark, data_dir)
    fact = fact_ops.fato_precos_municipio(silver, dims, grain="sheet", match="name_state")
    rows = fact.where(F.col("preco_medio_revenda").isNotNull() & F.col("produto_id").isNotNull())
    return top_cheapest(rows, 10)


def state_country_gap(fact_estado: DataFrame, fact_pais: DataFrame) -> DataFrame:
    country = fact_pais.select(*WEEK_GROUP, F.col("preco_medio_revenda").alias("country_mean"))
    joined = fact_estado.select(*WEEK_GROUP, "regiao_id", "estado_id",
                                F.col("preco_medio_revenda").alias("state_mean")).join(
        country, WEEK_GROUP, "inner")
    return joined.withColumns({
        "gap": F.col("state_mean") - F.col("country_mean"),
        "ratio": F.when(F.col("country_mean") != 0, F.col("state_mean") / F.col("country_mean")),
    })


def state_vs_country_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's weekly mean against the national mean of that product and week."""
    silver, dims = load_model(spark, data_dir)
    return state_country_gap(fact_ops.fato_precos_estado(silver, dims, grain="sheet"),
                             fact_ops.fato_precos_pais(silver, dims, grain="sheet"))


def monthly_prices(fact_estado: DataFrame) -> DataFrame:
    return fact_estado.groupBy("ano", "mes_id", *SERIES).agg(
        F.avg("preco_medio_revenda").alias("avg_mean"),
        F.min("preco_minimo_revenda").alias("min_price"),
        F.max("preco_maximo_revenda").alias("max_price"),
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum("num_postos_pesquisados").cast("long").alias("stations"),
    )


def monthly_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average of weekly state mean prices per product."""
    silver, dims = load_model(spark, data_dir)
    return monthly_prices(fact_ops.fato_precos_estado(silver, dims))


def rolling_mean(fact_estado: DataFrame, days: int = 21) -> DataFrame:
    window = (Window.partitionBy(*SERIES).orderBy(_day_number("data_inicial"))
              .rangeBetween(-days, 0))
    return fact_estado.select(
        *SERIES, "data_inicial",
        F.avg("preco_medio_revenda").over(window).alias("rolling_mean"),
        F.count("preco_medio_revenda").over(window).alias("n_weeks"),
    )


def rolling_4week_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week rolling mean of each state's weekly price, by calendar dates."""
    silver, dims = load_model(spark, data_dir)
    return rolling_mean(fact_ops.fato_precos_estado(silver, dims))


def capital_interior_gap(fact_municipio: DataFrame) -> DataFrame:
    rows = fact_municipio.where(F.col("preco_medio_revenda").isNotNull())
    cap = F.col("is_capital") == 1
    inner = F.col("is_capital") == 0
    out = rows.groupBy("data_inicial", "data_final", "estado_id", "produto_id", "unidade_id").agg(
        F.avg(F.when(cap, F.col("preco_medio_revenda"))).alias("capital_mean"),
        F.avg(F.when(inner, F.col("preco_medio_revenda"))).alias("interior_mean"),
        F.count_if(cap).alias("n_capital"),
        F.count_if(inner).alias("n_interior"),
    )
    return out.withColumn("gap", F.col("capital_mean") - F.col("interior_mean"))


def capital_vs_interior_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital against non-capital municipality prices per state, product and week."""
    silver, dims = load_model(spark, data_dir)
    fact = fact_ops.fato_precos_municipio(silver, dims, grain="sheet", match="name_state")
    return capital_interior_gap(fact)


def product_volatility(fact_pais: DataFrame) -> DataFrame:
    rows = fact_pais.where(F.col("preco_medio_revenda").isNotNull())
    mean = F.col("preco_medio_revenda")
    out = rows.groupBy("produto_id", "unidade_id").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min("data_inicial").alias("first_week"),
        F.max("data_inicial").alias("last_week"),
        F.avg(mean).alias("avg_mean"),
        F.stddev_samp(mean).alias("stddev_mean"),
        F.min(mean).alias("min_mean"),
        F.max(mean).alias("max_mean"),
    )
    return out.withColumn("cv", F.when(F.col("avg_mean") != 0,
                                       F.col("stddev_mean") / F.col("avg_mean")))


def price_volatility_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of each product's national weekly mean over the whole period."""
    silver, dims = load_model(spark, data_dir)
    return product_volatility(fact_ops.fato_precos_pais(silver, dims, grain="sheet"))


def index_to_base(fact_pais: DataFrame) -> DataFrame:
    rows = fact_pais.where(F.col("preco_medio_revenda").isNotNull())
    series = Window.partitionBy("produto_id", "unidade_id")
    base = F.min(F.struct("data_inicial", "preco_medio_revenda")).over(series)
    out = rows.withColumn("_base", base)
    return out.select(
        "produto_id", "unidade_id", "data_inicial",
        F.col("_base.data_inicial").alias("base_week"),
        "preco_medio_revenda",
        F.when(F.col("_base.preco_medio_revenda") != 0,
               100 * F.col("preco_medio_revenda") / F.col("_base.preco_medio_revenda")
               ).alias("index"),
    )


def price_index_vs_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's national weekly mean indexed to 100 at its first week."""
    silver, dims = load_model(spark, data_dir)
    return index_to_base(fact_ops.fato_precos_pais(silver, dims, grain="sheet"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements stating each report's result over the stored tables.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_STATE = f", fe AS ({fato_estado_sql(None)})\n"
_STATE_SHEET = f", fe AS ({fato_estado_sql('ESTADOS')})\n"
_COUNTRY_SHEET = f", fp AS ({fato_pais_sql('BRASIL')})\n"
_MUNI_SHEET = f", fm AS ({fato_municipio_sql('MUNICIPIOS', True)})\n"

WEEKLY_PRICE_CHANGE_SQL = STAR_CTES_SQL + _STATE + """
, r AS (SELECT regiao_id, estado_id, produto_id, unidade_id, data_inicial,
               preco_medio_revenda AS mean FROM fe WHERE preco_medio_revenda IS NOT NULL)
SELECT r.*, p.data_inicial AS prev_week_start, p.mean AS prev_mean,
       r.mean - p.mean AS change,
       CASE WHEN p.mean <> 0 THEN (r.mean - p.mean) / p.mean END AS pct_change
FROM r LEFT JOIN LATERAL (
  SELECT q.data_inicial, q.mean FROM r q
  WHERE q.regiao_id = r.regiao_id AND q.estado_id = r.estado_id AND q.produto_id = r.produto_id
    AND q.unidade_id = r.unidade_id AND q.data_inicial < r.data_inicial
  ORDER BY q.data_inicial DESC, q.mean DESC LIMIT 1) p ON TRUE"""

STATE_PRICE_RANKING_SQL = STAR_CTES_SQL + _STATE_SHEET + """
SELECT data_inicial, data_final, produto_id, unidade_id, regiao_id, estado_id, preco_medio_revenda,
       rank() OVER w AS rank, count(*) OVER (PARTITION BY data_inicial, data_final, produto_id,
                                             unidade_id) AS n_states
FROM fe WHERE preco_medio_revenda IS NOT NULL
WINDOW w AS (PARTITION BY data_inicial, data_final, produto_id, unidade_id
             ORDER BY preco_medio_revenda)"""

CHEAPEST_MUNICIPALITIES_TOP10_SQL = STAR_CTES_SQL + _MUNI_SHEET + """
SELECT * FROM (
  SELECT data_inicial, data_final, produto_id, unidade_id,
         row_number() OVER (PARTITION BY data_inicial, data_final, produto_id, unidade_id
                            ORDER BY preco_medio_revenda, municipio_id,
                                     num_postos_pesquisados DESC) AS position,
         municipio_id, estado_id, preco_medio_revenda, num_postos_pesquisados
  FROM fm WHERE preco_medio_revenda IS NOT NULL AND produto_id IS NOT NULL) t
WHERE position <= 10"""

STATE_VS_COUNTRY_GAP_SQL = STAR_CTES_SQL + _STATE_SHEET + _COUNTRY_SHEET + """
SELECT fe.data_inicial, fe.data_final, fe.produto_id, fe.unidade_id, fe.regiao_id, fe.estado_id,
       fe.preco_medio_revenda AS state_mean, fp.preco_medio_revenda AS country_mean,
       fe.preco_medio_revenda - fp.preco_medio_revenda AS gap,
       CASE WHEN fp.preco_medio_revenda <> 0
            THEN fe.preco_medio_revenda / fp.preco_medio_revenda END AS ratio
FROM fe JOIN fp ON fe.data_inicial = fp.data_inicial AND fe.data_final = fp.data_final
               AND fe.produto_id = fp.produto_id AND fe.unidade_id = fp.unidade_id"""

MONTHLY_STATE_PRICES_SQL = STAR_CTES_SQL + _STATE + """
SELECT ano, mes_id, regiao_id, estado_id, produto_id, unidade_id,
       avg(preco_medio_revenda) AS avg_mean, min(preco_minimo_revenda) AS min_price,
       max(preco_maximo_revenda) AS max_price, count(*) AS n_weeks,
       CAST(sum(num_postos_pesquisados) AS BIGINT) AS stations
FROM fe GROUP BY ALL"""

ROLLING_4WEEK_MEAN_SQL = STAR_CTES_SQL + _STATE + """
SELECT a.regiao_id, a.estado_id, a.produto_id, a.unidade_id, a.data_inicial,
       avg(b.preco_medio_revenda) AS rolling_mean, count(b.preco_medio_revenda) AS n_weeks
FROM fe a JOIN fe b ON a.regiao_id = b.regiao_id AND a.estado_id = b.estado_id
  AND a.produto_id = b.produto_id AND a.unidade_id = b.unidade_id
  AND b.data_inicial BETWEEN a.data_inicial - INTERVAL 21 DAY AND a.data_inicial
GROUP BY a.regiao_id, a.estado_id, a.produto_id, a.unidade_id, a.data_inicial, a.data_final"""

CAPITAL_VS_INTERIOR_GAP_SQL = STAR_CTES_SQL + _MUNI_SHEET + """
SELECT data_inicial, data_final, estado_id, produto_id, unidade_id,
       avg(CASE WHEN is_capital = 1 THEN preco_medio_revenda END) AS capital_mean,
       avg(CASE WHEN is_capital = 0 THEN preco_medio_revenda END) AS interior_mean,
       count(*) FILTER (WHERE is_capital = 1) AS n_capital,
       count(*) FILTER (WHERE is_capital = 0) AS n_interior,
       avg(CASE WHEN is_capital = 1 THEN preco_medio_revenda END)
         - avg(CASE WHEN is_capital = 0 THEN preco_medio_revenda END) AS gap
FROM fm WHERE preco_medio_revenda IS NOT NULL GROUP BY ALL"""

PRICE_VOLATILITY_BY_PRODUCT_SQL = STAR_CTES_SQL + _COUNTRY_SHEET + """
SELECT produto_id, unidade_id, count(*) AS n_weeks, min(data_inicial) AS first_week,
       max(data_inicial) AS last_week, avg(preco_medio_revenda) AS avg_mean,
       stddev_samp(preco_medio_revenda) AS stddev_mean, min(preco_medio_revenda) AS min_mean,
       max(preco_medio_revenda) AS max_mean,
       CASE WHEN avg(preco_medio_revenda) <> 0
            THEN stddev_samp(preco_medio_revenda) / avg(preco_medio_revenda) END AS cv
FROM fp WHERE preco_medio_revenda IS NOT NULL GROUP BY ALL"""

PRICE_INDEX_VS_BASE_SQL = STAR_CTES_SQL + _COUNTRY_SHEET + """
, r AS (SELECT * FROM fp WHERE preco_medio_revenda IS NOT NULL)
, b AS (SELECT produto_id, unidade_id, min(data_inicial) AS base_week FROM r GROUP BY ALL)
, bm AS (SELECT b.*, min(r.preco_medio_revenda) AS base_mean FROM b JOIN r
         ON r.produto_id = b.produto_id AND r.unidade_id = b.unidade_id
        AND r.data_inicial = b.base_week GROUP BY ALL)
SELECT r.produto_id, r.unidade_id, r.data_inicial, bm.base_week, r.preco_medio_revenda,
       CASE WHEN bm.base_mean <> 0 THEN 100 * r.preco_medio_revenda / bm.base_mean END AS index
FROM r JOIN bm ON r.produto_id = bm.produto_id AND r.unidade_id = bm.unidade_id"""


def weighted_prices(silver_clean: DataFrame) -> DataFrame:
    """Station-weighted state prices from municipality rows, beside the plain average.

    The survey's state figures average municipality means without weights; a
    mean over stations weighs each municipality by the stations it surveyed.
    Sums of decimals keep both means exact and independent of partitioning.
    """
    rows = silver_clean.where(
        (F.col("sheet") == "MUNICIPIOS") & F.col("estado").isNotNull()
        & F.col("produto").isNotNull() & F.col("unidade_medida").isNotNull()
        & F.col("data_inicial").isNotNull() & F.col("data_final").isNotNull()
        & F.col("preco_medio_revenda").isNotNull() & (F.col("num_postos_pesquisados") > 0))
    keys = [normalize_text("estado").alias("estado"), normalize_text("produto").alias("produto"),
            "unidade_medida", "data_inicial", "data_final"]
    weight = F.col("num_postos_pesquisados").cast("decimal(20,0)")
    out = rows.groupBy(*keys).agg(
        F.count_distinct(normalize_text("municipio")).alias("n_municipalities"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("num_postos_pesquisados").alias("stations"),
        F.sum(F.col("preco_medio_revenda") * weight).alias("_weighted_sum"),
        F.sum("preco_medio_revenda").alias("_sum"))
    return out.select(
        "estado", "produto", "unidade_medida", "data_inicial", "data_final", "n_municipalities",
        "stations",
        (F.col("_weighted_sum").cast("double") / F.col("stations")).alias("weighted_mean"),
        (F.col("_sum").cast("double") / F.col("_n")).alias("simple_mean"))


def weighted_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-weighted against plain mean of municipality prices per state and week."""
    return weighted_prices(clean_silver(read_silver(spark, data_dir)))


WEIGHTED_STATE_PRICES_SQL = f"""
WITH s AS (SELECT * FROM silver_prices WHERE sheet = 'MUNICIPIOS'),
c AS (SELECT {norm_sql("CASE WHEN estado IN (" + _TOKENS_SQL + ") THEN NULL ELSE estado END")}
               AS estado,
             {norm_sql("CASE WHEN produto IN (" + _TOKENS_SQL + ") THEN NULL ELSE produto END")}
               AS produto,
             CASE WHEN unidade_medida IN ({_TOKENS_SQL}) THEN NULL ELSE unidade_medida END
               AS unidade_medida,
             {norm_sql("CASE WHEN municipio NOT IN (" + _TOKENS_SQL + ") THEN municipio END")}
               AS municipio,
             data_inicial, data_final, num_postos_pesquisados, preco_medio_revenda
      FROM s)
SELECT estado, produto, unidade_medida, data_inicial, data_final,
       count(DISTINCT municipio) AS n_municipalities,
       CAST(sum(num_postos_pesquisados) AS BIGINT) AS stations,
       CAST(sum(preco_medio_revenda * num_postos_pesquisados) AS DOUBLE)
         / sum(num_postos_pesquisados) AS weighted_mean,
       CAST(sum(preco_medio_revenda) AS DOUBLE) / count(*) AS simple_mean
FROM c
WHERE estado IS NOT NULL AND produto IS NOT NULL AND unidade_medida IS NOT NULL
  AND data_inicial IS NOT NULL AND data_final IS NOT NULL AND preco_medio_revenda IS NOT NULL
  AND num_postos_pesquisados > 0
GROUP BY ALL"""


def outliers_against_state(fact_municipio: DataFrame, fact_estado: DataFrame,
                           threshold: float = 0.25) -> DataFrame:
    """Municipality observations whose mean is far from their state's weekly mean."""
    keys = ["data_inicial", "data_final", "produto_id", "unidade_id", "estado_id"]
    state = fact_estado.where(F.col("preco_medio_revenda").isNotNull()).select(
        *keys, F.col("preco_medio_revenda").alias("state_mean"))
    rows = fact_municipio.where(F.col("preco_medio_revenda").isNotNull()).select(
        *keys, "municipio_id", F.col("preco_medio_revenda").alias("municipality_mean"))
    # The states' prices are few beside the municipalities', so each task holds its share of
    # them and sorts neither side.
    joined = rows.join(state.hint("shuffle_hash"), keys, "inner").where(F.col("state_mean") > 0)
    deviation = (F.col("municipality_mean") - F.col("state_mean")) / F.col("state_mean")
    return joined.withColumn("deviation", deviation).where(F.abs("deviation") > threshold)


def price_outliers(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Municipality prices more than ``threshold`` (relative) away from the state's mean."""
    silver, dims = load_model(spark, data_dir)
    return outliers_against_state(
        fact_ops.fato_precos_municipio(silver, dims, grain="sheet", match="name_state"),
        fact_ops.fato_precos_estado(silver, dims, grain="sheet"), threshold)


PRICE_OUTLIERS_SQL = STAR_CTES_SQL + _MUNI_SHEET + _STATE_SHEET + """
SELECT fm.data_inicial, fm.data_final, fm.produto_id, fm.unidade_id, fm.estado_id,
       fm.municipio_id, fm.preco_medio_revenda AS municipality_mean,
       fe.preco_medio_revenda AS state_mean,
       (fm.preco_medio_revenda - fe.preco_medio_revenda) / fe.preco_medio_revenda AS deviation
FROM fm JOIN fe ON fm.data_inicial = fe.data_inicial AND fm.data_final = fe.data_final
  AND fm.produto_id = fe.produto_id AND fm.unidade_id = fe.unidade_id
  AND fm.estado_id = fe.estado_id
WHERE fm.preco_medio_revenda IS NOT NULL AND fe.preco_medio_revenda > 0
  AND abs((fm.preco_medio_revenda - fe.preco_medio_revenda) / fe.preco_medio_revenda) > 0.25"""
