"""Figures out of the municipality sheet: totals to drill into, and like-for-like changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.text import NULL_TOKENS, clear_null_tokens, normalize_text
from fuelstar.plans.star import norm_sql
from fuelstar.sources.tables import SILVER_TEXT_COLUMNS, read_silver

NAMES = ["produto", "estado", "municipio"]
CELL_TEXTS = [*SILVER_TEXT_COLUMNS, "margem_media_revenda"]
PLACES = [[], ["estado"], ["estado", "municipio"]]
PERIODS = [["ano"], ["ano", "mes"], ["ano", "mes", "data_inicial"]]


def municipality_rows(silver: DataFrame) -> DataFrame:
    """Priced rows of the municipality sheet with normalized names, repeated rows once.

    They come partitioned by week and names, so grouping by these needs no further shuffle.
    """
    cleared = silver.where("sheet = 'MUNICIPIOS'") \
        .withColumns({name: clear_null_tokens(name) for name in CELL_TEXTS}) \
        .withColumns({name: normalize_text(name) for name in NAMES}) \
        .dropna(subset=["data_inicial", *NAMES, "preco_medio_revenda"])
    return cleared.repartition("data_inicial", *NAMES).distinct()


def drilldown_totals(silver: DataFrame) -> DataFrame:
    """Stations and prices per product for every place and period, from coarse to fine.

    ``estado`` and ``municipio`` are null in totals of larger places, ``mes`` and
    ``data_inicial`` in those of longer periods. Prices are weighted by stations. Rows are
    reduced to one per municipality and week before they are repeated for each level.
    """
    stations, week = F.col("num_postos_pesquisados"), F.col("data_inicial")
    finest = municipality_rows(silver).where(stations > 0).groupBy("data_inicial", *NAMES).agg(
        F.sum(stations).alias("postos"),
        F.sum(F.col("preco_medio_revenda") * stations).alias("turnover"),
        F.min("preco_minimo_revenda").alias("least"), F.max("preco_maximo_revenda").alias("most")) \
        .withColumns({"ano": F.year(week).cast("long"), "mes": F.month(week).cast("long")})
    levels = [["produto", *place, *period] for place in PLACES for period in PERIODS]
    keys = ["produto", *PLACES[-1], *PERIODS[-1]]
    return finest.groupingSets(levels, *keys).agg(
        F.sum("postos").alias("postos"),
        (F.sum("turnover").cast("double") / F.sum("postos")).alias("price"),
        F.min("least").cast("double").alias("min_price"),
        F.max("most").cast("double").alias("max_price"))


def price_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's totals from country to municipality and from year to week."""
    return drilldown_totals(read_silver(spark, data_dir))


def like_for_like(silver: DataFrame) -> DataFrame:
    """Each state's weekly price change over all municipalities and over the same ones.

    A survey visits different municipalities each week, which moves the plain average even
    when no price does. ``ratio_same`` compares only those priced both times.
    """
    series = ["estado", "produto"]
    # Averages as decimals add up to the same sum in any order.
    price = (F.sum("preco_medio_revenda").cast("double") / F.count("*")).cast("decimal(28,14)")
    own_weeks = Window.partitionBy(*series, "municipio").orderBy("data_inicial")
    municipal = municipality_rows(silver).groupBy("data_inicial", *NAMES) \
        .agg(price.alias("price")) \
        .withColumns({"previous_week": F.lag("data_inicial").over(own_weeks),
                      "previous_price": F.lag("price").over(own_weeks)})
    # One row per week in which the municipalities were last priced: few, whatever their number.
    steps = municipal.groupBy(*series, "data_inicial", "previous_week").agg(
        F.count("*").alias("n_both"), F.sum("price").alias("same_now"),
        F.sum("previous_price").alias("same_before"))
    weeks = Window.partitionBy(*series).orderBy("data_inicial")
    weekly = steps.groupBy(*series, "data_inicial").agg(
        F.sum("n_both").alias("n_now"), F.sum("same_now").alias("all_now")) \
        .withColumns({"previous_week": F.lag("data_inicial").over(weeks),
                      "n_before": F.coalesce(F.lag("n_now").over(weeks), F.lit(0)),
                      "all_before": F.lag("all_now").over(weeks)})

    def ratio(now: str, n_now: str, before: str, n_before: str) -> Column:
        mean_before = F.col(before).cast("double") / F.nullif(n_before, F.lit(0))
        return F.col(now).cast("double") / F.col(n_now) / F.nullif(mean_before, F.lit(0.0))

    return weekly.join(steps, [*series, "data_inicial", "previous_week"], "left").select(
        *series, "data_inicial", "previous_week", "n_before", "n_now",
        F.coalesce("n_both", F.lit(0)).alias("n_both"),
        ratio("all_now", "n_now", "all_before", "n_before").alias("ratio_all"),
        ratio("same_now", "n_both", "same_before", "n_both").alias("ratio_same"))


def like_for_like_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real price changes of each state beside those of its changing sample."""
    return like_for_like(read_silver(spark, data_dir))


_TOKENS_SQL = ", ".join("'" + token.replace("'", "''") + "'" for token in NULL_TOKENS)


def _cell_sql(name: str) -> str:
    cleared = f"CASE WHEN {name} NOT IN ({_TOKENS_SQL}) THEN {name} END"
    return f"{norm_sql(cleared) if name in NAMES else cleared} AS {name}"


_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT * REPLACE ({", ".join(map(_cell_sql, CELL_TEXTS))})
           FROM silver_prices WHERE sheet = 'MUNICIPIOS'),
g AS (SELECT *, num_postos_pesquisados AS n FROM r
      WHERE data_inicial IS NOT NULL AND estado IS NOT NULL AND municipio IS NOT NULL
        AND produto IS NOT NULL AND preco_medio_revenda IS NOT NULL)"""

PRICE_DRILLDOWN_SQL = f"""{_ROWS_SQL}
SELECT produto, estado, municipio, ano, mes, data_inicial, CAST(sum(n) AS BIGINT) AS postos,
       sum(CAST(preco_medio_revenda AS DOUBLE) * n) / sum(n) AS price,
       CAST(min(preco_minimo_revenda) AS DOUBLE) AS min_price,
       CAST(max(preco_maximo_revenda) AS DOUBLE) AS max_price
FROM (SELECT *, year(data_inicial) AS ano, month(data_inicial) AS mes FROM g WHERE n > 0)
GROUP BY produto, ano, ROLLUP (estado, municipio), ROLLUP (mes, data_inicial)"""

LIKE_FOR_LIKE_CHANGE_SQL = f"""{_ROWS_SQL},
p AS (SELECT estado, produto, municipio, data_inicial, avg(CAST(preco_medio_revenda AS DOUBLE)) AS price
      FROM g GROUP BY ALL),
w AS (SELECT estado, produto, data_inicial, lag(data_inicial) OVER
        (PARTITION BY estado, produto ORDER BY data_inicial) AS previous_week
      FROM (SELECT DISTINCT estado, produto, data_inicial FROM p)),
a AS (SELECT estado, produto, data_inicial, count(*) AS n, avg(price) AS price FROM p GROUP BY ALL),
s AS (SELECT w.estado, w.produto, w.data_inicial, count(*) AS n,
             avg(now.price) / nullif(avg(old.price), 0) AS ratio
      FROM w JOIN p now USING (estado, produto, data_inicial)
      JOIN p old ON old.estado = w.estado AND old.produto = w.produto
        AND old.municipio = now.municipio AND old.data_inicial = w.previous_week GROUP BY ALL)
SELECT w.estado, w.produto, w.data_inicial, w.previous_week, coalesce(b.n, 0) AS n_before,
       a.n AS n_now, coalesce(s.n, 0) AS n_both, a.price / nullif(b.price, 0) AS ratio_all,
       s.ratio AS ratio_same
FROM w JOIN a USING (estado, produto, data_inicial)
LEFT JOIN a b ON b.estado = w.estado AND b.produto = w.produto AND b.data_inicial = w.previous_week
LEFT JOIN s ON s.estado = w.estado AND s.produto = w.produto AND s.data_inicial = w.data_inicial"""
