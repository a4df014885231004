"""Reports for users of the prices: the dashboard's board, fuel choice and revised figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.text import NULL_TOKENS, clear_null_tokens, normalize_text
from fuelstar.plans.star import norm_sql
from fuelstar.session import data_set_dir
from fuelstar.sources.sinks import GoldStore
from fuelstar.sources.tables import read_silver, read_table
from fuelstar.sources.workbooks import landings, standardize

ETHANOL, GASOLINE = "ETANOL HIDRATADO", "GASOLINA COMUM"
LEVEL_SHEETS = {"pais": "BRASIL", "regiao": "REGIOES", "estado": "ESTADOS",
                "municipio": "MUNICIPIOS"}
BOARD_DAYS = {"ratio_1w": 7, "ratio_4w": 28, "ratio_52w": 364}


def _mean_price(chosen: Column | bool = True) -> Column:
    """Plain average of the chosen rows' mean prices, null without any; exact decimal sum."""
    price = F.when(F.lit(chosen), F.col("preco_medio_revenda"))
    return F.sum(price).cast("double") / F.nullif(F.count(price), F.lit(0))


def fuel_ratios(silver: DataFrame) -> DataFrame:
    """Ethanol against common gasoline per week and municipality that sells both.

    Drivers of flex-fuel cars choose by this ratio. Names match without regard to case,
    accents and padding; rows stored twice count once.
    """
    names = ["estado", "municipio", "produto"]
    rows = silver.where("sheet = 'MUNICIPIOS'") \
        .dropna(subset=["data_inicial", *names, "preco_medio_revenda"]).distinct() \
        .withColumns({name: normalize_text(name) for name in names})
    product = F.col("produto")
    prices = rows.where(product.isin(ETHANOL, GASOLINE)) \
        .groupBy("data_inicial", "estado", "municipio") \
        .agg(_mean_price(product == ETHANOL).alias("ethanol_price"),
             _mean_price(product == GASOLINE).alias("gasoline_price"))
    return prices.dropna(subset=["ethanol_price", "gasoline_price"]) \
        .withColumn("ratio", F.when(F.col("gasoline_price") != 0,
                                    F.col("ethanol_price") / F.col("gasoline_price")))


def ethanol_gasoline_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ethanol against gasoline in each municipality and week."""
    return fuel_ratios(read_silver(spark, data_dir))


def price_board(silver: DataFrame) -> DataFrame:
    """Each place's newest price per product, against a week, four weeks and a year before.

    Each level reads its own sheet. A ratio is null where the earlier week has no price.
    """
    def name(column: str) -> Column:
        return normalize_text(clear_null_tokens(column))

    def by_level(value: dict[str, Column]) -> Column:
        return F.coalesce(*(F.when(F.col("sheet") == LEVEL_SHEETS[level], column)
                            for level, column in value.items()))

    rows = silver.where(F.col("sheet").isin(*LEVEL_SHEETS.values())).distinct().select(
        by_level({level: F.lit(level) for level in LEVEL_SHEETS}).alias("level"),
        by_level({"municipio": name("estado")}).alias("estado"),
        by_level({level: name(level) for level in LEVEL_SHEETS}).alias("place"),
        name("produto").alias("produto"), F.col("data_inicial").alias("week"),
        "preco_medio_revenda")
    given = rows.dropna(subset=["place", "produto", "week", "preco_medio_revenda"]) \
        .where("level != 'municipio' OR estado IS NOT NULL")
    series = ["level", "estado", "place", "produto"]
    weekly = given.groupBy(*series, "week").agg(_mean_price().alias("price")) \
        .withColumn("newest", F.max("week").over(Window.partitionBy(*series)))

    def price_before(days: int) -> Column:
        return F.max(F.when(F.col("week") == F.date_sub("newest", days), F.col("price")))

    board = weekly.groupBy(*series, F.col("newest").alias("week")).agg(
        price_before(0).alias("price"),
        *(price_before(days).alias(ratio) for ratio, days in BOARD_DAYS.items()))
    return board.withColumns({ratio: F.when(F.col(ratio) != 0, F.col("price") / F.col(ratio))
                              for ratio in BOARD_DAYS})


def dashboard_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price board as the dashboard reads it: stored, and replaced as a whole."""
    store = GoldStore(spark, data_set_dir(spark, "price_board", data_dir))
    version = store.begin()
    store.write("board", price_board(read_silver(spark, data_dir)))
    store.publish()
    return store.table("board", version=version)


def revised_prices(sheet_rows: DataFrame) -> DataFrame:
    """Mean prices that differ between the first and the latest landing of a workbook.

    Observations that either landing holds in several rows cannot be paired and are left out.
    """
    republished = sheet_rows.groupBy("file_path").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")) \
        .where("first_landed_at < last_landed_at")

    def prices(landed_at: str, latest: bool) -> DataFrame:
        chosen = republished.select("file_path", F.col(landed_at).alias("landed_at"))
        rows = sheet_rows.join(chosen, ["file_path", "landed_at"], "left_semi")
        return standardize(landings(rows)).withColumn("latest", F.lit(latest))

    observation = ["file_path", "sheet", "pais", "regiao", "estado", "municipio", "produto"]
    latest, price = F.col("latest"), F.col("preco_medio_revenda")
    both = prices("first_landed_at", False).unionByName(prices("last_landed_at", True)) \
        .withColumnRenamed("source_file", "file_path").where("produto IS NOT NULL") \
        .groupBy(*observation).agg(
            F.count_if(~latest).alias("n_old"), F.count_if(latest).alias("n_new"),
            F.max(F.when(~latest, price)).alias("old_price"),
            F.max(F.when(latest, price)).alias("new_price"))
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed") \
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "changed")
    return both.where("n_old <= 1 AND n_new <= 1").withColumn("change", change) \
        .where("change IS NOT NULL").join(republished, "file_path") \
        .select(*observation, "first_landed_at", "last_landed_at", "change", "old_price",
                "new_price")


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published mean prices that changed, appeared or vanished with a later landing."""
    return revised_prices(read_table(spark, data_dir, "sheet_rows"))


ETHANOL_GASOLINE_RATIO_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM silver_prices WHERE sheet = 'MUNICIPIOS'),
n AS (SELECT data_inicial, {norm_sql("estado")} AS estado, {norm_sql("municipio")} AS municipio,
             {norm_sql("produto")} AS produto, preco_medio_revenda AS price
      FROM s WHERE data_inicial IS NOT NULL AND preco_medio_revenda IS NOT NULL),
p AS (SELECT data_inicial, estado, municipio, produto,
             CAST(sum(price) AS DOUBLE) / count(*) AS price
      FROM n WHERE estado IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL)
SELECT data_inicial, estado, municipio, e.price AS ethanol_price, g.price AS gasoline_price,
       CASE WHEN g.price <> 0 THEN e.price / g.price END AS ratio
FROM p e JOIN p g USING (data_inicial, estado, municipio)
WHERE e.produto = '{ETHANOL}' AND g.produto = '{GASOLINE}'"""

_TOKENS_SQL = ", ".join("'" + token.replace("'", "''") + "'" for token in NULL_TOKENS)


def _name_sql(column: str) -> str:
    return norm_sql(f"CASE WHEN {column} NOT IN ({_TOKENS_SQL}) THEN {column} END")


_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{level}' AS level, {_name_sql('estado') if level == 'municipio' else 'NULL'} "
    f"AS estado, {_name_sql(level)} AS place, {_name_sql('produto')} AS produto, "
    f"data_inicial AS week, preco_medio_revenda AS price FROM s WHERE sheet = '{sheet}'"
    for level, sheet in LEVEL_SHEETS.items())

DASHBOARD_PRICE_BOARD_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM silver_prices),
p AS (SELECT level, estado, place, produto, week, CAST(sum(price) AS DOUBLE) / count(*) AS price
      FROM ({_LEVELS_SQL})
      WHERE place IS NOT NULL AND produto IS NOT NULL AND week IS NOT NULL AND price IS NOT NULL
        AND (level <> 'municipio' OR estado IS NOT NULL) GROUP BY ALL),
l AS (SELECT * FROM p QUALIFY row_number() OVER
      (PARTITION BY level, estado, place, produto ORDER BY week DESC) = 1)
SELECT l.*, {", ".join(f"l.price / nullif({ratio}.price, 0) AS {ratio}" for ratio in BOARD_DAYS)}
FROM l {" ".join(f'''LEFT JOIN p {ratio} ON {ratio}.level = l.level AND {ratio}.place = l.place
  AND {ratio}.estado IS NOT DISTINCT FROM l.estado AND {ratio}.produto = l.produto
  AND {ratio}.week = l.week - {days}''' for ratio, days in BOARD_DAYS.items())}"""
