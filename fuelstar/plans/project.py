"""The whole run: from the publisher's bulletins to each state's weekly prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelstar.operators.dimensions import DIMENSION_NAMES, DIMENSION_SCHEMAS, build_dimensions
from fuelstar.operators.facts import fact_schema
from fuelstar.plans.collect import bronze_workbooks, collect_bulletins
from fuelstar.plans.refine import read_refined, refine_workbooks
from fuelstar.plans.star import named_state_prices, write_star_schema
from fuelstar.session import run_dir
from fuelstar.sources.fetch import Answers, recorded_answers, series_bulletins
from fuelstar.sources.sinks import GoldStore
from fuelstar.sources.tables import as_silver_prices, clean_silver, read_table

REGIONAL_URL_TEMPLATE = ("https://precos.example.org/levantamento/regional/{year}/"
                         "resumo_semanal_{start}_{end}_{series}.xlsx")
# The first Mondays of two years: the second run finds a year of new bulletins, and those
# that were late or failed before.
RUN_DATES = ("2026-01-05", "2027-01-04")


def collect_and_refine(spark: SparkSession, series: DataFrame, answers: Answers, as_of: str,
                       base: str, backoff: float = 2.0) -> None:
    """Store the missing bulletins of all series up to a date below ``base`` and refine them."""
    collect_bulletins(spark, series_bulletins(series, as_of, REGIONAL_URL_TEMPLATE),
                      f"{base}/bronze", answers, backoff=backoff)
    refine_workbooks(spark, bronze_workbooks(spark, f"{base}/bronze"), f"{base}/refined")


def build_gold(spark: SparkSession, base: str) -> DataFrame:
    """Replace the star schema below ``base`` by that of all refined workbooks.

    Returns each state's weekly prices with names, read from the published tables.
    """
    silver = clean_silver(as_silver_prices(read_refined(spark, f"{base}/refined")))
    dims = build_dimensions(spark, silver)
    gold = GoldStore(spark, f"{base}/gold")
    write_star_schema(silver, gold, dims)
    stored = dims.replaced({name: gold.table(name, DIMENSION_SCHEMAS[name])
                            for name in DIMENSION_NAMES})
    return named_state_prices(
        gold.table("fato_precos_estado", fact_schema("fato_precos_estado")), stored)


def publisher_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's weekly prices after two runs a year apart over the recorded publisher."""
    series = read_table(spark, data_dir, "bulletin_series")
    answers = recorded_answers(read_table(spark, data_dir, "publisher"))
    base = run_dir(spark, "publisher_to_gold")
    for date in RUN_DATES:
        collect_and_refine(spark, series, answers, date, base, backoff=0)
    return build_gold(spark, base)
