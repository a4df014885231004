"""How the municipality fact, whose rows are many more than silver's, is written."""

from datetime import date
from decimal import Decimal

from fuelstar.operators.dimensions import build_dimensions
from fuelstar.operators.facts import fact_schema
from fuelstar.plans import star
from fuelstar.sources.sinks import GoldStore
from fuelstar.sources.tables import SILVER_SCHEMA

NAME = "fato_precos_municipio"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def test_each_task_writes_its_own_rows_of_the_municipality_fact(spark):
    week = (date(2025, 1, 5), date(2025, 1, 11))
    rows = [(*week, year, 1, 1, n, 1, 1, 1, 1, 1, 0, 5, 6.0, 5.5, 6.5, 0.1, 0.01)
            for n in range(4) for year in (2025, None)]
    fact = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), fact_schema(NAME))
    before = spark.conf.get(WRITERS)
    stored = star._stored_fact(spark, NAME, fact)
    assert sorted(map(str, stored.collect())) == sorted(map(str, fact.collect()))
    # Two tasks with rows of two years; gathering them first would leave one file a year.
    assert len(stored.inputFiles()) == 4
    assert spark.conf.get(WRITERS) == before


def test_star_schema_keeps_municipality_rows_in_their_tasks(spark, tmp_path):
    price = Decimal("5.5")
    rows = [(date(2025, 1, 5), date(2025, 1, 11), "BRASIL", "NORTE", "ACRE", f"CIDADE {n}",
             "ETANOL", 5, "R$/l", price, price, price, price, price, None, "MUNICIPIOS", "f.xlsx")
            for n in range(4)]
    silver = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), SILVER_SCHEMA)
    store = GoldStore(spark, str(tmp_path))
    measures = star.write_star_schema(silver, store, build_dimensions(spark, silver))
    fact = store.table(NAME, fact_schema(NAME))
    assert measures[NAME]["n_rows"] == fact.count() == 4
    assert len(fact.inputFiles()) == 2
