"""Drill-down totals and like-for-like changes of municipality prices."""

import datetime as dt
from decimal import Decimal

import pytest

from fuelstar.plans import municipalities
from fuelstar.sources.tables import SILVER_SCHEMA
from tests.compare import assert_same

CASES = [("price_drilldown", municipalities.price_drilldown, municipalities.PRICE_DRILLDOWN_SQL),
         ("like_for_like_change", municipalities.like_for_like_change,
          municipalities.LIKE_FOR_LIKE_CHANGE_SQL)]
FIRST, SECOND, THIRD = (dt.date(2024, 12, 29), dt.date(2025, 1, 5), dt.date(2025, 1, 12))


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql)


def silver(spark, rows):
    """Made-up survey rows of one state and product."""
    filled = [{"data_inicial": week, "estado": "Ceará", "municipio": place, "produto": "GLP",
               "preco_medio_revenda": Decimal(price), "num_postos_pesquisados": stations,
               "sheet": "MUNICIPIOS"} for week, place, price, stations in rows]
    names = SILVER_SCHEMA.fieldNames()
    return spark.createDataFrame([[row.get(n) for n in names] for row in filled], SILVER_SCHEMA)


def test_a_changed_sample_moves_only_the_plain_ratio(spark):
    rows = silver(spark, [(FIRST, "Dear", 8, 1), (FIRST, "Cheap", 4, 1), (SECOND, "CHEAP ", 4, 1),
                          (THIRD, "Dear", 8, 1), (THIRD, "Cheap", 5, 1)])
    found = {r.data_inicial: r for r in municipalities.like_for_like(rows).collect()}
    assert (found[FIRST].previous_week, found[FIRST].ratio_all, found[FIRST].n_before) == (
        None, None, 0)
    assert (found[SECOND].ratio_all, found[SECOND].ratio_same) == (pytest.approx(2 / 3), 1)
    # Dear was priced two weeks ago, which is not the week before.
    assert (found[THIRD].n_both, found[THIRD].ratio_same) == (1, 1.25)


def test_totals_add_up_over_places_and_periods(spark):
    rows = silver(spark, [(FIRST, "a", 4, 1), (SECOND, "a", 4, 3), (SECOND, "b", 8, 1),
                          (SECOND, "b", 8, 1), (THIRD, "b", 6, 2), (THIRD, "b", 6, None)])
    found = {(r.estado, r.municipio, r.ano, r.mes, r.data_inicial): (r.postos, r.price)
             for r in municipalities.drilldown_totals(rows).collect()}
    assert found[None, None, 2025, None, None] == (6, pytest.approx(32 / 6))
    assert found["CEARA", None, 2025, 1, SECOND] == (4, 5)
    assert found["CEARA", "B", 2025, 1, None] == (3, pytest.approx(20 / 3))
    assert found[None, None, 2024, 12, None] == (1, 4)
    # 2 years, 2 months and 3 weeks of the country and the state; 6 periods of a, 4 of b.
    assert len(found) == 2 * 7 + 6 + 4
