"""Price board, fuel choice and revised figures."""

import datetime as dt
from decimal import Decimal

import pytest

from fuelstar.plans import market
from fuelstar.sources.tables import SHEET_ROWS_SCHEMA
from tests.compare import assert_same

CASES = [("ethanol_gasoline_ratio", market.ethanol_gasoline_ratio,
          market.ETHANOL_GASOLINE_RATIO_SQL),
         ("dashboard_price_board", market.dashboard_price_board,
          market.DASHBOARD_PRICE_BOARD_SQL)]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql)


def test_revisions_show_changed_added_and_removed_prices(spark):
    first, middle, last = (dt.datetime(2025, 1, day) for day in (13, 14, 20))

    def landing(path, landed_at, prices):  # made-up bulletins
        rows = [["DATA INICIAL", "PRODUTO", "PRECO MEDIO REVENDA"],
                *(["2025-01-05", product, price] for product, price in prices)]
        return [(path, landed_at, "BRASIL", at, cells) for at, cells in enumerate(rows, 1)]

    old = landing("b/2025/01/x.xlsx", first, [("same", "1"), ("moved", "2"), ("gone", "3"),
                                              ("lost", "4"), ("twice", "5"), ("twice", "6")])
    rows = old + old + landing("b/2025/01/x.xlsx", middle, [("between", "9")]) \
        + landing("b/2025/01/x.xlsx", last, [("moved", "2.5"), ("same", "1.0"), ("new", None),
                                             ("lost", "NaN"), ("twice", "5"), (None, "8")]) \
        + landing("b/2025/01/once.xlsx", last, [("same", "1")])
    found = market.revised_prices(spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)).collect()
    assert {(r.produto, r.change, r.old_price, r.new_price) for r in found} == {
        ("moved", "changed", Decimal(2), Decimal("2.5")), ("gone", "removed", Decimal(3), None),
        ("lost", "changed", Decimal(4), None), ("new", "added", None, None)}
    assert {(r.file_path, r.first_landed_at, r.last_landed_at) for r in found} == {
        ("b/2025/01/x.xlsx", first, last)}
