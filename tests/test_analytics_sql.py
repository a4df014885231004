"""Price analytics against their reference DuckDB statements."""

import pytest

from fuelstar.plans import analytics as a
from tests.compare import assert_same

CASES = [
    ("weekly_price_change", a.weekly_price_change, a.WEEKLY_PRICE_CHANGE_SQL),
    ("state_price_ranking", a.state_price_ranking, a.STATE_PRICE_RANKING_SQL),
    ("state_vs_country_gap", a.state_vs_country_gap, a.STATE_VS_COUNTRY_GAP_SQL),
    ("monthly_state_prices", a.monthly_state_prices, a.MONTHLY_STATE_PRICES_SQL),
    ("rolling_4week_mean", a.rolling_4week_mean, a.ROLLING_4WEEK_MEAN_SQL),
    ("capital_vs_interior_gap", a.capital_vs_interior_gap, a.CAPITAL_VS_INTERIOR_GAP_SQL),
    ("price_volatility_by_product", a.price_volatility_by_product,
     a.PRICE_VOLATILITY_BY_PRODUCT_SQL),
    ("price_index_vs_base", a.price_index_vs_base, a.PRICE_INDEX_VS_BASE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cheapest_top10_keeps_the_reference_multiset(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    df = a.cheapest_municipalities_top10(spark, data_dir)
    assert_same(df, data_dir, a.CHEAPEST_MUNICIPALITIES_TOP10_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weighted_state_prices_matches_reference_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(a.weighted_state_prices(spark, data_dir), data_dir, a.WEIGHTED_STATE_PRICES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_outliers_match_reference_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(a.price_outliers(spark, data_dir), data_dir, a.PRICE_OUTLIERS_SQL)
