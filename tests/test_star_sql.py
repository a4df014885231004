"""Dimensions and facts against their reference DuckDB statements."""

import pytest

from fuelstar.plans import star
from tests.compare import assert_same

CASES = [
    ("dim_produto", star.dim_produto, star.DIM_PRODUTO_SQL),
    ("dim_unidade", star.dim_unidade, star.DIM_UNIDADE_SQL),
    ("dim_tempo", star.dim_tempo, star.DIM_TEMPO_SQL),
    ("dim_pais", star.dim_pais, star.DIM_PAIS_SQL),
    ("dim_regiao", star.dim_regiao, star.DIM_REGIAO_SQL),
    ("dim_estado", star.dim_estado, star.DIM_ESTADO_SQL),
    ("dim_municipio", star.dim_municipio, star.DIM_MUNICIPIO_SQL),
    ("fato_precos_municipio", star.fato_precos_municipio, star.FATO_PRECOS_MUNICIPIO_SQL),
    ("fato_precos_estado", star.fato_precos_estado, star.FATO_PRECOS_ESTADO_SQL),
    ("fato_precos_regiao", star.fato_precos_regiao, star.FATO_PRECOS_REGIAO_SQL),
    ("fato_precos_pais", star.fato_precos_pais, star.FATO_PRECOS_PAIS_SQL),
    ("fato_precos_municipio_by_sheet", star.fato_precos_municipio_by_sheet,
     star.FATO_PRECOS_MUNICIPIO_BY_SHEET_SQL),
    ("fato_precos_estado_by_sheet", star.fato_precos_estado_by_sheet,
     star.FATO_PRECOS_ESTADO_BY_SHEET_SQL),
    ("fato_precos_regiao_by_sheet", star.fato_precos_regiao_by_sheet,
     star.FATO_PRECOS_REGIAO_BY_SHEET_SQL),
    ("fato_precos_pais_by_sheet", star.fato_precos_pais_by_sheet,
     star.FATO_PRECOS_PAIS_BY_SHEET_SQL),
    ("capital_prices", star.capital_prices, star.CAPITAL_PRICES_SQL),
    ("weekly_state_prices_named", star.weekly_state_prices_named,
     star.WEEKLY_STATE_PRICES_NAMED_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql)
