"""Approximate reports against exact answers computed by brute force in DuckDB."""

import math

import pytest

from fuelstar.functions.text import NULL_TOKENS
from fuelstar.plans import quality, star
from tests.compare import duck

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

EXACT_DISTINCT = f"""
SELECT {star.norm_sql('estado')} AS estado, data_inicial,
       count(DISTINCT {star.norm_sql('municipio')}) AS n
FROM silver_prices
WHERE sheet = 'MUNICIPIOS' AND municipio IS NOT NULL AND estado IS NOT NULL
  AND data_inicial IS NOT NULL
  AND municipio NOT IN ({TOKENS}) AND estado NOT IN ({TOKENS})
GROUP BY ALL"""

GROUP_MEANS = f"""
SELECT {star.norm_sql('produto')} AS produto, unidade_medida, data_inicial,
       list(CAST(preco_medio_revenda AS DOUBLE)) AS means
FROM silver_prices
WHERE sheet = 'MUNICIPIOS' AND preco_medio_revenda IS NOT NULL AND produto IS NOT NULL
  AND unidade_medida IS NOT NULL AND data_inicial IS NOT NULL
  AND produto NOT IN ({TOKENS}) AND unidade_medida NOT IN ({TOKENS})
GROUP BY ALL"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_municipalities_within_five_percent(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    _, exact = duck(data_dir, EXACT_DISTINCT)
    want = {(e, d): n for e, d, n in exact}
    got = {(r.estado, r.data_inicial): r.n_municipalities
           for r in quality.approx_distinct_municipalities(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def _exact_quantile(values, q):
    ordered = sorted(values)
    need = q * len(ordered)
    for i, v in enumerate(ordered, start=1):
        if i >= need - 1e-12:
            return v
    return ordered[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_within_allowed_rank_error(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    _, groups = duck(data_dir, GROUP_MEANS)
    means = {(p, u, d): m for p, u, d, m in groups}
    rows = quality.approx_price_quantiles(spark, data_dir).collect()
    assert {(r.produto, r.unidade_medida, r.data_inicial) for r in rows} == set(means)
    for r in rows:
        values = means[(r.produto, r.unidade_medida, r.data_inicial)]
        assert r.n == len(values)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = _exact_quantile(values, max(q - 0.01, 0.0))
            hi = _exact_quantile(values, min(q + 0.01, 1.0))
            exact = _exact_quantile(values, q)
            assert lo - 1e-9 <= got <= hi + 1e-9 or math.isclose(got, exact, rel_tol=0.02)


def test_audit_schemas_list_the_documented_gold_columns(spark, data_root):
    rows = quality.audit_schemas(spark, f"{data_root}/sf0.001").collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append((r.position, r.column_name, r.data_type))
    assert len(by_table) == 13
    assert by_table["fato_precos_estado"][0] == (1, "data_inicial", "date")
    assert by_table["fato_precos_estado"][15] == (16, "coef_variacao_revenda", "double")
    assert by_table["dim_mes"] == [(1, "mes_id", "bigint"), (2, "mes_descricao", "string")]
    assert len(by_table["silver_prices"]) == 17
