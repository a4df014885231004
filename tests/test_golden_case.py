"""A ten-row survey week built here, with hand-computed dimensions and facts.

Rows cover a capital and its namesake in another state, a municipality whose
state is never seen with a region, a product with no measures, a row with no
product, and the same stations reported at several grains.
"""

import datetime as dt
from decimal import Decimal

import pytest

from fuelstar.plans import quality, star
from fuelstar.sources.tables import SILVER_SCHEMA

W0, W1 = dt.date(2025, 1, 5), dt.date(2025, 1, 11)


def _row(sheet, pais, regiao, estado, municipio, produto, n, mean, lo, hi, sd, cv):
    def d(x):
        return None if x is None else Decimal(x)
    return (W0, W1, pais, regiao, estado, municipio, produto, n, "R$/l", d(mean), d(lo), d(hi),
            d(sd), d(cv), None, sheet, f"silver/{sheet}.csv")


ROWS = [
    _row("CAPITAIS", None, None, "TOCANTINS", "PALMAS", "GASOLINA", 10, "6.00", "5.80", "6.20", "0.10", "0.02"),
    _row("MUNICIPIOS", None, None, "TOCANTINS", "PALMAS", "GASOLINA", 10, "6.00", "5.80", "6.20", "0.10", "0.02"),
    _row("MUNICIPIOS", None, None, "PARANA", "PALMAS", "GASOLINA", 4, "5.00", "4.90", "5.10", "0.20", "0.04"),
    _row("ESTADOS", None, "NORTE", "TOCANTINS", None, "GASOLINA", 20, "6.30", "5.70", "6.90", "0.40", "0.05"),
    _row("ESTADOS", None, "SUL", "PARANA", None, "GASOLINA", 8, "5.50", "4.80", "6.00", "0.30", "0.06"),
    _row("REGIOES", None, "NORTE", None, None, "GASOLINA", 20, "6.30", "5.70", "6.90", "0.40", "0.05"),
    _row("BRASIL", "BRASIL", None, None, None, "GASOLINA", 28, "6.10", "4.80", "6.90", "0.50", "0.08"),
    _row("MUNICIPIOS", None, None, "ACRE", "XAPURI", "GASOLINA", 2, "6.80", "6.70", "7.00", None, None),
    _row("ESTADOS", None, "SUL", "PARANA", None, "ETANOL", None, None, None, None, None, None),
    _row("MUNICIPIOS", None, None, "PARANA", "CASCAVEL", None, 3, "5.20", "5.10", "5.30", "0.10", "0.02"),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    spark.createDataFrame(ROWS, SILVER_SCHEMA).coalesce(1).write.parquet(
        str(folder / "silver_prices.parquet"))
    return str(folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimensions(spark, golden_dir):
    assert _rows(star.dim_produto(spark, golden_dir), "produto_id", "produto_descricao") == [
        (1, "ETANOL"), (2, "GASOLINA")]
    assert _rows(star.dim_regiao(spark, golden_dir), "regiao_id", "regiao_descricao") == [
        (1, "NORTE"), (2, "SUL")]
    assert _rows(star.dim_tempo(spark, golden_dir), "tempo_id", "data_inicial", "data_final",
                 "ano", "mes_id", "semana", "dia") == [(1, W0, W1, 2025, 1, 1, 5)]
    assert _rows(star.dim_estado(spark, golden_dir), "estado_id", "estado_descricao",
                 "regiao_id") == [(1, "PARANA", 2), (2, "TOCANTINS", 1)]
    assert _rows(star.dim_municipio(spark, golden_dir), "municipio_id", "municipio_descricao",
                 "regiao_id", "estado_id", "is_capital") == [
        (1, "CASCAVEL", 2, 1, 0), (2, "PALMAS", 2, 1, 1), (3, "PALMAS", 1, 2, 1),
        (4, "XAPURI", None, None, 0)]


def test_orphans_found(spark, golden_dir):
    got = _rows(quality.audit_foreign_keys(spark, golden_dir), "check", "child_id", "descricao")
    assert got == [("municipio_estado", 4, "XAPURI"), ("municipio_regiao", 4, "XAPURI")]


def test_municipality_fact_defaults_and_corrections(spark, golden_dir):
    default = star.fato_precos_municipio(spark, golden_dir)
    assert default.count() == 7
    assert default.where("produto_id IS NULL").count() == 1
    corrected = star.fato_precos_municipio_by_sheet(spark, golden_dir)
    assert _rows(corrected, "municipio_id", "estado_id", "num_postos_pesquisados") == [
        (1, 1, 3), (2, 1, 4), (3, 2, 10)]


def _measures(df, *keys):
    out = {}
    for r in df.collect():
        key = tuple(r[k] for k in keys)
        out[key] = (r["num_postos_pesquisados"], r["preco_medio_revenda"],
                    r["preco_minimo_revenda"], r["preco_maximo_revenda"],
                    r["desvio_padrao_revenda"], r["coef_variacao_revenda"])
    return out


def _close(got, want):
    assert got[0] == want[0]
    for g, w in zip(got[1:], want[1:]):
        assert (g is None and w is None) or abs(g - w) < 1e-9, (got, want)


def test_state_fact(spark, golden_dir):
    got = _measures(star.fato_precos_estado(spark, golden_dir), "estado_id", "produto_id")
    _close(got[(2, 2)], (40, 6.10, 5.70, 6.90, 0.20, 0.03))
    _close(got[(1, 2)], (12, 5.25, 4.80, 6.00, 0.25, 0.05))
    _close(got[(1, 1)], (0, None, None, None, None, None))
    assert len(got) == 3


def test_region_fact(spark, golden_dir):
    got = _measures(star.fato_precos_regiao(spark, golden_dir), "regiao_id", "produto_id")
    _close(got[(1, 2)], (40, 6.30, 5.70, 6.90, 0.40, 0.05))
    _close(got[(2, 2)], (8, 5.50, 4.80, 6.00, 0.30, 0.06))
    _close(got[(2, 1)], (0, None, None, None, None, None))


def test_country_fact_counts_every_sheet(spark, golden_dir):
    got = _measures(star.fato_precos_pais(spark, golden_dir), "produto_id")
    _close(got[(2,)], (102, 6.00, 4.80, 7.00, 2 / 7, 0.32 / 7))
    _close(got[(1,)], (0, None, None, None, None, None))
    by_sheet = _measures(star.fato_precos_pais_by_sheet(spark, golden_dir), "produto_id")
    _close(by_sheet[(2,)], (28, 6.10, 4.80, 6.90, 0.50, 0.08))


def test_empty_silver_gives_full_schemas(spark, tmp_path):
    folder = tmp_path / "empty"
    spark.createDataFrame([], SILVER_SCHEMA).write.parquet(str(folder / "silver_prices.parquet"))
    counts = {r["table_name"]: r["n_rows"]
              for r in star.star_schema_build(spark, str(folder)).collect()}
    assert counts["dim_mes"] == 12
    assert sum(counts.values()) == 12
    assert star.fato_precos_estado(spark, str(folder)).columns[-1] == "coef_variacao_revenda"
