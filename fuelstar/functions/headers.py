"""Mapping of raw workbook and CSV header texts to canonical silver columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelstar.functions.text import ascii_fold, snake_case

# Canonical column for each folded header spelling (exact, case-sensitive).
HEADER_ALIASES = {
    "DATA INICIAL": "data_inicial",
    "DATA FINAL": "data_final",
    "BRASIL": "pais",
    "ESTADO": "estado",
    "ESTADOS": "estado",
    "MUNICIPIO": "municipio",
    "REGIAO": "regiao",
    "PRODUTO": "produto",
    "NUMERO DE POSTOS PESQUISADOS": "num_postos_pesquisados",
    "UNIDADE DE MEDIDA": "unidade_medida",
    "PRECO MEDIO REVENDA": "preco_medio_revenda",
    "DESVIO PADRAO REVENDA": "desvio_padrao_revenda",
    "PRECO MINIMO REVENDA": "preco_minimo_revenda",
    "PRECO MAXIMO REVENDA": "preco_maximo_revenda",
    "COEF DE VARIACAO REVENDA": "coef_variacao_revenda",
}

# Marker in the first cell of a sheet's header row.
HEADER_MARKER = "DATA INICIAL"


def _alias_lookup(folded: Column) -> Column:
    expr = None
    for spelling, column in HEADER_ALIASES.items():
        expr = (F.when(folded == spelling, F.lit(column)) if expr is None
                else expr.when(folded == spelling, F.lit(column)))
    return expr


def header_known(header) -> Column:
    return _alias_lookup(ascii_fold(header)).isNotNull()


def header_column(header) -> Column:
    """Canonical column name for a raw header: fold, alias, else snake case."""
    folded = ascii_fold(header)
    return F.coalesce(_alias_lookup(folded), snake_case(folded))
