"""Column functions on small rows built here, odd values included."""

import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from fuelstar.functions.headers import header_column, header_known
from fuelstar.functions.text import (ascii_fold, capital_flag, clear_null_tokens, normalize_text,
                                     python_normalize_text, snake_case)
from fuelstar.functions.values import parse_count, parse_date, parse_price


def _one_column(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn("v")).collect()]


def test_normalize_text_examples(spark):
    got = _one_column(spark, [" São Luís\t", "R$/m³", "½", "Straße", None, "ﬁm", "SAO PAULO"],
                      normalize_text)
    assert got == ["SAO LUIS", "R$/M3", "12", "STRAE", None, "FIM", "SAO PAULO"]


def test_ascii_fold_keeps_case_and_inner_spaces(spark):
    got = _one_column(spark, ["  Preço  Médio ", "MUNICÍPIO", " x "], ascii_fold)
    assert got == ["Preco  Medio", "MUNICIPIO", "x"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x2FFFF,
                                                 exclude_categories=("Cs",)),
                        max_size=12), min_size=1, max_size=20))
def test_normalize_text_equals_its_unicode_definition(spark, values):
    got = _one_column(spark, values, normalize_text)
    assert got == [python_normalize_text(v) for v in values]


def test_normalize_text_is_idempotent(spark):
    values = ["  Ágata ", "Ⅻ", "㎏", "Ｆｕｌｌ"]
    once = _one_column(spark, values, normalize_text)
    twice = _one_column(spark, once, normalize_text)
    assert once == twice
    assert once == [unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode().strip()
                    .upper() for v in values]


def test_snake_case_turns_each_space_into_underscore(spark):
    assert _one_column(spark, ["A  B", " Margem Media ", None], snake_case) == [
        "a__b", "margem_media", None]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    values = ["NaN", "nan", "NAN", "", "N/A", "NULL", "None", "NA", "-", " NaN", "Nan", "6.1"]
    got = _one_column(spark, values, clear_null_tokens)
    assert got == [None] * 8 + ["-", " NaN", "Nan", "6.1"]


def test_capital_flag_is_exact(spark):
    got = _one_column(spark, ["SAO PAULO", "SÃO PAULO", "Sao Paulo ", "CAMPINAS", "PALMAS"],
                      capital_flag)
    assert got == [1, 0, 0, 0, 1]


def test_headers_map_accents_and_aliases(spark):
    headers = ["MUNICÍPIO", "MUNICIPIO", "ESTADOS", "PREÇO MÉDIO REVENDA", "MARGEM MÉDIA REVENDA",
               "NÚMERO DE POSTOS  PESQUISADOS", " DATA INICIAL ", "data inicial"]
    assert _one_column(spark, headers, header_column) == [
        "municipio", "municipio", "estado", "preco_medio_revenda", "margem_media_revenda",
        "numero_de_postos__pesquisados", "data_inicial", "data_inicial"]
    assert _one_column(spark, headers, header_known) == [True, True, True, True, False, False,
                                                         True, False]


def test_dates_accept_iso_midnight_and_serials(spark):
    got = _one_column(spark, ["2025-01-05", "2025-01-05 00:00:00", "45662", "2025-02-30",
                              "05/01/2025", "Fonte: ANP", "NaN", None, "45662.5"], parse_date)
    d = dt.date(2025, 1, 5)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_counts_accept_zero_fractions_only(spark):
    got = _one_column(spark, ["12", "12.0", "12.00", "12.5", "-", "", "1e3", "+7"], parse_count)
    assert got == [12, 12, 12, None, None, None, None, 7]


def test_prices_round_half_up_to_six_places(spark):
    got = _one_column(spark, ["6.1234565", "6.1234564", "6,12", "-", ".5", "7", "1e2"],
                      parse_price)
    assert [None if v is None else str(v) for v in got] == [
        "6.123457", "6.123456", None, None, "0.500000", "7.000000", None]
