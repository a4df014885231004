"""Text column expressions: accent folding, name normalization, null tokens.

All functions return JVM-side Column expressions, so they run inside
whole-stage code generation and never ship rows to Python.

``normalize_text`` equals, for every string, Python's
``unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode().strip().upper()``.
NFKD followed by dropping non-ASCII characters works character by character
(canonical reordering only moves combining marks, which are dropped), so the
fold is a per-code-point map to an ASCII string. The map is generated from
``unicodedata`` when this module loads:

* code points that fold to exactly one ASCII character go through one
  ``translate`` call;
* the few hundred that fold to several characters (``½`` to ``12``) are
  expanded through a lookup map, evaluated only on rows that still hold a
  non-ASCII character after the first step;
* every other non-ASCII character is deleted.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes, restricted to ASCII (non-ASCII
# white space is already gone when stripping happens).
_ASCII_WS = "[\\x09-\\x0D\\x1C-\\x20]"
_STRIP_RE = f"^{_ASCII_WS}+|{_ASCII_WS}+$"
_NON_ASCII_RE = "[^\\x00-\\x7F]"

# Whole-cell texts that mean "missing" (case-sensitive, never trimmed): the
# survey's own NaN spellings plus the default missing-value tokens of the
# pandas CSV reader.
NULL_TOKENS = [
    "", "NaN", "nan", "NAN", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
    "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "None",
    "n/a", "null",
]

# The 27 state capitals as spelled in the survey, matched exactly.
CAPITALS = [
    "ARACAJU", "BELEM", "BELO HORIZONTE", "BOA VISTA", "BRASILIA",
    "CAMPO GRANDE", "CUIABA", "CURITIBA", "FLORIANOPOLIS", "FORTALEZA",
    "GOIANIA", "JOAO PESSOA", "MACAPA", "MACEIO", "MANAUS", "NATAL",
    "PALMAS", "PORTO ALEGRE", "PORTO VELHO", "RECIFE", "RIO BRANCO",
    "RIO DE JANEIRO", "SALVADOR", "SAO LUIS", "SAO PAULO", "TERESINA",
    "VITORIA",
]


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """(single_from, single_to, multi) built from the Unicode database."""
    single_from: list[str] = []
    single_to: list[str] = []
    multi: dict[str, str] = {}
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFKD", ch)
        kept = "".join(c for c in decomposed if ord(c) < 0x80)
        if len(kept) == 1:
            single_from.append(ch)
            single_to.append(kept)
        elif len(kept) > 1:
            multi[ch] = kept
    return "".join(single_from), "".join(single_to), multi


@functools.lru_cache(maxsize=1)
def _expansion_map() -> Column:
    """Map literal from each multi-character-folding code point to its ASCII text.

    Built once per process: creating its hundreds of literals is the costly
    part of building an expression, not of evaluating it.
    """
    _, _, multi = _fold_tables()
    keys = F.array(*[F.lit(k) for k in multi])
    values = F.array(*[F.lit(v) for v in multi.values()])
    return F.map_from_arrays(keys, values)


def python_normalize_text(value):
    """Plain-Python definition of ``normalize_text``, for small checks."""
    if not isinstance(value, str):
        return value
    return (unicodedata.normalize("NFKD", value).encode("ascii", "ignore")
            .decode("ascii").strip().upper())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_fold(c) -> Column:
    """NFKD, drop non-ASCII, strip outer white space; case is kept."""
    single_from, single_to, _ = _fold_tables()
    step1 = F.translate(_col(c), single_from, single_to)
    lookup = _expansion_map()
    chars = F.regexp_extract_all(step1, F.lit("(?s)."), 0)
    expanded = F.array_join(
        F.transform(chars, lambda ch: F.coalesce(F.try_element_at(lookup, ch), ch)), "")
    step2 = F.when(step1.rlike(_NON_ASCII_RE), expanded).otherwise(step1)
    step3 = F.regexp_replace(step2, _NON_ASCII_RE, "")
    return F.regexp_replace(step3, _STRIP_RE, "")


def normalize_text(c) -> Column:
    """Unaccented, trimmed, upper-case form used to match names."""
    return F.upper(ascii_fold(c))


def strip_ws(c) -> Column:
    """Remove leading and trailing ASCII white space, as ``str.strip``."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def snake_case(c) -> Column:
    """Lower-case, strip, then turn each single space into ``_``."""
    return F.replace(F.lower(strip_ws(c)), F.lit(" "), F.lit("_"))


def clear_null_tokens(c) -> Column:
    """Null when the cell is a null token, else the cell unchanged."""
    col = _col(c)
    return F.when(~col.isin(NULL_TOKENS), col)


def capital_flag(c, capitals: list[str] | None = None) -> Column:
    """1 when the raw name is exactly one of the capitals, else 0 (null stays 0)."""
    names = CAPITALS if capitals is None else capitals
    return F.coalesce(_col(c).isin(names), F.lit(False)).cast("long")
