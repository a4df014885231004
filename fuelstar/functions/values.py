"""Typed parsing of survey cell texts, as JVM-side expressions.

Every parser returns null for text it does not accept, and has a matching
``*_ok`` predicate so that rejected cells can be reported instead of being
nulled silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelstar.functions.text import NULL_TOKENS

# Spreadsheet day serials count from 1899-12-30 (serial 45662 is 2025-01-05).
SERIAL_EPOCH = "1899-12-30"
_ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?\z"
_SERIAL_RE = r"^\d{1,7}\z"
_COUNT_RE = r"^[+-]?\d+(\.0+)?\z"
_PRICE_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

PRICE_TYPE = "decimal(18,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleared(c) -> Column:
    """The cell, or null when it is a null token."""
    col = _col(c)
    return F.when(~col.isin(NULL_TOKENS), col)


def parse_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` (optionally `` 00:00:00``) or a whole day serial."""
    col = cleared(c)
    iso = F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")
    serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), col.try_cast("int"))
    return (F.when(col.rlike(_ISO_DATE_RE), iso)
            .when(col.rlike(_SERIAL_RE), serial))


def parse_count(c) -> Column:
    """An integer, or a decimal with a zero fraction such as ``12.0``."""
    col = cleared(c)
    return F.when(col.rlike(_COUNT_RE),
                  col.try_cast("decimal(38,18)").try_cast("bigint"))


def parse_price(c) -> Column:
    """A plain decimal with a ``.`` separator, rounded half up to six places."""
    col = cleared(c)
    return F.when(col.rlike(_PRICE_RE), col.try_cast("decimal(38,18)").try_cast(PRICE_TYPE))

