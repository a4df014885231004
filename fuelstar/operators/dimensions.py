"""The eight dimensions of the survey's star schema.

All members come from one scan of silver: every row emits its product, unit,
week, country, region, (state, region) and (municipality, state) members,
which are de-duplicated in a single aggregation. Each dimension then numbers
its members densely from 1 in binary code-point order of its natural key, so
ids do not depend on file order or partitioning. Ids shift when new members
arrive, which is why dimensions and facts are always rebuilt together.

Numbering uses a window without partitions, which gathers one dimension's
members into one task. That is deliberate and bounded: members are distinct
products, units, weeks or places, never price observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstar.functions.text import capital_flag, normalize_text
from fuelstar.operators.joins import BROADCAST_MAX_ROWS, Lookup, materialize

DIMENSION_NAMES = [
    "dim_produto", "dim_unidade", "dim_tempo", "dim_mes",
    "dim_pais", "dim_regiao", "dim_estado", "dim_municipio",
]

DIMENSION_SCHEMAS = {
    "dim_produto": T.StructType([
        T.StructField("produto_id", T.LongType()),
        T.StructField("produto_descricao", T.StringType())]),
    "dim_unidade": T.StructType([
        T.StructField("unidade_id", T.LongType()),
        T.StructField("unidade_descricao", T.StringType())]),
    "dim_tempo": T.StructType([
        T.StructField("tempo_id", T.LongType()),
        T.StructField("data_inicial", T.DateType()),
        T.StructField("data_final", T.DateType()),
        T.StructField("ano", T.LongType()),
        T.StructField("mes_id", T.LongType()),
        T.StructField("semana", T.LongType()),
        T.StructField("dia", T.LongType())]),
    "dim_mes": T.StructType([
        T.StructField("mes_id", T.LongType()),
        T.StructField("mes_descricao", T.StringType())]),
    "dim_pais": T.StructType([
        T.StructField("pais_id", T.LongType()),
        T.StructField("pais_descricao", T.StringType())]),
    "dim_regiao": T.StructType([
        T.StructField("regiao_id", T.LongType()),
        T.StructField("regiao_descricao", T.StringType())]),
    "dim_estado": T.StructType([
        T.StructField("estado_id", T.LongType()),
        T.StructField("estado_descricao", T.StringType()),
        T.StructField("regiao_id", T.LongType())]),
    "dim_municipio": T.StructType([
        T.StructField("municipio_id", T.LongType()),
        T.StructField("municipio_descricao", T.StringType()),
        T.StructField("regiao_id", T.LongType()),
        T.StructField("estado_id", T.LongType()),
        T.StructField("is_capital", T.LongType())]),
}

DIMENSION_IDS = {
    "dim_produto": "produto_id", "dim_unidade": "unidade_id", "dim_tempo": "tempo_id",
    "dim_mes": "mes_id", "dim_pais": "pais_id", "dim_regiao": "regiao_id",
    "dim_estado": "estado_id", "dim_municipio": "municipio_id",
}

DIMENSION_DESCRIPTIONS = {
    "dim_produto": "produto_descricao", "dim_unidade": "unidade_descricao",
    "dim_mes": "mes_descricao", "dim_pais": "pais_descricao",
    "dim_regiao": "regiao_descricao", "dim_estado": "estado_descricao",
    "dim_municipio": "municipio_descricao",
}

def _member(kind: str, a=None, b=None, d1=None, d2=None):
    null_str, null_date = F.lit(None).cast("string"), F.lit(None).cast("date")
    return F.struct(
        F.lit(kind).alias("kind"),
        (F.col(a) if a else null_str).alias("a"),
        (F.col(b) if b else null_str).alias("b"),
        (F.col(d1) if d1 else null_date).alias("d1"),
        (F.col(d2) if d2 else null_date).alias("d2"),
    )


def dimension_members(silver: DataFrame) -> DataFrame:
    """Distinct members of every dimension, from one pass over clean silver.

    Output columns: kind, a, b, d1, d2. Partial aggregation removes repeats
    before the shuffle, so a hot state or product costs no more than any other.
    """
    members = F.array(
        _member("produto", a="produto"),
        _member("unidade", a="unidade_medida"),
        _member("tempo", d1="data_inicial", d2="data_final"),
        _member("pais", a="pais"),
        _member("regiao", a="regiao"),
        _member("estado", a="estado", b="regiao"),
        _member("municipio", a="municipio", b="estado"),
    )
    return silver.select(F.inline(members)).distinct()


def dense_ids(df: DataFrame, id_col: str, *order) -> DataFrame:
    """Number rows 1..n in the given total order (ascending, nulls last)."""
    window = Window.orderBy(*order)
    return df.withColumn(id_col, F.row_number().over(window).cast("long"))


def _simple(members: DataFrame, kind: str, id_col: str, desc_col: str) -> DataFrame:
    rows = members.where((F.col("kind") == kind) & F.col("a").isNotNull()).select(
        F.col("a").alias(desc_col))
    return dense_ids(rows, id_col, F.col(desc_col).asc()).select(id_col, desc_col)


def build_dim_produto(members: DataFrame) -> DataFrame:
    return _simple(members, "produto", "produto_id", "produto_descricao")


def build_dim_unidade(members: DataFrame) -> DataFrame:
    return _simple(members, "unidade", "unidade_id", "unidade_descricao")


def build_dim_pais(members: DataFrame) -> DataFrame:
    return _simple(members, "pais", "pais_id", "pais_descricao")


def build_dim_regiao(members: DataFrame) -> DataFrame:
    return _simple(members, "regiao", "regiao_id", "regiao_descricao")


def build_dim_tempo(members: DataFrame) -> DataFrame:
    """Distinct (start, end) date pairs, nulls included, with calendar parts."""
    rows = members.where(F.col("kind") == "tempo").select(
        F.col("d1").alias("data_inicial"), F.col("d2").alias("data_final"))
    numbered = dense_ids(rows, "tempo_id", F.col("data_inicial").asc_nulls_last(),
                         F.col("data_final").asc_nulls_last())
    start = F.col("data_inicial")
    return numbered.select(
        "tempo_id", "data_inicial", "data_final",
        F.year(start).cast("long").alias("ano"),
        F.month(start).cast("long").alias("mes_id"),
        F.weekofyear(start).cast("long").alias("semana"),
        F.dayofmonth(start).cast("long").alias("dia"),
    )


def build_dim_mes(spark: SparkSession) -> DataFrame:
    """The twelve months with their English names, whatever the data holds."""
    months = spark.range(1, 13).select(F.col("id").alias("mes_id"))
    return months.select(
        F.col("mes_id").cast("long").alias("mes_id"),
        F.date_format(F.make_date(F.lit(2000), F.col("mes_id").cast("int"), F.lit(1)),
                      "MMMM").alias("mes_descricao"),
    )


def build_dim_estado(members: DataFrame, dim_regiao: DataFrame) -> DataFrame:
    """(state, region) pairs with both present; a state in two regions gets two ids."""
    pairs = members.where((F.col("kind") == "estado") & F.col("a").isNotNull()
                          & F.col("b").isNotNull()).select(
        F.col("a").alias("estado_descricao"), F.col("b").alias("regiao_descricao"))
    numbered = dense_ids(pairs, "estado_id", F.col("estado_descricao").asc(),
                         F.col("regiao_descricao").asc())
    joined = numbered.join(dim_regiao, "regiao_descricao", "left")
    return joined.select("estado_id", "estado_descricao", "regiao_id")


def build_dim_municipio(members: DataFrame, dim_estado: DataFrame,
                        capitals: list[str] | None = None) -> DataFrame:
    """(municipality, state) pairs, with the ids of every state row of that raw name."""
    pairs = members.where((F.col("kind") == "municipio") & F.col("a").isNotNull()).select(
        F.col("a").alias("municipio_descricao"), F.col("b").alias("estado"))
    states = dim_estado.select(F.col("estado_descricao").alias("estado"), "estado_id", "regiao_id")
    joined = pairs.join(states, "estado", "left")
    numbered = dense_ids(joined, "municipio_id",
                         F.col("municipio_descricao").asc_nulls_last(),
                         F.col("estado").asc_nulls_last(),
                         F.col("estado_id").asc_nulls_last())
    return numbered.select(
        "municipio_id", "municipio_descricao", "regiao_id", "estado_id",
        capital_flag("municipio_descricao", capitals).alias("is_capital"),
    )


def _names(members: DataFrame, kind: str) -> DataFrame:
    """Each spelling of a kind of place once, with its parent's, and their normalized forms."""
    return members.where((F.col("kind") == kind) & F.col("a").isNotNull()).select(
        "a", "b", normalize_text("a").alias("a_key"), normalize_text("b").alias("b_key"))


def _states_by_key(dim_estado: DataFrame) -> DataFrame:
    return dim_estado.select(normalize_text("estado_descricao").alias("a_key"), "estado_id",
                             "regiao_id")


def build_state_names(members: DataFrame, dim_estado: DataFrame) -> DataFrame:
    """``estado, estado_id, regiao_id``: the states that each spelling in silver stands for.

    Names are normalized here, once per spelling, so the facts join on the text as it is.
    """
    spellings = _names(members, "estado").select(F.col("a").alias("estado"), "a_key").distinct()
    return spellings.join(_states_by_key(dim_estado), "a_key").drop("a_key")


def build_municipality_names(members: DataFrame, dim_municipio: DataFrame) -> DataFrame:
    """``municipio`` and the ids of every municipality of that name, whatever its state."""
    spellings = _names(members, "municipio").select(F.col("a").alias("municipio"), "a_key")
    places = dim_municipio.select(normalize_text("municipio_descricao").alias("a_key"),
                                  "municipio_id", "estado_id", "regiao_id", "is_capital")
    return spellings.distinct().join(places, "a_key").drop("a_key")


def build_municipality_state_names(members: DataFrame, dim_municipio: DataFrame,
                                   dim_estado: DataFrame) -> DataFrame:
    """``municipio, estado`` and the ids of the municipalities of that name in that state."""
    spellings = _names(members, "municipio").where(F.col("b").isNotNull()).select(
        F.col("a").alias("municipio"), F.col("b").alias("estado"), "a_key", "b_key")
    states = _states_by_key(dim_estado).select("estado_id", F.col("a_key").alias("b_key"))
    places = dim_municipio.select(normalize_text("municipio_descricao").alias("a_key"),
                                  "municipio_id", "estado_id", "regiao_id", "is_capital")
    return spellings.join(places.join(states, "estado_id"), ["a_key", "b_key"]) \
        .drop("a_key", "b_key")


NAME_TABLES = ["state_names", "municipality_names", "municipality_state_names"]

# Tables that have to exist before another one is built.
_PARENTS = {
    "dim_estado": ["dim_regiao"], "dim_municipio": ["dim_estado"], "state_names": ["dim_estado"],
    "municipality_names": ["dim_municipio"],
    "municipality_state_names": ["dim_municipio", "dim_estado"],
}
# Each takes the members of silver and the parents.
_BUILDERS = {
    "dim_produto": build_dim_produto, "dim_unidade": build_dim_unidade,
    "dim_tempo": build_dim_tempo, "dim_pais": build_dim_pais, "dim_regiao": build_dim_regiao,
    "dim_estado": build_dim_estado, "dim_municipio": build_dim_municipio,
    "state_names": build_state_names, "municipality_names": build_municipality_names,
    "municipality_state_names": build_municipality_state_names,
}


class Dimensions:
    """The eight dimensions and the dictionaries of place names, with their row counts.

    A table is built and stored when it is first used, so a job pays only for those it
    needs. All are built from the same stored members of silver.
    """

    def __init__(self, tables: dict[str, Lookup], members: DataFrame | None = None,
                 capitals: list[str] | None = None):
        self._tables = dict(tables)
        self._members = members
        self._capitals = capitals

    @property
    def tables(self) -> dict[str, Lookup]:
        self.prepare(*DIMENSION_NAMES, *NAME_TABLES)
        return self._tables

    def prepare(self, *names: str) -> None:
        """Build those of the named tables that are missing, together where they can be."""
        for name in names:
            if name not in self._tables:
                self.prepare(*_PARENTS.get(name, []))
        missing = [name for name in dict.fromkeys(names) if name not in self._tables]
        self._tables.update(materialize({name: self._build(name) for name in missing}))

    def _build(self, name: str) -> DataFrame:
        if name == "dim_mes":
            return build_dim_mes(self._members.sparkSession)
        parents = [self.side(parent) for parent in _PARENTS.get(name, [])]
        options = [self._capitals] if name == "dim_municipio" else []
        return _BUILDERS[name](self._members, *parents, *options)

    def replaced(self, tables: dict[str, DataFrame]) -> Dimensions:
        """These dimensions with some tables read from elsewhere, such as from where they
        were stored; they must hold the same rows."""
        return Dimensions({**self._tables, **{name: Lookup(df, self.count(name))
                                              for name, df in tables.items()}},
                          self._members, self._capitals)

    def _lookup(self, name: str) -> Lookup:
        self.prepare(name)
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self._lookup(name).df

    def side(self, name: str) -> DataFrame:
        """Join side for a lookup: broadcast when its checked size allows."""
        return self._lookup(name).side()

    def count(self, name: str) -> int:
        return self._lookup(name).n_rows

    def bounded_side(self, df: DataFrame, bound: str) -> DataFrame:
        """Join side derived from a table and no larger than it.

        Broadcast under the same size check as the table ``bound``.
        """
        return F.broadcast(df) if self.count(bound) <= BROADCAST_MAX_ROWS else df


def build_dimensions(spark: SparkSession, silver_clean: DataFrame,
                     capitals: list[str] | None = None) -> Dimensions:
    """The dimensions of clean silver, whose members are found and stored now."""
    members = materialize({"members": dimension_members(silver_clean)})["members"].df
    return Dimensions({}, members, capitals)
