"""Readers for the survey's stored tables.

Each table is one Parquet dataset ``{data_dir}/{name}.parquet``. Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters down to the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstar.functions.text import clear_null_tokens

# Columns of typed silver as stored by the refine job, in stored order.
SILVER_PRICE_COLUMNS = [
    "preco_medio_revenda", "preco_minimo_revenda", "preco_maximo_revenda",
    "desvio_padrao_revenda", "coef_variacao_revenda",
]
SILVER_TEXT_COLUMNS = ["pais", "regiao", "estado", "municipio", "produto", "unidade_medida"]

SILVER_SCHEMA = T.StructType([
    T.StructField("data_inicial", T.DateType()),
    T.StructField("data_final", T.DateType()),
    T.StructField("pais", T.StringType()),
    T.StructField("regiao", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("produto", T.StringType()),
    T.StructField("num_postos_pesquisados", T.LongType()),
    T.StructField("unidade_medida", T.StringType()),
    T.StructField("preco_medio_revenda", T.DecimalType(18, 6)),
    T.StructField("preco_minimo_revenda", T.DecimalType(18, 6)),
    T.StructField("preco_maximo_revenda", T.DecimalType(18, 6)),
    T.StructField("desvio_padrao_revenda", T.DecimalType(18, 6)),
    T.StructField("coef_variacao_revenda", T.DecimalType(18, 6)),
    T.StructField("margem_media_revenda", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver rows as stored."""
    return read_table(spark, data_dir, "silver_prices")


def clean_silver(silver: DataFrame) -> DataFrame:
    """Silver with null tokens in its text columns turned into nulls.

    Every dimension and fact reads silver through this, so a region written
    ``NaN`` is missing everywhere rather than a member of a dimension.
    """
    present = [c for c in SILVER_TEXT_COLUMNS if c in silver.columns]
    return silver.withColumns({c: clear_null_tokens(c) for c in present})


def as_silver_prices(standard: DataFrame) -> DataFrame:
    """Typed silver from ingestion in the stored silver layout (extras folded away)."""
    columns = []
    for field in SILVER_SCHEMA.fields:
        if field.name == "margem_media_revenda":
            value = F.try_element_at(F.col("extras"), F.lit("margem_media_revenda"))
        else:
            value = F.col(field.name)
        columns.append(value.cast(field.dataType).alias(field.name))
    return standard.select(*columns)
