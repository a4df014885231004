"""Writers and readers for stored tables: Parquet, BOM-headed CSV, versioned gold.

Gold tables (dimensions and facts) are written into a fresh version folder
and published by atomically replacing one small pointer file, so readers see
either the previous star schema or the new one, never a mix.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows grouped by output folder, in evenly sized tasks.

    The rebalance hint lets adaptive execution split a large folder's rows over
    several tasks and merge small folders, so a partitioned write produces few
    files per folder without one task writing a whole hot folder.
    """
    return df.hint("rebalance", *partition_by)


# Output folders that a task fills at the same time before it sorts its other rows by folder.
MAX_OPEN_FOLDERS = 50
_OPEN_FOLDERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes started here fill few folders without sorting rows by folder."""
    before = spark.conf.get(_OPEN_FOLDERS_CONF, None)
    spark.conf.set(_OPEN_FOLDERS_CONF, MAX_OPEN_FOLDERS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FOLDERS_CONF)
        else:
            spark.conf.set(_OPEN_FOLDERS_CONF, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", gather: bool = True) -> None:
    """Write a table, by default with the rows of each output folder gathered first.

    ``gather=False`` saves that shuffle: every task writes a file into each folder that it
    has rows for, which suits tables of few folders and very many rows.
    """
    if partition_by:
        rows = rebalanced(df, partition_by) if gather else df
        writer = rows.write.mode(mode).partitionBy(*partition_by)
    else:
        writer = df.write.mode(mode)
    writer.parquet(path)


def write_measured(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   gather: bool = True, **measures: Column) -> dict[str, int]:
    """Write a table as ``write_parquet`` does and return its ``n_rows`` and the given aggregates.

    They are taken from the rows on their way to the files, so the table is not read again.
    The rows are measured after the last shuffle: Spark counts a task of the writing stage
    once, however often it is repeated, which does not hold for earlier stages.
    """
    seen = Observation()
    rows = rebalanced(df, partition_by) if partition_by and gather else df
    writer = rows.observe(seen, F.count(F.lit(1)).alias("n_rows"), *(
        measure.alias(name) for name, measure in measures.items())).write.mode("overwrite")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return {name: seen.get.get(name) or 0 for name in ("n_rows", *measures)}


def write_all(writes: list[Callable[[], Any]], parallel: int = 4) -> list:
    """Run independent table writes as concurrent Spark jobs and return their results.

    Small tables leave most cores idle in a job of their own; submitting them
    together lets the scheduler fill the cluster. Any failure is raised.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return [future.result() for future in [pool.submit(w) for w in writes]]


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; with a schema, columns come back in schema order."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


# CSV options that keep text exactly: no trimming on either side, RFC 4180
# quoting with doubled quotes, quoted line breaks allowed on read.
_CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
_CSV_READ = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "encoding": "UTF-8",
             "mode": "FAILFAST"}


def write_bom_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with header-first UTF-8 CSV whose header starts with U+FEFF.

    Spark's CSV writer has no byte-order-mark option; prefixing the first
    column's name puts the mark at the start of every file's header line.
    """
    first = [c for c in df.columns if c not in (partition_by or [])][0]
    out = rebalanced(df, partition_by) if partition_by else df
    out = out.withColumnRenamed(first, BOM + first)
    writer = out.write.mode("overwrite").options(**_CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_bom_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read BOM-headed CSV written by ``write_bom_csv`` with declared types."""
    df = spark.read.options(**_CSV_READ).schema(schema).csv(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file by writing a sibling and renaming it over.

    Readers see the old text or the new one, at no time none.
    """
    fs, target, jvm = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    stream = fs.create(tmp, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    full = fs.makeQualified(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(full.toUri(), fs.getConf())
    context.rename(fs.makeQualified(tmp), full, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(target))


class GoldStore:
    """Versioned folder of gold tables published together.

    ``begin()`` opens a new version; tables are written into it; ``publish()``
    points ``CURRENT`` at it. Readers use ``table(name)`` on the current
    version.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.version: str | None = None

    def begin(self, version: str | None = None) -> str:
        """Open a new version, or one of the given name that a stopped run left unpublished."""
        self.version = version or uuid.uuid4().hex
        return self.version

    def path(self, name: str, version: str | None = None) -> str:
        v = version or self.version or self.current()
        if v is None:
            raise FileNotFoundError(f"no published gold version under {self.base}")
        return f"{self.base}/versions/{v}/{name}"

    def publish(self) -> None:
        if self.version is None:
            raise RuntimeError("begin() a version before publishing")
        write_text_atomically(self.spark, f"{self.base}/CURRENT", self.version)

    def current(self) -> str | None:
        text = read_text(self.spark, f"{self.base}/CURRENT")
        return text.strip() if text else None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              gather: bool = True, **measures: Column) -> dict[str, int]:
        """Write one table of the open version; returns its row count and the given measures."""
        return write_measured(df, self.path(name), partition_by, gather, **measures)

    def table(self, name: str, schema: T.StructType | None = None,
              version: str | None = None) -> DataFrame:
        return read_parquet(self.spark, self.path(name, version), schema)
