"""The refine job: workbooks in, typed silver and rejects out.

The store holds three tables below one folder. Every run writes the ``silver`` rows and
``rejects`` of its workbooks into folders of its own, numbered from 0, and at last the
``files`` it has dealt with. Readers take each file from its newest run in ``files``, so
rows of a run that stopped midway are never read; the next run has the same number and
overwrites them. One run at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.session import data_set_dir
from fuelstar.sources.sinks import path_exists, write_all, write_parquet
from fuelstar.sources.tables import read_table
from fuelstar.sources.workbooks import (STANDARD_COLUMNS, folder_number, landings, rejected_items,
                                        standardize)
from fuelstar.sources.xlsx import DECODED_SCHEMA, decode_workbooks

SILVER_SCHEMA = ", ".join(f"{name} {kind.simpleString()}" for name, kind in STANDARD_COLUMNS)
TABLES = {
    "silver": f"{SILVER_SCHEMA}, run long",
    "rejects": "file_path string, sheet string, reason string, error string, run long",
    "files": "source_file string, modified timestamp, run long",
}


def _read(spark: SparkSession, store: str, table: str) -> DataFrame:
    if not path_exists(spark, f"{store}/{table}"):
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(f"{store}/{table}")


def refined_files(spark: SparkSession, store: str) -> DataFrame:
    """``source_file, modified, run``: the newest run that has dealt with each workbook."""
    return _read(spark, store, "files").groupBy("source_file").agg(
        F.max_by("modified", "run").alias("modified"), F.max("run").alias("run"))


def last_run(spark: SparkSession, store: str) -> int | None:
    """The number of the last finished run, null before the first."""
    return _read(spark, store, "files").agg(F.max("run")).first()[0]


def read_refined(spark: SparkSession, store: str) -> DataFrame:
    """All silver rows of the store."""
    return _read(spark, store, "silver").join(
        refined_files(spark, store), ["source_file", "run"], "left_semi") \
        .select(*(name for name, _ in STANDARD_COLUMNS))


def read_refine_rejects(spark: SparkSession, store: str) -> DataFrame:
    """``file_path, sheet, reason, error`` of everything that could not be loaded, once each."""
    newest = refined_files(spark, store).withColumnRenamed("source_file", "file_path")
    return _read(spark, store, "rejects").join(newest, ["file_path", "run"], "left_semi") \
        .drop("run")


def refine_workbooks(spark: SparkSession, files: DataFrame, store: str) -> None:
    """Add the workbooks of ``files`` (``path, modificationTime, content``) to the store.

    Unreadable files and sheets, sheets of other names and sheets without a header become
    rejects; all other sheets load. Workbooks that an earlier run has dealt with are skipped,
    unless they were modified since: then their new rows and rejects replace the old ones.
    Without new workbooks nothing is written.
    """
    known = refined_files(spark, store).select(
        F.col("source_file").alias("path"), F.col("modified").alias("modificationTime"))
    new = files.join(known, ["path", "modificationTime"], "left_anti")
    last = last_run(spark, store)
    run = f"run={0 if last is None else last + 1}"
    # Decoded once: choosing landings, headers and rows reads the result several times.
    write_parquet(decode_workbooks(new), f"{store}/decoded/{run}")
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(f"{store}/decoded/{run}") \
        .withColumnRenamed("path", "file_path")
    if decoded.isEmpty():
        return
    landed = landings(decoded.where("error IS NULL").drop("error"))
    silver = standardize(landed).withColumns({
        "year": folder_number("source_file", 2), "month": folder_number("source_file", 1),
        "sheet_folder": F.col("sheet")})
    unreadable = decoded.where("error IS NOT NULL").select(
        "file_path", "sheet", F.when(F.col("sheet").isNull(), "unreadable_file")
        .otherwise("unreadable_sheet").alias("reason"), "error")
    skipped = rejected_items(landed, None).withColumn("error", F.lit(None).cast("string"))
    write_all([lambda: write_parquet(silver, f"{store}/silver/{run}",
                                     partition_by=["year", "month", "sheet_folder"]),
               lambda: write_parquet(unreadable.unionByName(skipped), f"{store}/rejects/{run}")])
    write_parquet(decoded.select(F.col("file_path").alias("source_file"),
                                 F.col("landed_at").alias("modified")).distinct(),
                  f"{store}/files/{run}")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver of the stored workbook files; a rerun adds only new workbooks."""
    files = read_table(spark, data_dir, "workbook_files").select(
        F.col("file_path").alias("path"), F.timestamp_seconds(F.lit(0)).alias("modificationTime"),
        "content")
    store = data_set_dir(spark, "refined_workbooks", data_dir)
    refine_workbooks(spark, files, store)
    return read_refined(spark, store)
