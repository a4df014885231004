"""The collect job: bulletins in, workbooks stored in bronze, every request logged.

Bronze is a Parquet table with one row per request: what was asked, how the publisher
answered and, where it sent a workbook, the workbook. Spark writes it like any other table,
so it may lie on every file system that Spark can write, a failed task leaves nothing
behind, and no status can disagree with what is stored. Reading statuses does not read the
workbooks, as Parquet keeps columns apart.

The table is all that lasts between runs. Each run requests the bulletins without a stored
workbook, whenever earlier runs took place or stopped.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.sources.fetch import ANSWER_COLUMNS, Answers, landing_path, screened, web_answers
from fuelstar.sources.sinks import path_exists, write_parquet

BRONZE_SCHEMA = f"{ANSWER_COLUMNS}, n_bytes long, stored boolean, run string, attempt int"


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Every request so far, with the workbook that it brought in ``body``."""
    if not path_exists(spark, bronze):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze)


def read_collect_log(spark: SparkSession, bronze: str) -> DataFrame:
    """The status of every request so far."""
    return read_bronze(spark, bronze).drop("body")


def bronze_workbooks(spark: SparkSession, bronze: str) -> DataFrame:
    """The stored workbooks as ``path, modificationTime, content``, as Spark reads files."""
    return read_bronze(spark, bronze).where("stored").select(
        "path", F.col("requested_at").alias("modificationTime"), F.col("body").alias("content"))


def collect_bulletins(spark: SparkSession, bulletins: DataFrame, bronze: str,
                      answers: Answers | None = None, tries: int = 4,
                      backoff: float = 2.0) -> DataFrame:
    """Request the ``bulletins`` (``url, week_start, week_end``) that bronze has no workbook of.

    A request that fails with no status or a server error is repeated, up to ``tries``
    requests in all. Each round of requests is one Spark job; between two of them pass
    ``backoff`` seconds, then twice as many, and so on. Returns the statuses of this run.
    """
    answers = answers or web_answers()
    earlier = read_collect_log(spark, bronze)
    run = f"{bronze}/run={uuid.uuid4().hex}"
    asked = earlier.groupBy("url").agg(F.max("request_no").alias("asked"),
                                       F.bool_or("stored").alias("done"))
    wanted = bulletins.select("url", landing_path("url", "week_end").alias("path")).distinct() \
        .join(asked, "url", "left").where("done IS NULL OR NOT done") \
        .select("url", "path", (F.coalesce("asked", F.lit(0)) + 1).alias("request_no"))
    for attempt in range(tries):
        if attempt:
            time.sleep(backoff * attempt)
        write_parquet(screened(answers(wanted)), f"{run}/attempt={attempt}")
        statuses = spark.read.schema(BRONZE_SCHEMA).parquet(f"{run}/attempt={attempt}")
        wanted = statuses.where("status IS NULL OR status >= 500").select(
            "url", "path", (F.col("request_no") + 1).alias("request_no"))
        if wanted.isEmpty():
            break
    return read_collect_log(spark, bronze).where(F.col("run") == run.rpartition("=")[2])
