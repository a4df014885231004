"""The weekly job over a folder into which workbooks are dropped.

A checkpointed stream finds the new files and each batch decodes them straight into
silver (see ``fuelstar.plans.refine``). The star schema and the price board are then built
from all of silver and published together.

The published version is named after the silver that it shows. A run that finds it
published has nothing to do, and one that finds it missing builds it, also when an earlier
run stopped between silver and gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fuelstar.operators.dimensions import build_dimensions
from fuelstar.plans.market import price_board
from fuelstar.plans.refine import last_run, read_refined, refine_workbooks
from fuelstar.plans.star import write_star_schema
from fuelstar.sources.sinks import GoldStore
from fuelstar.sources.tables import as_silver_prices, clean_silver
from fuelstar.sources.xlsx import relative_path
from fuelstar.streaming.ingest import run_to_completion

FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_refine(spark: SparkSession, folder: str, base: str,
                 max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Refine the workbooks that were dropped below ``folder`` since the last run.

    A batch repeated after a stop adds nothing: the refine job skips workbooks that it has
    dealt with, and writes the rest where the stopped run wrote them.
    """
    files = (spark.readStream.format("binaryFile").schema(FILES_SCHEMA)
             .option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(folder))
    return (files.withColumn("path", relative_path("path", folder)).writeStream
            .foreachBatch(lambda batch, _: refine_workbooks(spark, batch, f"{base}/refined"))
            .option("checkpointLocation", f"{base}/_checkpoints/refine")
            .trigger(availableNow=True).start())


def refresh_dashboard(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """One run of the job; returns the price board as published below ``base``."""
    run_to_completion(start_refine(spark, folder, base))
    gold = GoldStore(spark, f"{base}/gold")
    version = f"silver-{last_run(spark, f'{base}/refined')}"
    if gold.current() != version:
        silver = as_silver_prices(read_refined(spark, f"{base}/refined"))
        clean = clean_silver(silver)
        write_star_schema(clean, gold, build_dimensions(spark, clean), version,
                          further={"price_board": price_board(silver)})
    return gold.table("price_board", version=version)
