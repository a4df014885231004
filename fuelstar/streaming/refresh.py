"""The weekly job: ingest new landings, rebuild and publish the star schema, audit it.

Each run is restartable: the ingest stream resumes from its checkpoint and
replays unfinished batches idempotently; the star schema is rebuilt from all
ingested silver into a new gold version and published in one pointer swap,
so dimensions and facts always agree even when a late workbook renumbers ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelstar.operators.dimensions import build_dimensions
from fuelstar.plans.jobs import audit_star
from fuelstar.plans.star import build_star_schema
from fuelstar.sources.sinks import GoldStore
from fuelstar.sources.tables import as_silver_prices, clean_silver
from fuelstar.streaming import ingest


def weekly_refresh_run(spark: SparkSession, landing: str, store: ingest.IngestStore,
                       gold: GoldStore, audit_dir: str) -> DataFrame:
    """One run of the weekly job; returns (table_name, n_rows) of the published star."""
    ingest.run_to_completion(ingest.start_ingest(spark, landing, store))
    silver = clean_silver(as_silver_prices(ingest.read_ingested_silver(spark, store)))
    dims = build_dimensions(spark, silver)
    counts = build_star_schema(spark, silver, gold, dims)
    audit_star(spark, dims, audit_dir)
    return counts
