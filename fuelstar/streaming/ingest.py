"""Incremental ingest of landed workbooks with Structured Streaming.

Decoded workbook rows ``(file_path, landed_at, sheet, row_no, cells)`` arrive
as Parquet files in a landing folder, in landing order. A file-source stream
with a checkpoint feeds ``foreachBatch``, which for each micro-batch:

1. adds its rows to the raw rows kept so far, without later landings of a known path;
2. standardizes every file that got new rows from all of its raw rows (see
   ``fuelstar.sources.workbooks``), so a landing may be split over any batches;
3. writes silver, rejected sheets and one registry row per such file into folders
   named by the batch id, overwriting them.

The registry, written last, names the newest batch of each file, and readers take
a file's rows from that batch alone. A batch replayed after a failure overwrites
its own folders, so it changes nothing. No watermark is used: a workbook for an
old week is ingested whenever it lands.

Weekly state prices and landings per day follow as checkpointed streams over the
registry. State prices are merged from partial ones of each file, so a trigger reads
only the files that changed. Replays of either stream give the same figures, and readers
see the last published version until the next one is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fuelstar.functions.text import normalize_text
from fuelstar.operators.joins import materialize
from fuelstar.sources.sinks import GoldStore, path_exists, write_all, write_parquet
from fuelstar.sources.tables import SHEET_ROWS_SCHEMA
from fuelstar.sources.workbooks import (STANDARD_COLUMNS, STANDARD_SCHEMA, file_week,
                                        folder_number, landings, rejected_items, standardize)

REGISTRY_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("first_landed_at", T.TimestampType()),
    T.StructField("landing_day", T.DateType()),
    T.StructField("late", T.BooleanType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_rejected_sheets", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

_PARTITIONS = [T.StructField("batch_id", T.LongType()), T.StructField("year", T.LongType()),
               T.StructField("month", T.LongType()), T.StructField("sheet_folder", T.StringType())]
SILVER_STORE_SCHEMA = T.StructType(list(STANDARD_SCHEMA.fields) + _PARTITIONS)

REJECTS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())])


@dataclass
class IngestStore:
    """Folders of one incremental ingest: silver, rejects, registry, checkpoints."""

    base: str

    @property
    def raw(self) -> str:
        return f"{self.base}/raw"

    @property
    def silver(self) -> str:
        return f"{self.base}/silver"

    @property
    def rejects(self) -> str:
        return f"{self.base}/rejects"

    @property
    def registry(self) -> str:
        return f"{self.base}/registry"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def registered_files(spark: SparkSession, store: IngestStore,
                     before_batch: int | None = None) -> DataFrame:
    """The newest registry row of every ingested file."""
    if not path_exists(spark, store.registry):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    rows = spark.read.schema(REGISTRY_SCHEMA).parquet(store.registry)
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    fields = [f.name for f in REGISTRY_SCHEMA.fields]
    return rows.groupBy("file_path").agg(F.max_by(F.struct(*fields), "batch_id").alias("newest")) \
        .select("newest.*")


def file_side(files: DataFrame) -> DataFrame:
    """A table of one row a file as a join side that leaves the rows of workbooks in place."""
    return materialize({"files": files})["files"].side()


def _period(path_col: str) -> F.Column:
    """Year and month folders of a path as one number, to find its raw rows quickly."""
    return F.coalesce(folder_number(path_col, 2) * 100 + folder_number(path_col, 1), F.lit(0))


def rows_of_changed_files(raw: DataFrame, batch_id: int) -> DataFrame:
    """All raw rows so far of the files that got rows in the given batch."""
    changed = raw.where(F.col("batch_id") == batch_id).select("period", "file_path").distinct()
    return raw.where(F.col("batch_id") <= batch_id).join(
        file_side(changed), ["period", "file_path"], "left_semi")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: IngestStore,
                  max_delay_days: int = 7) -> None:
    """Ingest one micro-batch of landed rows; safe to run again for the same id."""
    columns = [f.name for f in SHEET_ROWS_SCHEMA.fields]
    known = registered_files(spark, store, batch_id).select("file_path", "first_landed_at")
    new_rows = batch.select(*columns).join(file_side(known), "file_path", "left") \
        .where(F.col("first_landed_at").isNull() | (F.col("landed_at") <= F.col("first_landed_at")))
    write_parquet(new_rows.select(*columns, _period("file_path").alias("period")),
                  f"{store.raw}/batch_id={batch_id}", partition_by=["period"])
    raw_schema = T.StructType(list(SHEET_ROWS_SCHEMA.fields) + [
        T.StructField("batch_id", T.LongType()), T.StructField("period", T.LongType())])
    rows = rows_of_changed_files(spark.read.schema(raw_schema).parquet(store.raw), batch_id)
    landed = landings(rows.select(*columns))
    first_rows = landed.rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver = standardize(landed).withColumns({
            "year": folder_number("source_file", 2), "month": folder_number("source_file", 1),
            "sheet_folder": F.col("sheet")})
        rejects = rejected_items(landed, None)
        write_all([
            lambda: write_parquet(silver, f"{store.silver}/batch_id={batch_id}",
                                  partition_by=["year", "month", "sheet_folder"]),
            lambda: write_parquet(rejects, f"{store.rejects}/batch_id={batch_id}")])
        per_file = first_rows.groupBy("file_path").agg(
            F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("n_rows"))
        rejected = rejects.where(F.col("sheet").isNotNull()).groupBy("file_path").agg(
            F.count(F.lit(1)).alias("n_rejected_sheets"))
        registry = per_file.join(rejected, "file_path", "left").select(
            "file_path", "first_landed_at", utc_day("first_landed_at").alias("landing_day"),
            F.coalesce(F.datediff(utc_day("first_landed_at"), file_week("file_path", 2))
                       > max_delay_days, F.lit(False)).alias("late"),
            F.col("n_rows").cast("long"),
            F.coalesce("n_rejected_sheets", F.lit(0)).cast("long").alias("n_rejected_sheets"))
        registry.write.mode("overwrite").parquet(f"{store.registry}/batch_id={batch_id}")
    finally:
        first_rows.unpersist()


def landing_stream(spark: SparkSession, landing_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SHEET_ROWS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def start_ingest(spark: SparkSession, landing_path: str, store: IngestStore,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the checkpointed ingest over everything landed so far."""
    stream = landing_stream(spark, landing_path, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, store))
            .option("checkpointLocation", store.checkpoint("ingest"))
            .trigger(availableNow=True)
            .start())


def _current(spark: SparkSession, store: IngestStore, rows: DataFrame, path: str) -> DataFrame:
    """Rows of each file's newest batch."""
    newest = registered_files(spark, store).select(F.col("file_path").alias(path), "batch_id")
    return rows.join(file_side(newest), [path, "batch_id"], "left_semi")


def read_ingested_silver(spark: SparkSession, store: IngestStore,
                         sheet: str | None = None) -> DataFrame:
    """Silver as ingested so far (of one sheet, if given), in the typed silver layout."""
    if not path_exists(spark, store.silver):
        return spark.createDataFrame([], STANDARD_SCHEMA)
    stored = spark.read.schema(SILVER_STORE_SCHEMA).parquet(store.silver)
    if sheet:
        stored = stored.where(F.col("sheet_folder") == sheet)
    return _current(spark, store, stored, "source_file").select(*[n for n, _ in STANDARD_COLUMNS])


def read_rejects(spark: SparkSession, store: IngestStore) -> DataFrame:
    """Rejected sheets and files as ingested so far."""
    if not path_exists(spark, store.rejects):
        return spark.createDataFrame([], REJECTS_SCHEMA)
    return _current(spark, store, spark.read.schema(REJECTS_SCHEMA).parquet(store.rejects),
                    "file_path").select(*REJECTS_SCHEMA.fieldNames())


# -------------------------------------------------------- downstream streams

STATE_PRICE_KEYS = ["estado", "produto", "unidade_medida", "data_inicial", "data_final"]
PARTIAL_SCHEMA = ("estado string, produto string, unidade_medida string, data_inicial date, "
                  "data_final date, source_file string, ingest_batch long, stations long, "
                  "price_sum decimal(38,6), n_prices long, min_price decimal(18,6), "
                  "max_price decimal(18,6), n_rows long, trigger long, period long")


def partial_prices(silver: DataFrame, *further_keys: str) -> DataFrame:
    """Sums and extremes of ESTADOS rows by week and normalized name, to be merged later."""
    rows = silver.where(F.col("sheet") == "ESTADOS").withColumns({
        "estado": normalize_text("estado"), "produto": normalize_text("produto")})
    return rows.na.drop(subset=STATE_PRICE_KEYS).groupBy(*STATE_PRICE_KEYS, *further_keys).agg(
        F.sum("num_postos_pesquisados").alias("stations"),
        F.sum("preco_medio_revenda").cast("decimal(38,6)").alias("price_sum"),
        F.count("preco_medio_revenda").alias("n_prices"),
        F.min("preco_minimo_revenda").alias("min_price"),
        F.max("preco_maximo_revenda").alias("max_price"), F.count(F.lit(1)).alias("n_rows"))


def merged_prices(partials: DataFrame) -> DataFrame:
    """Weekly state prices out of partial ones."""
    return partials.groupBy(*STATE_PRICE_KEYS).agg(
        F.coalesce(F.sum("stations"), F.lit(0)).cast("long").alias("stations"),
        (F.sum("price_sum").cast("double") / F.nullif(F.sum("n_prices"), F.lit(0))).alias("mean"),
        F.min("min_price").cast("double").alias("min_price"),
        F.max("max_price").cast("double").alias("max_price"),
        F.sum("n_rows").cast("long").alias("n_rows"))


def update_state_prices(spark: SparkSession, store: IngestStore, changed: DataFrame,
                        trigger: int, out: GoldStore) -> None:
    """Bring the published state prices up to date after the ``changed`` registry rows.

    Only the silver of the changed files is read. It becomes partial prices, stored by month;
    the prices of the months touched are merged anew from these, and all others are taken
    over from the last version. Running a trigger again gives the same prices.
    """
    partials, newest = f"{store.base}/state_price_parts", registered_files(spark, store)
    first, last = changed.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None:
        return
    silver = spark.read.schema(SILVER_STORE_SCHEMA).parquet(store.silver).where(
        F.col("batch_id").between(first, last) & (F.col("sheet_folder") == "ESTADOS"))
    files = changed.select(F.col("file_path").alias("source_file"), "batch_id").distinct()
    fresh = partial_prices(silver.join(files, ["source_file", "batch_id"], "left_semi"),
                           "source_file", "batch_id").withColumnRenamed("batch_id", "ingest_batch")
    month = F.year("data_inicial") * 100 + F.month("data_inicial")
    write_parquet(fresh.withColumn("period", month), f"{partials}/trigger={trigger}",
                  partition_by=["period"])
    stored = spark.read.schema(PARTIAL_SCHEMA).parquet(partials)
    # A file that was completed by a later batch may have had rows in other months before.
    touched = [row.period for row in stored.join(files, "source_file", "left_semi")
               .select("period").distinct().collect()]
    valid = newest.select(F.col("file_path").alias("source_file"),
                          F.col("batch_id").alias("ingest_batch"))
    # A repeated ingest batch may appear in two triggers, of which the later one counts.
    latest = stored.where(F.col("period").isin(touched)) \
        .join(valid, ["source_file", "ingest_batch"], "left_semi") \
        .groupBy(*STATE_PRICE_KEYS, "source_file").agg(F.max_by(F.struct(
            "stations", "price_sum", "n_prices", "min_price", "max_price", "n_rows"),
            "trigger").alias("newest")).select(*STATE_PRICE_KEYS, "newest.*")
    prices = merged_prices(latest)
    if out.current():
        kept = out.table("state_prices", version=out.current()).where(~month.isin(touched))
        prices = kept.unionByName(prices)
    out.begin()
    out.write("state_prices", prices)
    out.publish()


def landings_per_day(files: DataFrame) -> DataFrame:
    """First landings per UTC day: files, late files, rows and rejected sheets."""
    return files.groupBy("landing_day").agg(
        F.count(F.lit(1)).cast("long").alias("n_files"),
        F.count_if("late").cast("long").alias("n_late"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_rejected_sheets").cast("long").alias("n_rejected_sheets"))


def after_ingest(spark: SparkSession, store: IngestStore, name: str,
                  update: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Call ``update`` with the registry rows that the ingest added, and their batch id."""
    registry = spark.readStream.schema(REGISTRY_SCHEMA).parquet(store.registry)
    return (registry.writeStream.foreachBatch(update)
            .option("checkpointLocation", store.checkpoint(name))
            .trigger(availableNow=True).start())


def start_state_prices(spark: SparkSession, store: IngestStore, out_path: str) -> StreamingQuery:
    """Keep the table ``state_prices`` published below ``out_path`` up to date."""
    out = GoldStore(spark, out_path)
    return after_ingest(spark, store, "state_prices", lambda changed, batch_id:
                         update_state_prices(spark, store, changed, batch_id, out))


def start_landing_monitor(spark: SparkSession, store: IngestStore, out_path: str) -> StreamingQuery:
    """Keep the table ``landings``, by day, published below ``out_path`` up to date.

    It is counted from the registry, which has one row for each file.
    """
    out = GoldStore(spark, out_path)

    def update(changed: DataFrame, batch_id: int) -> None:
        out.begin()
        out.write("landings", landings_per_day(registered_files(spark, store)))
        out.publish()

    return after_ingest(spark, store, "landing_monitor", update)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now stream to drain, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
