"""Collect stage: weekly manifest, bronze paths, download log reports and fetching.

The publisher releases one workbook per survey week (Sunday to Saturday).
Every download attempt is logged as a row ``(attempt_id, url, week_start,
week_end, requested_at, status, n_bytes, content_type, error, file_path)``.
Reports over the log are grouped aggregations keyed by URL or path.
"""

from __future__ import annotations

import datetime as dt
import io
import urllib.request
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fuelstar.operators.joins import materialize
from fuelstar.sources.tables import read_table

WORKBOOK_TYPE = "application/vnd.openxmlformats"
FIRST_WEEK = "2025-01-05"
# Bulletin URL layout: folder of the week end's year, then both dates.
URL_TEMPLATE = ("https://www.gov.br/anp/pt-br/assuntos/precos-e-defesa-da-concorrencia/"
                "precos/arquivos-lpc/{year}/resumo_semanal_lpc_{start}_{end}.xlsx")


def weekly_manifest(spark: SparkSession, as_of: str, start: str = FIRST_WEEK,
                    url_template: str = URL_TEMPLATE) -> DataFrame:
    """One row per Sunday-Saturday week from ``start`` that has ended by ``as_of``.

    A week is listed when its Saturday is on or before the last Sunday strictly
    before ``as_of``.
    """
    start_d = dt.date.fromisoformat(start)
    as_of_d = dt.date.fromisoformat(as_of)
    last_sunday = as_of_d - dt.timedelta(days=(as_of_d.weekday() + 1) % 7 or 7)
    n_weeks = max(0, ((last_sunday - start_d).days - 6) // 7 + 1)
    weeks = spark.range(n_weeks).select(
        F.date_add(F.lit(start).cast("date"), (F.col("id") * 7).cast("int")).alias("week_start"))
    weeks = weeks.withColumn("week_end", F.date_add("week_start", 6))
    template = url_template.replace("{year}", "%1$s").replace("{start}", "%2$s").replace(
        "{end}", "%3$s")
    url = F.format_string(template, F.year("week_end").cast("string"),
                          F.date_format("week_start", "yyyy-MM-dd"),
                          F.date_format("week_end", "yyyy-MM-dd"))
    return weeks.select(url.alias("url"), "week_start", "week_end")


def series_bulletins(series: DataFrame, as_of: str, url_template: str) -> DataFrame:
    """``url, week_start, week_end`` of each series' bulletins whose week ended before ``as_of``.

    ``series`` has ``series``, ``first_week`` and ``last_week``, which is null while the series
    goes on. The template names ``{year}`` (of the week's end), ``{start}``, ``{end}`` and
    ``{series}``.
    """
    last = F.least("last_week", F.date_sub(F.lit(as_of).cast("date"), 7))
    weeks = series.where(F.col("first_week") <= last).select("series", F.explode(F.sequence(
        "first_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week_start")) \
        .withColumn("week_end", F.date_add("week_start", 6))
    values = {"year": F.year("week_end").cast("string"), "start": F.col("week_start").cast("string"),
              "end": F.col("week_end").cast("string"), "series": F.col("series")}
    template = url_template
    for place, name in enumerate(values, 1):
        template = template.replace("{%s}" % name, f"%{place}$s")
    return weeks.select(F.format_string(template, *values.values()).alias("url"),
                        "week_start", "week_end")


def utc_date(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def landing_path(url: str, week_end: str) -> F.Column:
    """Bronze path of a downloaded bulletin: the end week's folders and the URL's name.

    The file name is the URL's last segment without a leading ``resumo_semanal_``,
    so several bulletins of one week keep their own files.
    """
    name = F.regexp_extract(F.col(url), r"([^/]*)\z", 1)
    we = F.col(week_end)
    return F.format_string("bronze/%04d/%02d/%s", F.year(we), F.month(we),
                           F.regexp_replace(name, "^resumo_semanal_", ""))


def paths_for_bulletins(bulletins: DataFrame) -> DataFrame:
    """Landing path of each distinct URL of ``url, week_start, week_end``."""
    return bulletins.select("url", "week_start", "week_end").distinct().select(
        "url", "week_start", "week_end",
        F.year("week_end").cast("long").alias("year"),
        F.month("week_end").cast("long").alias("month"),
        landing_path("url", "week_end").alias("path"))


def bronze_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing path of every requested bulletin, foldered by the week end."""
    return paths_for_bulletins(read_table(spark, data_dir, "fetch_log"))


def _is_workbook(content_type) -> F.Column:
    return F.coalesce(F.lower(content_type).startswith(WORKBOOK_TYPE), F.lit(False))


def _latest(value: str) -> F.Column:
    return F.max_by(F.col(value), F.struct("requested_at", "attempt_id"))


def status_by_url(log: DataFrame) -> DataFrame:
    ok = F.col("status") == 200
    stored_any = ok & F.col("file_path").isNotNull()
    return log.groupBy("url").agg(
        F.min("week_start").alias("week_start"),
        F.min("week_end").alias("week_end"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("n_ok"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("n_failed"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        _latest("status").alias("last_status"),
        F.coalesce(F.bool_or(stored_any & _is_workbook(F.col("content_type"))),
                   F.lit(False)).alias("stored"),
        F.coalesce(F.bool_or(stored_any & ~_is_workbook(F.col("content_type"))),
                   F.lit(False)).alias("html_stored"),
    )


def fetch_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, successes, last status and storage outcome per bulletin URL."""
    return status_by_url(read_table(spark, data_dir, "fetch_log"))


def pending_urls(log: DataFrame) -> DataFrame:
    landed = F.coalesce((F.col("status") == 200) & F.col("file_path").isNotNull(), F.lit(False))
    per_url = log.groupBy("url").agg(
        F.min("week_start").alias("week_start"),
        F.min("week_end").alias("week_end"),
        F.count(F.lit(1)).alias("n_attempts"),
        _latest("status").alias("last_status"),
        F.max("requested_at").alias("last_requested_at"),
        F.bool_or(landed).alias("_landed"))
    return per_url.where(~F.col("_landed")).drop("_landed")


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulletins with no stored body yet, for the next collect run."""
    return pending_urls(read_table(spark, data_dir, "fetch_log"))


_DATE_RE = r"(\d{4}-\d{2}-\d{2})"


def stored_workbooks(log: DataFrame) -> DataFrame:
    ok = log.where((F.col("status") == 200) & F.col("file_path").isNotNull())
    per_path = ok.groupBy(F.col("file_path").alias("path")).agg(
        F.min("requested_at").alias("first_stored_at"))
    per_path = per_path.where(F.col("path").endswith(".xlsx"))
    parts = F.split("path", "/")
    name = F.element_at(parts, -1)
    n = F.size(parts)
    dates = F.regexp_extract_all(name, F.lit(_DATE_RE), 1)
    return per_path.select(
        "path",
        F.when(n >= 3, F.element_at(parts, n - 2)).try_cast("bigint").alias("year"),
        F.when(n >= 2, F.element_at(parts, n - 1)).try_cast("bigint").alias("month"),
        F.try_to_date(F.try_element_at(dates, F.lit(1)), "yyyy-MM-dd").alias("week_start"),
        F.try_to_date(F.try_element_at(dates, F.lit(2)), "yyyy-MM-dd").alias("week_end"),
        "first_stored_at")


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored workbooks with folder year and month and the week read from the name."""
    return stored_workbooks(read_table(spark, data_dir, "fetch_log"))


# ------------------------------------------------------------------ fetching

# A publisher answers requests ``url, path, request_no`` with one row each of ANSWER_COLUMNS.
Answers = Callable[[DataFrame], DataFrame]
ANSWER_COLUMNS = ("url string, path string, request_no long, requested_at timestamp, status int, "
                  "content_type string, error string, body binary")
Fetcher = Callable[[str, float], tuple[int | None, bytes | None, str | None, str | None]]


def http_fetch(url: str, timeout: float) -> tuple[int | None, bytes | None, str | None, str | None]:
    """GET a URL: (status, body, content_type, error); no exception escapes."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            code = resp.getcode()
            # Local (file://) responses carry no HTTP status; reading succeeded.
            status = code if code is not None else 200
            return status, resp.read(), resp.headers.get("Content-Type"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, None, str(exc)
    except Exception as exc:
        return None, None, None, f"{type(exc).__name__}: {exc}"


def web_answers(fetcher: Fetcher = http_fetch, timeout: float = 60.0,
                parallelism: int = 8) -> Answers:
    """Answers that ``parallelism`` tasks at a time get from the network."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One answer at a time, so that a task never holds the bodies of several.
            for row in batch.to_pylist():
                asked = dt.datetime.now(dt.timezone.utc)
                status, body, content_type, error = fetcher(row["url"], timeout)
                yield pa.RecordBatch.from_pylist([row | {
                    "requested_at": asked, "status": status, "content_type": content_type,
                    "error": error, "body": body}], schema=pa.schema([
                        ("url", pa.string()), ("path", pa.string()), ("request_no", pa.int64()),
                        ("requested_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
                        ("content_type", pa.string()), ("error", pa.string()),
                        ("body", pa.binary())]))

    return lambda requests: requests.repartition(parallelism).mapInArrow(send, ANSWER_COLUMNS)


def recorded_answers(publisher: DataFrame) -> Answers:
    """Answers from a record of them: ``url, request_no, status, content_type, body``.

    The nth request of a URL gets the row with ``request_no`` n, or 404 if there is none.
    """
    def look_up(requests: DataFrame) -> DataFrame:
        # The requests go to the record, whose bodies stay where they are.
        asked = materialize({"requests": requests})["requests"]
        keys = ["url", "request_no"]
        known = publisher.join(asked.side(), keys).select(
            *asked.df.columns, F.col("status").cast("int"), "content_type", "body")
        unknown = asked.df.join(publisher.select(keys), keys, "left_anti").select(
            *asked.df.columns, F.lit(404).alias("status"), F.lit(None).alias("content_type"),
            F.lit(None).alias("body"))
        return known.unionByName(unknown).select(
            "url", "path", "request_no", F.current_timestamp().alias("requested_at"), "status",
            "content_type", F.lit(None).cast("string").alias("error"), "body")

    return look_up


@F.pandas_udf(BooleanType())
def _is_archive(bodies: pd.Series) -> pd.Series:
    """Whether each body is a complete ZIP archive, as every workbook is."""
    def opens(body: bytes | None) -> bool:
        try:
            return body is not None and bool(zipfile.ZipFile(io.BytesIO(body)))
        except (zipfile.BadZipFile, ValueError, NotImplementedError):
            return False

    return bodies.map(opens).astype(bool)


def screened(answers: DataFrame) -> DataFrame:
    """Answers with ``n_bytes`` and ``stored``; only bodies that can be workbooks are kept."""
    wanted = F.coalesce(F.col("status") == 200, F.lit(False)) & _is_archive("body")
    checked = answers.withColumn("n_bytes", F.octet_length("body").cast("long")) \
        .withColumn("stored", wanted)
    refused = (F.col("status") == 200) & ~F.col("stored")
    return checked.withColumns({
        "error": F.when(refused, F.coalesce("error", F.lit("body is not a workbook")))
        .otherwise(F.col("error")),
        "body": F.when(F.col("stored"), F.col("body"))})


# ----------------------------------------------------------- reference SQL
# DuckDB statements stating each download report's result over fetch_log.

BRONZE_PATHS_SQL = """
SELECT DISTINCT url, week_start, week_end, year(week_end) AS year, month(week_end) AS month,
       'bronze/' || strftime(week_end, '%Y/%m') || '/'
       || regexp_replace(split_part(url, '/', -1), '^resumo_semanal_', '') AS path
FROM fetch_log"""

_LATEST_STATUS = "arg_max_null(status, (requested_at, attempt_id))"

FETCH_STATUS_REPORT_SQL = f"""
SELECT url, min(week_start) AS week_start, min(week_end) AS week_end, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 200) AS n_ok,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS n_failed,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       {_LATEST_STATUS} AS last_status,
       coalesce(bool_or(status = 200 AND file_path IS NOT NULL
                        AND coalesce(starts_with(lower(content_type), '{WORKBOOK_TYPE}'), false)),
                false) AS stored,
       coalesce(bool_or(status = 200 AND file_path IS NOT NULL
                        AND NOT coalesce(starts_with(lower(content_type), '{WORKBOOK_TYPE}'),
                                         false)), false) AS html_stored
FROM fetch_log GROUP BY url"""

PENDING_DOWNLOADS_SQL = f"""
SELECT url, min(week_start) AS week_start, min(week_end) AS week_end, count(*) AS n_attempts,
       {_LATEST_STATUS} AS last_status, max(requested_at) AS last_requested_at
FROM fetch_log GROUP BY url
HAVING NOT coalesce(bool_or(status = 200 AND file_path IS NOT NULL), false)"""

BRONZE_SCAN_SQL = """
WITH p AS (SELECT file_path AS path, min(requested_at) AS first_stored_at FROM fetch_log
           WHERE status = 200 AND file_path IS NOT NULL AND ends_with(file_path, '.xlsx')
           GROUP BY file_path),
q AS (SELECT *, string_split(path, '/') AS parts,
             regexp_extract_all(regexp_extract(path, '[^/]*$'), '(\\d{4}-\\d{2}-\\d{2})', 1) AS d
      FROM p)
SELECT path,
       TRY_CAST(CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 2] END AS BIGINT) AS year,
       TRY_CAST(CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS BIGINT) AS month,
       TRY_CAST(d[1] AS DATE) AS week_start, TRY_CAST(d[2] AS DATE) AS week_end, first_stored_at
FROM q"""


def publication_delays(log: DataFrame) -> DataFrame:
    """Per stored bulletin: hours from the week's end to the first stored workbook.

    The week ends with the last survey day, at midnight.
    """
    ok = (F.col("status") == 200) & F.col("file_path").isNotNull() & _is_workbook("content_type")
    per_url = log.groupBy("url").agg(
        F.min("week_end").alias("week_end"),
        F.min(F.when(ok, F.col("requested_at"))).alias("first_stored_at"),
        F.count(F.lit(1)).alias("n_attempts"))
    stored = per_url.where(F.col("first_stored_at").isNotNull())
    before = log.join(stored.select("url", "first_stored_at"), "url").where(
        F.col("requested_at") < F.col("first_stored_at")).groupBy("url").agg(
        F.count(F.lit(1)).alias("failed_before"))
    seconds = (F.unix_micros("first_stored_at") / 1e6
               - (F.unix_date("week_end").cast("long") + 1) * 86400)
    return stored.join(before, "url", "left").select(
        "url", "week_end", "first_stored_at", "n_attempts",
        F.coalesce("failed_before", F.lit(0)).cast("long").alias("attempts_before_store"),
        (seconds / 3600.0).alias("hours_after_week_end"))


def bulletin_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each survey week its bulletin was first stored, and attempts spent."""
    return publication_delays(read_table(spark, data_dir, "fetch_log"))


BULLETIN_PUBLICATION_DELAY_SQL = f"""
WITH p AS (SELECT url, min(week_end) AS week_end,
                  min(requested_at) FILTER (WHERE status = 200 AND file_path IS NOT NULL
                    AND starts_with(lower(content_type), '{WORKBOOK_TYPE}'))
                    AS first_stored_at,
                  count(*) AS n_attempts
           FROM fetch_log GROUP BY url)
SELECT p.url, p.week_end, p.first_stored_at, p.n_attempts,
       (SELECT count(*) FROM fetch_log l WHERE l.url = p.url
          AND l.requested_at < p.first_stored_at) AS attempts_before_store,
       (epoch(p.first_stored_at) - epoch(CAST(p.week_end + 1 AS TIMESTAMP))) / 3600.0
         AS hours_after_week_end
FROM p WHERE p.first_stored_at IS NOT NULL"""


def manifest_for_log(spark: SparkSession, log: DataFrame,
                     url_template: str = URL_TEMPLATE) -> DataFrame:
    """The weekly manifest from the log's first requested week up to its last request.

    Only two scalars (first week, last request date) reach the driver; the
    weeks themselves are generated by ``spark.range``.
    """
    span = log.agg(F.min("week_start").alias("first"),
                   F.max(utc_date("requested_at")).alias("last")).first()
    if span["first"] is None:
        return weekly_manifest(spark, FIRST_WEEK, FIRST_WEEK, url_template)
    # A week is listed once a later Monday has begun, so as of the day after
    # the last request every week that ended before that request is listed.
    as_of = span["last"] + dt.timedelta(days=1)
    return weekly_manifest(spark, as_of.isoformat(), span["first"].isoformat(), url_template)


def weekly_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey week that had ended by the last download request, with its URL."""
    return manifest_for_log(spark, read_table(spark, data_dir, "fetch_log"))
