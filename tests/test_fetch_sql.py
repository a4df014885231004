"""Download-log reports against their reference DuckDB statements."""

import pytest

from fuelstar.sources import fetch as f
from tests.compare import assert_same

CASES = [
    ("bronze_paths", f.bronze_paths, f.BRONZE_PATHS_SQL),
    ("fetch_status_report", f.fetch_status_report, f.FETCH_STATUS_REPORT_SQL),
    ("pending_downloads", f.pending_downloads, f.PENDING_DOWNLOADS_SQL),
    ("bronze_scan", f.bronze_scan, f.BRONZE_SCAN_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql)


def test_manifest_counts_weeks_that_ended(spark):
    counts = {as_of: f.weekly_manifest(spark, as_of).count()
              for as_of in ["2025-01-12", "2025-01-13", "2025-01-20", "2026-01-05"]}
    assert counts == {"2025-01-12": 0, "2025-01-13": 1, "2025-01-20": 2, "2026-01-05": 52}


def test_manifest_url_uses_end_year(spark):
    rows = f.weekly_manifest(spark, "2026-01-05").where("week_start = '2025-12-28'").collect()
    assert len(rows) == 1
    assert "/2026/resumo_semanal_lpc_2025-12-28_2026-01-03.xlsx" in rows[0]["url"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publication_delay_matches_reference_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(f.bulletin_publication_delay(spark, data_dir), data_dir,
                f.BULLETIN_PUBLICATION_DELAY_SQL)


def test_manifest_from_log_covers_requested_weeks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    manifest = f.weekly_manifest_query(spark, data_dir)
    weeks = {r.week_start for r in manifest.collect()}
    requested = spark.read.parquet(f"{data_dir}/fetch_log.parquet").where(
        "week_end < to_date(requested_at)").select("week_start").distinct().collect()
    assert {r.week_start for r in requested} <= weeks
    assert all(w.weekday() == 6 for w in weeks)
