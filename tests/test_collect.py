"""Collecting bulletins: what each run requests, and what bronze holds afterwards."""

import io
import zipfile

import pyarrow.parquet as pq
import pytest

from fuelstar.plans import collect, project, refine
from fuelstar.plans.star import WEEKLY_STATE_PRICES_NAMED_SQL
from fuelstar.sources import fetch
from fuelstar.sources.tables import as_silver_prices
from tests.compare import assert_same


def archive() -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("made up", "for the test")
    return out.getvalue()


def bulletins(spark, *urls):
    return spark.createDataFrame([(url, "2025-01-05", "2025-01-11") for url in urls],
                                 "url string, start string, end string").selectExpr(
        "url", "to_date(start) AS week_start", "to_date(end) AS week_end")


def statuses(df):
    return sorted((r.url.rpartition("/")[2], r.request_no, r.status, r.stored) for r in df.collect())


def test_runs_request_only_what_is_missing(spark, tmp_path):
    good = archive()
    record = spark.createDataFrame(
        [("x/a", 1, None, None), ("x/a", 2, 503, None), ("x/a", 3, 200, good), ("x/a", 4, 200, good),
         ("x/b", 1, 200, b"<html>"), ("x/b", 2, 200, good[:-9]), ("x/b", 3, 200, good),
         *[("x/c", n, 500, None) for n in range(1, 9)]],
        "url string, request_no long, status int, body binary").selectExpr(
        "*", "'any' AS content_type")
    bronze, answers = str(tmp_path / "bronze"), fetch.recorded_answers(record)
    wanted = bulletins(spark, "x/a", "x/b", "x/c", "x/d")
    runs = [statuses(collect.collect_bulletins(spark, wanted, bronze, answers, backoff=0))
            for _ in range(3)]
    failed = [[("c", n, 500 if n < 9 else 404, False) for n in part]
              for part in (range(1, 5), range(5, 9), range(9, 10))]
    assert runs == [
        [("a", 1, None, False), ("a", 2, 503, False), ("a", 3, 200, True),
         ("b", 1, 200, False), *failed[0], ("d", 1, 404, False)],
        [("b", 2, 200, False), *failed[1], ("d", 2, 404, False)],
        [("b", 3, 200, True), *failed[2], ("d", 3, 404, False)]]
    stored = {r.path: bytes(r.content) for r in collect.bronze_workbooks(spark, bronze).collect()}
    assert stored == {"bronze/2025/01/a": good, "bronze/2025/01/b": good}


def test_recorded_bodies_are_not_shuffled(spark, tmp_path):
    record = spark.createDataFrame([("x/a", 1, 200, "any", archive())], "url string, "
                                   "request_no long, status int, content_type string, body binary")
    record.write.parquet(str(tmp_path / "record"))
    answers = fetch.recorded_answers(spark.read.parquet(str(tmp_path / "record")))
    # As with a record too large for broadcasting.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = answers(spark.createDataFrame([("x/a", "a", 1), ("x/b", "b", 1)],
                                              "url string, path string, request_no long"))
        assert sorted((r.url, r.status) for r in found.collect()) == [("x/a", 200), ("x/b", 404)]
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan


def test_bodies_come_from_the_network(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(archive())
    (tmp_path / "b.xlsx").write_text("<html></html>")
    urls = [f"file://{tmp_path}/{name}.xlsx" for name in "abc"]
    found = collect.collect_bulletins(spark, bulletins(spark, *urls), str(tmp_path / "bronze"),
                                      tries=2, backoff=0)
    seen = {(r.url[-6], r.request_no): (r.status, r.stored, r.error is None) for r in found.collect()}
    assert seen == {("a", 1): (200, True, True), ("b", 1): (200, False, False),
                    ("c", 1): (None, False, False), ("c", 2): (None, False, False)}


def test_series_list_the_weeks_that_ended(spark):
    series = spark.sql("""SELECT * FROM VALUES
        ('a', DATE'2025-12-21', NULL), ('b', DATE'2025-12-14', DATE'2025-12-14'),
        ('c', DATE'2026-01-04', NULL) AS t(series, first_week, last_week)""")
    found = fetch.series_bulletins(series, "2026-01-04", "u/{year}/{start}_{end}_{series}")
    assert sorted(r.url for r in found.collect()) == [
        "u/2025/2025-12-14_2025-12-20_b", "u/2025/2025-12-21_2025-12-27_a",
        "u/2026/2025-12-28_2026-01-03_a"]


@pytest.mark.parametrize("build_after_each_run", [False, True])
def test_publisher_to_gold(spark, sf01, tmp_path, build_after_each_run):
    base = str(tmp_path)
    tables = [spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("bulletin_series",
                                                                        "publisher")]
    for date in project.RUN_DATES:
        project.collect_and_refine(spark, tables[0], fetch.recorded_answers(tables[1]), date, base,
                                   backoff=0)
        if build_after_each_run:
            prices = project.build_gold(spark, base)
    if not build_after_each_run:
        prices = project.build_gold(spark, base)
    silver = as_silver_prices(refine.read_refined(spark, f"{base}/refined"))
    pq.write_table(silver.toArrow(), tmp_path / "silver_prices.parquet")
    assert prices.count() > 0
    assert_same(prices, base, WEEKLY_STATE_PRICES_NAMED_SQL)
