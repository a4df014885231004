"""Day and hour figures from timestamps do not depend on the session time zone."""

import pytest

from fuelstar.sources import fetch, workbooks
from tests.compare import assert_same


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_late_landings_in_another_zone(spark, data_root, far_zone):
    data_dir = f"{data_root}/sf0.01"
    assert_same(workbooks.late_landings(spark, data_dir), data_dir, workbooks.LATE_LANDINGS_SQL)


def test_publication_delay_in_another_zone(spark, data_root, far_zone):
    data_dir = f"{data_root}/sf0.01"
    assert_same(fetch.bulletin_publication_delay(spark, data_dir), data_dir,
                fetch.BULLETIN_PUBLICATION_DELAY_SQL)


def test_manifest_in_another_zone(spark, data_root, far_zone):
    data_dir = f"{data_root}/sf0.01"
    zoned = {r.week_start for r in fetch.weekly_manifest_query(spark, data_dir).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {r.week_start for r in fetch.weekly_manifest_query(spark, data_dir).collect()}
    assert zoned == utc
