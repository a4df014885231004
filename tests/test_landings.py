"""What the reports on landed workbooks read and shuffle."""

import datetime as dt

from fuelstar.sources import workbooks

PATH, LANDED = "2025/01/week_2025-01-05_2025-01-11.xlsx", dt.datetime(2025, 1, 12)


def stored_rows(spark, folder, rows):
    """A folder of tables with the given rows of one made-up workbook."""
    spark.createDataFrame([(PATH, LANDED, *row) for row in rows],
                          "file_path string, landed_at timestamp, sheet string, row_no long, "
                          "cells array<string>").write.parquet(f"{folder}/sheet_rows.parquet")
    return str(folder)


def grouping_keys(df):
    """The keys of every aggregation in the plan, which are what its shuffles carry."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("functions=")[0] for line in plan.splitlines() if "Aggregate(keys=" in line]


def test_finding_headers_shuffles_no_cells_of_data_rows(spark, tmp_path):
    folder = stored_rows(spark, tmp_path, [
        ("ESTADOS", 1, ["title"]), ("ESTADOS", 2, ["DATA INICIAL", "PRODUTO"]),
        *[("ESTADOS", 3, ["2025-01-05", "GLP"])] * 3, ("ESTADOS", 4, ["2025-01-05", "GNV"])])
    found = workbooks.header_detect(spark, folder)
    assert grouping_keys(found) and not any("cells" in keys for keys in grouping_keys(found))
    assert [tuple(r) for r in found.collect()] == [
        (PATH, "ESTADOS", 2, ["DATA INICIAL", "PRODUTO"], 2)]


def test_only_replayed_blocks_shuffle_their_cells(spark, tmp_path):
    rows = [("ESTADOS", 1, ["DATA INICIAL", "PRODUTO"]),
            *[("ESTADOS", n, ["2025-01-05", "GLP"]) for n in range(2, 200)]]
    for query in (workbooks.bulletin_completeness, workbooks.unparseable_values):
        found = query(spark, stored_rows(spark, tmp_path / query.__name__, rows))
        assert not any("cells" in keys for keys in grouping_keys(found))
    replayed = [*rows, *rows[62:67], rows[150], rows[150]]
    folder = stored_rows(spark, tmp_path / "replayed", replayed)
    once = workbooks.first_landing(spark.read.parquet(f"{folder}/sheet_rows.parquet"))
    assert sorted(r.row_no for r in once.collect()) == list(range(1, 200))
