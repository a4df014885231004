"""Sheets in which two unknown headers stand for one column."""

import datetime as dt

from fuelstar.sources import workbooks


def test_first_given_value_wins_in_header_order(spark):
    # Made up for the test: "Nota Extra" and "NOTA EXTRA" both become nota_extra.
    path, landed = "2025/01/week_2025-01-05_2025-01-11.xlsx", dt.datetime(2025, 1, 12)
    cells = [["DATA INICIAL", "Nota Extra", "NOTA EXTRA"], ["2025-01-05", None, "b"],
             ["2025-01-05", "a", "b"], ["2025-01-05", None, None]]
    rows = spark.createDataFrame(
        [(path, landed, "ESTADOS", i + 1, row) for i, row in enumerate(cells)],
        "file_path string, landed_at timestamp, sheet string, row_no int, cells array<string>")
    texts = workbooks.text_values(workbooks.landed_data(workbooks.landings(rows)))
    found = {r.row_no: r.extras for r in texts.select("row_no", "extras").collect()}
    assert found == {2: {"nota_extra": "b"}, 3: {"nota_extra": "a"}, 4: {"nota_extra": None}}
