"""Workbooks dropped into a folder, over several runs, some of which stop midway."""

import pytest

from fuelstar.plans import refine
from fuelstar.plans.refine import read_refine_rejects, read_refined
from fuelstar.sources.sinks import GoldStore
from fuelstar.streaming.dashboard import refresh_dashboard
from tests.test_refine_workbooks import text, workbook


def week(date: str, price: str) -> bytes:
    """A made-up workbook with one national price, and a sheet that is not known."""
    names = ("DATA INICIAL", "DATA FINAL", "BRASIL", "PRODUTO", "PRECO MEDIO REVENDA")
    values = (date, date, "BRASIL", "GLP", price)
    return workbook({"NOTAS": "", "BRASIL": "".join(
        f'<row r="{i}">{"".join(map(text, row))}</row>' for i, row in enumerate((names, values), 1))})


def test_dropped_workbooks_reach_the_board_once(spark, tmp_path, monkeypatch):
    folder, base = tmp_path / "dropped", str(tmp_path / "store")

    def drop(name: str, body: bytes) -> None:
        path = folder / "bronze/2025/01" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)

    def state() -> tuple:
        return (sorted(r.source_file for r in read_refined(spark, f"{base}/refined").collect()),
                sorted((r.file_path, r.sheet) for r in
                       read_refine_rejects(spark, f"{base}/refined").collect()),
                GoldStore(spark, f"{base}/gold").current())

    def board() -> list[tuple]:
        return [(str(r.week), r.price, r.ratio_1w and round(r.ratio_1w, 6))
                for r in refresh_dashboard(spark, str(folder), base).collect()]

    drop("b.xlsx", week("2025-01-12", "5.5"))
    assert board() == [("2025-01-12", 5.5, None)]
    first = state()
    assert board() == [("2025-01-12", 5.5, None)] and state() == first

    # The next run stops after it has written silver; an older week arrives late.
    drop("a.xlsx", week("2025-01-05", "5.0"))
    write = refine.write_parquet

    def stop(df, path, *args, **kwargs):
        if "/files/" in path:
            raise RuntimeError("stopped by the test")
        write(df, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped by the test"):
        patched.setattr(refine, "write_parquet", stop)
        board()
    assert state() == first
    assert board() == [("2025-01-12", 5.5, 1.1)]
    files, rejects, _ = state()
    assert files == ["bronze/2025/01/a.xlsx", "bronze/2025/01/b.xlsx"]
    assert rejects == [(path, "NOTAS") for path in files]
