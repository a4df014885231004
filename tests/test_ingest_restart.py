"""Incremental ingest over small landings built here: replays, revisions, restarts."""

import datetime as dt

from pyspark.sql import functions as F

from fuelstar.sources.sinks import GoldStore
from fuelstar.sources.tables import SHEET_ROWS_SCHEMA
from fuelstar.streaming import ingest

HEADER = ["DATA INICIAL", "DATA FINAL", "BRASIL", "PRODUTO", "NÚMERO DE POSTOS PESQUISADOS",
          "UNIDADE DE MEDIDA", "PREÇO MÉDIO REVENDA"]


def _landing(path, landed, price, extra_sheet=False):
    t = dt.datetime(2025, 1, 12, 10, 0, tzinfo=dt.timezone.utc) + dt.timedelta(days=landed)
    rows = [
        (path, t, "BRASIL", 1, ["SÍNTESE SEMANAL", None]),
        (path, t, "BRASIL", 2, HEADER),
        (path, t, "BRASIL", 3, ["2025-01-05", "2025-01-11", "BRASIL", "GLP", "12.0", "R$/13kg",
                                price]),
        (path, t, "BRASIL", 4, ["Fonte: levantamento", None, None]),
    ]
    if extra_sheet:
        rows.append((path, t, "NOTAS", 1, ["nota"]))
    return rows


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SHEET_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_replays_revisions_and_restarts_add_nothing_twice(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), ingest.IngestStore(str(tmp_path / "store"))
    a = "bronze/2025/01/2025-01-05_2025-01-11_b1.xlsx"
    b = "bronze/2025/01/2025-01-05_2025-01-11_b2.xlsx"
    first = _landing(a, 0, "6.10", extra_sheet=True)
    _write(spark, first + first, f"{landing}/day=1")          # a replayed landing
    ingest.run_to_completion(ingest.start_ingest(spark, landing, store))
    silver = ingest.read_ingested_silver(spark, store)
    assert silver.count() == 2                                 # data row and footer row
    assert silver.where("num_postos_pesquisados = 12").count() == 1

    # The same batch processed again, as after a failure before its commit.
    batch = spark.read.parquet(f"{landing}/day=1")
    ingest.process_batch(spark, batch, 0, store)
    assert ingest.read_ingested_silver(spark, store).count() == 2

    # A revised copy of a (later landing) is ignored; b is new; a restart adds only b.
    _write(spark, _landing(a, 3, "9.99") + _landing(b, 3, "6.20"), f"{landing}/day=2")
    ingest.run_to_completion(ingest.start_ingest(spark, landing, store))
    ingest.run_to_completion(ingest.start_ingest(spark, landing, store))
    silver = ingest.read_ingested_silver(spark, store)
    prices = sorted((r.source_file, str(r.preco_medio_revenda))
                    for r in silver.where("preco_medio_revenda IS NOT NULL").collect())
    assert prices == [(a, "6.100000"), (b, "6.200000")]
    rejects = ingest.read_rejects(spark, store).select("file_path", "sheet", "reason").collect()
    assert [tuple(r) for r in rejects] == [(a, "NOTAS", "unknown_sheet")]


def test_a_landing_split_over_batches_and_replays_change_no_figure(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), ingest.IngestStore(str(tmp_path / "store"))
    a = "bronze/2025/01/2025-01-05_2025-01-11_b1.xlsx"
    rows = [(path, t, "ESTADOS", n, cells and ["ESTADO" if c == "BRASIL" and n == 2 else c
                                               for c in cells])
            for path, t, _, n, cells in _landing(a, 0, "6.10")]
    out = {name: str(tmp_path / name) for name in ("prices", "days")}

    def refresh():
        ingest.run_to_completion(ingest.start_state_prices(spark, store, out["prices"]))
        ingest.run_to_completion(ingest.start_landing_monitor(spark, store, out["days"]))

    for part in (rows[2:], rows[:2]):                          # the data before its header
        _write(spark, part, landing)
        ingest.run_to_completion(ingest.start_ingest(spark, landing, store))
        refresh()
    for _ in range(2):
        price = GoldStore(spark, out["prices"]).table("state_prices").collect()
        assert [(r.estado, r.stations, r.mean, r.n_rows) for r in price] == [("BRASIL", 12, 6.1, 1)]
        day = GoldStore(spark, out["days"]).table("landings").collect()
        assert [(r.n_files, r.n_rows) for r in day] == [(1, 4)]
        # The last batch once more, as after a failure before its commit.
        ingest.process_batch(spark, spark.createDataFrame(rows[:2], SHEET_ROWS_SCHEMA), 1, store)
        refresh()


def test_state_prices_read_only_the_silver_of_new_files(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), ingest.IngestStore(str(tmp_path / "store"))
    out = GoldStore(spark, str(tmp_path / "prices"))
    for week, price in ((0, "6.10"), (40, "7.30")):
        start = dt.date(2025, 1, 5) + dt.timedelta(days=week)
        dates = [start.isoformat(), (start + dt.timedelta(days=6)).isoformat()]
        path = f"bronze/{start:%Y/%m}/{dates[0]}_{dates[1]}_b1.xlsx"
        rows = [(p, t, "ESTADOS", n, ["ESTADO" if c == "BRASIL" and n == 2 else
                                      dict(zip(("2025-01-05", "2025-01-11"), dates)).get(c, c)
                                      for c in cells])
                for p, t, _, n, cells in _landing(path, week, price)]
        _write(spark, rows, landing)
        ingest.run_to_completion(ingest.start_ingest(spark, landing, store))
        if week:
            # Made unreadable for the test: the first file's silver must not be needed again.
            for part in (tmp_path / "store/silver/batch_id=0").rglob("*.parquet"):
                part.write_bytes(b"damaged")
                part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
        ingest.run_to_completion(ingest.start_state_prices(spark, store, out.base))
    found = out.table("state_prices").orderBy("data_inicial").collect()
    assert [(r.data_inicial, r.mean) for r in found] == [
        (dt.date(2025, 1, 5), 6.1), (dt.date(2025, 2, 14), 7.3)]


def test_dimension_ids_do_not_depend_on_partitioning(spark, sf01):
    from fuelstar.operators.dimensions import build_dimensions
    from fuelstar.sources.tables import clean_silver, read_silver

    silver = clean_silver(read_silver(spark, sf01))
    shuffled = silver.repartition(13, F.rand(7)).orderBy(F.rand(3))
    one, other = build_dimensions(spark, silver), build_dimensions(spark, shuffled)
    for name in one.tables:
        a = sorted(tuple(r) for r in one[name].collect())
        b = sorted(tuple(r) for r in other[name].collect())
        assert a == b, name
    produto_ids = sorted(r.produto_id for r in one["dim_produto"].collect())
    assert produto_ids == list(range(1, len(produto_ids) + 1))
