"""Physical plans: lookups are broadcast, facts shuffle once, no single-task steps over rows."""

from fuelstar.operators import facts as fact_ops
from fuelstar.operators.dimensions import Dimensions
from fuelstar.operators.joins import Lookup
from fuelstar.plans import analytics, star


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_model(spark, data_dir, tmp_path):
    """Silver and its dimensions read back from Parquet, so plans show only the job."""
    silver, dims = star.load_model(spark, data_dir)
    tables = {}
    for name in dims.tables:
        path = str(tmp_path / name)
        dims[name].write.parquet(path)
        tables[name] = Lookup(spark.read.parquet(path), dims.count(name))
    return silver, Dimensions(tables)


def test_state_fact_broadcasts_lookups_and_shuffles_once(spark, sf01, tmp_path):
    silver, dims = _stored_model(spark, sf01, tmp_path)
    plan = _plan(fact_ops.fato_precos_estado(silver, dims))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "SinglePartition" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters" in plan or "FileScan parquet" in plan


def test_municipality_fact_has_no_shuffle_of_silver(spark, sf01, tmp_path):
    silver, dims = _stored_model(spark, sf01, tmp_path)
    plan = _plan(fact_ops.fato_precos_municipio(silver, dims, grain="sheet", match="name_state"))
    assert "Exchange hashpartitioning" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf01, tmp_path):
    silver, dims = _stored_model(spark, sf01, tmp_path)
    plan = _plan(fact_ops.fato_precos_pais(silver, dims, grain="sheet"))
    assert "margem_media_revenda" not in plan
    assert "source_file" not in plan


def test_cheapest_rows_never_rank_a_whole_group_in_one_step(spark, sf01, tmp_path):
    silver, dims = _stored_model(spark, sf01, tmp_path)
    fact = fact_ops.fato_precos_municipio(silver, dims, grain="sheet", match="name_state")
    plan = _plan(analytics.top_cheapest(fact.where("preco_medio_revenda IS NOT NULL"), 10))
    assert "_salt" in plan
    assert "SinglePartition" not in plan


def test_combined_facts_equal_the_separate_builders(spark, data_root):
    for scale in ["sf0.01", "odd"]:
        silver, dims = star.load_model(spark, f"{data_root}/{scale}")
        combined = fact_ops.split_facts(fact_ops.combined_facts(silver, dims))
        for name, df in combined.items():
            ref = fact_ops.FACT_BUILDERS[name](silver, dims)
            assert df.columns == ref.columns
            assert df.exceptAll(ref).count() == 0 and ref.exceptAll(df).count() == 0, name


def test_combined_facts_scan_silver_once(spark, sf01, tmp_path):
    silver, dims = _stored_model(spark, sf01, tmp_path)
    plan = _plan(fact_ops.combined_facts(silver, dims))
    assert plan.count("silver_prices.parquet") == 1
    # One shuffle of silver rows (the grouped tags); the other exchange, if
    # any, groups the small state lookup.
    assert plan.count("Exchange hashpartitioning(grain") == 1


def test_outliers_sort_neither_prices_nor_means(spark):
    keys = "data_inicial date, data_final date, produto_id long, unidade_id long, estado_id long"
    states = spark.createDataFrame([], f"{keys}, preco_medio_revenda double")
    places = spark.createDataFrame([], f"{keys}, municipio_id long, preco_medio_revenda double")
    plan = analytics.outliers_against_state(places, states)._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
