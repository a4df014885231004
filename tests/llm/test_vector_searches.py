"""Vector searches against brute force, with repeated and unusable vectors."""

import numpy as np
import pytest

from fuelstar.llm import nearest_vectors, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    made = rng.normal(size=(900, 16)) * 0.1 + rng.normal(size=(9, 16)).repeat(100, axis=0) * 0.1
    made[300:600] = made[300]  # one vector holds a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(made.astype(np.float32))]
    odd = [(1000, None), (1001, [float("nan")] * 16), (1002, [None] * 16)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


@pytest.fixture
def spread_blocks(spark, monkeypatch):
    """Small blocks that lie in different tasks, as those of a large table do."""
    monkeypatch.setattr(top_products, "BLOCK", 200)
    monkeypatch.setattr(nearest_vectors, "BLOCK", 200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_products_over_blocks_in_different_tasks(vectors, spread_blocks):
    test_products_are_exact(vectors)


def test_products_are_exact(vectors):
    rows, df = vectors
    whole = np.floor(np.array([v for _, v in rows]) * 64).astype(int)
    found = top_products.top_products(df, 20).toPandas().sort_values(["query_id", "rank"])
    assert found["query_id"].nunique() == 45
    for query, hits in found.groupby("query_id"):
        ids = np.delete(np.arange(900), query)
        scores = whole[ids] @ whole[query]
        best = np.lexsort((ids, -scores))[:20]
        assert hits["vec_id"].tolist() == ids[best].tolist()
        assert hits["score"].tolist() == scores[best].tolist()


def test_neighbours_over_blocks_in_different_tasks(vectors, spread_blocks):
    test_nearest_neighbours_are_mostly_found(vectors)


def test_nearest_neighbours_are_mostly_found(vectors):
    rows, df = vectors
    whole = np.array([v for _, v in rows], float)
    found, right = nearest_vectors.nearest_vectors(df, 20).toPandas(), 0
    for query, hits in found.groupby("query_id"):
        ids = np.delete(np.arange(900), query)
        apart = np.sqrt(((whole[ids] - whole[query]) ** 2).sum(axis=1))
        right += len(set(ids[np.lexsort((ids, apart))[:10]]) & set(hits["vec_id"]))
    assert len(found) == 450 and right >= 0.95 * 450


def test_equal_wide_vectors_go_by_id():
    made = np.random.default_rng(4).normal(size=(2, 768)).repeat(1000, axis=0)
    ids = np.arange(2000)
    found = nearest_vectors.search_tree(ids, made, ids[::100], made[::100])
    for query, hits in found.groupby("query_id"):
        copies = np.delete(ids, query)[query // 1000 * 1000:]
        assert hits["vec_id"].tolist() == copies[:10].tolist() and not hits["score"].any()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(empty, 20).count() == 0
    assert top_products.top_products(empty, 20).count() == 0
