"""Hard negatives against brute force, with repeated, huge and unusable vectors."""

import numpy as np
import pytest

from fuelstar.llm import hard_negatives


def expected(ids, labels, whole, step) -> set[tuple]:
    found = set()
    for anchor in np.flatnonzero(ids % step == 0):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        order = order[order != anchor]
        same = labels[order] == labels[anchor]
        for positive in order[same][:5]:
            score = scores[positive]
            inside = [i for i in order[~same] if 30 * score <= 100 * scores[i] <= 90 * score]
            found |= {(ids[anchor], ids[positive], rank, ids[i], score, scores[i])
                      for rank, i in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_negatives_equal_brute_force(spark, scale, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 300)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12)).repeat(150, axis=0)
    made = ((rng.normal(size=(900, 12)) * 0.3 + centres) * scale).astype(np.float32)
    made[300:600] = made[300]  # one vector holds a third of the rows
    made[7] = 0
    labels = rng.integers(0, 4, size=900)
    labels[5] = 99  # the only row of its label
    odd = [(1000, 1, None), (1001, 1, [float("nan")] * 12), (1002, 1, [None] * 12),
           (1003, None, [1.0] * 12)]
    rows = [(i, int(labels[i]), v.tolist()) for i, v in enumerate(made)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>") \
        .selectExpr("*", "1 AS norm", "2 AS block")
    found = {tuple(r) for r in hard_negatives.hard_negatives(df, 5).collect()}
    whole = np.floor(made.astype(float) * 256).astype(np.int64)
    assert found == expected(np.arange(900), labels, whole, 5)


def test_blocks_in_different_tasks(spark, monkeypatch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        test_negatives_equal_brute_force(spark, 1.0, monkeypatch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_cells_of_clustered_vectors_are_skipped(spark):
    rng = np.random.default_rng(1)
    centres = np.eye(8).repeat(256, axis=0) * 400
    whole = np.floor(rng.normal(size=centres.shape) * 4 + centres).astype(np.int64)
    df = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(whole)],
                               "vec_id long, label long, vector array<long>")
    rows = hard_negatives._with_angles(df).toPandas()
    cells = hard_negatives._Cells(rows)
    least, most = cells.bounds(np.stack(rows["angles"]), rows["norm"].to_numpy())
    scores = np.stack(rows["vector"]) @ cells.vectors.T
    assert (scores >= least[:, cells.cell]).all() and (scores <= most[:, cells.cell]).all()
    assert (most < 0.5 * 400 ** 2).mean() > 0.5


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty, 5).count() == 0
