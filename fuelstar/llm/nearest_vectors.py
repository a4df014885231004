"""Approximate nearest neighbours by stable projections to a few dimensions.

Gaussian projections keep distances up to a chi-square factor: the squared
projected distance over the squared true one follows a chi-square distribution
with ``PROJECTED`` degrees of freedom. Each block of vectors indexes its
projections in a kd-tree. A query visits the leaves by rising projected
distance and verifies their vectors on the original components, until a nearer
neighbour than the ten found would have shown up with ``CONFIDENCE``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.storage import read_table
from fuelstar.llm.vector_blocks import best_first, finite, search_blocks

PROJECTED = 8
CONFIDENCE = 0.99
LEAF = 64
BLOCK = 4096
NEIGHBOURS = 10


def chi_square_quantile(freedom: int, confidence: float) -> float:
    """The value that a chi-square variable (even degrees) stays below with ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum(
            (middle / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (middle, high) if 1 - tail < confidence else (low, middle)
    return high


def tree_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side of a cell."""
    open_cells, leaves = [np.arange(len(points))], []
    while open_cells:
        rows = open_cells.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        open_cells += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return leaves


def search_tree(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                queries: np.ndarray) -> pd.DataFrame:
    """The nearest neighbours of each query among the vectors of one block."""
    directions = np.random.default_rng(20).standard_normal((vectors.shape[1], PROJECTED))
    points, targets = vectors @ directions, queries @ directions
    leaves = tree_leaves(points)
    lows = np.array([points[rows].min(axis=0) for rows in leaves])
    highs = np.array([points[rows].max(axis=0) for rows in leaves])
    limit = chi_square_quantile(PROJECTED, CONFIDENCE)
    # Equal vectors can have projections that differ by rounding, which must not part them.
    roundings = 4 * vectors.shape[1] * np.finfo(float).eps * np.linalg.norm(directions) \
        * np.linalg.norm(queries, axis=1)
    found = []
    for query_id, query, target, rounding in zip(query_ids, queries, targets, roundings):
        outside = np.maximum(np.maximum(lows - target, target - highs) - rounding, 0)
        apart = (outside ** 2).sum(axis=1)
        near_ids, near, farthest = np.array([], ids.dtype), np.array([]), math.inf
        for leaf in apart.argsort(kind="stable"):
            if apart[leaf] > limit * farthest:
                break
            rows = leaves[leaf][ids[leaves[leaf]] != query_id]
            near_ids = np.concatenate([near_ids, ids[rows]])
            near = np.concatenate([near, ((vectors[rows] - query) ** 2).sum(axis=1)])
            kept = np.lexsort((near_ids, near))[:NEIGHBOURS]
            near_ids, near = near_ids[kept], near[kept]
            farthest = near[-1] if len(near) == NEIGHBOURS else math.inf
        found.append(best_first(query_id, near_ids, np.sqrt(near), near, NEIGHBOURS))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, query_step: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ten nearest vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; queries are the rows
    whose id is divisible by ``query_step``, candidates all rows but the query's own.
    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold null or non-finite components, and rows without an
    id, take no part; further columns are ignored.
    """
    usable = vectors.where(finite("embedding") & F.exists("embedding", lambda x: x != 0)
                           & F.col("vec_id").isNotNull()) \
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
                .alias("vector"))
    return search_blocks(usable, F.col("vec_id") % query_step == 0, search_tree, "double",
                         BLOCK, NEIGHBOURS, largest=False)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), query_step=100)
