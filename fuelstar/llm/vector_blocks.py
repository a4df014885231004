"""Searches of a set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def finite(vector: str) -> Column:
    """Whether an array is given and holds neither null nor non-finite components."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, score_type: str,
                  block: int, best: int, largest: bool) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``best`` hits of each query over all blocks.

    ``vectors`` (``vec_id``, ``vector``) are dealt to blocks of about ``block`` rows by a
    hash of their ids, so equal vectors spread, and queries to blocks of ``QUERY_BLOCK``.
    ``search(ids, matrix, query_ids, query_matrix)`` gives the best hits of one pair of
    blocks as ``query_id, vec_id, score``. Ties go to the smaller ``vec_id``.
    """
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, -(-n // block)), max(1, -(-n_queries // QUERY_BLOCK))
    # Integers like the numbers of the sequences below: a shuffle sends a long elsewhere.
    own, own_query = (F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
                      for salt, count in ((1, blocks), (2, query_blocks)))

    def dealt(rows: DataFrame, data_block: Column, query_block: Column) -> DataFrame:
        return rows.withColumn("data_block", data_block).withColumn("query_block", query_block) \
            .groupBy("data_block", "query_block")

    data = dealt(vectors, own, F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = dealt(vectors.where(is_query), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))),
                    own_query)

    def hits(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(rows["vec_id"].to_numpy(), np.stack(rows["vector"]),
                      asked["vec_id"].to_numpy(), np.stack(asked["vector"]))

    found = data.cogroup(queries).applyInPandas(
        hits, f"query_id long, vec_id long, score {score_type}")
    order = F.desc("score") if largest else F.asc("score")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(order, "vec_id")))
    return ranked.where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def best_first(query_id: int, ids: np.ndarray, scores: np.ndarray, order: np.ndarray,
               best: int) -> pd.DataFrame:
    """The first ``best`` hits of one query, by ``order`` and then by id."""
    chosen = np.lexsort((ids, order))[:best]
    return pd.DataFrame({"query_id": np.full(len(chosen), query_id), "vec_id": ids[chosen],
                         "score": scores[chosen]})
