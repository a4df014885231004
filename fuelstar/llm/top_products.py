"""Exact search for the highest inner products over an impact-ordered index.

Components are integers. A posting segment lists the vectors of a block that
have a given binary digit in a given dimension, as a row of a bitmap; its impact
is the digit's value. Segments are processed by falling impact, for all queries
of a block at once. What the digits still to come can add is bounded, so after
each level the vectors that can yet reach a query's best ones are known.
Processing stops once that proof leaves few of them; these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.storage import read_table
from fuelstar.llm.vector_blocks import best_first, finite, search_blocks

SCALE = 64
BEST = 20
BLOCK = 8192
QUERIES_AT_ONCE = 256
FEW = 4 * BEST


def posting_segments(vectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """``impact, bitmap`` (dimensions by vectors) for each binary digit, highest first."""
    digits = int(vectors.max(initial=0)).bit_length()
    return [(1 << d, ((vectors >> d) & 1).T.astype(np.float64)) for d in reversed(range(digits))]


def search_segments(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                    queries: np.ndarray) -> pd.DataFrame:
    """The best products of each query among the vectors of one block."""
    least = vectors.min(axis=0)
    segments = posting_segments(vectors - least)
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        asked = queries[start:start + QUERIES_AT_ONCE].astype(np.float64)
        own_ids = query_ids[start:start + QUERIES_AT_ONCE]
        others = ids[None, :] != own_ids[:, None]
        gain = np.maximum(asked, 0).sum(axis=1, keepdims=True)
        loss = np.minimum(asked, 0).sum(axis=1, keepdims=True)
        scores = np.where(others, (asked @ least)[:, None], -np.inf)
        possible = others
        for impact, bitmap in segments:
            scores += impact * (asked @ bitmap)
            rest = impact - 1
            if len(ids) > BEST + 1:
                # At least BEST vectors reach this score, whatever the other digits are.
                proven = np.partition(scores, -BEST, axis=1)[:, -BEST, None] + rest * loss
                possible = others & (scores + rest * gain >= proven)
                if possible.sum() <= FEW * len(asked):
                    break
        for row, query_id in enumerate(own_ids):
            members = np.flatnonzero(possible[row])
            exact = vectors[members] @ queries[start + row]
            found.append(best_first(query_id, ids[members], exact, -exact, BEST))
    return pd.concat(found)


def top_products(vectors: DataFrame, query_step: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; a component ``x``
    counts as ``floor(64 * x)``. Queries are the rows whose id is divisible by
    ``query_step``, candidates all rows but the query's own; ties go to the smaller id.
    Vectors that are null or hold null or non-finite components, and rows without an id,
    take no part; further columns are ignored.
    """
    usable = vectors.where(finite("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"))
    return search_blocks(usable, F.col("vec_id") % query_step == 0, search_segments, "long",
                         BLOCK, BEST, largest=True)


def best_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding, exactly."""
    return top_products(read_table(spark, data_dir, "embeddings"), query_step=20)
