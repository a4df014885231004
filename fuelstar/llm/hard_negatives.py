"""Mines hard negatives: rows of other labels that score close to an anchor's positives.

Components are integers and a score is an inner product. Every vector's angles to a few
reference directions are computed once. By the triangle inequality the angle between two
vectors lies between the difference and the sum of their angles to any reference, which
gives an interval for its cosine and, times both norms, for their score. Vectors with
similar angles are kept together in cells, and only cells whose interval meets the
scores looked for are scored, exactly.

The positives are found first. Their scores fix the windows in which negatives count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelstar.llm.storage import stored
from fuelstar.llm.vector_blocks import finite

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LEAST_SHARE, MOST_SHARE = 30, 90  # a negative's score, in percent of the positive's
REFERENCES = 8
BLOCK, ANCHOR_BLOCK = 8192, 4096
CELL, ANCHORS_AT_ONCE = 128, 128
EXACT = 1 << 53  # up to which sums of integers are exact in double precision

Hits = list[tuple[int, int, np.ndarray, np.ndarray]]


class _Cells:
    """The vectors of one block in cells, with the ranges of their angles and norms."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("vec_id", ignore_index=True)
        angles = np.stack(rows["angles"])
        order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
        rows, angles = rows.iloc[order], angles[order]
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.norms = np.stack(rows["vector"]), rows["norm"].to_numpy()
        starts = np.arange(0, len(rows), CELL)
        self.cell = np.arange(len(rows)) // CELL
        self.near, self.far = (f.reduceat(angles, starts) for f in (np.minimum, np.maximum))
        self.short, self.long = (f.reduceat(self.norms, starts) for f in (np.minimum, np.maximum))

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor with any vector of each cell."""
        own = angles[:, None, :]
        apart = np.maximum(np.maximum(self.near - own, own - self.far), 0).max(axis=2)
        together = np.minimum(self.far + own, 2 * np.pi - self.near - own).min(axis=2)
        highest, lowest = np.cos(apart), np.cos(np.clip(together, apart, np.pi))
        # The norm that makes a bound the wider one depends on the sign of the cosine.
        most = norms[:, None] * highest * np.where(highest > 0, self.long, self.short)
        least = norms[:, None] * lowest * np.where(lowest > 0, self.short, self.long)
        slack = 1 + 1e-6 * norms[:, None] * self.long
        return least - slack, most + slack

    def scores(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        vectors = self.vectors[rows]
        largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0))
        if largest * anchors.shape[1] < EXACT:
            return (anchors.astype(float) @ vectors.T.astype(float)).astype(np.int64)
        return anchors @ vectors.T


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties to smaller ids."""
    if len(scores) > n:
        # Everything that ties with the last place stays until the ids decide.
        kept = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:n]]


def _chunks(anchors: pd.DataFrame) -> list[pd.DataFrame]:
    """Anchors with similar angles together, a few at a time."""
    angles = np.stack(anchors["angles"])
    anchors = anchors.iloc[np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))]
    return [anchors.iloc[i:i + ANCHORS_AT_ONCE] for i in range(0, len(anchors), ANCHORS_AT_ONCE)]


def find_positives(rows: pd.DataFrame, anchors: pd.DataFrame) -> Hits:
    """Each anchor's highest scores among the other rows of its label in one block."""
    cells, hits = _Cells(rows), []
    for chunk in _chunks(anchors):
        asked, ids = np.stack(chunk["vector"]), chunk["vec_id"].to_numpy()
        _, most = cells.bounds(np.stack(chunk["angles"]), chunk["norm"].to_numpy())

        def score(wanted: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
            at = np.flatnonzero(wanted[cells.cell])
            scores, out = cells.scores(asked, at), []
            for i, label in enumerate(chunk["label"]):
                own = np.flatnonzero((cells.labels[at] == label) & (cells.ids[at] != ids[i]))
                best = own[_first(scores[i, own], cells.ids[at[own]], POSITIVES)]
                out.append((cells.ids[at[best]], scores[i, best]))
            return out

        # The most promising cells prove a score that the others have to reach.
        tried = np.zeros(most.shape[1], bool)
        tried[most.argmax(axis=1)] = True
        proven = np.array([s[-1] if len(s) == POSITIVES else -np.inf for _, s in score(tried)])
        found = score(tried | (most >= proven[:, None]).any(axis=0))
        hits += [(ids[i], 0, *best) for i, best in enumerate(found)]
    return hits


def find_negatives(rows: pd.DataFrame, anchors: pd.DataFrame) -> Hits:
    """For each anchor and positive the highest scores of other labels inside its window."""
    cells, hits = _Cells(rows), []
    for chunk in _chunks(anchors):
        least, most = cells.bounds(np.stack(chunk["angles"]), chunk["norm"].to_numpy())
        windows = [[(-(-LEAST_SHARE * s // 100), MOST_SHARE * s // 100) for s in map(int, scores)]
                   for scores in chunk["positive_scores"]]
        lowest = np.array([min(w[0] for w in own) for own in windows])[:, None]
        highest = np.array([max(w[1] for w in own) for own in windows])[:, None]
        at = np.flatnonzero(((most >= lowest) & (least <= highest)).any(axis=0)[cells.cell])
        scores = cells.scores(np.stack(chunk["vector"]), at)
        for i, (anchor, label, positives) in enumerate(zip(
                chunk["vec_id"], chunk["label"], chunk["positive_ids"])):
            others = cells.labels[at] != label
            for positive, (low, high) in zip(positives, windows[i]):
                inside = np.flatnonzero(others & (scores[i] >= low) & (scores[i] <= high))
                best = inside[_first(scores[i, inside], cells.ids[at[inside]], NEGATIVES)]
                hits.append((anchor, positive, cells.ids[at[best]], scores[i, best]))
    return hits


def _search(vectors: DataFrame, anchors: DataFrame, best: int,
            find: Callable[[pd.DataFrame, pd.DataFrame], Hits]) -> DataFrame:
    """``anchor_id, positive_id, rank, vec_id, score``: the best hits over all blocks.

    Rows and anchors are dealt to blocks by a hash of their ids, so that neither a label
    nor a vector that many rows share gathers in one task.
    """
    n, n_anchors = vectors.count(), anchors.count()
    blocks, anchor_blocks = max(1, -(-n // BLOCK)), max(1, -(-n_anchors // ANCHOR_BLOCK))

    def dealt(rows: DataFrame, block: Column, anchor_block: Column):
        return rows.withColumn("block", block).withColumn("anchor_block", anchor_block) \
            .groupBy("block", "anchor_block")

    # Integers like the numbers of the sequences below: a shuffle sends a long elsewhere.
    own, own_anchor = (F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
                       for salt, count in ((1, blocks), (2, anchor_blocks)))
    data = dealt(vectors, own, F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    asked = dealt(anchors, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), own_anchor)

    def hits(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = find(rows, wanted) if len(rows) and len(wanted) else []
        sizes = [len(ids) for _, _, ids, _ in found]
        columns = [np.repeat([hit[k] for hit in found], sizes).astype(np.int64) for k in (0, 1)] \
            + [np.concatenate([np.empty(0, np.int64), *(hit[k] for hit in found)]) for k in (2, 3)]
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns)))

    ranked = data.cogroup(asked).applyInPandas(
        hits, "anchor_id long, positive_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_id")
                                    .orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= best)


def _with_angles(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their norm and their angles to ``REFERENCES`` of their directions."""
    chosen = vectors.where(F.exists("vector", lambda x: x != 0)) \
        .orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()
    references = np.array([row.vector for row in chosen], float)
    references /= np.linalg.norm(references, axis=-1, keepdims=True)

    def measure(batches):
        for rows in batches:
            if len(rows):
                whole = np.stack(rows["vector"]).astype(float)
                norms = np.linalg.norm(whole, axis=1)
                cosines = whole @ references.T if len(references) else np.ones((len(whole), 1))
                cosines = cosines / np.where(norms > 0, norms, 1)[:, None]
                rows["norm"] = norms
                rows["angles"] = list(np.arccos(np.clip(cosines, -1, 1)))
                yield rows

    return vectors.mapInPandas(
        measure, "vec_id long, label long, vector array<long>, norm double, angles array<double>")


def hard_negatives(vectors: DataFrame, anchor_step: int) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, all of one length; a component
    ``x`` counts as ``floor(256 * x)``, and scores have to fit a long. Anchors are the rows
    whose id is divisible by ``anchor_step``. An anchor's positives are its 5 best other rows
    of the same label; for each, the first 10 rows of other labels are returned that score
    30 to 90 percent of it. Ties go to the smaller id. Rows with a null id, label or vector
    or a null or non-finite component take no part; further columns are ignored.
    """
    usable = stored(_with_angles(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                      & finite("embedding")).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
            .alias("vector"))), "vector_angles")
    anchors = usable.where(F.col("vec_id") % anchor_step == 0)
    positives = stored(_search(usable, anchors, POSITIVES, find_positives).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found")),
        "positives")
    asked = stored(anchors.join(positives, "vec_id").select(
        *anchors.columns, F.col("found.vec_id").alias("positive_ids"),
        F.col("found.score").alias("positive_scores")), "anchors")
    scores = positives.select(F.col("vec_id").alias("anchor_id"), F.inline("found")).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return _search(usable, asked, NEGATIVES, find_negatives).join(
        scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
