"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into full pieces of a sequence's length and one rest. How to
combine the rests is a cutting-stock problem over the histogram of their
lengths: a linear program chooses how often to use each pattern of lengths, and
a knapsack dynamic program finds the pattern to add next from the program's
prices. The histogram has at most ``capacity / LENGTH_STEP`` entries, whatever
the number of documents, so the program is solved on Spark's driver. The
rounded patterns are then given to the pieces by their rank among those of the
same length class. Lengths count in steps of ``LENGTH_STEP`` tokens; short pieces of
equal length are first joined to blocks that fill whole steps almost exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.llm.byte_tokens import default_vocabulary, packed, packed_ids, segment_ids
from fuelstar.llm.storage import in_small_batches, read_table, stored, text_or_empty

SEQUENCE_TOKENS = 2048
LENGTH_STEP = 16
SHORT_PIECE = 256
END_OF_DOCUMENT = 1
PRICING_ROUNDS = 1000  # the patterns found by then are used as they are
GAP = 0.001  # of the relaxed program to its lower bound


def document_pieces(docs: DataFrame, vocabulary: str,
                    capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of ``docs``, each followed by the end mark, cut into pieces.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, and its place in the packing:
    ``length_class`` (length, rounded up to whole steps unless short), ``part`` and ``rank`` (task that cut
    it, and its rank there among the pieces of its class). A null text is an empty one: a
    single piece with the end mark.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = segment_ids(vocabulary)
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + LENGTH_STEP)
        end = packed([END_OF_DOCUMENT])
        for batch in in_small_batches(batches):
            rows, starts, lengths, pieces, totals, classes, ranks = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = packed_ids(known, text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    length_class = length if length < SHORT_PIECE \
                        else -(-length // LENGTH_STEP) * LENGTH_STEP
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    totals.append(total)
                    classes.append(length_class)
                    ranks.append(seen[length_class])
                    seen[length_class] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(pieces, pa.binary()), pa.array(totals, pa.int64()),
                 pa.array(classes, pa.int32()), pa.array([part] * len(rows), pa.int32()),
                 pa.array(ranks, pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "length_class",
                       "part", "rank"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids binary, "
                                 "doc_tokens long, length_class int, part int, rank long")


def piece_blocks(counts: dict[int, int], capacity: int
                 ) -> tuple[list[tuple[int, ...]], dict[int, int]]:
    """How the pieces of each length class form blocks, and the number of blocks by width.

    Rows of ``length_class, rank_from, rank_to, per_block, width, first_block``, with widths
    in steps. A block holds one piece, or what fits a sequence, its half, its quarter and so
    on. Those with the least padding for each piece come first; the others take what is left.
    """
    rows, blocks = [], Counter()
    for length, count in sorted(counts.items()):
        sizes = {1} | {(capacity >> halved) // length for halved in range(capacity.bit_length())
                       if length < SHORT_PIECE and capacity >> halved >= length}
        start = 0
        for pieces in sorted(sizes, key=lambda k: ((-k * length) % LENGTH_STEP / k, k)):
            end = count - (count - start) % pieces
            if start < end:
                width = -(-pieces * length // LENGTH_STEP)
                rows.append((length, start, end, pieces, width, blocks[width]))
                blocks[width] += (end - start) // pieces
                start = end
    return rows, dict(blocks)


def best_pattern(prices: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each width fill one sequence at the highest total price."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(widths, room, side="right")
        value[room] = value[room - 1]
        if fitting:
            totals = prices[:fitting] + value[room - widths[:fitting]]
            best = int(totals.argmax())
            if totals[best] > value[room]:
                value[room], choice[room] = totals[best], best
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= widths[choice[room]]
    return pattern


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{width: pieces}`` with their numbers of uses that hold exactly ``demand``.

    Column generation solves the relaxed program; its uses are rounded down, and what then
    remains (less than one use of each pattern) is packed first-fit by falling width.
    """
    if not demand:
        return []
    widths = np.array(sorted(demand))
    counts = np.array([demand[w] for w in widths.tolist()], float)
    columns = np.diag((capacity // widths).astype(float))
    inverse = np.diag(1.0 / (capacity // widths))
    # Prices are drawn towards the best ones seen, at first the share of a sequence that a
    # width takes; without that they swing and the program needs many more rounds.
    centre, bound = widths / capacity, 0.0
    for turn in range(PRICING_ROUNDS):
        uses, prices = inverse @ counts, inverse.sum(axis=0)
        for pull in (0.9, 0.6, 0.3, 0.0):
            drawn = pull * centre + (1 - pull) * prices
            pattern = best_pattern(drawn, widths, capacity)
            value = max(drawn @ pattern, 1e-9)
            if counts @ drawn / value > bound:
                bound, centre = counts @ drawn / value, drawn / value
            if prices @ pattern > 1 + 1e-6:
                break
        if prices @ pattern <= 1 + 1e-6 or uses.sum() <= max(bound * (1 + GAP), np.ceil(bound)):
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        columns[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, row)
        inverse[leaving] = row
    found, left = [], counts.astype(int)
    for column, uses in zip(columns.T.astype(int), inverse @ counts):
        held = column > 0
        whole = min(int(uses + 1e-6), int((left[held] // column[held]).min()))
        if whole > 0:
            found.append((dict(zip(widths[held].tolist(), column[held].tolist())), whole))
            left -= whole * column
    while left.any():
        room, pattern = capacity, {}
        for at in range(len(widths) - 1, -1, -1):
            pieces = min(int(left[at]), room // int(widths[at]))
            if pieces:
                pattern[int(widths[at])] = pieces
                left[at] -= pieces
                room -= pieces * int(widths[at])
        found.append((pattern, 1))
    return found


def pattern_places(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """Which blocks of each width, by their number, go to which sequences.

    Rows of ``width, block_from, block_to, per_sequence, first_sequence, slot``.
    """
    places, taken, sequences = [], {}, 0
    for pattern, uses in patterns:
        slot = 0
        for width, pieces in pattern.items():
            start = taken.get(width, 0)
            taken[width] = start + uses * pieces
            places.append((width, start, taken[width], pieces, sequences, slot))
            slot += pieces
        sequences += uses
    return places


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of their packing columns.

    Needs the columns ``length, length_class, part, rank`` of ``document_pieces``. The
    pieces are read twice, so pass a stored table. Every piece gets one place, sequences
    hold at most ``capacity`` tokens, and an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    sizes = stored(pieces.groupBy("length_class", "part").agg(F.count("*").alias("pieces")),
                   "piece_counts")
    demand = {row[0]: row[1] for row in
              sizes.groupBy("length_class").agg(F.sum("pieces")).collect()}
    in_blocks, widths = piece_blocks(demand, capacity)
    blocks = spark.createDataFrame(in_blocks, "length_class int, rank_from long, rank_to long, "
                                              "per_block long, width int, first_block long")
    places = spark.createDataFrame(
        pattern_places(cutting_patterns(widths, capacity // LENGTH_STEP)),
        "width int, block_from long, block_to long, per_sequence long, "
        "first_sequence long, slot long")
    earlier = Window.partitionBy("length_class").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    before = sizes.select("length_class", "part",
                          F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length_class", "part"]) \
        .withColumn("rank", F.col("rank") + F.col("before"))
    # A few rows per length class and a few patterns per width: both tables fit a
    # broadcast at any input size.
    placed = ranked.join(F.broadcast(blocks), "length_class") \
        .where("rank >= rank_from and rank < rank_to") \
        .withColumn("block", F.expr("first_block + (rank - rank_from) div per_block")) \
        .join(F.broadcast(places), "width").where("block >= block_from and block < block_to") \
        .withColumn("sequence_id",
                    F.expr("first_sequence + (block - block_from) div per_sequence")) \
        .withColumn("slot", F.expr("slot + (block - block_from) % per_sequence"))
    ahead = Window.partitionBy("sequence_id").orderBy("slot", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    kept = [c for c in pieces.columns if c not in ("length_class", "part", "rank")]
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))) \
        .select(*kept, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of each piece of ``docs`` in sequences of at most ``capacity`` tokens.

    Each comes with its ``ids`` (little-endian 32-bit), so a sequence is what its pieces hold
    by rising ``offset``, and with their checksum ``ids_crc32``. Null texts count as empty, rows
    with equal ids of documents are packed apart, and further columns are ignored.
    """
    pieces = document_pieces(docs, vocabulary, capacity).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "ids",
        "length_class", "part", "rank")
    return pack_pieces(stored(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in 2,048-token training sequences with little padding."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary()) \
        .drop("ids")
