"""Near-duplicate documents by sketches of their word shingles, confirmed on full sets.

1. Each text becomes the set of its 5-word shingles (64-bit hashes) and a
   sketch with ``COORDINATES`` coordinates. Rounds of hashed bin placement fill
   it: every shingle falls into one bin per round and the earliest, smallest
   value stays; the second half of the rounds serves each coordinate in turn,
   so none stays empty.
2. Texts with equal sets are one class. Sketches are cut into bands; classes
   that share a band and agree in enough coordinates are joined to families.
   A pair at a similarity of 0.75 is missed with a probability of about 1e-5.
3. Within each family full sets are compared. Only a spanning tree of the
   confirmed links leaves a task, so a family of n texts gives n - 1 rows.

Bands and families are counted by partial aggregation and dealt out by hash in
pairs of blocks of about ``BLOCK`` members or ``BLOCK_SHINGLES`` shingles, so no
group lands in one task whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.storage import in_small_batches, read_table, stored, text_or_empty

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES, BAND_ROWS = 128, 4
# Expected are 96 equal coordinates at a similarity of 0.75, with a deviation of 4.9.
LEAST_EQUAL = 73
BLOCK = 2000
BLOCK_SHINGLES = 1 << 22
BLOCK_BYTES = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.full(BLOCK_BYTES, _BASE)
_POWERS[0] = 1
np.multiply.accumulate(_POWERS, out=_POWERS)
_INVERSES = np.full(BLOCK_BYTES, np.uint64(pow(int(_BASE), -1, 1 << 64)))
_INVERSES[0] = 1
np.multiply.accumulate(_INVERSES, out=_INVERSES)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit integers scattered one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word sequences of ``text``.

    A-Z count as lower case and words are what ASCII white space delimits. A text with
    fewer than five words gives its whole sequence, one without words nothing.
    """
    words = text.encode().lower().split()
    width, found, start = min(SHINGLE_WORDS, len(words)), [], 0
    while start + width <= len(words) and width:
        # A block of words at a time bounds the memory for huge texts.
        end, size = start, 0
        while end < len(words) and (end < start + width or size + len(words[end]) < BLOCK_BYTES):
            size += len(words[end]) + 1
            end += 1
            if end - start >= 200_000:
                break
        data = np.frombuffer(b" ".join(words[start:end]), np.uint8)
        if len(data) >= BLOCK_BYTES:  # words of megabytes
            found.append(np.array([int.from_bytes(hashlib.blake2b(
                b" ".join(words[k:k + width]), digest_size=8).digest(), "little")
                for k in range(start, end - width + 1)], np.uint64))
        else:
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[data] * _POWERS[:len(data)], out=sums[1:])
            blanks = np.flatnonzero(data == 32)
            starts = np.concatenate([[0], blanks + 1])[:end - start - width + 1]
            ends = np.concatenate([blanks, [len(data)]])[width - 1:]
            found.append(mixed((sums[ends] - sums[starts]) * _INVERSES[starts]))
        start = end - width + 1
    return np.unique(np.concatenate(found)) if found else np.array([], np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Fast similarity sketch of a non-empty set: equal coordinates estimate similarity."""
    t = COORDINATES
    filled = np.full(t, np.iinfo(np.uint64).max)
    for turn in range(2 * t):
        values = mixed(shingles + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        # The round leads the value, so an earlier placement always wins.
        placed = (values >> np.uint64(9)) | (np.uint64(turn) << np.uint64(55))
        if turn < t:
            np.minimum.at(filled, (values % np.uint64(t)).astype(np.int64), placed)
        else:
            filled[turn - t] = min(filled[turn - t], placed.min())
        if filled.max() < np.iinfo(np.uint64).max:
            break
    return mixed(filled)


def document_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_shingles, class_key, marks, bands`` of each document.

    ``class_key`` identifies the set, ``marks`` has one byte per coordinate and ``bands``
    one hash per band; texts without words have null there.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mixed(np.arange(BAND_ROWS, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
        numbers = np.arange(COORDINATES // BAND_ROWS, dtype=np.uint64)
        for batch in in_small_batches(batches):
            sizes, classes, marks, bands = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                if not len(shingles):
                    classes.append(None)
                    marks.append(None)
                    bands.append(None)
                    continue
                coordinates = sketch(shingles)
                classes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                marks.append(coordinates.astype(np.uint8).tobytes())
                rows = (coordinates.reshape(-1, BAND_ROWS) * weights).sum(axis=1)
                bands.append(mixed(rows + numbers).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
                 pa.array(classes, pa.binary()), pa.array(marks, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "row_key", "n_shingles", "class_key", "marks", "bands"])

    texts = docs.select("doc_id", row_key().alias("row_key"), text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"doc_id {id_type}, row_key string, n_shingles long, "
                                      "class_key binary, marks binary, bands array<long>")


def row_key() -> Column:
    """Identifies a document's row by its id and text; equal rows share it."""
    return F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), text_or_empty())
                 .cast("binary"))


def in_block_pairs(members: DataFrame, group: str) -> DataFrame:
    """``members`` once for each pair of blocks that their block is in, as ``task_group``.

    ``blocks`` is the number of blocks of a member's group; a hash deals the members to
    them. Groups of one block stay as they are.
    """
    return members.withColumn("block", F.pmod(F.xxhash64("class_key"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .where("other != block or blocks = 1") \
        .withColumn("task_group", F.xxhash64(group, F.least("block", "other"),
                                             F.greatest("block", "other"))) \
        .drop("block", "blocks", "other")


def links_within(members: DataFrame, payload: str,
                 link: Callable[[list[bytes], list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """Pairs ``a, b`` of ``class_key`` that ``link`` finds in each ``task_group``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, keys, values = None, [], []

        def done() -> list[tuple[bytes, bytes]]:
            return [(keys[i], keys[j]) for i, j in link(keys, values)] if len(keys) > 1 else []

        for batch in batches:
            pairs: list[tuple[bytes, bytes]] = []
            for own, key, value in zip(*(batch.column(c).to_pylist()
                                         for c in ("task_group", "class_key", payload))):
                if own != group:
                    pairs += done()
                    group, keys, values = own, [], []
                keys.append(key)
                values.append(value)
            yield as_batch(pairs)
        yield as_batch(done())

    def as_batch(pairs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.binary()),
                                           pa.array([p[1] for p in pairs], pa.binary())],
                                          names=["a", "b"])

    return members.select("task_group", "class_key", payload).repartition("task_group") \
        .sortWithinPartitions("task_group").mapInArrow(find, "a binary, b binary")


def spanning_links(size: int, similar: Callable[[int, np.ndarray], np.ndarray]
                   ) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``size`` members, breadth first."""
    links, unseen = [], np.arange(size)
    while len(unseen):
        queue, unseen = [int(unseen[0])], unseen[1:]
        while queue and len(unseen):
            member = queue.pop()
            linked = similar(member, unseen)
            reached = unseen[linked].tolist()
            links += [(member, other) for other in reached]
            queue += reached
            unseen = unseen[~linked]
    return links


def agreeing_sketches(keys: list[bytes], marks: list[bytes]) -> list[tuple[int, int]]:
    """Links of members whose sketches agree in enough coordinates."""
    table = np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), -1)
    return spanning_links(len(marks), lambda member, others: np.count_nonzero(
        table[others] == table[member], axis=1) >= LEAST_EQUAL)


def similar_sets(keys: list[bytes], sets: list[bytes]) -> list[tuple[int, int]]:
    """Links of members whose full sets are similar."""
    sizes = np.array([len(s) // 8 for s in sets])
    _, numbers = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked = np.zeros(numbers.max() + 1, np.int64)

    def similar(member: int, others: np.ndarray) -> np.ndarray:
        own = numbers[starts[member]:starts[member] + sizes[member]]
        marked[own] = 1
        shared = np.add.reduceat(marked[numbers], starts)[others]
        marked[own] = 0
        return 100 * shared >= SIMILAR_PERCENT * (sizes[member] + sizes[others] - shared)

    return spanning_links(len(sets), similar)


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` of every linked node but the roots: the smallest node reachable.

    Alternates between linking larger and smaller neighbours to the smallest one, until
    every component is a star.
    """
    def star(edges: DataFrame, smaller: bool) -> DataFrame:
        if not smaller:
            edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        kept = F.lit(True) if smaller else F.col("v") > F.col("u")
        # A minimum and a join, as a window would bring all edges of a node into one task.
        nodes = edges.groupBy("u").agg(F.min("v").alias("m"), F.max("v").alias("v")) \
            .withColumn("m", F.least("u", "m"))
        pairs = edges.where(kept).join(nodes.drop("v"), "u") \
            .select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(nodes.where(kept).select("u", F.col("m").alias("v")))
        return stored(pairs.where("u != v").distinct(), "stars")

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = digest
        edges = star(star(edges, smaller=False), smaller=True)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and the row with that
    id is ``kept``. Null and wordless texts have no shingles and are linked with nothing.
    Equal rows are linked, and all of them kept if one is. Rows with a null id take their
    group's id and are kept only where no other member has one. Further columns are ignored.
    """
    sketches = stored(document_sketches(docs), "sketches")
    classes = stored(sketches.where("class_key is not null").groupBy("class_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"),
        F.first("n_shingles").alias("n_shingles"), F.first("marks").alias("marks"),
        F.first("bands").alias("bands")), "classes")

    banded = classes.select("class_key", F.explode("bands").alias("band"))
    # Stored first, so that its size is known when the join is planned: few bands are shared.
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("members"))
                    .where("members > 1")
                    .select("band", F.ceil(F.col("members") / BLOCK).alias("blocks")), "bands")
    marked = in_block_pairs(banded.join(shared, "band"), "band") \
        .join(classes.select("class_key", "marks"), "class_key")
    families = connected(links_within(marked, "marks", agreeing_sketches))
    members = stored(
        families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
        .withColumnRenamed("node", "class_key")
        .join(classes.select("class_key", "row_key", "n_shingles"), "class_key"), "families")

    sizes = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    sets = texts.join(members.join(sizes, "root").drop("n_shingles"), "row_key") \
        .dropDuplicates(["class_key"]) \
        .mapInArrow(_with_sets, "root binary, class_key binary, blocks long, shingles binary")
    confirmed = connected(links_within(in_block_pairs(sets, "root"), "shingles", similar_sets))

    rooted = classes.select("class_key", "doc_id").join(
        confirmed.withColumnRenamed("node", "class_key"), "class_key", "left") \
        .withColumn("root", F.coalesce("root", "class_key"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = rooted.join(least, "root").select("class_key", "component_id")
    return sketches.select("doc_id", "row_key", "n_shingles", "class_key") \
        .join(component, "class_key", "left") \
        .withColumn("component_id", F.when(F.col("class_key").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id"))) \
        .select("doc_id", "row_key", "n_shingles", "component_id",
                F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        sets = [shingle_set(text).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("root"), batch.column("class_key"), batch.column("blocks"),
             pa.array(sets, pa.binary())], names=["root", "class_key", "blocks", "shingles"])


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, one of each group of near copies."""
    kept = near_duplicates(docs).where("kept").select("row_key").distinct()
    # Whole rows in one column, so that no name of theirs can clash.
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row")) \
        .join(kept, "row_key").dropDuplicates(["row_key"]).select("row.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and which document of it stays."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("row_key")
