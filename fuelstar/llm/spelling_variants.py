"""Groups spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Comparing all words with each other would take quadratic time, so each word's
edits are generated and probed against a Bloom filter of the vocabulary. The filter is
split by word length and into blocks of 512 bits, so that one probe touches one block;
its size has a fixed bound, so it can be sent to every task. Only the edits that pass
are shuffled, to an exact join with the vocabulary that removes the false ones.

A polynomial hash makes an edit's hash a small change to that of its word, so the text
of an edit is built only if the filter passes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.storage import stored, text_or_empty

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 6
LEAST_COUNT = 5
FORM_RATIO = 5  # how many times more frequent than a word its form has to be
WORDS_PER_BLOCK = 24  # about 21 bits a word, at which about one probe in 2,000 errs
MAX_BLOCKS = 1 << 19  # of 64 bytes: 32 MB. Larger vocabularies only let more edits pass
LONGEST_SHARD = 64  # words of this length and longer share a shard
LANES = [f"lane{i}" for i in range(8)]  # of 64 bits, in each of which a word sets one
CHARACTERS_AT_ONCE = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` of each maximal run of Latin letters, A to Z in lower case.

    Runs shorter than ``LEAST_LENGTH`` are left out; a null text has none.
    """
    lower = F.translate(text_or_empty(), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        lower, F.lit(f"[{LETTERS}]{{{LEAST_LENGTH},}}"), 0)).alias("word"))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _FACTOR)]))


class _Words:
    """The characters of some words in one array, with the hashes of the words."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) \
            .astype(np.uint64)
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.position = np.arange(len(self.codes)) - starts[self.owner]
        self.power = _powers(int(self.lengths.max(initial=0)))[self.position]
        # Sums wrap around like all of the hash, so differences of them are right.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * self.power)])
        self.hashes = sums[starts[1:]] - sums[starts[:-1]]
        before = sums[:-1] - sums[starts[self.owner]]
        after = sums[starts[self.owner + 1]] - sums[1:]
        self.without = before + after * _INVERSE  # hash without each character


def _mixed(hashes: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(33))


def _bits(hashes: np.ndarray, lanes: slice = slice(None)) -> np.ndarray:
    """The one bit that each hash sets in each lane, as a column for each lane."""
    again = _mixed(hashes + _FACTOR)
    places = (again[:, None] >> np.arange(0, 48, 6, dtype=np.uint64)[lanes]) & np.uint64(63)
    return np.uint64(1) << places


class WordFilter:
    """A Bloom filter of words: blocks of eight lanes, in a shard for each length."""

    def __init__(self, words_by_length: dict[int, int]):
        total = sum(words_by_length.values())
        blocks = min(MAX_BLOCKS, ceil(total / WORDS_PER_BLOCK) + LONGEST_SHARD)
        counts = np.zeros(LONGEST_SHARD + 1)
        for length, n in words_by_length.items():
            counts[length] = n
        self.sizes = np.where(counts > 0, np.maximum(1, counts * blocks // max(1, total)), 0) \
            .astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.uint64)
        self.lanes = np.zeros((int(self.sizes.sum()), len(LANES)), np.uint64)

    def blocks(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shard = np.minimum(lengths, LONGEST_SHARD)
        return self.starts[shard] + (
            ((_mixed(hashes) >> np.uint64(32)) * self.sizes[shard]) >> np.uint64(32))

    def passes(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places of the hashes that may be those of words."""
        left = np.flatnonzero(self.sizes[np.minimum(lengths, LONGEST_SHARD)])
        # Most probes fail in the first lane, so the others see few of them.
        for lanes in (slice(0, 1), slice(1, None)):
            bits = _bits(hashes[left], lanes)
            found = self.lanes[self.blocks(hashes[left], lengths[left]), lanes]
            left = left[((found & bits) == bits).all(axis=1)]
        return left


def build_filter(vocabulary: DataFrame) -> WordFilter:
    """A filter of the column ``word``, its blocks put together by a grouped aggregation."""
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    out = WordFilter(dict(map(tuple, vocabulary.groupBy(shard).count().collect())))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words(batch.column("word").to_pylist())
            lanes = _bits(words.hashes).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out.blocks(words.hashes, words.lengths).astype(np.int64))]
                + [pa.array(lanes[:, i]) for i in range(len(LANES))], names=["block", *LANES])

    blocks = vocabulary.select("word").mapInArrow(
        hashed, "block long, " + ", ".join(f"{lane} long" for lane in LANES)) \
        .groupBy("block").agg(*(F.bit_or(lane).alias(lane) for lane in LANES)).toArrow()
    at = blocks.column("block").to_numpy()
    for i, lane in enumerate(LANES):
        out.lanes[at, i] = blocks.column(lane).to_numpy().view(np.uint64)
    return out


def likely_edits(words: list[str], known: WordFilter, alphabet: np.ndarray) -> tuple[list, list]:
    """Words and those of their edits that pass the filter, each pair in one direction.

    Deletions find all pairs of different length, and replacements by a later character
    all pairs of equal length.
    """
    flat = _Words(words)
    length = flat.lengths[flat.owner]
    sources, edits = [], []
    for at in known.passes(flat.without, length - 1):
        word, i = words[flat.owner[at]], flat.position[at]
        # In a row of equal characters only the first is deleted.
        if i == 0 or word[i] != word[i - 1]:
            sources.append(word)
            edits.append(word[:i] + word[i + 1:])
    own = flat.hashes[flat.owner]
    for code in alphabet:
        later = np.flatnonzero(flat.codes < code)
        changed = own[later] + (code - flat.codes[later]) * flat.power[later]
        for at in later[known.passes(changed, length[later])]:
            word, i = words[flat.owner[at]], flat.position[at]
            sources.append(word)
            edits.append(f"{word[:i]}{chr(code)}{word[i + 1:]}")
    return sources, edits


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` of every pair of near words, in both directions.

    ``vocabulary`` has distinct ``word`` and their ``n``.
    """
    spark = vocabulary.sparkSession
    characters = vocabulary.select(F.explode(F.array_distinct(F.split("word", "")))).distinct()
    alphabet = np.array(sorted(ord(row[0]) for row in characters.collect() if row[0]), np.uint64)
    known = spark.sparkContext.broadcast(build_filter(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            ends = np.cumsum([len(w) for w in words]) // CHARACTERS_AT_ONCE
            for part in np.unique(ends):
                first, last = np.searchsorted(ends, [part, part + 1])
                found = likely_edits(words[first:last], known.value, alphabet)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in found],
                                                 names=["word", "near"])

    likely = vocabulary.select("word").repartition("word") \
        .mapInArrow(probe, "word string, near string")
    other = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_way = likely.join(other, "near").join(vocabulary, "word") \
        .select("word", "n", "near", "near_n")
    return one_way.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                 F.col("word").alias("near"), F.col("n").alias("near_n")))))


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """``word, root``: the end of each word's chain of forms.

    ``forms`` has ``word`` and its ``form``. Every form is ``FORM_RATIO`` times as frequent
    as its word, so the count ``most`` of the commonest word bounds the chains. Each round
    doubles the steps followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps, longest = 1, log(max(most, 1), FORM_RATIO)
    while steps < longest:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "spelling_roots")
        steps *= 2
    return roots


def count_words(words: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words of ``LEAST_LENGTH`` and more that occur often enough."""
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word") \
        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _smallest_of_most() -> Column:
    """Among a word's near words the one of the largest count, then the first in order."""
    return F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every frequent word.

    ``words`` has one row for each occurrence of a ``word``; further columns are ignored, and
    null and short words take no part. ``form`` is the most frequent near word if it is at
    least ``FORM_RATIO`` times as frequent, else null; ``root`` is the last of the chain of
    forms, the word itself if it has none.
    """
    vocabulary = stored(count_words(words), "vocabulary")
    most = vocabulary.agg(F.max("n")).first()[0]
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), _smallest_of_most().alias("best"))
    joined = vocabulary.join(near, "word", "left")
    is_form = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    found = stored(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, F.col("best.near_n")).alias("form_n")), "spelling_forms")
    roots = last_forms(found.where("form IS NOT NULL"), most or 0)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
