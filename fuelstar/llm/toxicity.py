"""Toxicity scores from a weighted lexicon.

The lexicon holds word beginnings whose share among toxic documents is well
above that among the others; its weights are log ratios, learned from labelled
documents. Texts are folded first: lower case, look-alike letters of other
scripts and digits or signs that stand for letters become Latin letters. An
Aho-Corasick automaton then finds all entries in one pass, and leaves out those
inside an exception: a word or a phrase of two words that the entry occurs in
and that clean documents use more than toxic ones. The sum of weights
is set against the number of words, as a long text meets an entry by chance
more often than a short one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.storage import read_table, text_or_empty

# Letters of other scripts that look like Latin ones, and signs written for letters.
LOOK_ALIKES = str.maketrans("авеікмнорстухѕјԁɡαεικνορτυχ013457@$!|",
                            "abeikmhopctyxsjdgaeikvoptuxoieastasii")
BLANKS = str.maketrans({c: " " for c in "\t\n\r\v\f.,;:?\"'()[]{}<>/\\*#%&=+-_~`"})
TRAINING_DOCUMENTS = 10_000
CANDIDATES, LEXICON_ENTRIES = 3000, 500
PREFIXES = range(4, 9)
LEAST_WEIGHT = 3.0
LEAST_SHARE = 0.004  # of the toxic documents, which an entry has to add to those found
TOXIC_FROM = 0.3
WORDS_PER_POINT = 50  # words that offset one point of weight


def fold(text: str) -> str:
    """``text`` in plain letters, with one space before and after each word."""
    return f" {' '.join(text.lower().translate(BLANKS).translate(LOOK_ALIKES).split())} "


def word_entries(words: set[str]) -> set[str]:
    """Lexicon entries that match the words: their beginnings and the whole words."""
    return {f" {w[:k]}" for w in words for k in PREFIXES if len(w) >= k} | {f" {w} " for w in words}


def covering_entries(documents: list[set[str]], weights: dict[str, float]) -> dict[str, float]:
    """The entries that explain the toxic ``documents`` (their entries), best first.

    Each must find enough documents that no earlier one found, so words that merely
    occur in copies of one toxic text are left out.
    """
    chosen: dict[str, float] = {}
    least = max(2.0, LEAST_SHARE * len(documents))
    left = documents
    while len(chosen) < LEXICON_ENTRIES:
        gains = Counter(entry for document in left for entry in document)
        best = max(gains, key=lambda e: (gains[e] * weights[e], len(e), e), default=None)
        if best is None or gains[best] < least:
            break
        chosen[best] = weights[best]
        left = [document for document in left if best not in document]
    return chosen


def phrases_with_hits(words: list[str], lexicon: dict[str, float]) -> set[str]:
    """Every word that a lexicon entry matches, alone and with the word before or after it."""
    hits = {word for word in set(words) if word_entries({word}) & lexicon.keys()}
    places = [i for i, word in enumerate(words) if word in hits]
    return {f" {' '.join(words[start:end])} " for i in places
            for start, end in ((i, i + 1), (max(i - 1, 0), i + 1), (i, i + 2))}


def count_entries(labelled: DataFrame, entries: Callable[[list[str]], set[str]]) -> DataFrame:
    """``entry, toxic, clean``: how many documents of each label have each of their
    ``entries``; the empty entry counts all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch.column("text").to_pylist(),
                                   batch.column("toxic").to_pylist()):
                counts.update((entry, toxic) for entry in entries(fold(text).split()))
                counts["", toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in counts], pa.string()),
                 pa.array([n * k[1] for k, n in counts.items()], pa.int64()),
                 pa.array([n * (1 - k[1]) for k, n in counts.items()], pa.int64())],
                names=["entry", "toxic", "clean"])

    return labelled.mapInArrow(count, "entry string, toxic long, clean long").groupBy("entry") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(labelled: DataFrame) -> tuple[dict[str, float], set[str]]:
    """Weights of lexicon entries, and exceptions, from ``text`` and ``toxic`` (0 or 1)."""
    counts = count_entries(labelled, lambda words: word_entries(set(words))).cache()
    n_toxic, n_clean = next(((r[1], r[2]) for r in counts.where("entry = ''").collect()), (0, 0))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) \
        - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    weighted = counts.where("entry != ''").withColumn("weight", weight)
    candidates = {row.entry: row.weight for row in weighted.where(
        (F.col("toxic") >= 2) & (F.col("weight") >= LEAST_WEIGHT))
        .orderBy(F.desc(F.col("toxic") * F.col("weight")), "entry").limit(CANDIDATES).collect()}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(word_entries(set(fold(text).split())) & candidates.keys())
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["found"])

    documents = [set(row.found) for row in
                 labelled.where("toxic = 1").mapInArrow(match, "found array<string>").collect()]
    lexicon = covering_entries(documents, candidates)
    counts.unpersist()
    # As many at most as the labelled documents have words that an entry matches.
    exceptions = count_entries(labelled, lambda words: phrases_with_hits(words, lexicon)) \
        .where((F.col("entry") != "") & (weight < 0))
    return lexicon, {row.entry for row in exceptions.select("entry").collect()}


def scorer(lexicon: dict[str, float], exceptions: set[str]) -> Callable[[str], float]:
    """A function that scores one text from 0 to 1."""
    automaton = ahocorasick.Automaton()
    for entry in exceptions | set(lexicon):
        automaton.add_word(entry, (len(entry), lexicon.get(entry, 0.0), entry in exceptions))
    if len(automaton):
        automaton.make_automaton()

    def score(text: str) -> float:
        folded = fold(text)
        hits, excused = {}, set()
        for end, (length, weight, exception) in automaton.iter(folded) if len(automaton) else ():
            start = end - length + 1  # the space before the word
            if exception:  # with all words that begin in it
                excused.update(i for i in range(start, end) if folded[i] == " ")
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        total = sum(weight for start, weight in hits.items() if start not in excused)
        return total / (total + 1 + len(folded.split()) / WORDS_PER_POINT)

    return score


def toxicity(text: Column, lexicon: dict[str, float], exceptions: set[str]) -> Column:
    """Score of each text from 0 to 1; empty texts get 0."""
    @F.pandas_udf("double")
    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = scorer(lexicon, exceptions)
        for texts in batches:
            yield texts.map(score).astype(float)

    return score_texts(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_lexicon(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], set[str]]:
    """The lexicon learned from at most ``TRAINING_DOCUMENTS`` labelled rows of ``docs``.

    The rows are chosen by a hash of their id among those not held out; unlabelled and
    null ones take no part, and with several labels a document counts as toxic if one says so.
    """
    chosen = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id") \
        .agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    return learn_lexicon(docs.select("doc_id", text_or_empty().alias("text"))
                         .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    Null texts count as empty and score 0; rows with equal ids each keep their row; further
    columns are ignored. Without labels of both kinds all scores are 0.
    """
    return docs.select("doc_id", held_out().alias("held_out"),
                       toxicity(text_or_empty(), *trained_lexicon(docs, labels)).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the toxic threshold, unchanged."""
    return docs.where(toxicity(text_or_empty(), *trained_lexicon(docs, labels)) < TOXIC_FROM)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    return score_documents(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "labels"))
