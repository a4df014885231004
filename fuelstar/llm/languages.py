"""Predicts the language of texts from their character n-grams.

Words are taken in lower case between blanks, and their n-grams are hashed to a fixed
number of features, weighted by TF-IDF. How many documents hold a feature is counted over
the whole corpus. A sparse multinomial logistic regression is then trained on a bounded
sample with follow-the-regularised-leader, whose elastic-net penalty leaves most weights
zero. At last a temperature, fitted on sampled texts that took no part in the training,
makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.llm.storage import read_table
from fuelstar.llm.toxicity import held_out

FEATURES = 1 << 15
LONGEST_GRAM = 3
CHARACTERS_AT_ONCE = 1 << 18
TRAINING_DOCUMENTS = 4_000  # the most documents that the weights are fitted on
PER_LANGUAGE = 1_000  # taken first of each language, so that rare ones are learned too
CALIBRATION_SHARE = 5  # every fifth of them serves the temperature alone
PASSES = 2
RATE, SMOOTHING, LASSO, RIDGE = 0.5, 1.0, 0.01, 0.001
TEMPERATURES = np.geomspace(0.25, 20, 89)
UNDETERMINED = "und"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
Features = tuple[np.ndarray, np.ndarray]  # numbers of the features present, their weights


class GramCounter:
    """Counts the hashed character n-grams of texts."""

    def __init__(self):
        every = np.arange(0x110000, dtype=np.uint32)
        self.is_letter = np.fromiter(map(str.isalpha, map(chr, every)), bool, len(every))

    def __call__(self, text: str | None) -> np.ndarray | None:
        """How often each feature occurs in the whole text; null if it holds no letter."""
        counts, letters = np.zeros(FEATURES, np.int64), False
        for start in range(0, len(text or ""), CHARACTERS_AT_ONCE):
            # Each part but the first begins with the characters that end the last one.
            part = text[max(0, start - LONGEST_GRAM + 1):start + CHARACTERS_AT_ONCE].lower()
            codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), np.uint32)
            is_letter = self.is_letter[codes]
            if not is_letter.any():
                continue
            letters = True
            # Whatever is no letter counts as one blank.
            kept = is_letter | np.concatenate([[True], is_letter[:-1]])
            codes = np.where(is_letter, codes, ord(" "))[kept].astype(np.uint64)
            grams = codes
            for size in range(1, LONGEST_GRAM + 1):
                if size > 1:
                    grams = grams[:-1] * _FACTOR + codes[size - 1:]
                hashed = ((grams + np.uint64(size)) * _FACTOR) >> np.uint64(49)
                counts += np.bincount(hashed.astype(np.int64), minlength=FEATURES)
        return counts if letters else None


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, and as last element how many texts there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, total = GramCounter(), np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts = counter(text.as_py())
                if counts is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])],
                                         names=["feature", "n"])

    total = np.zeros(FEATURES + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "feature long, n long") \
            .groupBy("feature").agg(F.sum("n").alias("n")).collect():
        total[row.feature] = row.n
    return total


def weigh(counts: np.ndarray, rarity: np.ndarray) -> Features:
    """TF-IDF weights of one text, of length one."""
    present = np.flatnonzero(counts)
    weights = np.log1p(counts[present]) * rarity[present]
    return present, weights / max(float(np.linalg.norm(weights)), 1e-12)


def probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_weights(texts: list[Features], classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Weights (features by classes) after ``PASSES`` over the texts; the last row is added
    to every text."""
    z, squares = np.zeros((2, FEATURES + 1, n_classes))

    def weights(rows: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[rows]) * LASSO - z[rows]
        return np.where(np.abs(z[rows]) > LASSO, shrunk, 0.0) / (
            (SMOOTHING + np.sqrt(squares[rows])) / RATE + RIDGE)

    for _ in range(PASSES):
        for (present, values), own in zip(texts, classes):
            rows, values = np.append(present, FEATURES), np.append(values, 1.0)
            before = weights(rows)
            error = probabilities(values @ before)
            error[own] -= 1
            slope = values[:, None] * error
            grown = squares[rows] + slope ** 2
            z[rows] += slope - (np.sqrt(grown) - np.sqrt(squares[rows])) / RATE * before
            squares[rows] = grown
    return weights(np.arange(FEATURES + 1))


@dataclass
class LanguageModel:
    """What a prediction needs; its size depends on the number of languages alone."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: Features) -> np.ndarray:
        present, values = text
        return values @ self.weights[present] + self.weights[-1]

    def predict(self, counts: np.ndarray | None) -> tuple[str, float]:
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        likely = probabilities(self.scores(weigh(counts, self.rarity)) / self.temperature)
        return self.languages[int(likely.argmax())], float(likely.max())


def sampled(docs: DataFrame) -> DataFrame:
    """At most ``TRAINING_DOCUMENTS`` of the labelled ``docs``, evenly over the languages."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(
        F.xxhash64("doc_id"), "doc_id"))
    chosen = docs.select("doc_id", "lang").withColumn("place", place) \
        .where(F.col("place") <= PER_LANGUAGE) \
        .orderBy("place", "lang").limit(TRAINING_DOCUMENTS)
    return docs.join(F.broadcast(chosen.select("doc_id", "place")), "doc_id")


def train(docs: DataFrame) -> LanguageModel:
    """A model of the languages in ``lang``, learned from ``doc_id``, ``text`` and ``lang``.

    Rows without text or language take no part.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    frequencies = document_frequencies(labelled)
    rarity = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = GramCounter()
        for batch in batches:
            counts = [counter(text.as_py()) for text in batch.column("text")]
            found = [weigh(c, rarity) if c is not None else ([], []) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("place"),
                 pa.array([f[0] for f in found], pa.list_(pa.int32())),
                 pa.array([f[1] for f in found], pa.list_(pa.float32()))],
                names=["lang", "place", "present", "weights"])

    sample = sampled(labelled).select("text", "lang", "place").mapInArrow(
        features, "lang string, place int, present array<int>, weights array<float>") \
        .where(F.size("present") > 0).orderBy("place", "lang").toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    classes = np.array([languages.index(lang) for lang in sample.column("lang").to_pylist()], int)
    texts = [(present.values.to_numpy(), weights.values.to_numpy()) for present, weights in
             zip(sample.column("present"), sample.column("weights"))]
    aside = np.array(sample.column("place").to_pylist(), int) % CALIBRATION_SHARE == 0
    model = LanguageModel(languages, rarity, fit_weights(
        [t for t, a in zip(texts, aside) if not a], classes[~aside], len(languages)))
    if aside.any():
        scores = np.array([model.scores(t) for t, a in zip(texts, aside) if a])
        own = np.arange(len(scores)), classes[aside]
        losses = [-np.log(np.maximum(probabilities(scores / t)[own], 1e-12)).mean()
                  for t in TEMPERATURES]
        model.temperature = float(TEMPERATURES[int(np.argmin(losses))])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every row of ``docs``.

    Texts that are null or hold no letter are ``und`` with a score of 0, as are all texts
    if the model knows no language. Further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = GramCounter()
        for batch in batches:
            found = [shared.value.predict(counter(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(predict, rows.select("doc_id", "held_out").schema
                           .add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return predict_languages(docs, train(docs.where(~held_out())))
