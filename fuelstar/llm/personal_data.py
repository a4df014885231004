"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict formats are always reported. Beyond them, loose generators propose
further spans, which may overlap. Boosted trees judge each proposal by its
format and by the words around it. Their examples of personal data are the
strict matches, rewritten in place in the looser ways people use; the counter-
examples are the proposals that nothing marks as personal. A threshold
calibrated on those labels selects what is reported. All features are yes-or-no
questions, so a proposal's features form one small number. The trees learn from
the counts of these numbers over all documents, and score each number once
instead of each proposal. Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.spans import (by_position, count_kind, digits, find_spans, let, span_list,
                                without_overlaps)
from fuelstar.llm.storage import read_table, stored, text_or_empty

KINDS = ["email", "ip", "card", "phone"]
LEAST_PRECISION = 0.9
CONTEXT_CHARACTERS = 24

# A name may start where its run of characters starts or where the last match ended; this
# keeps long runs without an @ from being tried at every character.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_EMAIL = r"(?<![^\s<>(),;])[^\s@<>(),;]++(?:@|\x20?[\[(]at[\])]\x20?)[^\s@<>(),;]++"
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"
DOMAIN = r"(?:@|[\[(]at[\])]\x20?)[A-Za-z0-9-]+\.[A-Za-z]{2,}"
# Kind of a strict match, what to replace in it, and by what.
LOOSE_FORMS = [(0, "@", " [at] "), (3, r"\A\+", ""),
               (3, r"\A\+(?:[0-9]{1,3}[\x20().-]+)?|[()]", "")]


def strict_spans(text: Column) -> Column:
    """Spans in the four strict formats, by position."""
    def size_within(found: Column, low: int, high: int) -> Column:
        return F.length(digits(found)).between(low, high)

    return by_position(F.concat(
        find_spans(text, EMAIL, 0),
        find_spans(text, IP, 1, lambda found: found.rlike(rf"\A{IP_PART}(?:\.{IP_PART}){{3}}\z")),
        find_spans(text, CARD, 2, lambda found: size_within(found, 12, 19)
                   & F.call_function("luhn_check", digits(found))),
        find_spans(text, PHONE, 3, lambda found: size_within(found, 9, 15))))


def features(text: Column, span: Column) -> list[Column]:
    """What the trees may ask about a proposal: its format, then the words around it."""
    found = span["found"]
    first = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
    before = F.lower(F.substring(text, first + 1, span["start"] - first))
    number = F.length(digits(found))
    return [span["kind"] == 0, found.rlike(DOMAIN),
            found.startswith("+"), found.rlike(r"[().]"), found.rlike(r"[0-9]{4}[ -]?[0-9]{4}"),
            number >= 9, number >= 12, number > 15, number > 19,
            before.rlike("mail|phone|tel|call|contact|card|address|kontakt|correo")]


def code(text: Column, span: Column) -> Column:
    """The features of a proposal as binary digits."""
    return reduce(lambda a, b: a + b, (F.coalesce(asked, F.lit(False)).cast("int") * (1 << i)
                                       for i, asked in enumerate(features(text, span))))


def proposals(text: Column, strict: Column) -> Column:
    """Loose spans that overlap no strict one, with their ``code``."""
    loose = let(F.concat(find_spans(text, LOOSE_EMAIL, 0), find_spans(text, LOOSE_NUMBER, 3)),
                lambda spans: without_overlaps(spans, strict))
    return F.transform(loose, lambda span: F.struct(
        span["start"], span["end"], span["kind"], span["found"], code(text, span).alias("code")))


def example_codes(text: Column, strict: Column) -> Column:
    """Codes that the strict spans would have if they were written loosely."""
    def rewritten(kind: int, pattern: str, into: str) -> Column:
        return F.transform(F.filter(strict, lambda s: s["kind"] == kind), lambda s: F.struct(
            s["start"], s["kind"], F.regexp_replace(s["found"], pattern, into).alias("found")))

    return F.transform(F.concat(*(rewritten(*form) for form in LOOSE_FORMS)),
                       lambda span: code(text, span))


def learn_codes(found: DataFrame) -> list[int]:
    """Feature codes whose proposals are to be reported.

    ``found`` has the ``proposals`` and ``example_codes`` of all documents. Proposals with a
    domain or a telling word before them may well be personal data: they are scored, but
    are no counterexamples. The threshold is the lowest at which ``LEAST_PRECISION`` of the
    labelled codes are examples.
    """
    codes = found.select(F.explode("example_codes").alias("code"), F.lit(1.0).alias("label")) \
        .unionAll(found.select(F.explode("proposals.code").alias("code"), F.lit(0.0)))
    width = len(features(F.lit(""), F.struct(F.lit(0).alias("start"), F.lit(0).alias("kind"),
                                             F.lit("").alias("found"))))
    answers = F.array(*(F.expr(f"cast((code >> {i}) & 1 as double)") for i in range(width)))
    telling = F.col("code").bitwiseAND(1 << 1 | 1 << width - 1) != 0
    table = codes.groupBy("code", "label").agg(F.count("*").cast("double").alias("weight")) \
        .withColumn("weight", F.when((F.col("label") == 0) & telling, 0.0)
                    .otherwise(F.col("weight"))) \
        .withColumn("features", array_to_vector(answers)).cache()
    labelled = table.where("weight > 0")
    labels = {row.label for row in labelled.select("label").distinct().collect()}
    if labels == {0.0, 1.0}:
        model = GBTClassifier(maxIter=8, maxDepth=3, weightCol="weight", seed=7).fit(labelled)
        chosen = _calibrated(model.transform(table).select(
            "code", "label", "weight", vector_to_array("probability")[1].alias("score"))
            .orderBy(F.desc("score"), "code").collect())
    else:  # nothing speaks against the examples and telling proposals, or nothing for any
        chosen = sorted({row.code for row in table.collect()}) if 1.0 in labels else []
    table.unpersist()
    return chosen


def _calibrated(scored: list) -> list[int]:
    """Codes from the lowest score at which both the selection and what this score adds to
    it are precise enough."""
    hits = total = 0.0
    threshold = float("inf")
    for score, rows in groupby(scored, key=lambda row: row.score):
        level = [(row.label * row.weight, row.weight) for row in rows]
        new_hits, new = (sum(column) for column in zip(*level))
        hits, total = hits + new_hits, total + new
        if new and new_hits >= LEAST_PRECISION * new and hits >= LEAST_PRECISION * total:
            threshold = score
    return sorted({row.code for row in scored if row.score >= threshold})


def with_personal_data(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of ``docs`` as a struct ``row``, with ``strict_spans`` and
    ``personal_spans``: all strict spans, and the selected proposals, which overlap none of
    them."""
    text, strict = F.col("text"), F.col("strict_spans")
    found = stored(
        docs.select(F.struct(*kept).alias("row"), text_or_empty().alias("text"))
        .withColumn("strict_spans", strict_spans(text))
        .select("row", "strict_spans", proposals(text, strict).alias("proposals"),
                example_codes(text, strict).alias("example_codes")), "personal_parts")
    chosen = F.array(*map(F.lit, learn_codes(found))).cast("array<int>")
    added = F.transform(
        F.filter("proposals", lambda p: F.array_contains(chosen, p["code"])),
        lambda p: F.struct(p["start"], p["end"], p["kind"], p["found"]))
    return found.withColumn("personal_spans", by_position(F.concat("strict_spans", added))) \
        .drop("proposals", "example_codes")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts per kind, and strict and all spans of every row of ``docs``.

    Null texts count as empty and have no spans; rows with equal ids each keep their row;
    further columns are ignored.
    """
    found = with_personal_data(docs, ["doc_id"])
    strict = F.col("strict_spans")
    return found.select(
        "row.doc_id", *(count_kind(strict, i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(span_list(strict, KINDS).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("personal_spans"), KINDS).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Where spans overlap, the first one's kind stands for both. ``n_chars``, if there,
    follows the new text. Null texts stay null.
    """
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text = F.col("row.text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"],
                       F.concat(done["parts"], F.array(gap, F.get(names, span["kind"])))) \
            .otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""),
                        F.substring(text, done["at"] + 1, F.length(text)))

    found = with_personal_data(docs, docs.columns)
    cleaned = F.when(F.size("personal_spans") > 0,
                     F.aggregate("personal_spans", start, replace, join)).otherwise(text)
    changed = {"text": cleaned}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(cleaned).cast(docs.schema["n_chars"].dataType)
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
