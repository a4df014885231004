"""Secrets in texts: assignments, access keys and long hexadecimal strings.

These strict formats are always reported. Weaker parts of a credential are an
account identifier, a random-looking key and an endpoint. Alone each is mostly
harmless, so they are reported only where parts of different roles stand
within ``SCOPE`` characters of each other, which an interval join finds: parts
meet by document and by cell of the text, then by the gap between them. Everything runs as
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.spans import (by_position, count_kind, find_spans, let, span_list,
                                without_overlaps)
from fuelstar.llm.storage import read_table, stored, text_or_empty

KINDS = ["assign", "access", "hex", "identifier", "key", "endpoint"]
SCOPE = 200
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
IDENTIFIER = (r"""(?i:client_?id|account_?id|user_?name|login|user)["']?\x20{0,3}[:=]\x20{0,3}"""
              r"""["']?[^\s,;&"']{3,}+""")
KEY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
ENDPOINT = r"(?:https?|jdbc|postgres|mysql|mongodb|redis|ftp)://[^\s\"'<>?]+"


def strict_spans(text: Column) -> Column:
    """Spans in the three strict formats, by position."""
    return by_position(F.concat(
        find_spans(text, ASSIGN, 0,
                   lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 8),
        find_spans(text, ACCESS, 1), find_spans(text, HEX, 2)))


def weak_spans(text: Column) -> Column:
    """Spans that may be a part of a credential."""
    return F.concat(
        find_spans(text, IDENTIFIER, 3),
        find_spans(text, KEY, 4, lambda found: found.rlike("[0-9]") & found.rlike("[A-Za-z]")
                   & (found.rlike("[A-Z]") | found.rlike("[0-9].*[a-z].*[0-9]"))),
        find_spans(text, ENDPOINT, 5))


def linked_parts(found: DataFrame) -> DataFrame:
    """``row, linked``: the weak spans of each row that stand near a part of another role.

    Strict spans take part too: access keys as identifiers, the others as keys. Near means
    that the gap between the end of one span and the start of the next is small, so only
    the two edges of a span enter the join, however long it is.
    """
    parts = found.select("row", F.explode(F.concat("weak_spans", "strict_spans")).alias("span")) \
        .withColumn("role", F.when(F.col("span.kind") == 1, 3)
                    .when(F.col("span.kind") < 3, 4).otherwise(F.col("span.kind")))

    def edge(at: str, is_end: bool) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(is_end).alias("is_end"))

    edges = parts.withColumn("edge", F.explode(F.array(edge("span.start", False),
                                                       edge("span.end", True)))) \
        .select("row", "role", "span", "edge.*").withColumn("cell", F.expr(f"at div {SCOPE}"))
    # A span's end meets the starts in its own cell and the next one, its start the ends in
    # its own and the one before.
    others = edges.select(
        F.col("row").alias("other_row"), F.col("role").alias("other_role"),
        F.col("at").alias("other_at"), F.col("is_end").alias("other_is_end"),
        F.explode(F.array("cell", F.col("cell") + F.when(F.col("is_end"), 1).otherwise(-1)))
        .alias("other_cell")).distinct()
    gap = F.when(F.col("is_end"), F.col("other_at") - F.col("at")) \
        .otherwise(F.col("at") - F.col("other_at"))
    near = (F.col("row") == F.col("other_row")) & (F.col("cell") == F.col("other_cell")) \
        & (F.col("is_end") == ~F.col("other_is_end")) \
        & (F.col("role") != F.col("other_role")) & gap.between(0, SCOPE)
    return edges.where("span.kind > 2").join(others, near, "left_semi") \
        .groupBy("row").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts per strict kind, and strict and all spans of every row of ``docs``.

    Null texts count as empty and have no spans; rows with equal ids each keep their row;
    further columns are ignored.
    """
    text = text_or_empty()

    found = stored(docs.select("doc_id", text.alias("text"))
                   .withColumn("strict_spans", strict_spans(F.col("text")))
                   .select("doc_id", F.monotonically_increasing_id().alias("row"), "strict_spans",
                           let(weak_spans(F.col("text")), lambda weak: without_overlaps(
                               weak, F.col("strict_spans"))).alias("weak_spans")),
                   "secret_parts")
    strict = F.col("strict_spans")
    every = F.when(F.col("linked").isNull(), strict) \
        .otherwise(by_position(F.concat(strict, F.col("linked"))))
    return found.join(linked_parts(found), "row", "left").select(
        "doc_id", *(count_kind(strict, i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])),
        F.sha2(span_list(strict, KINDS).cast("binary"), 256).alias("base_sha256"),
        span_list(every, KINDS).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))
