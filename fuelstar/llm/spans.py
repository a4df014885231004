"""Positions of pattern matches in texts, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "struct<start:int,end:int,kind:int,found:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sliced(items: Column) -> Column:
    """An array cut into about as many slices as a slice has items; at least 32 in each.

    Work that grows with the square of an array is done for each slice, and so for long
    arrays grows much less.
    """
    width = F.greatest(F.lit(32), F.ceil(F.sqrt(F.size(items))).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / width)
                                  .cast("int")),
                       lambda i: F.slice(items, i * width + 1, width))


def find_spans(text: Column, pattern: str, kind: int,
               valid: Callable[[Column], Column] = lambda found: F.lit(True)) -> Column:
    """Spans (``start, end, kind, found``) of the leftmost non-overlapping matches of
    ``pattern`` that are ``valid``; code points, end exclusive.

    What lies between the matches gives their positions, first within a slice of them and
    then in the whole text.
    """
    pieces = F.zip_with(F.split(text, pattern, -1),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, found: F.struct(F.length(gap).alias("gap"),
                                                    found.alias("found")))
    none = F.array().cast(f"array<{SPAN_TYPE}>")

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(
            piece["found"].isNotNull() & valid(piece["found"]),
            F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def fold(part: Column) -> Column:
        return F.aggregate(part, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)

    def shifted(part: Column, by: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["end"] + by).alias("end"),
            s["kind"].alias("kind"), s["found"].alias("found")))

    def joined(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda done, part: F.concat(
            done, F.array(F.element_at(done, -1) + part["at"])))
        return F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), shifted))

    # Most texts have few matches or none, which are their own slice.
    return let(pieces, lambda p: F.when(F.size(p) <= 32, fold(p)["spans"]).otherwise(
        let(F.transform(sliced(p), fold), joined)))


def without_overlaps(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of the ``others``, which are sorted by position."""
    def reach(part: Column) -> Column:
        return F.struct(F.get(part, F.lit(0))["start"].alias("start"),
                        F.array_max(F.transform(part, lambda s: s["end"])).alias("end"),
                        part.alias("spans"))

    def meets(one: Column, other: Column) -> Column:
        return (other["start"] < one["end"]) & (other["end"] > one["start"])

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(
        F.transform(sliced(others), reach), lambda parts: F.filter(spans, lambda span: ~F.exists(
            parts, lambda part: F.when(meets(span, part), F.exists(
                part["spans"], lambda s: meets(span, s))).otherwise(False)))))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def span_list(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def by_position(spans: Column) -> Column:
    """Spans by start and then by kind."""
    key = F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"], s["found"]))
    return F.transform(F.array_sort(key), lambda s: F.struct(
        s["start"], s["end"], s["kind"], s["found"]))


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
