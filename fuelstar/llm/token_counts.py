"""Exact token counts of texts of any length.

Texts above ``CHUNK`` characters are encoded in overlapping chunks with the
position of each token. Two neighbouring chunks are spliced at a token start
that both have and that is a proven word boundary: a space between two other
non-blank characters. Where an overlap holds none, it is widened, at last to
the whole chunk and its successor. So no encoder call sees a whole huge text,
and the sum equals the count of the text encoded at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.byte_tokens import (default_vocabulary, segment_counts, SegmentCounts,
                                      splits_at_spaces)
from fuelstar.llm.storage import read_table, text_or_empty

CHUNK = 65_536
OVERLAP = 512


def token_starts(encoding: tiktoken.Encoding, text: str, start: int, end: int) -> list[int]:
    """Position in ``text`` at which each token of ``text[start:end]`` begins."""
    ids = encoding.encode(text[start:end], allowed_special="all")
    return [start + at for at in encoding.decode_with_offsets(ids)[1]]


def common_boundary(text: str, left: list[int], right: list[int], low: int,
                    high: int) -> int | None:
    """The last position in ``(low, high)`` where both chunks start a token and a word."""
    shared = set(right[:bisect_left(right, high)])
    for at in reversed(left[bisect_left(left, low + 1):bisect_left(left, high)]):
        if at in shared and text[at] == " " and not text[at - 1].isspace() \
                and not text[at + 1].isspace():
            return at
    return None


def count_in_chunks(encoding: tiktoken.Encoding, text: str, chunk: int = CHUNK,
                    overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in overlapping chunks that are spliced."""
    # Up to this distance from its end a chunk may show only part of a special string.
    margin = max([2, *map(len, encoding.special_tokens_set)])
    total, begin, end = 0, 0, min(chunk, len(text))
    left = token_starts(encoding, text, 0, end)
    while end < len(text):
        width, boundary = overlap, None
        while boundary is None and width < 2 * (end - begin):
            start = max(begin, end - width)
            following = min(len(text), end + chunk)
            right = token_starts(encoding, text, start, following)
            boundary = common_boundary(text, left, right, start, end - margin)
            width *= 4
        if boundary is None:
            # No boundary in the whole chunk: encode it together with the next one.
            end = min(len(text), end + max(chunk, end - begin))
            left = token_starts(encoding, text, begin, end)
            continue
        total += bisect_left(left, boundary) - bisect_left(left, begin)
        begin, end, left = boundary, following, right
    return total + len(left) - bisect_left(left, begin)


def count_tokens(known: SegmentCounts, text: str) -> int:
    """Tokens of one whole text."""
    if len(text) > CHUNK:
        return count_in_chunks(known.encoding, text)
    if not text:
        return 0
    if not splits_at_spaces(known.encoding, text):
        return len(known.encoding.encode(text, allowed_special="all"))
    first, *others = text.split(" ")
    return len(known.encoding.encode_ordinary(first)) + sum(map(known.__getitem__, others))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each row of ``docs``.

    ``over_limit`` tells texts of more than ``limit`` tokens. A null text counts as
    empty: no bytes, no tokens. Rows with equal or null ids each keep their row; further
    columns are ignored, and an empty table gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = segment_counts(vocabulary)
        for batch in batches:
            counts = [count_tokens(known, text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                        text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context."""
    return token_counts(read_table(spark, data_dir, "documents"), default_vocabulary())
