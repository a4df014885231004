"""Encoding and decoding with a word-level BPE vocabulary.

Each word keeps one array of the parts between its boundaries and one of the
merge ranks of adjacent parts. The lowest rank is found by a scan, its boundary deleted and
the two neighbouring ranks refreshed, until no merge is left. Most words are short,
so a scan beats a heap; words of more than ``LONG_WORD`` symbols use one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelstar.llm.byte_tokens import LONGEST_REMEMBERED, byte_symbols, packed
from fuelstar.llm.storage import read_table, text_or_empty

NO_MERGE = 1 << 40
# Frequent words come early, so a full memory is kept as it is.
REMEMBERED = 300_000
LONG_WORD = 200
ROWS_AT_ONCE = 1000
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


def default_word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordBpe:
    """Ids and tokens of a vocabulary file with lower-case words and word-end marks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: token for token, i in (self.ids | self.special).items()}
        self.token_ids = np.array(sorted(tokens))
        self.token_table = pa.array([tokens[i] for i in self.token_ids.tolist()],
                                    pa.large_string())
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words: dict[str, list[int]] = {}
        self.segments: dict[str, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as byte symbols."""
        parts = [*word[:-1], word[-1] + self.word_end]  # what lies between the boundaries
        if len(parts) > LONG_WORD:
            return [self.ids[part] for part in self.merged_by_heap(parts)]
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            at = ranks.index(lowest)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), NO_MERGE)
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), NO_MERGE)
        ids = self.ids
        return [ids[part] for part in parts]

    def merged_by_heap(self, parts: list[str]) -> list[str]:
        """``parts`` after all merges, in time nearly proportional to their number.

        A deleted boundary leaves an empty part. Each part keeps the rank of its pair with the
        next one, which tells entries of the heap that are out of date.
        """
        end, rank_of = len(parts), self.ranks.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])] + [NO_MERGE]
        following, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank < NO_MERGE]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            if ranks[at] != rank:
                continue
            gone = following[at]
            parts[at] += parts[gone]
            parts[gone], ranks[gone] = "", NO_MERGE
            following[at] = after = following[gone]
            if after < end:
                before[after] = at
            for left, right in ((before[at], at), (at, after)):
                if left >= 0:
                    ranks[left] = rank_of((parts[left], parts[right]), NO_MERGE) \
                        if right < end else NO_MERGE
                    if ranks[left] < NO_MERGE:
                        heappush(heap, (ranks[left], left))
        return [part for part in parts if part]

    def split_words(self, text: str) -> list[str]:
        """Words of a text without special strings, normalized, as byte symbols."""
        if text.isascii():
            words = ASCII_WORDS.findall(text.lower())
            if text.isprintable():
                return words
            return ["".join(self.symbols[b] for b in word.encode()) for word in words]
        normal = self.normalizer.normalize_str(text)
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_segment(self, segment: str) -> bytes:
        """Little-endian 32-bit ids of a piece of text that spaces delimit."""
        ids: list[int] = []
        for piece in self.special_pattern.split(segment) if "<" in segment else [segment]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for word in self.split_words(piece):
                known = self.words.get(word)
                if known is None:
                    known = self.encode_word(word)
                    if len(self.words) < REMEMBERED and len(word) <= LONGEST_REMEMBERED:
                        self.words[word] = known
                ids += known
        return packed(ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. No word or special string holds a space."""
        known, parts = self.segments, []
        for segment in text.split(" "):
            ids = known.get(segment)
            if ids is None:
                ids = self.encode_segment(segment)
                if len(known) < REMEMBERED and len(segment) <= LONGEST_REMEMBERED:
                    known[segment] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: tokens joined by spaces, as the vocabulary names no
        other decoder. Unknown and null ids are left out."""
        flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        known = np.isin(flat, self.token_ids)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        kept = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(lengths)])]
        tokens = self.token_table.take(pa.array(np.searchsorted(self.token_ids, flat[known])))
        lists = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), tokens)
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> WordBpe:
    """Shared by all tasks of one Python worker."""
    return WordBpe(path)


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id, text`` as ``doc_id, ids``, a few rows at a time."""
    bpe = load_vocabulary(vocabulary)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            ids = [bpe.encode(text) for text in rows.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                names=["doc_id", "ids"])


def decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id, ids`` with the text of the ids as ``decoded``."""
    bpe = load_vocabulary(vocabulary)
    for batch in batches:
        ids = batch.column("ids")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, bpe.decode(ids)],
                                         names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array of int) of each text.

    A null or empty text has no ids. Rows with equal or null ids of documents each keep
    their row, further columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(lambda batches: encoded(batches, vocabulary),
                            f"doc_id {id_type}, ids array<int>")


def decode_ids(rows: DataFrame, vocabulary: str) -> DataFrame:
    """``rows`` (``doc_id, ids``) with the text that their ids stand for as ``decoded``.

    Null ids decode to the empty text.
    """
    rows = rows.select("doc_id", "ids")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: decoded(batches, vocabulary),
                           f"doc_id {id_type}, ids array<int>, decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` of each text, as ``decode_ids`` of ``encode_texts`` gives them.

    Both steps share one Python worker, and so one copy of the vocabulary.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(lambda batches: decoded(encoded(batches, vocabulary), vocabulary),
                            f"doc_id {id_type}, ids array<int>, decoded string")


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space, in lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document and digests of its ids and of their decoded text,
    to compare encodings without storing them."""
    vocabulary = default_word_vocabulary()
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
