"""Token ids of texts under a byte-level BPE vocabulary.

Words repeat, so ids are remembered per space-delimited segment: a space
between two other non-blank characters always starts a new word of the
vocabulary's split pattern, and no merge crosses a word. Texts in which a
space touches other white space are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import tiktoken

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Frequent segments come early, so a full memory is kept as it is.
REMEMBERED_SEGMENTS = 600_000
# Texts without spaces are single segments, which would fill the memory and never return.
LONGEST_REMEMBERED = 64
_BLANK_AFTER_SPACE = re.compile(r" (?=\s)")


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a tokenizer file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def packed(ids: list[int]) -> bytes:
    """Little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class SegmentIds(dict):
    """Little-endian 32-bit ids of `` segment``, encoded at the first look-up."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, segment: str) -> bytes:
        ids = packed(self.encoding.encode_ordinary(" " + segment))
        if len(self) < REMEMBERED_SEGMENTS and len(segment) <= LONGEST_REMEMBERED:
            self[segment] = ids
        return ids


class SegmentCounts(dict):
    """Number of tokens of `` segment``."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, segment: str) -> int:
        count = len(self.encoding.encode_ordinary(" " + segment))
        if len(self) < REMEMBERED_SEGMENTS and len(segment) <= LONGEST_REMEMBERED:
            self[segment] = count
        return count


@lru_cache(maxsize=4)
def segment_ids(path: str) -> SegmentIds:
    """Shared by all tasks of one Python worker."""
    return SegmentIds(load_encoding(path))


@lru_cache(maxsize=4)
def segment_counts(path: str) -> SegmentCounts:
    """Shared by all tasks of one Python worker."""
    return SegmentCounts(load_encoding(path))


def splits_at_spaces(encoding: tiktoken.Encoding, text: str) -> bool:
    """Whether the ids of ``text`` are those of its space-delimited segments in a row."""
    return not (text[0] == " " or text[-1] == " " or _BLANK_AFTER_SPACE.search(text)
                or any(token in text for token in encoding.special_tokens_set))


def packed_ids(known: SegmentIds, text: str) -> bytes:
    """Little-endian 32-bit ids of a whole text; special strings get their own id."""
    if not text:
        return b""
    encoding = known.encoding
    if not splits_at_spaces(encoding, text):
        return packed(encoding.encode(text, allowed_special="all"))
    first, *others = text.split(" ")
    head = packed(encoding.encode_ordinary(first))
    return head + b"".join(map(known.__getitem__, others))
