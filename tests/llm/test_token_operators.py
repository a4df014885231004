"""Token ids, counts and packing against the tokenizer library itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fuelstar.llm import byte_tokens, packing, token_counts, word_bpe
from fuelstar.llm.storage import in_small_batches

PIECES = ["a", "B", " ", "  ", "\n", "'s", "é", "1", "²", "<|endoftext|>", "\t", "Σ", "İ", "́",
          "!", "　", "\x1c", "ll", "😀", "​", "hello", " world"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    return ["", " ", "trail  ", "<|endoftext", "a" * 3000, *made]


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_byte_ids_and_counts_equal_the_librarys(texts):
    path, tokenizer = byte_tokens.default_vocabulary(), library("byte_bpe_50k.json")
    ids, counts = byte_tokens.segment_ids(path), byte_tokens.segment_counts(path)
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(byte_tokens.packed_ids(ids, text), "<u4").tolist() == expected
        assert token_counts.count_tokens(counts, text) == len(expected)


def test_spliced_chunks_count_as_the_whole_text(texts):
    encoding = byte_tokens.load_encoding(byte_tokens.default_vocabulary())
    for text in [" ".join(texts[5:400]), "a" * 3000 + " b c" * 50, *texts[5:300]]:
        whole = len(encoding.encode(text, allowed_special="all"))
        assert token_counts.count_in_chunks(encoding, text, chunk=50, overlap=4) == whole


def test_word_ids_and_decoding_equal_the_librarys(texts):
    bpe, tokenizer = word_bpe.load_vocabulary(word_bpe.default_word_vocabulary()), \
        library("word_bpe_49k.json")
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text).tolist() == expected
        decoded = bpe.decode(pa.array([expected], pa.list_(pa.int32())))
        assert decoded.to_pylist() == [tokenizer.decode(expected, skip_special_tokens=False)]


def test_long_words_encode_as_the_librarys():
    bpe, tokenizer = word_bpe.load_vocabulary(word_bpe.default_word_vocabulary()), \
        library("word_bpe_49k.json")
    rng = random.Random(3)
    for letters in ("etaoinshr", "a", "aé", "ab"):
        word = "".join(rng.choice(letters) for _ in range(20_000))
        assert bpe.encode(word).tolist() == tokenizer.encode(word, add_special_tokens=False).ids
        assert word not in bpe.segments and word not in bpe.words


def test_decoding_leaves_out_null_and_unknown_ids():
    bpe = word_bpe.load_vocabulary(word_bpe.default_word_vocabulary())
    ids = [None, [], [5, None, 10**7, 5], [5]]
    nothing, empty, twice, once = bpe.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert nothing == empty == "" and twice == f"{once} {once}"


def test_packing_places_every_id_once(spark):
    docs = [(i, "word " * (i * 37 % 4000), 0) for i in range(300)] + [(1, None, 0), (None, "x", 0)]
    packed = packing.pack_documents(
        spark.createDataFrame(docs, "doc_id long, text string, length int").repartition(5),
        byte_tokens.default_vocabulary()).toPandas()
    firsts = packed[packed["start"] == 0]
    assert len(firsts) == len(docs) and packed["length"].sum() == firsts["doc_tokens"].sum()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert (sequence["offset"] == ends - sequence["length"]).all() and ends.max() <= 2048
    assert packed["length"].sum() / (2048 * packed["sequence_id"].nunique()) > 0.95


def test_packed_pieces_hold_the_token_ids(spark):
    texts = {1: "One short text.", 2: "tokens of a long text " * 1000, 3: ""}
    packed = packing.pack_documents(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
        byte_tokens.default_vocabulary()).toPandas().sort_values("start")
    known = byte_tokens.segment_ids(byte_tokens.default_vocabulary())
    for doc_id, text in texts.items():
        ids = b"".join(packed.loc[packed["doc_id"] == doc_id, "ids"])
        assert ids == byte_tokens.packed_ids(known, text) + byte_tokens.packed([1])


def test_short_documents_fill_their_sequences(spark):
    docs = spark.createDataFrame([(i, "word" + " word" * 15) for i in range(2000)],
                                 "doc_id long, text string").repartition(3)
    packed = packing.pack_documents(docs, byte_tokens.default_vocabulary()).toPandas()
    assert set(packed["length"]) == {17} and len(packed) == 2000
    assert 17 * 2000 / (2048 * packed["sequence_id"].nunique()) > 0.95
    for _, sequence in packed.groupby("sequence_id"):
        assert sorted(sequence["offset"]) == list(range(0, 17 * len(sequence), 17))


def test_large_batches_are_worked_on_in_small_ones():
    batch = pa.record_batch({"doc_id": range(1200)})
    small = list(in_small_batches([batch, batch.slice(0, 0)]))
    assert [b.num_rows for b in small] == [500, 500, 200]
    assert pa.Table.from_batches(small) == pa.Table.from_batches([batch])


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, byte_tokens.default_vocabulary()).count() == 0


def test_token_queries_keep_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b")], "doc_id long, text string")
    counts = token_counts.token_counts(docs, byte_tokens.default_vocabulary()).collect()
    assert sorted(r.n_tokens for r in counts) == [0, 0, 2]
    vocabulary = word_bpe.default_word_vocabulary()
    apart = word_bpe.decode_ids(word_bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(apart) == 3
    assert apart == word_bpe.encode_and_decode(docs, vocabulary).collect()
