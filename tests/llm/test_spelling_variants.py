"""Spelling variants against a brute-force comparison of all words."""

import random
from collections import Counter

import numpy as np

from fuelstar.llm import spelling_variants as spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: Counter) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found, forms = {}, {}
    for word, n in words.items():
        others = [o for o in words if near(word, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        found[word] = [forms[word], None, n, len(others), words.get(forms[word])]
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        found[word][1] = root
    return {word: tuple(values) for word, values in found.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    # Made-up words with mistakes; rows of equal letters, accents and very long words too.
    counts = Counter({"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 700, "çãoção": 5,
                      "çâoção": 24, "kurz": 50, "seldom": 4, "x" * 3000: 5, "x" * 2999 + "y": 30})
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(6, 8)))
        counts[word] += rng.choice((5, 30, 200))
    rows = [(word, n) for word, n in counts.items()] + [(None, 9)]
    words = spark.createDataFrame(rows, "word string, n int").selectExpr(
        "word", "n AS near", "explode(sequence(1, n)) AS i")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
             for r in spelling.spelling_variants(words).collect()}
    assert found == expected(counts)
    assert found["aaaaaa"][:2] == ("aaaaaaa", "aaaaaaaaa")


def test_words_are_maximal_runs(spark):
    docs = spark.createDataFrame([(1, "ÉCOLEs ab_Zürich×x 12abcdefg"), (2, None), (3, "")],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in spelling.word_runs(docs).collect()] == [
        (1, "Écoles"), (1, "zürich×x"), (1, "abcdefg")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_a_full_filter_still_lets_every_word_pass(monkeypatch):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", 1)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    known = spelling.WordFilter({6: 600})
    hashed = spelling._Words(words)
    np.bitwise_or.at(known.lanes, known.blocks(hashed.hashes, hashed.lengths).astype(int),
                     spelling._bits(hashed.hashes))
    assert len(known.passes(hashed.hashes, hashed.lengths)) == 600
