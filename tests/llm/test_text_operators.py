"""Chat format, near copies, entities and toxicity over small made-up rows."""

import random
import re

import pytest

from fuelstar.llm import chat, near_duplicates, personal_data, secrets, toxicity


def test_chat_texts_with_control_strings_read_back(spark):
    # Invented turns; some hold the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|><\\|im_sep|> <"), (1, 1, "user", None),
             (1, 2, "assistant", "|im_start|>ok"), (2, None, None, ""), (1, 2, "assistant", "b")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df).withColumn("read", chat.read_turns(chat.F.col("formatted")))
    read = {r.conv_id: r for r in out.collect()}
    assert [(t.role, t.text) for t in read[1].read] == [
        ("user", turns[0][3]), ("user", ""), ("assistant", "b"), ("assistant", "|im_start|>ok")]
    assert [(t.role, t.text) for t in read[2].read] == [("", "")]
    assert read[1].formatted.count("<|im_start|>") == 2
    assert [s.text for s in read[1].segments if s.learned] == ["b", "|im_start|>ok"]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])  # groups of one and of many blocks
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    docs = []
    for _ in range(12):
        words = [rng.choice("abcdefghij") + str(rng.randint(0, 50)) for _ in range(90)]
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "Edited"
            docs.append((len(docs) * 7 % 1000 + 5, " ".join(copy)))
    docs += [(2, "One two"), (3, "one\ttwo "), (4, None), (1, " "), (1001, "x " * 9000)]
    sets = {i: near_duplicates.shingle_set(text or "") for i, text in docs}
    plain = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
             for i, w in ((i, re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split())
                          for i, t in docs)}
    root = {i: i for i in plain}
    for _ in plain:
        for a, s in plain.items():
            for b, t in plain.items():
                if s and 100 * len(s & t) >= 75 * len(s | t):
                    root[a] = root[b] = min(root[a], root[b])
        if _ > 110:
            break
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("band", chat.F.lit(1))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(df).collect()}
    assert {i: r.component_id for i, r in found.items()} == root
    assert all(found[i].n_shingles == len(s) == len(sets[i]) for i, s in plain.items())
    kept = near_duplicates.without_near_duplicates(df)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert kept.columns == df.columns


# Invented addresses and numbers.
PRIVATE = ("x@y.zu_v@w.q a@b 1.2.3.4.5.6.7.8 999.1.1.1 +1 (222) 333-4444, 4111 1111 1111 1111. "
           "😀 c.d+e@f.g-h.i. 12345678901 aa@@b.c")


def test_personal_data_spans(spark):
    docs = spark.createDataFrame([(1, PRIVATE), (2, None), (3, "1 " * 20000 + "a" * 20000)],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    texts = [PRIVATE[int(s.split(":")[1]):int(s.split(":")[2])] for s in found[1].spans.split(",")]
    assert {"x@y.zu", "w.q"} & set(texts) == {"x@y.zu"} and "c.d+e@f.g-h.i" in texts
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (3, 2, 1, 1)
    assert found[2].spans == found[3].spans == ""
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert "4111" not in redacted[1] and "[CARD]" in redacted[1] and redacted[2] is None


def test_personal_data_of_a_rare_form_in_a_large_table(spark):
    # Invented addresses.
    docs = spark.range(60_000).selectExpr(
        "id as doc_id",
        "if(id = 777, 'call jane [at] example.org', 'a' || id || '@example.com') as text")
    found = personal_data.find_personal_data(docs).where("doc_id = 777").first()
    assert found.spans == "email:5:26"


def test_personal_data_in_loose_formats(spark):
    # Invented addresses and numbers; the long ones are no card numbers.
    plain = [(i, f"lorem a{i}@example.com ipsum +1 (222) 555-{1000 + i} dolor") for i in range(60)]
    junk = [(100 + i, f"lorem {5000677111630122 + 10 * i} ipsum") for i in range(40)]
    loose = [(200, "call 555-123-4567"), (201, "jane [at] example.org"), (202, "lorem a@b")]
    docs = spark.createDataFrame(plain + junk + loose, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert found[200] == "phone:5:17" and found[201] == "email:0:21"
    assert sum(found[i] == "" for i, _ in junk) >= 30


def test_weak_secrets_need_company(spark):
    # Invented credentials.
    key = "abcDEF123456789012345678"
    docs = spark.createDataFrame([(1, f"user=bob {key} api_key: 'abcdefgh1'"), (2, key), (3, None),
                                  (4, "user=bob" + " " * 500 + key)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert found == {1: "identifier:0:8,key:9:33,assign:34:53", 2: "", 3: "", 4: ""}


def test_weak_secrets_beside_strict_ones(spark):
    # Invented credentials.
    docs = spark.createDataFrame(
        [(1, "user=bob password=hunter2hunter2"), (2, "http://db.example token = " + "0a" * 20),
         (3, "user=bob " + "0a" * 20)], "doc_id long, text string")
    found = {r.doc_id: r.spans.split(",")[0] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: "identifier:0:8", 2: "endpoint:0:17", 3: "identifier:0:8"}


def test_weak_secrets_beside_long_ones(spark):
    # Invented credentials; the gap between the parts counts, not their length.
    key, url = "aB1" * 300, "http://db.example/" + "x" * 700
    docs = spark.createDataFrame(
        [(1, f"{key} user=bob"), (2, f"{url} user=bob"), (3, f"user=bob {url}"),
         (4, "user=bob" + " " * 200 + key), (5, "user=bob" + " " * 201 + key)],
        "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert found == {1: "key:0:900,identifier:901:909", 2: "endpoint:0:718,identifier:719:727",
                     3: "identifier:0:8,endpoint:9:727", 4: "identifier:0:8,key:208:1108", 5: ""}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(800):
        words = [rng.choice("lorem ipsum dolor amet tempor magna".split()) for _ in range(40)]
        toxic = int(i % 5 == 0)
        if toxic:  # "blarg" stands for an insult in this test
            words[rng.randrange(40)] = rng.choice(["blarg", "bl4rg", "BLАRG!"])
        rows.append((i, " ".join(words), toxic))
    df = spark.createDataFrame([*rows, (900, None, 0)], "doc_id long, text string, toxic int")
    found = toxicity.score_documents(df.drop("toxic"), df.select("doc_id", "toxic")).collect()
    labels = {i: toxic for i, _, toxic in rows} | {900: 0}
    held_out = [r for r in found if r.held_out]
    assert len(held_out) > 100 and all(r.predicted == labels[r.doc_id] for r in held_out)
    assert toxicity.without_toxic(df, df).count() == len([t for t in labels.values() if not t])


def test_one_hit_condemns_only_a_short_text():
    # "blarg" stands for an insult in this test
    score = toxicity.scorer({" blarg ": 9.0}, set())
    clean = "lorem ipsum dolor amet " * 1000
    assert score("lorem blarg ipsum") >= toxicity.TOXIC_FROM > score(clean + "blarg")
    assert score(clean + "blarg " * 40) >= toxicity.TOXIC_FROM


def test_toxicity_excuses_phrases_of_clean_documents(spark):
    # "blarg" stands for an insult in this test, which "blarg valve" is not.
    rows = [("amet blarg " + "lorem" * (i % 3), 1) for i in range(200)] \
        + [(f"fit a Blarg, valve {i}", 0) for i in range(6)] + [("dolor sit amet", 0)] * 600
    lexicon, exceptions = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert " blarg valve " in exceptions and " blarg " not in exceptions
    score = toxicity.scorer(lexicon, exceptions)
    assert score("the blarg valve") == 0 < toxicity.TOXIC_FROM <= score("the blarg valve, blarg")
