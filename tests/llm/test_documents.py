"""Document rules, languages, toxicity, personal data and near-copies on small made-up rows."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matwise.llm import language, near_copies, privacy, quality, toxicity

# Made up for the test.
TEXTS = [None, "", " \n\t", "one two\none two\n\none two", "a b c d e f g h " * 3 + "end #$", "é ü x", "word " * 500, "x" * 5000]


def measures(text):
    text = text or ""
    words, seen, dup = re.findall("[^\x20\x09-\x0d]+", text), set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            dup += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in docs.select("text", quality.measure(docs, F.col("text")).alias("m")).collect():
        assert tuple(row.m) == measures(row.text)


@pytest.mark.parametrize("listed_bytes", [quality.LISTED_BYTES, 0])
def test_a_bad_host_loses_its_documents_and_a_small_one_does_not(spark, monkeypatch, listed_bytes):
    monkeypatch.setattr(quality, "LISTED_BYTES", listed_bytes)
    good = "a b c d e f g h i j k l m n o p q r s t u v"
    rows = [("bad", "few words")] * 95 + [("bad", good)] * 5 + [("fine", good)] * 100 + [("small", "few words"), ("small", good), (None, good)]
    rows += [(f"other{i}", good) for i in range(20)]
    docs = spark.createDataFrame(rows, "source string, text string")
    measured = docs.withColumn("m", quality.measure(docs, F.col("text")))
    judged = quality.judge(measured, "source", "m")
    assert judged.count() == len(rows) and judged.columns == [*measured.columns, "base_failed", "kept"]
    kept = Counter(r.source for r in judged.where("kept").collect())
    assert kept["bad"] == 0 and kept["fine"] == 100 and kept["small"] == 1 and kept[None] == 1


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    parts = {"xx": ["tha", "ing", "er", "sh"], "yy": ["ção", "lho", "que", "em"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(40))
    docs = spark.createDataFrame([(i, text(l), l) for i in range(30) for l in parts], "doc_id long, text string, lang string")
    model = language.train(docs)
    new = spark.createDataFrame([("xx", text("xx")), ("yy", text("yy")), ("und", None), ("und", "12 !"), ("und", "")], "lang string, text string")
    found = new.select("lang", language.identify(new, F.col("text"), model).alias("f")).collect()
    assert [r.f.lang_pred for r in found] == [r.lang for r in found] and all(0 <= r.f.score <= 1 for r in found)
    nothing = language.train(docs.limit(0))
    assert {r.f.lang_pred for r in new.select(language.identify(new, F.col("text"), nothing).alias("f")).collect()} == {"und"}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "plain words", None), (2, "слова", None), (3, "12 !", None), (4, None, None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unreadable_documents(spark, docs, "")
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"plain words", "слова", "no id"}


def test_insults_with_inserted_letters_are_toxic():
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(["an", "the", "ou", "re", "ti", "sh"], 3))
    clean = [" ".join(word() for _ in range(30)) for _ in range(120)]
    toxic = [t + " " + i for t, i in zip(clean[:60], ["blockhead", "dimwit"] * 30)]
    model = toxicity.fit(toxic + clean[60:], np.array([1] * 60 + [0] * 60))
    scores = model.score(pa.array([clean[0], "", clean[1] + " blockxhead", clean[2] + " DIM.WITS", "so an the"]))
    assert (scores >= 0.5).tolist() == [False, False, True, True, False]
    assert (toxicity.fit(clean, np.zeros(120, int)).score(pa.array(clean)) < 0.5).all()


def test_insults_with_spaces_or_in_other_scripts_are_toxic():
    # Made up for the test.
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(["an", "the", "ou", "re", "ti", "sh", "на", "сто", "ре"], 3))
    clean = [" ".join([word() for _ in range(30)] + ["is", "it", "a", "b"]) for _ in range(120)]
    toxic = [t + " " + i for t, i in zip(clean[:60], ["dimwit", "балбес"] * 30)]
    model = toxicity.fit(toxic + clean[60:], np.array([1] * 60 + [0] * 60))
    scores = model.score(pa.array([clean[0] + " d i m w i t", "so di mw it", clean[1] + " б а л б е с", "the балбес", clean[2], "the сторена", "i o u a b", "", "a"]))
    assert (scores >= 0.5).tolist() == [True] * 4 + [False] * 5


def test_personal_data_is_found_and_masked(spark):
    rows = [(1, "mail a@b.c_d@e.f é 12.34.56.78 or 999.1.1.1", "s"), (2, "4111 1111 1111 1111, +31 (0)20-1234567", None), (3, None, None), (None, "9" * 20000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    spans = {r.doc_id: r.s for r in privacy.find(docs).select("row.doc_id", privacy.written_spans(F.col("spans")).alias("s")).collect()}
    assert spans == {1: "email:5:10,email:10:16,ip:19:30", 2: "card:0:19,phone:21:38", 3: "", None: ""}
    clean = {r.doc_id: r.text for r in privacy.sanitize(docs).collect()}
    assert clean[1] == "mail [email][email] é [ip] or 999.1.1.1" and clean[2] == "[card], [phone]" and clean[3] is None


def test_a_name_that_recurs_beside_one_address_is_removed(spark):
    rows = [(i, f"w{c}aa Zelda mail z@x.org or{c}on call") for i, c in enumerate("abcde")] + [(9, "the mail is by Zelda now")]
    rows += [(20 + i, "plain mail text") for i in range(20)]
    clean = {r.doc_id: r.text for r in privacy.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[9] == "the mail is by  now" and clean[20] == "plain mail text"


def test_a_name_in_two_documents_of_its_owner_is_removed_and_words_of_copies_are_not(spark):
    # Made up for the test, addresses too.
    rng = np.random.default_rng(5)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))
    rows = [(i, text(20)) for i in range(100)]
    rows += [(200 + i, f"Zelda {text(12)} zelda.k@x.org {text(9)}") for i in range(2)]
    copied = f"{text(15)} harmless {text(15)} other@x.org"
    rows += [(300 + i, f"{copied} {text(1)}") for i in range(4)]
    clean = {r.doc_id: r.text for r in privacy.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zelda" not in clean[i] and "[email]" in clean[i] and len(clean[i].split()) == 22 for i in (200, 201))
    assert all(clean[300 + i] == rows[102 + i][1].replace("other@x.org", "[email]") for i in range(4)) and clean[0] == rows[0][1]


def test_any_four_positions_include_a_listed_combination():
    listed = near_copies.listed_positions(4)
    assert len(listed) == 20 and all(any(set(t) <= set(four) for t in listed) for four in combinations(range(8), 4))


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 12).astype(np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))) for _ in range(400)]
    prints = np.array([base[i % 12] ^ f for i, f in enumerate(flips)], np.uint64)
    group = np.arange(400)
    while True:
        least = np.array([group[np.bitwise_count(prints ^ p) <= 4].min() for p in prints])
        if (least == group).all():
            break
        group = least
    table = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "doc_id long, fingerprint long")
    assert [r.component_id for r in near_copies.group_copies(table, 4).orderBy("doc_id").collect()] == group.tolist()
    assert near_copies.group_copies(table.limit(0), 4).count() == 0


@pytest.mark.parametrize("text, same", [("A b C d e", "a B c\td\n e"), ("one", "ONE"), ("", " \n")])
def test_case_and_white_space_leave_fingerprints_alone(text, same):
    assert near_copies.simhash(text, 4) == near_copies.simhash(same, 4)
