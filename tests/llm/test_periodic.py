"""Periodic runs against a plain search of every period."""

import random

from matwise.llm import periodic


def every_run(words):
    """Runs by trying every period on every stretch."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            stretch = words[start : i + q]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if i > start and len(stretch) >= max(6, 4 * q) and not smaller:
                found.append((start, i + q, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = 1 + rng.randrange(1 + (len(words) - start) // 3)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        if rng.random() < 0.3:
            words += [b"x"] + words[:20] * 5 + words[:9]
        assert periodic.find_runs(words) == every_run(words), words


def test_long_texts_of_one_word_and_of_one_phrase():
    assert periodic.find_runs([b"a"] * 30_000) == [(0, 30_000, 1)]
    phrase = [b"%d" % i for i in range(700)]
    assert periodic.find_runs([b"x"] + phrase * 20 + [b"y"]) == [(1, 14_001, 700)]


def test_documents_with_odd_rows(spark):
    rows = [(1, "a  b\ta b a b\na b c", "x"), (2, None, "x"), (3, "", "x"), (None, "é é é é é é", None), (1, "one two", "x"), (4, "a a a a a", "x")]
    found = periodic.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert got == sorted([
        (1, [(0, 8, 2)], "a b c"), (2, [], ""), (3, [], ""), (None, [(0, 6, 1)], "é"), (1, [], "one two"), (4, [], "a a a a a"),
    ], key=str)
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
