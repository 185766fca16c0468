"""Groups of documents with shared phrases against a comparison of all pairs."""

import random

import pytest

from matwise.llm import shared_phrases


def grouped_plainly(rows, size, percent):
    """Smallest number reached by links, from every pair of sets of word tuples."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    least = {i: i for i in sets}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return {(i, len(s), least[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent, seed", [(2, 70, 1), (4, 85, 2), (1, 60, 3)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, size, percent, seed):
    """Chains of ever more edited copies, a passage in every third text, copies, and texts of a few words."""
    for name, value in [("SAMPLED", 2), ("OFTEN", 2)]:
        monkeypatch.setattr(shared_phrases, name, value)
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(300)}"
    passage, texts = [word() for _ in range(25)], []
    for start in range(12):
        text = [word() for _ in range(rng.choice([3, 8, 30, 60]))]
        for _ in range(12):
            texts.append(" ".join(text + (passage if start % 3 == 0 else [])))
            for _ in range(rng.randrange(1 + len(text) // 20, 3 + len(text) // 15)):
                text[rng.randrange(len(text))] = word()
    texts += texts[::9] + [" ".join(passage)] * 3 + ["", None, " \t", "one", "ONE", "one two", "é É"]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    found = shared_phrases.group_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    got = [tuple(r) for r in found.collect()]
    want = grouped_plainly(rows, size, percent)
    assert len(got) == len(rows) and set(got) == want
    assert len({c for _, _, c in want}) < len(rows) - 30


def test_rows_without_a_number_and_repeated_rows(spark):
    rows = [(5, "a b c d e f", 1), (5, "a b c d e f", 1), (None, "A b c  d e f", 2), (None, "x y z", 3), (None, None, 4), (7, "x", 5)]
    found = shared_phrases.group_documents(spark.createDataFrame(rows, "doc_id long, text string, set long"))
    got = sorted([tuple(r) for r in found.collect()], key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (None, 0, None), (7, 1, 7)], key=str)
    assert shared_phrases.group_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def join_rows(plan):
    """Rows that each join of an executed plan gave."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return join_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return join_rows(plan.plan())
    own = [plan.metrics().apply("numOutputRows").value()] if "Join" in kind else []
    return own + [n for i in range(plan.children().size()) for n in join_rows(plan.children().apply(i))]


def test_joins_do_not_grow_with_the_square_of_a_group_of_near_copies(spark, monkeypatch):
    """A made-up text of 150 words and 239 copies with up to 29 words replaced, most of them too many for a link."""
    monkeypatch.setattr(shared_phrases, "SAMPLED", 1)
    joined, write = [0], shared_phrases.written

    def counted(df, name):
        df.collect()
        joined.extend(join_rows(df._jdf.queryExecution().executedPlan()))
        return write(df, name)

    monkeypatch.setattr(shared_phrases, "written", counted)
    rng, texts = random.Random(5), []
    for i in range(240):
        text = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(150), i % 30):
            text[k] = f"own{i}x{k}"
        texts.append((i, " ".join(text)))
    found = shared_phrases.group_documents(spark.createDataFrame(texts, "doc_id long, text string"), 1, 85)
    assert {tuple(r) for r in found.collect()} == grouped_plainly(texts, 1, 85)
    assert max(joined) < 240 * 30
