"""Blocked fuzzy suggestions equal a brute-force comparison of all pairs."""

import random

from matwise.operators.suggest import fuzzy_suggestions


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(names, vocabulary, aliases):
    cands = dict(aliases)
    for m in vocabulary:
        cands.setdefault(m, m)
    out = set()
    for n in set(names):
        if len(n) < 4:
            continue
        d = {c: levenshtein(n, c) for c in cands}
        best = min(d.values())
        if best <= 2:
            out |= {(n, c, cands[c], best) for c, v in d.items() if v == best}
    return out


def test_blocking_equals_brute_force(spark):
    rng = random.Random(7)
    vocabulary = ["katoen", "polyester", "viscose", "wol", "elastaan", "leer", "pu", "linnen"]
    aliases = [("cotton", "katoen"), ("lycra", "elastaan"), ("wool", "wol"), ("leer", "leer"), ("velvet", "fluweel")]
    # Made-up misspellings: random edits of dictionary words plus unrelated words.
    words = vocabulary + [a for a, _ in aliases]
    names = []
    for _ in range(300):
        w = list(rng.choice(words))
        for _ in range(rng.randint(0, 3)):
            op, pos = rng.randint(0, 2), rng.randint(0, len(w))
            if op == 0:
                w.insert(pos, rng.choice("aeiklnorstx"))
            elif w and pos < len(w):
                if op == 1:
                    del w[pos]
                else:
                    w[pos] = rng.choice("aeiklnorstx")
        names.append("".join(w))
    names += ["katoenx", "polyesterrrrr", "abcd", "wooll", "velvett", "lycraa"]
    got = fuzzy_suggestions(
        spark.createDataFrame([(n,) for n in names], "name string"),
        spark.createDataFrame([(m,) for m in vocabulary], "material string"),
        spark.createDataFrame(aliases, "alias string, material string"),
    )
    assert {tuple(r) for r in got.collect()} == brute_force(names, vocabulary, aliases)
