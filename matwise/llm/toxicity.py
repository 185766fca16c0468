"""Toxic documents by a subsequence-kernel support vector machine.

Two words are alike if they share many three-letter subsequences; letters that
lie between weaken a match without breaking it, so an insult is still found with
letters inserted or another ending. Neighbouring words of one or two letters are
also read as one, so it is found with spaces between its letters. The machine learns from documents labelled
as a whole: it takes the most suspicious word of each toxic document as the
reason for its label, learns to tell those from the words of clean documents,
and picks the reasons anew with what it has learned.

The kernel is approximated from landmark words (Nyström). Its weights on the
landmarks then fold into one weight per subsequence, so a word is scored by
adding the weights of its own subsequences. A document is as toxic as its worst
word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.llm.storage import share
from matwise.llm.words import filled, slices

#: A letter between two letters of a subsequence multiplies its weight by this.
GAP_WEIGHT = 0.5
#: a to z, and symbols that letters of other scripts share by their code; neighbours in an alphabet differ.
LETTERS = 64
#: Words of up to so many letters are also joined with their neighbours of that kind.
SHORT_WORDS = (1, 2)
#: Longer words are scored in overlapping windows of this many letters.
WINDOW = 16
#: At most this many toxic and as many clean labelled documents are drawn for training.
DOCUMENTS_PER_LABEL = 1500
LANDMARKS = 96
ROUNDS = 3


@lru_cache(maxsize=None)
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Letter places of all three-letter subsequences, and their weights (of length 1 as a vector)."""
    places = np.array(list(combinations(range(length), 3)), np.int64).reshape(-1, 3)
    weights = GAP_WEIGHT ** (places[:, 2] - places[:, 0] - 2.0)
    return places, weights / np.sqrt((weights**2).sum()) if len(weights) else weights


class _Symbols(dict[int, int]):
    """The symbol of each letter by its code; every symbol fits one byte."""

    def __missing__(self, code: int) -> int:
        self[code] = code if ord("a") <= code <= ord("z") else ord("a") + 26 + code % (LETTERS - 26)
        return self[code]


_SYMBOLS = _Symbols()


def _join_short(owner: np.ndarray, numbers: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The same with every run of short words added as a word of its own."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))[numbers]
    known, owners, added = {w: i for i, w in enumerate(words)}, [], []
    for most in SHORT_WORDS:
        short = lengths <= most
        starts = np.flatnonzero(np.concatenate([[True], (short[1:] != short[:-1]) | (owner[1:] != owner[:-1])])[: len(short)])
        ends = np.append(starts[1:], len(short))[: len(starts)]
        runs = short[starts] & (ends - starts > 1)
        for a, b in zip(starts[runs].tolist(), ends[runs].tolist()):
            owners.append(owner[a])
            added.append(known.setdefault(b"".join([words[k] for k in numbers[a:b]]), len(known)))
    return np.append(owner, np.array(owners, np.int64)), np.append(numbers, np.array(added, np.int64)), list(known)


def words_of(texts: pa.Array, joined: bool = True) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each text's words as numbers (owner and number of every word), and the distinct words as plain letters.

    Letters are in lower case without accents, those outside a to z have symbols
    above ``z``, and other characters are left out. With ``joined``, runs of short
    words follow as words of their own.
    """
    split = pc.utf8_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_normalize(pc.utf8_lower(coded.dictionary), "NFKD"), r"\P{L}", "")
    folded = plain.dictionary_encode()
    words = folded.dictionary.cast(pa.binary()).to_pylist()
    for i in np.flatnonzero(pc.match_substring_regex(folded.dictionary, "[^a-z]").to_numpy(zero_copy_only=False)):
        words[i] = folded.dictionary[i].as_py().translate(_SYMBOLS).encode("latin-1")
    # Different words may have the same symbols.
    places = {w: i for i, w in enumerate(dict.fromkeys(words))}
    place = np.array([places[w] for w in words], np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    numbers = place[folded.indices.to_numpy()[coded.indices.to_numpy()]]
    return _join_short(owner, numbers, list(places)) if joined else (owner, numbers, list(places))


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words, and their letters, for windows of one length at a time."""
    windows = [(i, w[a : a + WINDOW]) for i, w in enumerate(words) for a in range(0, max(1, len(w) - WINDOW // 2), WINDOW // 2)]
    lengths = np.fromiter((len(w) for _, w in windows), np.int64, len(windows))
    for length in range(3, WINDOW + 1):
        own = np.flatnonzero(lengths == length)
        for at in range(0, len(own), 1 << 16):
            some = own[at : at + (1 << 16)]
            letters = np.frombuffer(b"".join(windows[i][1] for i in some), np.uint8).reshape(len(some), length).T.astype(np.int64) - ord("a")
            yield np.array([windows[i][0] for i in some], np.int64), np.ascontiguousarray(letters)


def features(words: list[bytes]) -> np.ndarray:
    """Weights of all subsequences for a few words; kernel values are their inner products."""
    table = np.zeros((len(words), LETTERS**3), np.float32)
    for which, letters in _by_length(words):
        for (i, j, k), weight in zip(*_subsequences(len(letters))):
            np.add.at(table, (which, (letters[i] * LETTERS + letters[j]) * LETTERS + letters[k]), weight)
    return table


def _likeness(words: list[bytes], landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of words with landmarks, given as one column of weights each."""
    table = np.zeros((len(words), landmarks.shape[1]), np.float32)
    for which, letters in _by_length(words):
        value = np.zeros((len(which), landmarks.shape[1]), np.float32)
        for (i, j, k), weight in zip(*_subsequences(len(letters))):
            value += np.float32(weight) * landmarks[(letters[i] * LETTERS + letters[j]) * LETTERS + letters[k]]
        np.add.at(table, which, value)
    return table


@dataclass
class Model:
    """One weight per subsequence, and the line from a worst word's score to log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """The machine's value of each word; words under three letters have 0."""
        best = np.zeros(len(words))
        for which, letters in _by_length(words):
            value = np.zeros(len(which))
            for (i, j, k), weight in zip(*_subsequences(len(letters))):
                value += weight * self.weights[(letters[i] * LETTERS + letters[j]) * LETTERS + letters[k]]
            np.maximum.at(best, which, value)
        return best

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of being toxic."""
        owner, numbers, words = words_of(texts)
        worst = np.zeros(len(texts))
        np.maximum.at(worst, owner, self.score_words(words)[numbers])
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _separate(kernel: np.ndarray, signs: np.ndarray, steps: int = 600) -> np.ndarray:
    """A linear machine with squared hinge loss on Nyström features; both classes weigh the same."""
    cost = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    v, speed = np.zeros(kernel.shape[1]), np.zeros(kernel.shape[1])
    for _ in range(steps):
        short = np.maximum(0, 1 - signs * (kernel @ v))
        speed = 0.9 * speed - 0.3 * (1e-4 * v - kernel.T @ (cost * signs * short))
        v = v + speed
    return v


def _worst_words(held: np.ndarray, suspicion: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have words, and the number of the most suspicious word of each."""
    order = np.lexsort((suspicion[held[1]], held[0]))
    last = np.flatnonzero(np.diff(held[0][order], append=-1))
    return held[0][order][last], held[1][order][last]


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Learn from whole texts and their labels (0 or 1). Without both labels, nothing is toxic."""
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(LETTERS**3), 0.0, -30.0 if not toxic.any() else 30.0)
    # Reasons are sought among the words as written; joined ones are only scored.
    owner, numbers, words = words_of(pa.array(texts, pa.string()), joined=False)
    held = np.unique(np.stack([owner, numbers]), axis=1)
    in_toxic = np.bincount(held[1][toxic[held[0]] == 1], minlength=len(words))
    in_clean = np.bincount(held[1][toxic[held[0]] == 0], minlength=len(words))
    usable = np.array([len(w) >= 3 for w in words])
    # How far a word's share of toxic documents lies over that of clean ones, in standard errors.
    a, b, total = (toxic == 1).sum(), (toxic == 0).sum(), in_toxic + in_clean
    spread = np.sqrt((total + 1) / (a + b) * (1 / a + 1 / b))
    suspicion = np.where(usable, (in_toxic / a - in_clean / b) / spread, -np.inf)

    rng = np.random.default_rng(3)
    clean_words = rng.permutation(np.flatnonzero(usable & (in_clean > 0)))
    marks = np.concatenate([np.argsort(-suspicion, kind="stable")[: LANDMARKS // 2], clean_words[: LANDMARKS // 2]])
    landmarks = features([words[i] for i in marks])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    columns = np.ascontiguousarray(landmarks.T)
    to_features = lambda chosen: np.concatenate([_likeness([words[i] for i in chosen[at : at + 500]], columns) for at in range(0, len(chosen), 500)]) @ root

    hard = clean_words[:4000]
    least = 4.0
    for _ in range(ROUNDS):
        # The reason of each toxic document: its most suspicious word, if any stands out.
        of, reason = _worst_words(held, suspicion)
        reasons = reason[(toxic[of] == 1) & (suspicion[reason] > least)]
        if not len(reasons):
            reasons = reason[toxic[of] == 1]
        chosen = np.concatenate([reasons, hard])
        signs = np.concatenate([np.ones(len(reasons)), -np.ones(len(hard))])
        distinct, which = np.unique(chosen, return_inverse=True)
        v = _separate(to_features(distinct)[which], signs)
        model = Model(landmarks.T @ (root @ v), 1.0, 0.0)
        suspicion, least = np.where(usable, model.score_words(words), -np.inf), 0.3
        # Next time, also tell apart the clean documents' words that look worst.
        of, reason = _worst_words(held, suspicion)
        hard = np.unique(np.concatenate([hard, reason[toxic[of] == 0]]))

    worst = np.zeros(len(texts))
    np.maximum.at(worst, held[0], np.maximum(suspicion[held[1]], 0))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * worst + offset, -30, 30)))
        x, weight = np.stack([worst, np.ones_like(worst)]), p * (1 - p) + 1e-6
        change = np.linalg.solve((x * weight) @ x.T + 1e-2 * np.eye(2), x @ (toxic - p) - 1e-2 * np.array([slope, offset]))
        slope, offset = slope + np.clip(change[0], -5, 5), offset + np.clip(change[1], -5, 5)
    return Model(model.weights, float(slope), float(offset))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``doc_id``, ``text`` and the labels' ``doc_id``, ``toxic``; null labels teach nothing.

    The sample takes the documents whose ids hash lowest, as many of each label.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    drawn = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(DOCUMENTS_PER_LABEL) for t in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").toArrow().to_pylist()
    rows = sorted((r["doc_id"], r["toxic"], r["text"] or "") for r in rows)
    return fit([r[2] for r in rows], np.array([r[1] for r in rows], np.int64))


def score(df: DataFrame, text: Column, model: Model) -> Column:
    """The probability (0 to 1) that a whole text is toxic; null counts as empty."""
    shared = share(df.sparkSession, model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.empty(0), *[shared.value.score(t) for t in slices(filled(batch))]]))

    return scores(text)
