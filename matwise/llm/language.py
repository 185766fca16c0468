"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards, labels every byte with
language probabilities, and a document's probabilities are the mean over all its
bytes. A word has the same labels wherever it stands, so each distinct word of a
batch is read once and weighted by how often each document holds it. Words
longer than ``WORD_BYTES``, and texts without spaces, are read in parts.
Training is backpropagation through time in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matwise.llm.storage import share
from matwise.llm.words import filled, slices

WORD_BYTES = 24
HIDDEN = 12
#: At most this many labelled documents of each language are drawn for training.
DOCUMENTS_PER_LANGUAGE = 150
#: Words drawn from them for training, in all.
TRAINING_WORDS = 40_000
#: Fewer words are taught several times an epoch, up to this many in all; a small vocabulary would teach next to nothing.
LEAST_TAUGHT = 20_000
EPOCHS = 6
BATCH = 256
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(w: Weights, side: str, codes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Hidden states (steps x words x units) of one direction, and what backpropagation needs."""
    steps, n = codes.shape
    h, states, kept = np.zeros((n, HIDDEN), np.float32), np.empty((steps, n, HIDDEN), np.float32), []
    for t in range(steps):
        x = w[side + "x"][codes[t]]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + h @ w[side + "g"])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = np.tanh(x[:, 2 * HIDDEN :] + (r * h) @ w[side + "c"])
        kept.append((h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states, kept


def _unread(w: Weights, grad: Weights, side: str, codes: np.ndarray, kept: list[tuple[np.ndarray, ...]], above: np.ndarray) -> None:
    """Add one direction's gradients, last step first."""
    dh = np.zeros_like(above[0])
    for t in range(len(codes) - 1, -1, -1):
        h, z, r, c = kept[t]
        dh = dh + above[t]
        dc = dh * z * (1 - c * c)
        drh = dc @ w[side + "c"].T
        dg = np.concatenate([dh * (c - h) * z * (1 - z), drh * h * r * (1 - r)], axis=1)
        grad[side + "c"] += (r * h).T @ dc
        grad[side + "g"] += h.T @ dg
        np.add.at(grad[side + "x"], codes[t], np.concatenate([dg, dc], axis=1))
        dh = dh * (1 - z) + drh * r + dg @ w[side + "g"].T


def label_bytes(w: Weights, codes: np.ndarray) -> np.ndarray:
    """Language probabilities (steps x words x languages) of words of equal length."""
    ahead, back = _read(w, "a", codes)[0], _read(w, "b", codes[::-1])[0][::-1]
    scores = ahead @ w["ao"] + back @ w["bo"] + w["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def _gradients(w: Weights, codes: np.ndarray, labels: np.ndarray) -> Weights:
    ahead, kept_a = _read(w, "a", codes)
    back, kept_b = _read(w, "b", codes[::-1])
    scores = ahead @ w["ao"] + back[::-1] @ w["bo"] + w["bias"]
    d = np.exp(scores - scores.max(axis=2, keepdims=True))
    d /= d.sum(axis=2, keepdims=True)
    d[:, np.arange(len(labels)), labels] -= 1
    d /= d.shape[0] * d.shape[1]
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["ao"], grad["bo"], grad["bias"] = np.einsum("tnh,tnk->hk", ahead, d), np.einsum("tnh,tnk->hk", back[::-1], d), d.sum(axis=(0, 1))
    _unread(w, grad, "a", codes, kept_a, d @ w["ao"].T)
    _unread(w, grad, "b", codes[::-1], kept_b, (d @ w["bo"].T)[::-1])
    return grad


def fit(words: list[bytes], labels: np.ndarray, languages: int, seed: int = 7) -> Weights:
    """Train on words (up to ``WORD_BYTES`` bytes, none empty) with the language number of each."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    w = {"bias": np.zeros(languages, np.float32)}
    for side in "ab":
        w |= {side + "x": draw(256, 3 * HIDDEN), side + "g": draw(HIDDEN, 2 * HIDDEN), side + "c": draw(HIDDEN, HIDDEN), side + "o": draw(HIDDEN, languages)}
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).extend([i] * max(1, LEAST_TAUGHT // len(words)))
    for epoch in range(EPOCHS):
        batches = [b[at : at + BATCH] for group in by_length.values() for b in [rng.permutation(group)] for at in range(0, len(b), BATCH)]
        for k in rng.permutation(len(batches)):
            batch = batches[k]
            codes = np.frombuffer(b"".join(words[i] for i in batch), np.uint8).reshape(len(batch), -1).T
            step += 1
            for name, g in _gradients(w, codes, labels[batch]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                rate = 0.01 * (1 - epoch / EPOCHS) * len(batch) / BATCH
                w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return w


def split_words(text: bytes) -> list[bytes]:
    """A text's words with a space before each, in parts of up to ``WORD_BYTES`` bytes."""
    return [part[at : at + WORD_BYTES] for word in text.split() for part in [b" " + word] for at in range(0, len(part), WORD_BYTES)]


def train(docs: DataFrame, lang: str = "lang") -> tuple[list[str], Weights]:
    """The languages and weights learned from ``doc_id``, ``text`` and a label column.

    Rows without a label or text teach nothing. The sample takes the documents
    whose ids hash lowest, as many of each language. Without any labelled
    document there are no languages.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    drawn = labelled.select("doc_id", F.col(lang).alias("lang")).withColumn("place", F.row_number().over(order))
    drawn = drawn.where(F.col("place") <= DOCUMENTS_PER_LANGUAGE).select("doc_id").distinct()
    rows = labelled.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", F.col(lang).alias("lang")).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    rng, words, labels = np.random.default_rng(7), [], []
    for number, language in enumerate(languages):
        own = sorted({w for r in rows if r["lang"] == language for w in split_words(r["text"].encode())})
        own = [own[i] for i in rng.permutation(len(own))[: TRAINING_WORDS // len(languages)]]
        words += own
        labels += [number] * len(own)
    return languages, fit(words, np.array(labels, np.int64), len(languages)) if words else {}


def _document_probabilities(w: Weights, languages: int, texts: pa.Array) -> np.ndarray:
    words = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    coded = words.flatten().dictionary_encode()
    parts = [split_words(word) for word in coded.dictionary.cast(pa.binary()).to_pylist()]
    word_of = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    flat = [p for word in parts for p in word]
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    sums = np.zeros((len(parts), languages))
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for at in range(0, len(own), 8192):
            some = own[at : at + 8192]
            codes = np.frombuffer(b"".join(flat[i] for i in some), np.uint8).reshape(len(some), -1).T
            np.add.at(sums, word_of[some], label_bytes(w, codes).sum(axis=0))
    codes = coded.indices.to_numpy()
    total = np.stack([np.bincount(owner, weights=sums[codes, k], minlength=len(texts)) for k in range(languages)], axis=1)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def identify(df: DataFrame, text: Column, model: tuple[list[str], Weights]) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of whole texts, as one struct.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text where the model knows no language. Equal scores go to the language first
    in the alphabet.
    """
    shared = share(df.sparkSession, model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, w = shared.value
        for batch in batches:
            names, scores = [], []
            for texts in slices(filled(batch)):
                lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                if not languages:
                    lettered[:] = False
                p = _document_probabilities(w, len(languages), texts) if lettered.any() else np.zeros((len(texts), 1))
                names += [languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(axis=1), lettered)]
                scores += np.where(lettered, p.max(axis=1), 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return identified(text)
