"""Vectorised work on the words of whole texts.

A batch of texts is cut at single spaces, its distinct words are found, and
per-word results are computed once per distinct word and gathered back for
every occurrence. Natural text repeats its words, so costly per-word functions
run on a small part of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of one slice together hold about this many bytes (a longer text is a slice of its own).
SLICE_BYTES = 1 << 20
#: Distinct words a worker remembers before the ones not seen lately go.
REMEMBERED_WORDS = 200_000
#: Marks that are never merged with a letter before them.
_MARKS = ".,;:!?"

_SPACE_RUN = r" [\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]"
_CUT = re.compile(r" (?=\S)")
#: Further places where no merge crosses: between a letter and a mark, and around a lone line break.
#: In lower case, İ ends in a combining dot, which belongs together with a mark after it.
_INNER_CUT = re.compile(rf"(?<=[^\W\d_İ])(?=[{_MARKS}])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")


def filled(texts: pa.Array) -> pa.Array:
    """Texts as plain strings with null read as empty."""
    return pc.fill_null(texts.cast(pa.string()), "")


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` with a bounded number of bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class WordwiseEncoder:
    """Token ids of whole texts from a function that encodes single words.

    Byte-pair tokenizers never merge across the boundary before a space that a
    visible character follows, nor between a letter and a punctuation mark after
    it. Encoding the pieces between such boundaries (with their leading space)
    gives the ids of the whole text. ``encode_words`` maps pieces to
    little-endian unsigned 32-bit ids.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], folds: bool = False):
        """``folds`` tells that case and the kind of white space make no difference to the ids."""
        self._encode_words = encode_words
        self._folds = folds
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces that are not at hand."""
        found = list(map(self._older.get, pieces))
        new = [p for p, ids in zip(pieces, found) if ids is None]
        # Words joined by a line break are rarely seen again, their parts often.
        joined = {p: parts for p in new if "\n" in p and len(parts := _INNER_CUT.split(p)) > 1}
        told: dict[str, bytes] = {}
        if joined:
            distinct = list({part for parts in joined.values() for part in parts})
            of_part = dict(zip(distinct, self._ids_of(distinct))).__getitem__
            told = {p: b"".join(map(of_part, parts)) for p, parts in joined.items()}
            # A part may be a piece as well.
            new = [p for p in new if p not in joined and p not in self._known]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self._known.update(zip(part, self._encode_words(part)))
        self._known.update((p, ids) for p, ids in zip(pieces, found) if ids is not None)
        return [told[p] if p in told else self._known[p] for p in pieces]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of different pieces; those seen since the last turn stay at hand."""
        found = list(map(self._known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            for i, ids in zip(missing, self._learn([pieces[i] for i in missing])):
                found[i] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and each text's bounds in it (one more than texts)."""
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        if self._folds:
            texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        if pc.any(pc.match_substring_regex(texts, _SPACE_RUN)).as_py():
            pieces = pa.array([_CUT.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            pieces = pc.split_pattern(texts, " ")
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        coded = pieces.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        bounds -= bounds[0]
        codes = coded.indices.to_numpy().astype(np.int64)
        # The first piece of a text has no space before it.
        first, which = np.unique(codes[bounds[:-1]], return_inverse=True)
        codes[bounds[:-1]] = len(coded.dictionary) + which
        words = pa.concat_arrays([pc.binary_join_element_wise(" ", coded.dictionary, ""), coded.dictionary.take(pa.array(first))])
        stems = pc.utf8_rtrim(words, characters=_MARKS)
        marked = pc.not_equal(pc.binary_length(stems), pc.binary_length(words))
        marked = pc.replace_with_mask(marked, marked, pc.match_substring_regex(stems.filter(marked), r"[^\P{L}İ]$"))
        stems = pc.if_else(marked, stems, words)
        cut_off = pc.replace_substring_regex(words.filter(marked), f"(?s)^.*[^{_MARKS}]", "")
        tails = pc.replace_with_mask(pa.repeat("", len(words)), marked, cut_off)
        pieces = pa.concat_arrays([stems, tails]).dictionary_encode()
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._older = {}, self._known
        found = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())  # faster than to_pylist
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        # Each word is its stem's run of ids, then its tail's.
        both = pieces.indices.to_numpy().reshape(2, -1).T
        word_ids = gather(np.frombuffer(b"".join(found), "<u4"), starts[both].ravel(), lengths[both].ravel())
        lengths = lengths[both].sum(axis=1)
        ids = gather(word_ids, (np.cumsum(lengths) - lengths)[codes], lengths[codes])
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return ids, ends[bounds]
