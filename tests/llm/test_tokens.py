"""Byte-pair coding, token files and packing, held against the tokenizers library."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matwise.llm import byte_pairs, jobs, packing, token_files
from matwise.llm.vocabulary import library_encoder, read_definition, text_ids

# Made up for the test: odd spaces, special tokens, accents, long runs and no text at all.
TEXTS = [
    None, "", " ", "a  b   c\n\n d", "  lead", "trail  ", "it's <|endoftext|> we'll<|endoftext|>. ok", "naïve — “q” 12,345.67!?", "BİLGİ. xİ, İ\nİ;; İ",
    "日本語 テスト", "a" * 3000 + " " + "😀" * 50, "é́ É İΣ ΑΣ.", "\t \n x", "The cat sat.\nThe Cat, sat!", "The cat sat.\nThe Cat, sat!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def library_ids(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(read_definition(name)).encode(text or "", add_special_tokens=False).ids


def test_byte_pairs_match_the_library_and_come_back(docs):
    definition = read_definition("byte_bpe_50k.json")
    encoded = docs.select("text", byte_pairs.encode(docs, F.col("text"), definition).alias("ids"))
    for row in encoded.withColumn("back", byte_pairs.decode(encoded, F.col("ids"), definition)).collect():
        assert row.ids == library_ids("byte_bpe_50k.json", row.text)
        assert row.back == (row.text or "")
    both = docs.select("text", byte_pairs.encode_and_decode(docs, F.col("text"), definition).alias("both"))
    for row in both.collect():
        assert row.both.ids == library_ids("byte_bpe_50k.json", row.text)
        assert row.both.decoded == (row.text or "")


def test_token_files_keep_ids_and_open_single_documents(spark, docs, tmp_path):
    path = str(tmp_path / "store")
    token_files.write(docs, path, read_definition("word_bpe_49k.json"), end=1)
    stored = {r.doc_id: r.ids for r in token_files.read(spark, path).collect()}
    assert stored == {(i if i != 4 else None): library_ids("word_bpe_49k.json", t) + [1] for i, t in enumerate(TEXTS)}
    for r in token_files.read(spark, path, serialized=True).collect():
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in stored[r.doc_id])
    assert [(r.doc_id, r.ids) for r in token_files.read(spark, path, doc_ids=[7]).collect()] == [(7, stored[7])]
    token_files.write(docs.limit(0), path + "-empty", read_definition("word_bpe_49k.json"), end=1)
    assert token_files.read(spark, path + "-empty").count() == 0


def brute_force_sequences(lengths, capacity):
    """The fewest sequences for a handful of pieces."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= lengths[i]:
                place(i + 1, rooms[:k] + [room - lengths[i]] + rooms[k + 1 :])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_hold_every_piece_in_the_fewest_sequences():
    rng = np.random.default_rng(5)
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(0, 9)).tolist()
        plan = packing.plan(dict(Counter(lengths)), 20)
        held = Counter(n for p in plan for n in p.lengths * p.times)
        assert held == Counter(lengths) and all(sum(p.lengths) <= 20 for p in plan)
        assert sum(p.times for p in plan) == brute_force_sequences(sorted(lengths, reverse=True), 20)


def test_packed_documents_leave_no_gaps(docs):
    pieces = jobs.pack_documents(docs).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for held in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [at for at, _ in sorted(held)] == ends[:-1] and ends[-1] <= jobs.SEQUENCE_TOKENS
    for i, text in enumerate(TEXTS):
        ids = np.array([*library_ids("byte_bpe_50k.json", text), 0], "<u4")
        own = sorted((p.piece, p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == (i if i != 4 else None))
        assert sum(p[2] for p in own) == len(ids)
        assert all(zlib.crc32(ids[a : a + n]) == crc for _, a, n, crc in own)
    assert jobs.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_any_letter_get_the_ids_of_the_library(name):
    from tokenizers import Tokenizer

    letters = [chr(c) for c in range(0x41, 0x600) if chr(c).isalpha()]
    text = " ".join(w for c in letters for w in (c, "St" + c, c + "en", f"{c}.\nThe{c}", f"{c}9{c}!"))
    texts = [text, "one\ntwo one two\none", "two.\nOne two.", *letters]
    encoder = library_encoder(read_definition(name))
    expected = [e.ids + [7] for e in Tokenizer.from_str(read_definition(name)).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # words seen for the first time, then known ones
        assert [ids.tolist() for ids in text_ids(encoder, pa.array(texts), 7)] == expected
