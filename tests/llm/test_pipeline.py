"""The stages from raw documents to packed sequences, each and as a whole."""

import random
import string

import corpus_pipeline
from conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string"

# Made up for the test: words of two invented languages.
VOCABULARY = {
    "aa": "the river runs along old stone walls where people often meet after work and talk about weather or their children while evening light fades".split(),
    "bb": "przez cały dzień słońce świeciło nad łąką gdzie dzieci bawiły się wesoło aż do późnego wieczora kiedy wszyscy wrócili zmęczeni ale szczęśliwi".split(),
}


def text(lang, seed, words=60):
    return " ".join(random.Random(seed).choices(VOCABULARY[lang], k=words))


def documents(count=40):
    return [(i, text("ab"[i % 2] * 2, i), "ab"[i % 2] * 2, f"host{i % 3}") for i in range(count)]


def kept_ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(5)
    known = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang", "source")
    # Made up for the test: encoded data, no text, no letter.
    encoded = [" ".join("".join(rng.choices(signs, k=30)) for _ in range(20)) for signs in ("0123456789abcdef", string.ascii_letters, string.printable[:90])]
    odd = [(-1 - i, t, None, None) for i, t in enumerate([*encoded, None, "12 34 !"])]
    kept = corpus_pipeline.drop_unreadable_documents(spark, known.union(spark.createDataFrame(odd, SCHEMA)), "")
    assert kept.columns == known.columns
    ids = set(kept_ids(kept))
    assert min(ids) >= 0
    # One short text of near-words and a licence line is in no language.
    assert len(ids) >= 0.998 * known.where("text RLIKE '[a-z]'").count()


def test_poor_documents_go(spark):
    rows = documents() + [(100, "too short", "aa", "host0"), (101, "the same words come again and again " * 20, "aa", "host1"), (102, None, None, None)]
    assert kept_ids(corpus_pipeline.drop_poor_documents(spark, spark.createDataFrame(rows, SCHEMA), "")) == list(range(40))


def test_one_document_of_each_group_of_copies_stays(spark):
    rows = documents(6) + [(10 + i, text("aa", 0), "aa", "host1") for i in range(5)] + [(None, text("bb", 1), "bb", None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 6 and set(texts) == {r[1] for r in rows}


def test_whole_run_packs_what_the_stages_keep(spark, tmp_path):
    rows = documents() + [(100, "too short", "aa", "host0"), (101, text("aa", 0), "aa", "host1"), (102, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {p.doc_id for p in packed}
    assert ids <= {*range(40), 101} and len(ids) == 40 and len(ids & {0, 101}) == 1
    used = {}
    for piece in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == used.get(piece.sequence_id, 0)
        used[piece.sequence_id] = piece.offset + piece.length
    assert max(used.values()) <= 2048
