"""Corpus jobs over a catalog folder.

Each function takes a Spark session and the folder holding the input tables
and returns the job's result as a DataFrame: one row per document, vector or
piece, with digests in place of bulky outputs. The operators beside this
module return the outputs themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matwise.llm import byte_pairs, language, near_copies, nearest, packing, privacy, quality, shared_phrases, token_files, toxicity
from matwise.llm.storage import new_folder, read_texts, share, written
from matwise.llm.vocabulary import library_encoder, read_definition, text_ids
from matwise.sources.tables import table_path

SEQUENCE_TOKENS = 2048


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and digest both."""
    definition = read_definition("byte_bpe_50k.json")
    docs = read_texts(spark, root)
    both = docs.select("doc_id", byte_pairs.encode_and_decode(docs, F.col("text"), definition).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back, and place every document in the id stream."""
    path = new_folder(spark, "token-files")
    token_files.write(read_texts(spark, root), path, read_definition("word_bpe_49k.json"), end=1)
    # The stored bytes are digested by Spark itself: a second Python function would double the workers an executor holds.
    read = token_files.read(spark, path, serialized=True).select(
        "doc_id", "part", "segment", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return read.join(token_files.segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def cut_pieces(docs: DataFrame, definition: str, end: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents over ``capacity`` are cut; their first piece takes what full pieces leave.
    """
    shared = share(docs.sparkSession, definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), text_ids(encoder, batch["text"], end)):
                cuts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return pack_documents(read_texts(spark, root))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Cut documents into pieces and place each in a sequence of ``SEQUENCE_TOKENS``."""
    pieces = cut_pieces(docs, read_definition("byte_bpe_50k.json"), end=0, capacity=SEQUENCE_TOKENS)
    return packing.pack(written(pieces, "pieces"), SEQUENCE_TOKENS)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and name its group of near-copies."""
    docs = read_texts(spark, root)
    prints = written(docs.select("doc_id", near_copies.fingerprint(docs, F.col("text"), shingle=4).alias("fingerprint")), "fingerprints")
    return near_copies.group_copies(prints, most_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def shared_phrase_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85% of their phrases of four words."""
    return shared_phrases.group_documents(read_texts(spark, root), size=4, percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document, judge it and its host, and say which documents stay."""
    docs = read_texts(spark, root, "source")
    measured = written(docs.select("doc_id", "source", quality.measure(docs, F.col("text")).alias("m")), "measures")
    return quality.judge(measured, "source", "m").select("doc_id", "m.*", "base_failed", "kept")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns labels from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learn languages from three quarters of the documents and predict them for all."""
    docs = read_texts(spark, root, "lang").withColumn("held_out", _held_out(4, 2))
    model = language.train(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language.identify(docs, F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Learn toxicity from four fifths of the labels and score all documents."""
    docs = read_texts(spark, root).withColumn("held_out", _held_out(5, 0))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = toxicity.train(docs.where(~F.col("held_out")), labels.where(~_held_out(5, 0)))
    scored = docs.select("doc_id", "held_out", toxicity.score(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data, and terms that disclose it, in every document."""
    found = privacy.find(read_texts(spark, root))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *[count(kind) for kind in privacy.KINDS],
        F.sha2(privacy.written_spans(base), 256).alias("base_sha256"), privacy.written_spans(F.col("spans")).alias("spans"),
    )


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """The embeddings with ``vector``: every component times ``scale``, rounded down; rows that are not finite go."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = table.where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
    return valid.withColumn("vector", F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))).drop("embedding")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, by inner product of whole-number vectors, for every twentieth vector."""
    vectors = whole_vectors(spark.read.parquet(table_path(root, "embeddings")), 64).select("vec_id", "vector")
    return nearest.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
