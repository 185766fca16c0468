"""Compressed files of token ids with direct access to single documents.

Each document's ids (little-endian unsigned 32-bit) are one zstandard frame,
compressed with a dictionary that all frames share: short documents compress
well and still open on their own. A store is a folder of two Parquet tables.

``dictionary``: ``sha256`` and ``content`` of the shared dictionary.

``segments``, in ascending document order: ``part`` and ``segment`` (place in
the order), ``first_id`` and ``last_id``, ``dictionary_sha256``, ``n_tokens``, the
index ``doc_ids``, ``token_counts``, ``frame_ends``, and the joined ``frames``.

Parquet keeps the store in any place that Spark writes, and its statistics on
``first_id`` and ``last_id`` leave a reader of few documents few segments to open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matwise.llm.storage import share
from matwise.llm.vocabulary import library_encoder, text_ids

#: The dictionary is trained on this many documents; it changes the size of the files, never their content.
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_BYTES = 64 << 10
#: A segment ends once it holds this many documents or compressed bytes.
SEGMENT_DOCUMENTS = 512
SEGMENT_BYTES = 1 << 20

_SEGMENTS = (
    "part int, segment int, first_id bigint, last_id bigint, dictionary_sha256 string, n_tokens bigint, "
    "doc_ids array<bigint>, token_counts array<bigint>, frame_ends array<bigint>, frames binary"
)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for serialized id arrays; the samples' own bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b"\0")


def write(docs: DataFrame, path: str, definition: str, end: int) -> None:
    """Encode ``doc_id`` and ``text`` of every document into a new store at ``path``.

    ``end`` closes each document. Null texts count as empty. Rows without a
    ``doc_id`` come first, rows that repeat one stay side by side, and other
    columns are ignored. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    # Hashes choose the sample, so that only its own texts leave their tasks. Rows that tie are equal.
    chance = F.xxhash64("doc_id", "text")
    lowest = docs.select(chance.alias("chance")).orderBy("chance").limit(DICTIONARY_DOCUMENTS).agg(F.max("chance")).first()[0]
    sample = docs.where(chance <= F.lit(lowest)).limit(DICTIONARY_DOCUMENTS).select("text").toArrow()["text"]
    encoder = library_encoder(definition)
    content = train_dictionary([ids.tobytes() for part in sample.chunks for ids in text_ids(encoder, part, end)])
    sha256 = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(sha256, content)], "sha256 string, content binary").write.parquet(f"{path}/dictionary")
    shared = share(spark, (definition, content))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, content = shared.value
        own, part, number = library_encoder(definition), TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content))
        ids: list[int | None] = []
        counts: list[int] = []
        frames: list[bytes] = []

        def segment() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = {
                "part": part, "segment": number, "first_id": min(known, default=None), "last_id": max(known, default=None),
                "dictionary_sha256": sha256, "n_tokens": sum(counts), "doc_ids": ids, "token_counts": counts,
                "frame_ends": np.cumsum([len(f) for f in frames]), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), text_ids(own, batch["text"], end)):
                ids.append(doc_id)
                counts.append(len(tokens))
                frames.append(press.compress(tokens.tobytes()))
                size += len(frames[-1])
                if len(ids) >= SEGMENT_DOCUMENTS or size >= SEGMENT_BYTES:
                    yield segment()
                    number, size, ids, counts, frames = number + 1, 0, [], [], []
        if ids:
            yield segment()

    numbers = pa.list_(pa.int64())
    schema = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
         ("dictionary_sha256", pa.string()), ("n_tokens", pa.int64()), ("doc_ids", numbers),
         ("token_counts", numbers), ("frame_ends", numbers), ("frames", pa.binary())]
    )
    # The second key spreads a doc_id that many rows share.
    ordered = docs.withColumn("spread", F.xxhash64("text")).repartitionByRange("doc_id", "spread")
    ordered = ordered.sortWithinPartitions("doc_id", "spread").select("doc_id", "text")
    ordered.mapInArrow(segments, _SEGMENTS).write.option("compression", "none").parquet(f"{path}/segments")


def read(spark: SparkSession, path: str, doc_ids: list[int] | None = None, serialized: bool = False) -> DataFrame:
    """The stored documents: ``doc_id``, ``part``, ``segment``, ``before`` (ids before it in its segment) and ``ids``.

    ``ids`` is an array, or with ``serialized`` the stored bytes (little-endian
    unsigned 32-bit ids). With ``doc_ids``, only segments that may hold them are read and only their
    own frames are decompressed. A store read with another dictionary than it
    was written with fails.
    """
    told = spark.read.parquet(f"{path}/dictionary").first()
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    if doc_ids is not None:
        within = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in doc_ids]
        segments = segments.where(reduce(or_, within, F.lit(False)))
    shared = share(spark, bytes(told["content"]))
    sha256, wanted = told["sha256"], None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hashlib.sha256(shared.value).hexdigest() != sha256:
            raise ValueError("the stored dictionary is damaged")
        open_frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value)).decompress
        for batch in batches:
            for row in range(len(batch)):
                s = {k: batch[k][row] for k in batch.schema.names}
                if s["dictionary_sha256"].as_py() != sha256:
                    raise ValueError("a segment was written with another dictionary")
                counts, ends = s["token_counts"].values.to_numpy(), s["frame_ends"].values.to_numpy()
                frames, before = memoryview(s["frames"].as_buffer()), np.cumsum(counts) - counts
                names = s["doc_ids"].as_py()
                kept = [i for i, name in enumerate(names) if wanted is None or name in wanted]
                stored = [open_frame(frames[ends[i - 1] if i else 0 : ends[i]]) for i in kept]
                if serialized:
                    ids = pa.array(stored, pa.binary())
                else:
                    bounds = np.cumsum([0, *(len(x) // 4 for x in stored)])
                    ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(stored), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in kept], pa.int64()), pa.array([s["part"].as_py()] * len(kept), pa.int32()),
                     pa.array([s["segment"].as_py()] * len(kept), pa.int32()), pa.array(before[kept], pa.int64()), ids],
                    ["doc_id", "part", "segment", "before", "ids"],
                )

    kind = "binary" if serialized else "array<int>"
    return segments.mapInArrow(documents, f"doc_id bigint, part int, segment int, before bigint, ids {kind}")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``segment`` and ``segment_start``: the ids stored before each segment.

    Sums per part come first, so the one ordered task sees a row per file.
    """
    told = spark.read.parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = told.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return told.join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("segment_start")
    )
