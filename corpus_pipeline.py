"""From a table of raw documents to packed training sequences.

Five stages, each a function of (spark, docs, catalog folder). Every stage works
on all that the one before it kept, and its result is written before the next
one starts, so a failed stage can be repeated from there. All stages but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matwise.llm import jobs, language, near_copies, privacy, quality
from matwise.llm.storage import written
from matwise.sources.tables import table_path

#: How far a text's likeliest language must rise from an even guess (0) to certainty (1) for the text to be in it.
LEAST_CERTAINTY = 1 / 3


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that pass the quality rules and whose host does."""
    measured = written(docs.select(F.struct("*").alias("row"), quality.measure(docs, F.col("text")).alias("m")), "measured")
    return quality.judge(measured, "row.source", "m").where("kept").select("row.*")


def drop_unreadable_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are mostly written in one of the corpus's languages.

    Null texts, texts without a letter and texts in which no language stands out by
    ``LEAST_CERTAINTY``, such as encoded data or an even mix of languages, go. Where the corpus has no labels to learn
    languages from, every text with a letter stays.
    """
    model = language.train(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, F.col("text"), model)
    guess = 1 / len(model[0])
    readable = (F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= guess + (1 - guess) * LEAST_CERTAINTY)
    return docs.select(F.struct("*").alias("row"), found.alias("found")).where(readable).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    # Rows get numbers of their own, so one row stays even where documents repeat or lack a doc_id.
    rows = written(
        docs.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_id"),
            near_copies.fingerprint(docs, F.col("text"), shingle=4).alias("fingerprint"),
        ), "fingerprinted",
    )
    grouped = near_copies.group_copies(rows.select("doc_id", "fingerprint"), most_bits=4)
    return rows.join(grouped.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select("row.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts and remove terms that disclose it."""
    return privacy.sanitize(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("language", drop_unreadable_documents),
    ("near-copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the catalog's documents; returns the placed pieces."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
