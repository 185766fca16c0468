"""Keeping a stored Report B current when articles, weights or compositions change.

Each article has a record of all that the report takes from the article tables. The records of
two versions tell which articles changed. Only their sales are read and reported again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matwise.functions.joins import lookup
from matwise.operators.reports import weight_column
from matwise.operators.sales import ARTICLE_ATTRIBUTES
from matwise.plans.pipeline import DeclarationPipeline
from matwise.sources.parts import PartTable

KEYS = ["article_id"]


def article_records(p: DeclarationPipeline) -> DataFrame:
    """``article_id`` and ``record``, a hash of its attributes as often as they occur, its weights and its composition text."""
    hashed = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")
    parts = [
        p.inputs.articles.groupBy("article_id").agg(F.concat(hashed(*ARTICLE_ATTRIBUTES), F.lit("x"), F.count("*")).alias("part")),
        p.weights.groupBy("article_id").agg(hashed(F.lit("weight"), weight_column(p.settings)).alias("part")),
        p.article_materials.select("article_id", F.xxhash64(F.lit("text"), "composition_text").cast("string").alias("part")),
    ]
    named = [rows.select("article_id", F.struct(F.lit(n).alias("n"), "part").alias("part")) for n, rows in enumerate(parts)]
    together = named[0].unionByName(named[1]).unionByName(named[2])
    return together.groupBy("article_id").agg(F.to_json(F.array_sort(F.collect_list("part"))).alias("record"))


def changed_articles(before: DeclarationPipeline, after: DeclarationPipeline) -> DataFrame:
    """Ids of articles that are new, gone, or report differently."""
    old, new = article_records(before), article_records(after).withColumnRenamed("record", "current")
    return old.join(new, "article_id", "full").where(~F.col("record").eqNullSafe(F.col("current"))).select("article_id")


def refresh_report(stored: PartTable, before: DeclarationPipeline, after: DeclarationPipeline, changed_path: str) -> DataFrame:
    """Bring the stored Report B of ``before`` to what ``after`` reports; returns the table read back.

    The changed articles are written to ``changed_path``, a new folder, and stay there for review.
    A second run replaces the same articles by the same rows.
    """
    spark = stored.spark
    changed_articles(before, after).write.parquet(changed_path)
    changed = spark.read.parquet(changed_path)
    if not changed.isEmpty():
        sales = after.inputs.daily_sales.join(lookup(changed), "article_id", "left_semi")
        stored.replace(changed, after.with_sales(sales).report_b)
    return stored.read()
