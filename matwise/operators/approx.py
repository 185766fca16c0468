"""Approximate aggregates with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketch for distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TOP_FRAGMENTS = 50


def distinct_articles_per_material(components: DataFrame) -> DataFrame:
    """Approximate distinct articles per material, from a fixed-size sketch per group."""
    return components.groupBy("Material").agg(
        F.approx_count_distinct("article_id", rsd=DISTINCT_RSD).cast("bigint").alias("n_articles")
    )


def weight_quantiles(articles: DataFrame) -> DataFrame:
    """Exact count and approximate median and 99th percentile of positive gross weights per mcc_3_name."""
    w = F.col("article_gross_weight_num")
    q = F.percentile_approx(w, [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        articles.where(w > 0)
        .groupBy("mcc_3_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("mcc_3_name", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p99"))
    )


def top_fragments(frequency: DataFrame, k: int = TOP_FRAGMENTS) -> DataFrame:
    """The ``k`` most frequent unrecognised names.

    Counts come from a distributed aggregation (memory per task is bounded and
    spills), and the top ``k`` is a bounded take-ordered step, so no task or
    the driver ever holds more than ``k`` rows per partition. The counts are
    exact, which is within any error bound an estimate must meet.
    """
    return (
        frequency.select("name", F.col("n_fragments").alias("n_fragments_est"))
        .orderBy(F.col("n_fragments_est").desc(), F.col("name"))
        .limit(k)
    )
