"""Random samples of declared articles that extrapolate to the declared totals.

Priority sampling: every article gets the priority kg / u, with u uniform between 0
and 1, and the ``size`` highest are drawn. A drawn article stands for its own weight
or for the highest priority left out, whichever is more. These estimates are unbiased
for every group of articles, and exact for articles too heavy to be left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def declared_articles(report: DataFrame) -> DataFrame:
    """Articles of Report B with a positive total, and that total in kilograms.

    The report's weights are whole hundredths and summed as such, so the total does not depend on row order.
    """
    hundredths = F.round(F.col("Total_Weight") * 100.0).cast("decimal(38,0)")
    totals = report.groupBy("article_id").agg((F.sum(hundredths).cast("double") / 100.0).alias("declared_kg"))
    return totals.where("declared_kg > 0")


def draw_sample(population: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Exactly ``size`` different articles (all, if there are fewer) with the weight each stands for.

    ``u`` comes from a hash of seed and article, so the same rows give the same sample in any order.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), "article_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    ranked = population.withColumn("_priority", F.col("declared_kg") / uniform)
    order = [F.col("_priority").desc(), F.col("article_id")]
    highest = ranked.orderBy(*order).limit(size + 1)  # the one beyond the sample sets the threshold
    everyone = Window.partitionBy()
    return (
        highest.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
        .withColumn("_threshold", F.when(F.count("*").over(everyone) > size, F.min("_priority").over(everyone)))
        .where(F.col("_rank") <= size)
        .select("article_id", "declared_kg", F.greatest("declared_kg", "_threshold").alias("estimate_kg"))
    )
