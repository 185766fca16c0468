"""Material shares of articles whose composition nobody could read, with their uncertainty.

An article without a readable composition is expected to resemble the readable articles with the
same main material text, or else those of its category, or else all. Every such group
has the mean and the variance of each material's share among its readable articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.functions.text import normalize_material_name
from matwise.operators.composition import resolve_aliases
from matwise.operators.learn import holdout

#: Evidence from the most telling to the least; articles without any fall back on the group of all.
EVIDENCE = ("main_material", "mcc_3_name")
#: Shares are raised to this power before they are scaled to 1. Above 1, it favours the likelier materials,
#: which lies closer to most single articles.
EMPHASIS = 1.5
#: Standard deviations on either side of a 90% range. A normal distribution needs 1.645; a few heavy articles
#: dominate these totals, and with that value only 84% of hidden totals lay inside.
NINETY_PERCENT = 1.8


def article_evidence(articles: DataFrame, materials: DataFrame, aliases: DataFrame) -> DataFrame:
    """``article_id``, its main material text as a resolved name, and its category."""
    categories = articles.groupBy("article_id").agg(F.min("mcc_3_name").alias("mcc_3_name"))
    named = materials.where("main_material_text IS NOT NULL").select("article_id", normalize_material_name(F.col("main_material_text")).alias("name"))
    main = resolve_aliases(named, aliases).select("article_id", F.col("resolved").alias("main_material"))
    return categories.join(main, "article_id", "left")


def known_shares(parsed: DataFrame) -> DataFrame:
    """``article_id``, ``Material`` and ``share``: each material's part of an article's percents. Texts totalling 0 have none."""
    total = F.aggregate("components", F.lit(0).cast("double"), lambda s, c: s + c["pct"])
    parts = parsed.withColumn("total", total).where("total > 0").select("article_id", "total", F.inline("components"))
    return parts.groupBy("article_id", F.col("material").alias("Material")).agg(F.sum(F.col("pct") / F.col("total")).alias("share"))


def learn_groups(evidence: DataFrame, shares: DataFrame) -> dict[str, DataFrame]:
    """For each kind of evidence, ``group``, its number of articles ``n``, and the ``materials`` with mean and variance.

    A variance is that of one more article of the group, so it counts the mean's own error and is never 0 for
    a material that only some articles hold.
    """
    known = shares.join(evidence, "article_id").select("*", F.lit("all").alias("everything"))
    sizes_of = lambda kind: known.groupBy(F.col(kind).alias("group")).agg(F.countDistinct("article_id").alias("n"))
    tables = {}
    for kind in (*EVIDENCE, "everything"):
        sums = known.where(F.col(kind).isNotNull()).groupBy(F.col(kind).alias("group"), "Material").agg(F.sum("share").alias("s"), F.sum(F.col("share") * F.col("share")).alias("q"))
        mean = F.col("s") / F.col("n")
        moments = F.struct("Material", mean.alias("mean"), F.greatest(F.col("q") / F.col("n") - mean * mean, F.lit(0.0)).alias("variance"))
        tables[kind] = sums.join(sizes_of(kind), "group").groupBy("group", "n").agg(F.collect_list(moments).alias("materials"))
    return tables


def expected_materials(evidence: DataFrame, groups: dict[str, DataFrame]) -> DataFrame:
    """``article_id``, the ``kind`` and ``group`` it belongs to, and the group's ``n`` and ``materials``."""
    found = evidence.select("*", F.lit("all").alias("everything"))
    for kind, table in groups.items():
        entry = table.select(F.col("group").alias(kind), F.struct(F.lit(kind).alias("kind"), "group", "n", "materials").alias(f"of_{kind}"))
        # Articles without this evidence take no part in its join, where they would share one key.
        has = found.where(F.col(kind).isNotNull()).join(entry, kind, "left")
        found = has.unionByName(found.where(F.col(kind).isNull()), allowMissingColumns=True)
    return found.select("article_id", F.coalesce(*[f"of_{kind}" for kind in groups]).alias("g")).where("g IS NOT NULL").select("article_id", "g.*")


def estimated_shares(expected: DataFrame) -> DataFrame:
    """``article_id``, ``Material`` and ``share``; an article's shares total 1."""
    weight = lambda m: F.pow(m["mean"], F.lit(EMPHASIS))
    total = F.aggregate("materials", F.lit(0.0), lambda s, m: s + weight(m))
    each = expected.withColumn("total", total).select("article_id", "total", F.explode("materials").alias("m"))
    return each.select("article_id", F.col("m.Material").alias("Material"), (weight(F.col("m")) / F.col("total")).alias("share")).where("share > 0")


def total_ranges(weights: DataFrame, expected: DataFrame) -> DataFrame:
    """``Material``, ``low_kg`` and ``high_kg``: 90% ranges for the total over articles of known gross ``kg``.

    Articles vary independently around their group's mean. The error of the mean itself is
    common to all articles of the group. Totals cannot leave what the articles weigh.
    """
    rows = weights.join(expected, "article_id")
    groups = rows.groupBy("kind", "group", "n").agg(
        F.sum("kg").alias("kg"), F.sum(F.col("kg") * F.col("kg")).alias("squares"), F.sum(F.least("kg", F.lit(0.0))).alias("least"),
        F.sum(F.greatest("kg", F.lit(0.0))).alias("most"), F.first("materials").alias("materials"),
    )
    spread = F.col("variance") * (F.col("squares") + F.col("kg") * F.col("kg") / F.col("n"))
    sums = groups.select("*", F.inline("materials")).groupBy("Material").agg(
        F.sum(F.col("mean") * F.col("kg")).alias("middle"), F.sqrt(F.sum(spread)).alias("deviation"), F.sum("least").alias("least"), F.sum("most").alias("most")
    )
    reach = NINETY_PERCENT * F.col("deviation")
    return sums.select("Material", F.greatest("least", F.col("middle") - reach).alias("low_kg"), F.least("most", F.col("middle") + reach).alias("high_kg"))


def evaluate_shares(evidence: DataFrame, shares: DataFrame, hidden: Column | None = None) -> tuple[float, float]:
    """Mean absolute difference of estimated and known shares per hidden article, and that of category means."""
    hidden = holdout(F.col("article_id")) if hidden is None else hidden
    groups, tried = learn_groups(evidence, shares.where(~hidden)), evidence.where(hidden).join(shares.select("article_id").distinct(), "article_id", "left_semi")

    def error(estimates: DataFrame) -> float:
        both = estimates.withColumn("d", F.col("share")).unionByName(shares.where(hidden).withColumn("d", -F.col("share"))).groupBy("article_id", "Material").agg(F.abs(F.sum("d")).alias("d"))
        return both.groupBy("article_id").agg(F.sum("d").alias("d")).agg(F.avg("d")).first()[0]

    category = {kind: groups[kind] for kind in ("mcc_3_name", "everything")}
    means = expected_materials(tried, category).select("article_id", F.inline("materials")).select("article_id", "Material", F.col("mean").alias("share"))
    return error(estimated_shares(expected_materials(tried, groups))), error(means)
