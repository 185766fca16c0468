"""Learned estimates for articles the rules cannot declare.

* :func:`predict_main_material`: the main material of articles whose composition
  text recognises nothing. The model is a back-off table learned from the
  articles whose composition *is* recognised: the most frequent main material
  among training articles sharing the same main material text, else the same
  first other material text, else the same mcc_2_name, else overall.
* :func:`impute_weights`: a gross weight for articles whose weight is missing,
  non-positive or above the cap: the median weight of the article's narrowest
  category that has training articles.

Training and prediction are grouped aggregations and joins on the group keys;
no group's rows are ever collected. Held-out evaluations compare each model
with a simple baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5
QUANTILE_ACCURACY = 10_000


def holdout(col: Column) -> Column:
    """A fixed pseudo-random fifth of the keys (by hash of the key)."""
    return F.pmod(F.xxhash64(col), F.lit(HOLDOUT_BUCKETS)) == 0


def _join_level(targets: DataFrame, table: DataFrame, keys: list[str], i: int) -> DataFrame:
    """Attach one back-off level's estimate (null keys match null keys)."""
    if not keys:
        # The overall estimate is a single row.
        return targets.join(F.broadcast(table), how="left")
    renamed = table.select(*[F.col(k).alias(f"_l{i}_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    cond = None
    for k in keys:
        c = targets[k].eqNullSafe(renamed[f"_l{i}_{k}"])
        cond = c if cond is None else cond & c
    return targets.join(renamed, cond, "left").drop(*[f"_l{i}_{k}" for k in keys])


# -- main material ---------------------------------------------------------------------

MATERIAL_LEVELS: list[list[str]] = [["main_material_text"], ["first_other_material"], ["mcc_2_name"], []]


def main_material_labels(materials_parsed: DataFrame) -> DataFrame:
    """Per article with recognised components: the material of the largest percent, ties to the first."""
    best = F.array_max(
        F.transform("components", lambda c: F.struct(c["pct"].alias("p"), (-c["pos"]).alias("q"), c["material"].alias("m")))
    )
    return materials_parsed.where(F.size("components") > 0).select("article_id", best["m"].alias("label"))


def material_features(articles: DataFrame, materials: DataFrame) -> DataFrame:
    """One row per article of the master: category and its main and first other material texts."""
    cats = articles.groupBy("article_id").agg(F.min("mcc_2_name").alias("mcc_2_name"))
    m = materials.select(
        "article_id",
        "main_material_text",
        F.try_element_at(F.col("other_material_field"), F.lit(1)).alias("first_other_material"),
    )
    return cats.join(m, "article_id", "left")


def fit_majority_levels(train: DataFrame) -> list[DataFrame]:
    """Per back-off level: each group's most frequent label and its share."""
    tables = []
    for i, keys in enumerate(MATERIAL_LEVELS):
        rows = train
        if keys:
            rows = rows.where(F.col(keys[0]).isNotNull())
        counts = rows.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("_c"))
        group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
        best = (
            counts.withColumn("_total", F.sum("_c").over(group))
            .withColumn("_r", F.row_number().over(group.orderBy(F.col("_c").desc(), F.col("label"))))
            .where(F.col("_r") == 1)
            .select(*keys, F.col("label").alias(f"_p{i}"), (F.col("_c") / F.col("_total")).alias(f"_s{i}"))
        )
        tables.append(best)
    return tables


def apply_majority_levels(targets: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Adds ``material`` and ``confidence`` from the first level whose group is known."""
    t = targets
    for i, (keys, table) in enumerate(zip(MATERIAL_LEVELS, tables)):
        t = _join_level(t, table, keys, i)
    n = len(MATERIAL_LEVELS)
    return t.withColumn("material", F.coalesce(*[F.col(f"_p{i}") for i in range(n)])).withColumn(
        "confidence",
        F.coalesce(*[F.when(F.col(f"_p{i}").isNotNull(), F.col(f"_s{i}")) for i in range(n)]).cast("double"),
    )


def predict_main_material(articles: DataFrame, materials_parsed: DataFrame) -> DataFrame:
    """Predicted main material and confidence for every article without a recognised component."""
    features = material_features(articles, materials_parsed)
    labels = main_material_labels(materials_parsed)
    train = features.join(labels, "article_id")
    targets = features.join(labels, "article_id", "left_anti")
    return apply_majority_levels(targets, fit_majority_levels(train)).select("article_id", "material", "confidence")


def evaluate_main_material(articles: DataFrame, materials_parsed: DataFrame) -> dict[str, float]:
    """Held-out accuracy of the model and of the per-mcc_2_name majority baseline."""
    labelled = material_features(articles, materials_parsed).join(main_material_labels(materials_parsed), "article_id")
    test, train = labelled.where(holdout(F.col("article_id"))), labelled.where(~holdout(F.col("article_id")))
    predicted = apply_majority_levels(test, fit_majority_levels(train))
    counts = train.groupBy("mcc_2_name", "label").count()
    rank = Window.partitionBy("mcc_2_name").orderBy(F.col("count").desc(), "label")
    majority = counts.withColumn("_r", F.row_number().over(rank)).where("_r = 1").select(
        F.col("mcc_2_name").alias("_m2"), F.col("label").alias("baseline")
    )
    overall = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
    scored = predicted.join(majority, predicted["mcc_2_name"].eqNullSafe(majority["_m2"]), "left").select(
        (F.col("material") == F.col("label")).cast("int").alias("hit"),
        (F.coalesce(F.col("baseline"), F.lit(overall)) == F.col("label")).cast("int").alias("base_hit"),
    )
    row = scored.agg(F.avg("hit").alias("accuracy"), F.avg("base_hit").alias("baseline"), F.count("*").alias("n")).first()
    return {"accuracy": row["accuracy"], "baseline": row["baseline"], "n": row["n"]}


# -- weights -----------------------------------------------------------------------------

WEIGHT_CAP = 250_000
WEIGHT_LEVELS: list[list[str]] = [["mcc_3_name"], ["mcc_2_name"], ["mcc_1_name"], []]


def _weight_features(articles: DataFrame) -> DataFrame:
    return articles.groupBy("article_id").agg(*[F.min(c).alias(c) for c in ["mcc_1_name", "mcc_2_name", "mcc_3_name"]])


def weight_training_rows(articles: DataFrame, cap: int = WEIGHT_CAP) -> DataFrame:
    """Distinct (article, weight) pairs with a plausible weight of 1 to ``cap`` grams."""
    w = F.col("article_gross_weight_num")
    return articles.select("article_id", "article_gross_weight_num").where((w >= 1) & (w <= cap)).distinct()


def _median_guess(targets: DataFrame, fit: DataFrame) -> DataFrame:
    t = targets
    for i, keys in enumerate(WEIGHT_LEVELS):
        med = fit.groupBy(*keys).agg(F.percentile_approx("article_gross_weight_num", 0.5, QUANTILE_ACCURACY).alias(f"_m{i}"))
        t = _join_level(t, med, keys, i)
    return t.withColumn("_guess", F.coalesce(*[F.col(f"_m{i}") for i in range(len(WEIGHT_LEVELS))]))


def _whole_grams(guess: Column, cap: int) -> Column:
    return F.least(F.greatest(F.round(guess).cast("bigint"), F.lit(1).cast("bigint")), F.lit(cap).cast("bigint"))


def _predict_weights(targets: DataFrame, fit: DataFrame, cap: int) -> DataFrame:
    return _median_guess(targets, fit).select("article_id", _whole_grams(F.col("_guess"), cap).alias("weight_g"))


def impute_weights(articles: DataFrame, cap: int = WEIGHT_CAP) -> DataFrame:
    """A positive whole-gram weight, at most ``cap``, for every article without a plausible weight."""
    features = _weight_features(articles)
    fit = weight_training_rows(articles, cap).join(features, "article_id")
    targets = features.join(fit.select("article_id"), "article_id", "left_anti")
    return _predict_weights(targets, fit, cap)


def estimate_weights(articles: DataFrame, cap: int = WEIGHT_CAP) -> DataFrame:
    """``weight_g`` of every article, to stand in for its implausible weights.

    Articles with plausible weights get the median of these, the others the imputed weight.
    """
    known = weight_training_rows(articles, cap).groupBy("article_id").agg(
        F.percentile_approx("article_gross_weight_num", 0.5, QUANTILE_ACCURACY).alias("weight_g")
    )
    return known.unionByName(impute_weights(articles, cap))


def evaluate_weight_imputation(articles: DataFrame, cap: int = WEIGHT_CAP) -> dict[str, float]:
    """Held-out median absolute relative error of the imputation and of the mcc_3_name median."""
    rows = weight_training_rows(articles, cap).join(_weight_features(articles), "article_id")
    test, fit = rows.where(holdout(F.col("article_id"))), rows.where(~holdout(F.col("article_id")))
    predicted = _predict_weights(test.select("article_id", "mcc_1_name", "mcc_2_name", "mcc_3_name").distinct(), fit, cap)
    base = fit.groupBy("mcc_3_name").agg(F.percentile_approx("article_gross_weight_num", 0.5, QUANTILE_ACCURACY).alias("base"))
    overall = fit.agg(F.percentile_approx("article_gross_weight_num", 0.5, QUANTILE_ACCURACY)).first()[0]
    w = F.col("article_gross_weight_num")
    scored = (
        test.join(predicted, "article_id")
        .join(base, test["mcc_3_name"].eqNullSafe(base["mcc_3_name"]), "left")
        .select(
            (F.abs(F.col("weight_g") - w) / w).alias("e"),
            (F.abs(F.coalesce(F.col("base"), F.lit(overall)) - w) / w).alias("b"),
        )
    )
    row = scored.agg(
        F.percentile_approx("e", 0.5, QUANTILE_ACCURACY).alias("model"),
        F.percentile_approx("b", 0.5, QUANTILE_ACCURACY).alias("baseline"),
        F.count("*").alias("n"),
    ).first()
    return {"model": row["model"], "baseline": row["baseline"], "n": row["n"]}
