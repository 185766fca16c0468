"""How far declared kilograms depend on which of an article's composition texts is used.

Articles choose independently and a text only scales the article's gross weight, so
the least and greatest total of a material are sums of each article's least and
greatest part. No combination of choices is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.functions.weights import component_units, units_to_kg
from matwise.operators import composition, reports


def candidate_texts(clean: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every different composition text of every article."""
    rows = clean.where((F.col("property_code") == settings.composition_code) & F.col("property_text").isNotNull())
    return rows.select("article_id", F.col("property_text").alias("text")).distinct()


def material_percents(texts: DataFrame, aliases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per article and material: the percent in the text in use, and the least and greatest over its texts.

    The text in use is the smallest one, as in the reports. A text without the material has percent 0.
    """
    parsed = composition.parse_records(texts, "text", aliases, vocabulary)
    per_text = parsed.select("article_id", "text", F.inline("components")).groupBy("article_id", "text", "material").agg(
        F.sum("pct").alias("pct")
    )
    articles = texts.groupBy("article_id").agg(F.count("*").alias("_texts"), F.min("text").alias("_used"))
    zero = F.lit(0).cast("bigint")
    return per_text.join(articles, "article_id").groupBy("article_id", "material").agg(
        F.sum(F.when(F.col("text") == F.col("_used"), F.col("pct")).otherwise(zero)).alias("used"),
        F.when(F.count("*") < F.max("_texts"), zero).otherwise(F.min("pct")).alias("least"),
        F.max("pct").alias("greatest"),
    )


def scope_weight(
    weighed: DataFrame, categories: DataFrame, suppliers: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``gross``: grams x quantity of each article's rows that Report B covers once their composition is known."""
    rows = reports.filter_scope(reports.filter_business_model(weighed, settings.business_model), categories, suppliers)
    grams = F.col(reports.weight_column(settings)).cast("decimal(20,0)")
    return rows.groupBy("article_id").agg(F.sum((grams * F.col("net_despatch_qty")).cast("decimal(38,0)")).alias("gross"))


def composition_choice_range(percents: DataFrame, weights: DataFrame) -> DataFrame:
    """Reported, least and greatest kilograms per material, and the articles whose choice changes them."""
    kg = lambda name: component_units(F.col(name), F.coalesce("gross", F.lit(0)), F.lit(1))
    parts = percents.join(weights, "article_id").select(
        F.col("material").alias("Material"), kg("used").alias("used"), kg("least").alias("a"), kg("greatest").alias("b")
    )
    return parts.groupBy("Material").agg(
        units_to_kg(F.sum("used")).alias("reported_kg"),
        units_to_kg(F.sum(F.least("a", "b"))).alias("low_kg"),  # returns may outweigh despatch
        units_to_kg(F.sum(F.greatest("a", "b"))).alias("high_kg"),
        F.count_if(F.col("a") != F.col("b")).alias("n_articles"),
    )
