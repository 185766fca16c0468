"""Article properties: from the entity-attribute-value export to one material record per article.

The export holds one row per (article, property code) with a free description
and a free text. Material codes are discovered from their descriptions, their
rows are cleaned and labelled ``<code> - <description>``, and the labels are
turned into a per-article record holding the composition text, the main
material text and the list of all other material texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.functions.text import unicode_whitespace_class

LISTED_CODES = 1000


def discover_property_codes(
    props: DataFrame, keywords: tuple[str, ...] = DEFAULT_SETTINGS.discovery_keywords
) -> DataFrame:
    """Distinct codes with at least one description containing a keyword, ignoring case."""
    desc = F.lower(F.col("property_desc"))
    hit = None
    for word in keywords:
        cond = desc.contains(word)
        hit = cond if hit is None else hit | cond
    return (
        props.where(hit & F.col("property_code").isNotNull())
        .select("property_code")
        .distinct()
    )


def select_material_properties(props: DataFrame, codes: DataFrame) -> DataFrame:
    """Every property row of the given codes, all four columns unchanged.

    An export has about a dozen material codes. They are read first, so that the
    filter runs in the scan and the texts of other codes are neither read in full
    nor shuffled. A longer list than ``LISTED_CODES`` is joined instead.
    """
    codes = codes.select("property_code")
    found = [r[0] for r in codes.limit(LISTED_CODES + 1).collect()]
    if len(found) > LISTED_CODES:
        rows = props.join(codes, "property_code", "left_semi")
    else:
        rows = props.where(F.col("property_code").isin(found))
    return rows.select("article_id", "property_code", "property_desc", "property_text")


def clean_properties(selected: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lower-case texts, delete dots, standardise the composition label, build ``code_desc``."""
    text = F.regexp_replace(F.lower(F.col("property_text")), "\\.", "")
    desc = F.when(
        F.col("property_code") == settings.composition_code, F.lit(settings.composition_desc)
    ).otherwise(F.regexp_replace(F.col("property_desc"), "\\.", ""))
    return (
        selected.withColumn("property_text", text)
        .withColumn("property_desc", desc)
        .withColumn(
            "code_desc",
            F.concat(F.col("property_code"), F.lit(" - "), F.lower(F.col("property_desc"))),
        )
    )


def pivot_long(clean: DataFrame) -> DataFrame:
    """One row per (article_id, label) that occurs, with one non-null text of it.

    When an article has several different texts for a label, the smallest is
    taken, which makes the choice repeatable. Repeated rows collapse in the
    map-side partial aggregation, so a heavily repeated article costs nothing.
    """
    return clean.groupBy("article_id", F.col("code_desc").alias("label")).agg(
        F.min("property_text").alias("text")
    )


def pivot_properties(clean: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Wide form: one row per article and one column per label.

    Pass ``labels`` to fix the schema; without them Spark runs an extra job to
    discover the labels. Pipelines use :func:`pivot_long` instead.
    """
    grouped = clean.groupBy("article_id")
    pivoted = grouped.pivot("code_desc", labels) if labels is not None else grouped.pivot("code_desc")
    return pivoted.agg(F.min("property_text"))


def collapse_other_materials(long: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per article: composition text, main material text and every other label's text.

    ``list_other_material`` holds the texts of all other labels in label order
    (a null label first), without nulls or repeats; ``size_list_other`` is its
    length. The per-article list is bounded by the number of distinct labels.
    """
    main = [settings.composition_label, settings.main_material_label]
    label = F.col("label")
    other = F.when(
        label.isNull() | ~label.isin(*main),
        F.struct(label.isNotNull().alias("has_label"), label.alias("label"), F.col("text").alias("text")),
    )
    others = F.array_sort(F.collect_list(other))
    texts = F.array_compact(F.array_distinct(F.transform(others, lambda s: s["text"])))
    return (
        long.groupBy("article_id")
        .agg(
            F.max(F.when(label == main[0], F.col("text"))).alias("composition_text"),
            F.max(F.when(label == main[1], F.col("text"))).alias("main_material_text"),
            texts.alias("list_other_material"),
        )
        .withColumn("size_list_other", F.size("list_other_material"))
    )


def article_materials(collapsed: DataFrame) -> DataFrame:
    """The final material record per article."""
    return collapsed.select(
        "article_id",
        "composition_text",
        "main_material_text",
        F.col("list_other_material").alias("other_material_field"),
    )


def fallback_coverage(collapsed: DataFrame) -> DataFrame:
    """Articles lacking both main material fields, counted by number of other material texts."""
    return (
        collapsed.where(F.col("composition_text").isNull() & F.col("main_material_text").isNull())
        .groupBy("size_list_other")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _blank(col):
    ws = unicode_whitespace_class()[1:-1]
    return col.isNull() | ~col.rlike(f"[^{ws}]")


def property_code_profile(props: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per property code: rows, articles, description variants, missing texts, discovered."""
    codes = discover_property_codes(props, settings.discovery_keywords).withColumn(
        "discovered", F.lit(True)
    )
    profile = props.groupBy("property_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("article_id").alias("n_articles"),
        F.countDistinct("property_desc").alias("n_desc"),
        F.count_if(F.col("property_desc").isNull()).alias("n_null_desc"),
        F.count_if(_blank(F.col("property_text"))).alias("n_blank_text"),
    )
    return profile.join(codes, profile["property_code"].eqNullSafe(codes["property_code"]), "left").select(
        profile["property_code"],
        "n_rows",
        "n_articles",
        "n_desc",
        "n_null_desc",
        "n_blank_text",
        F.coalesce(F.col("discovered"), F.lit(False)).alias("discovered"),
    )


def conflicting_compositions(clean: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Articles whose composition property carries more than one different cleaned text."""
    texts = (
        clean.where(
            (F.col("property_code") == settings.composition_code) & F.col("property_text").isNotNull()
        )
        .select("article_id", F.col("property_text").alias("text"))
        .distinct()
    )
    return (
        texts.groupBy("article_id")
        .agg(F.array_sort(F.collect_list("text")).alias("texts"))
        .withColumn("n_texts", F.size("texts"))
        .where(F.col("n_texts") >= 2)
        .select("article_id", "n_texts", "texts")
    )
