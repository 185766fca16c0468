"""Material weight reports over the combined article x country rows.

* Report A (:func:`material_share_report`): each material's share of the
  recognised weight of the private-label category groups holding a target material.
* Report B (:func:`material_declaration_report`): kilograms per material for each
  in-scope private-label article and country.
* Report C (:func:`unmatched_declaration_report`): gross kilograms of in-scope
  articles whose composition recognises no material.

Weights are carried as exact integer units of 1e-5 kg (``weight_units``) and
turned into doubles only on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.functions.joins import lookup
from matwise.functions.weights import (
    component_units,
    line_units,
    share_percent,
    units_to_kg,
    units_to_rounded_kg,
)

DECLARATION_KEYS = [
    "mcc_3_name",
    "preferred_supplier_name",
    "article_desc",
    "article_id",
    "business_model_desc",
    "country_code",
    "net_despatch_qty",
]


def weight_column(settings: DeclarationSettings = DEFAULT_SETTINGS) -> str:
    return "article_gross_weight_num_corrected" if settings.use_capped_weight else "article_gross_weight_num"


def matched_rows(combined: DataFrame) -> DataFrame:
    """Combined rows with at least one recognised component."""
    return combined.where(F.size("components") > 0)


def unmatched_rows(combined: DataFrame) -> DataFrame:
    """Combined rows with no recognised component, missing texts included."""
    return combined.where(F.size("components") == 0)


def matched_listing(combined: DataFrame) -> DataFrame:
    """Review listing of matched rows."""
    return matched_rows(combined).select(
        "article_id",
        "mcc_1_name",
        F.col("composition_text").alias("Y02 - materiaal"),
        "components",
        "alias_flag",
        "bss_2_name",
    )


def unmatched_listing(combined: DataFrame) -> DataFrame:
    """Review listing of unmatched rows."""
    return unmatched_rows(combined).select(
        "article_id",
        F.col("composition_text").alias("Y02 - materiaal"),
        "mcc_1_name",
        "mcc_2_name",
        "preferred_supplier_name",
        "net_despatch_qty",
        "business_model_desc",
        "article_gross_weight_num",
    )


MATCHED_VIEW = "matched_articles_view"
UNMATCHED_VIEW = "non_matched_articles_view"


def review_figures(spark: SparkSession) -> DataFrame:
    """Rows, articles and despatched units per business model in each published view, read by name."""
    views = [spark.table(name).withColumn("view_name", F.lit(name)) for name in (MATCHED_VIEW, UNMATCHED_VIEW)]
    return views[0].unionByName(views[1]).groupBy("view_name", "business_model_desc").agg(
        F.count("*").alias("n_rows"), F.countDistinct("article_id").alias("n_articles"), F.sum("net_despatch_qty").alias("net_despatch_qty")
    )


def publish_views(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Register the matched and unmatched rows as session views and read the matched one back.

    Views hold plans, not data: other notebooks or SQL users of the same session
    can query both sets by name.
    """
    matched.createOrReplaceTempView(MATCHED_VIEW)
    unmatched.createOrReplaceTempView(UNMATCHED_VIEW)
    return matched.sparkSession.table(MATCHED_VIEW)


def filter_business_model(df: DataFrame, model: str | None = DEFAULT_SETTINGS.business_model) -> DataFrame:
    """Rows whose business model equals ``model`` exactly; ``None`` keeps all."""
    return df if model is None else df.where(F.col("business_model_desc") == model)


def declaration_rows(combined: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matched rows of the declared business model: the input of the material reports."""
    return filter_business_model(matched_rows(combined), settings.business_model)


def explode_components(
    matched: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS, qty_col: str = "net_despatch_qty"
) -> DataFrame:
    """One row per component, all input columns kept, with its allocated kilograms.

    Adds ``pos``, ``Material``, ``Percentage`` (double), ``weight_units`` (exact
    pct x grams x qty) and ``Material_Weight_kg``. A null weight gives null.
    """
    w = weight_column(settings)
    cols = [c for c in matched.columns if c not in ("components",)]
    exploded = matched.select(*cols, F.inline("components"))
    return (
        exploded.withColumnRenamed("material", "Material")
        .withColumn("Percentage", F.col("pct").cast("double"))
        .withColumn("weight_units", component_units(F.col("pct"), F.col(w), F.col(qty_col)))
        .withColumn("Material_Weight_kg", units_to_kg(F.col("weight_units")))
        .drop("pct")
    )


def allocate_material_weight(components: DataFrame) -> DataFrame:
    """The component kilograms, as exploded: kg = pct/100 x grams/1000 x qty."""
    return components.select(
        "article_id",
        "country_code",
        "mcc_1_name",
        "bss_2_name",
        "mcc_3_name",
        "preferred_supplier_name",
        "net_despatch_qty",
        "article_gross_weight_num",
        "pos",
        "Material",
        "Percentage",
        "Material_Weight_kg",
    )


def _sum_units(name: str = "weight_units") -> Column:
    return F.sum(name).alias(name)


def category_material_weight(components: DataFrame) -> DataFrame:
    """Exact weight per (mcc_1_name, bss_2_name, Material), countries merged."""
    return components.groupBy("mcc_1_name", "bss_2_name", "Material").agg(_sum_units())


def with_kg(df: DataFrame, units: str = "weight_units", name: str = "Total_Material_Weight_kg") -> DataFrame:
    return df.withColumn(name, units_to_kg(F.col(units)))


def group_shares(
    category_weights: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materials of the category groups holding a target material, with the group total.

    Both the target test and the group total are one window over the already
    aggregated rows (at most one row per material in a group), so they cost a
    single small shuffle instead of two self-joins.
    """
    group = Window.partitionBy("mcc_1_name", "bss_2_name")
    keyed = category_weights.where(F.col("mcc_1_name").isNotNull() & F.col("bss_2_name").isNotNull())
    return (
        keyed.withColumn("_has_target", F.max(F.col("Material").isin(*settings.target_materials)).over(group))
        .withColumn("group_units", F.sum("weight_units").over(group))
        .where(F.col("_has_target"))
        .drop("_has_target")
    )


def target_material_groups(group_rows: DataFrame) -> DataFrame:
    return with_kg(group_rows).select("mcc_1_name", "bss_2_name", "Material", "Total_Material_Weight_kg")


def group_weight_totals(group_rows: DataFrame) -> DataFrame:
    return (
        with_kg(with_kg(group_rows), "group_units", "Total_BSS2_Weight_kg")
        .select("mcc_1_name", "bss_2_name", "Material", "Total_Material_Weight_kg", "Total_BSS2_Weight_kg")
    )


def share_order() -> list[Column]:
    """Categories ascending, largest share first, material to break ties."""
    return [
        F.col("mcc_1_name").asc(),
        F.col("bss_2_name").asc(),
        F.col("Material_Share_Percentage").desc(),
        F.col("Material").asc(),
    ]


def material_share(group_rows: DataFrame) -> DataFrame:
    """Report A rows: share to 2 places; groups with total not above 0 and null shares dropped."""
    return (
        group_rows.withColumn("Material_Share_Percentage", share_percent(F.col("weight_units"), F.col("group_units")))
        .where((F.col("group_units") > 0) & F.col("Material_Share_Percentage").isNotNull())
        .select(
            "mcc_1_name",
            "bss_2_name",
            "Material",
            "Material_Share_Percentage",
            units_to_kg(F.col("weight_units")).alias("Total_Material_Weight_kg"),
            units_to_kg(F.col("group_units")).alias("Total_BSS2_Weight_kg"),
        )
    )


def order_shares(report_a: DataFrame) -> DataFrame:
    """Report A in presentation order: categories ascending, largest share first."""
    return report_a.orderBy(*share_order())


def material_share_report(components: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report A, in presentation order."""
    return order_shares(material_share(group_shares(category_material_weight(components), settings)))


def filter_scope(df: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rows whose mcc_3_name and preferred_supplier_name are both listed, compared exactly."""
    cats = lookup(categories.select(F.col("mcc_3_name").alias("_cat")))
    sups = lookup(suppliers.select(F.col("supplier_name").alias("_sup")))
    return df.join(cats, df["mcc_3_name"] == cats["_cat"], "left_semi").join(
        sups, df["preferred_supplier_name"] == sups["_sup"], "left_semi"
    )


def declaration_scope_filter(articles: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Articles rows inside the declaration scope."""
    return filter_scope(articles, categories, suppliers).select("article_id", "mcc_3_name", "preferred_supplier_name")


def material_declaration_report(
    components: DataFrame, categories: DataFrame, suppliers: DataFrame, apart: tuple[str, ...] = ()
) -> DataFrame:
    """Report B: kg per material, category, supplier, article, model, country and quantity, in scope.

    The scope only tests grouping keys, so it is applied before the aggregation.
    Columns named ``apart`` keep several reports apart that are made in one go.
    """
    scoped = filter_scope(components, categories, suppliers)
    keys = ["Material", *DECLARATION_KEYS, *apart]
    return scoped.groupBy(*keys).agg(_sum_units()).select(*keys, units_to_rounded_kg(F.col("weight_units")).alias("Total_Weight"))


def gross_line_weight(unmatched: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds ``weight_units`` and ``Total_Weight`` = qty x grams / 1000 of each row."""
    w = weight_column(settings)
    return unmatched.withColumn("weight_units", line_units(F.col(w), F.col("net_despatch_qty"))).withColumn(
        "Total_Weight", units_to_kg(F.col("weight_units"))
    )


def unmatched_line_weight(unmatched: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    return gross_line_weight(unmatched, settings).select(
        "article_id",
        "country_code",
        "mcc_3_name",
        "preferred_supplier_name",
        "article_desc",
        "business_model_desc",
        "net_despatch_qty",
        "article_gross_weight_num",
        "Total_Weight",
    )


def unmatched_declaration_report(
    unmatched: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    settings: DeclarationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report C: gross kg of in-scope unmatched rows per article and country."""
    scoped = filter_scope(gross_line_weight(unmatched, settings), categories, suppliers)
    return (
        scoped.groupBy(*DECLARATION_KEYS)
        .agg(_sum_units())
        .select(*DECLARATION_KEYS, units_to_rounded_kg(F.col("weight_units")).alias("Total_Weight"))
    )


def imputed_declaration_report(
    unmatched: DataFrame,
    estimates: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    settings: DeclarationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report C with ``weight_g`` of ``estimates`` in place of every weight outside 1 gram to the cap."""
    recorded, qty = F.col(weight_column(settings)), F.col("net_despatch_qty")
    scoped = filter_scope(unmatched, categories, suppliers).join(estimates, "article_id", "left").withColumn(
        "_plausible", F.coalesce(F.col("article_gross_weight_num").between(1, settings.weight_cap_grams), F.lit(False))
    )
    grams = F.when(F.col("_plausible"), recorded).otherwise(F.col("weight_g"))
    return (
        scoped.groupBy(*DECLARATION_KEYS)
        .agg(
            F.sum(line_units(recorded, qty)).alias("_recorded"),
            F.bool_or(~F.col("_plausible")).alias("imputed"),
            F.max(F.when(~F.col("_plausible"), F.col("weight_g"))).alias("weight_g"),
            F.sum(line_units(grams, qty)).alias("_total"),
        )
        .select(
            *DECLARATION_KEYS, units_to_rounded_kg(F.col("_recorded")).alias("Recorded_Weight"), "imputed", "weight_g",
            units_to_rounded_kg(F.col("_total")).alias("Total_Weight"),
        )
    )


def report_totals(report: DataFrame) -> DataFrame:
    """Total quantity and total of the rounded weights of a report; null when empty.

    The rounded weights are whole hundredths, so they are summed as integers.
    """
    hundredths = F.round(F.col("Total_Weight") * F.lit(100.0)).cast("bigint")
    return report.agg(
        F.sum("net_despatch_qty").alias("total_net_despatch_qty"),
        (F.sum(hundredths).cast("double") / F.lit(100.0)).alias("total_weight"),
    )


def pipeline_counts(combined: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Combined rows, and those matched with the declared business model."""
    pl = F.size("components") > 0
    if settings.business_model is not None:
        pl = pl & (F.col("business_model_desc") == settings.business_model)
    return combined.agg(
        F.count(F.lit(1)).alias("combined_rows"),
        F.count_if(F.coalesce(pl, F.lit(False))).alias("matched_private_label"),
    )


def alias_usage_count(combined: DataFrame) -> DataFrame:
    """Combined rows whose composition used the alias table, matched or not."""
    return combined.agg(F.count_if(F.col("alias_flag")).alias("Edge_Case_Flag_Count"))
