"""Where the despatched weight of a period goes, and which compositions distort it.

Both accounts work on the combined article x country rows. A row's components share
its weight and quantity, so their percents are added up within the row: nothing is
exploded, and the only shuffle is that of the final sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.functions.weights import component_units, line_units, units_to_kg
from matwise.operators import reports


def total_percent(components: Column) -> Column:
    """Sum of the percents of a row's components, repeated materials included."""
    zero = F.lit(0).cast("decimal(20,0)")
    return F.aggregate(components, zero, lambda total, c: (total + c["pct"]).cast("decimal(20,0)"))


def _listed(rows: DataFrame, column: str, names: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: whether the list holds the column's value exactly. Repeated list entries add no rows."""
    entries = names.toDF("_entry").where(F.col("_entry").isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(entries, F.col(column) == F.col("_entry"), "left").drop("_entry").fillna(False, [flag])


def despatched_weight_balance(
    combined: DataFrame, categories: DataFrame, suppliers: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rows, units, gross and declared kilograms per country and outcome; every combined row has one outcome.

    In this order: ``no_master`` (unknown article), ``out_of_scope``, ``unmatched`` (Report C),
    ``other_model`` and ``declared`` (Report B).
    """
    rows = _listed(combined, "mcc_3_name", categories.select("mcc_3_name"), "_category")
    rows = _listed(rows, "preferred_supplier_name", suppliers.select("supplier_name"), "_supplier")
    model = F.lit(True) if settings.business_model is None else F.col("business_model_desc").eqNullSafe(settings.business_model)
    # The weight of every known article is filled with zero, so only unknown articles have none.
    outcome = (
        F.when(F.col("article_gross_weight_num").isNull(), "no_master")
        .when(~(F.col("_category") & F.col("_supplier")), "out_of_scope")
        .when(F.size("components") == 0, "unmatched")
        .when(~model, "other_model")
        .otherwise("declared")
    )
    grams, qty = F.col("article_gross_weight_num"), F.col("net_despatch_qty")
    declared = (
        F.when(F.col("outcome") == "declared", component_units(total_percent(F.col("components")), grams, qty))
        .when(F.col("outcome") == "unmatched", line_units(grams, qty))
        .otherwise(F.lit(0).cast("decimal(38,0)"))
    )
    return rows.withColumn("outcome", outcome).groupBy("country_code", "outcome").agg(
        F.count("*").alias("n_rows"),
        F.sum(qty).alias("net_despatch_qty"),
        units_to_kg(F.sum(line_units(grams, qty))).alias("gross_kg"),
        units_to_kg(F.sum(declared)).alias("declared_kg"),
    )


def composition_percent_errors(declared: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Articles of Report B whose percents do not total 100, per country, with gross and declared kilograms."""
    rows = declared.withColumn("_percent", total_percent(F.col("components"))).where(F.col("_percent") != 100)
    grams, qty = F.col("article_gross_weight_num"), F.col("net_despatch_qty")
    return (
        reports.filter_scope(rows, categories, suppliers)
        .groupBy("article_id", "country_code", F.col("composition_text").alias("composition"), "_percent")
        .agg(
            units_to_kg(F.sum(line_units(grams, qty))).alias("gross_kg"),
            units_to_kg(F.sum(component_units(F.col("_percent"), grams, qty))).alias("declared_kg"),
        )
        .select("article_id", "country_code", "composition", F.col("_percent").cast("double").alias("pct_total"), "gross_kg", "declared_kg")
    )
