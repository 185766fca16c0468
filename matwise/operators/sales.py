"""Sales and despatch over the reporting period, joined to the article master and weights.

The fact table is aggregated to article x country *before* any join, with
map-side partial aggregation, so a hot article (one that holds a large share
of the feed) collapses to a handful of rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings

ARTICLE_ATTRIBUTES = [
    "article_desc",
    "brand_name",
    "brand_line_name",
    "preferred_supplier_name",
    "private_brand_ind",
    "business_model_desc",
    "mcc_1_name",
    "mcc_2_name",
    "mcc_3_name",
    "bss_1_name",
    "bss_2_name",
    "article_type_id",
]


def filter_period(sales: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows dated within the period, both ends included; null dates never."""
    return sales.where(
        F.col("date_date").between(F.lit(settings.period_start), F.lit(settings.period_end))
    )


def filter_countries(sales: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows whose country code equals a declared country exactly."""
    return sales.where(F.col("country_code").isin(*settings.countries))


def period_sales_rows(sales: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sales rows of the period in the declared countries (filters reach the Parquet scan)."""
    return filter_countries(filter_period(sales, settings), settings)


def sum_sales(rows: DataFrame, keys: tuple[str, ...] = ("article_id", "country_code")) -> DataFrame:
    """Sold and net despatched units summed per key; nulls skipped, negatives kept."""
    return rows.groupBy(*keys).agg(
        F.sum("actualised_sales_qty").alias("actualised_sales_qty"),
        F.sum("net_despatch_qty").alias("net_despatch_qty"),
    )


def period_country_sales(sales: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sold and net despatched units per article and country over the period."""
    return sum_sales(period_sales_rows(sales, settings))


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Every null in a numeric column becomes 0; strings stay null."""
    return df.na.fill(0)


def enrich_sales(period_sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Adds the article attributes; unknown articles stay once with null attributes.

    Every articles row of an id pairs with the sales row, so repeated master
    rows multiply sales rows, as downstream reports expect.
    """
    attrs = articles.select("article_id", *ARTICLE_ATTRIBUTES)
    return fill_numeric_nulls(period_sales.join(attrs, "article_id", "left"))


def article_weights(articles: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct supplier id and gross weight per article, raw and capped, zero-filled."""
    w = F.col("article_gross_weight_num")
    cap = settings.weight_cap_grams
    return fill_numeric_nulls(
        articles.select("article_id", "preferred_supplier_id", "article_gross_weight_num")
        .withColumn(
            "article_gross_weight_num_corrected",
            F.when(w > cap, F.lit(cap).cast("bigint")).otherwise(w),
        )
        .distinct()
    )


def attach_materials(sales: DataFrame, materials: DataFrame) -> DataFrame:
    """Adds each article's material record (one row per article); unknown articles keep nulls."""
    return sales.join(materials, "article_id", "left")


def attach_weights(sales: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds supplier id and both weights; an article with several distinct weight rows multiplies rows."""
    return sales.join(weights, "article_id", "left")


def combine_article_sales(enriched: DataFrame, materials: DataFrame, weights: DataFrame) -> DataFrame:
    """Enriched sales with each article's material record and weights, all left joins on article_id."""
    return attach_weights(attach_materials(enriched, materials), weights)


def sales_listing(enriched: DataFrame) -> DataFrame:
    """Enriched period sales in ascending article order, for review."""
    return enriched.select(
        "article_id",
        "country_code",
        "actualised_sales_qty",
        "net_despatch_qty",
        "business_model_desc",
        "mcc_1_name",
        "mcc_3_name",
        "preferred_supplier_name",
    ).orderBy("article_id")
