"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

ARTICLE_PROPERTIES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("property_code", T.StringType()),
    T.StructField("property_desc", T.StringType()),
    T.StructField("property_text", T.StringType()),
])

DAILY_SALES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("date_date", T.DateType()),
    T.StructField("actualised_sales_qty", T.LongType()),
    T.StructField("net_despatch_qty", T.LongType()),
    T.StructField("fascia_code", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("article_desc", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("brand_line_name", T.StringType()),
    T.StructField("preferred_supplier_id", T.LongType()),
    T.StructField("preferred_supplier_name", T.StringType()),
    T.StructField("private_brand_ind", T.IntegerType()),
    T.StructField("business_model_desc", T.StringType()),
    T.StructField("mcc_1_name", T.StringType()),
    T.StructField("mcc_2_name", T.StringType()),
    T.StructField("mcc_3_name", T.StringType()),
    T.StructField("bss_1_name", T.StringType()),
    T.StructField("bss_2_name", T.StringType()),
    T.StructField("article_type_id", T.IntegerType()),
    T.StructField("article_gross_weight_num", T.LongType()),
])

MATERIAL_NAMES = T.StructType([T.StructField("material", T.StringType())])

MATERIAL_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("material", T.StringType()),
])

SCOPE_CATEGORIES = T.StructType([T.StructField("mcc_3_name", T.StringType())])

SCOPE_SUPPLIERS = T.StructType([T.StructField("supplier_name", T.StringType())])

TABLES: dict[str, T.StructType] = {
    "article_properties": ARTICLE_PROPERTIES,
    "daily_sales": DAILY_SALES,
    "articles": ARTICLES,
    "material_names": MATERIAL_NAMES,
    "material_aliases": MATERIAL_ALIASES,
    "scope_categories": SCOPE_CATEGORIES,
    "scope_suppliers": SCOPE_SUPPLIERS,
}
