"""Several versions of Report B made in one go and set side by side.

Sales are read once. Each row counts for every version that includes it, in one
aggregation, and a column then carries the version through the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.config import DeclarationSettings
from matwise.functions.joins import lookup
from matwise.functions.text import unicode_whitespace_class
from matwise.operators import composition, reports
from matwise.operators.sales import ARTICLE_ATTRIBUTES


def sum_versions(sales: DataFrame, versions: dict[str, Column]) -> DataFrame:
    """Net despatched units per article, country and ``version``, over the rows that a version includes."""
    included = {name: F.coalesce(rows, F.lit(False)) for name, rows in versions.items()}
    sums = [
        F.struct(F.count_if(rows).alias("n"), F.sum(F.when(rows, F.col("net_despatch_qty"))).alias("qty")).alias(name) for name, rows in included.items()
    ]
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("version"), F.col(f"{name}.n"), F.col(f"{name}.qty")) for name in versions])).alias("v")
    return sales.groupBy("article_id", "country_code").agg(*sums).select("article_id", "country_code", each).where("v.n > 0").select(
        "article_id", "country_code", "v.version", F.col("v.qty").alias("net_despatch_qty")
    )


def compare_reports(report: DataFrame, comparisons: dict[str, tuple[str, str]]) -> DataFrame:
    """Kilograms per material, country and category of two versions of Report B, and their difference.

    ``comparisons`` names the versions before and after. Rounded weights are summed as whole hundredths.
    """
    hundredths = F.round(F.col("Total_Weight") * 100).cast("bigint")
    sides = [
        F.struct(F.lit(name).alias("comparison"), F.lit(side).alias("side"), F.lit(version).alias("of"))
        for name, pair in comparisons.items() for side, version in zip(("before", "after"), pair)
    ]
    rows = report.select("*", hundredths.alias("h"), F.explode(F.array(*sides)).alias("s")).where("version = s.of")
    total = lambda side: F.coalesce(F.sum(F.when(F.col("s.side") == side, F.col("h"))), F.lit(0))
    sums = rows.groupBy("s.comparison", "Material", "country_code", "mcc_3_name").agg(total("before").alias("b"), total("after").alias("a"))
    kg = lambda h: h.cast("double") / 100.0
    return sums.select("comparison", "Material", "country_code", "mcc_3_name", kg(F.col("b")).alias("before_kg"), kg(F.col("a")).alias("after_kg"), kg(F.col("a") - F.col("b")).alias("change_kg"))


# -- what known input errors do to the report --------------------------------------------------------

#: Each correction with the parts of the input it corrects.
CORRECTIONS = {
    "reported": (),
    "sales_repeats": ("sales",),
    "article_repeats": ("articles",),
    "country_code": ("country",),
    "business_model": ("model",),
    "scope_names": ("scope",),
    "decimal_percent": ("percent",),
    "all": ("sales", "articles", "country", "model", "scope", "percent"),
}


def trimmed(text: Column) -> Column:
    """``text`` without white space of any kind at both ends."""
    space = unicode_whitespace_class()
    return F.regexp_replace(text, f"^{space}+|{space}+$", "")


def _corrected_sales(rows: DataFrame, settings: DeclarationSettings) -> DataFrame:
    """Units per article and ``corrections`` they hold for: with rows counted as often as delivered or once, codes as they are or cleaned."""
    each_row = rows.groupBy(*rows.columns).agg(F.count("*").alias("times"))
    sums = each_row.groupBy("article_id", "country_code").agg(
        F.sum(F.col("net_despatch_qty") * F.col("times")).alias("delivered"), F.sum("net_despatch_qty").alias("once")
    )
    clean = F.upper(trimmed(F.col("country_code")))
    holds = lambda part, code: F.array(*[F.lit(c) for c, parts in CORRECTIONS.items() if ("sales" in parts, "country" in parts) == (part, code)])
    versions = [
        F.struct((clean if code else F.col("country_code")).alias("country_code"), F.col("once" if part else "delivered").alias("qty"), holds(part, code).alias("corrections"))
        for part in (False, True) for code in (False, True)
    ]
    stacked = sums.select("article_id", F.explode(F.array(*versions)).alias("v")).select("article_id", "v.*")
    return stacked.where(F.col("country_code").isin(*settings.countries)).groupBy("article_id", "corrections").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"))


def _decimal_components(properties: DataFrame, parsed: DataFrame, aliases: DataFrame, vocabulary: DataFrame, settings: DeclarationSettings) -> DataFrame:
    """``article_id`` and its components read with decimal percents, where the chosen text holds any.

    Cleaning deletes dots, so the text as delivered is found again by its cleaned form.
    """
    mark = "⎖"  # a decimal separator that no other step reads
    raw = F.lower("property_text")
    texts = properties.where((F.col("property_code") == settings.composition_code) & raw.rlike("[0-9][.,][0-9]+%"))
    texts = texts.select("article_id", F.regexp_replace(raw, "\\.", "").alias("composition_text"), F.regexp_replace(raw, "([0-9])[.,](?=[0-9]+%)", f"$1{mark}").alias("marked"))
    chosen = texts.join(parsed.select("article_id", "composition_text"), ["article_id", "composition_text"]).groupBy("article_id").agg(F.min("marked").alias("marked"))
    fragment = F.explode(F.split(F.regexp_replace("marked", "\\.", ""), composition.FRAGMENT_SEPARATORS, -1)).alias("fragment")
    percent = F.translate(F.regexp_extract("fragment", f"([0-9]+(?:{mark}[0-9]+)?)%", 1), mark, ".").try_cast("decimal(24,6)")
    # For its name, the fragment counts a decimal percent as one run of digits.
    fragments = chosen.select("article_id", fragment).withColumn("pct", percent).withColumn("fragment", F.translate("fragment", mark, "0"))
    marked = composition.mark_recognized(composition.resolve_aliases(composition.normalize_material_names(fragments), aliases), vocabulary)
    component = F.when(F.col("recognized"), F.struct(F.col("resolved").alias("material"), F.coalesce("pct", F.lit(100).cast("decimal(24,6)")).alias("pct")))
    return marked.groupBy("article_id").agg(F.collect_list(component).alias("decimal_components"))


def error_impact(inputs, parsed: DataFrame, weights: DataFrame, sales: DataFrame, settings: DeclarationSettings) -> DataFrame:
    """Kilograms per correction and material in Report B as it is and as corrected.

    ``sales`` are the rows of the period in all countries, ``parsed`` and ``weights`` the
    per-article records the report uses.
    """
    articles = inputs.articles.groupBy(*inputs.articles.columns).agg(F.count("*").alias("times")).select("article_id", *ARTICLE_ATTRIBUTES, "times")
    plain = lambda text: F.lower(trimmed(text))
    exact_model = F.lit(True) if settings.business_model is None else F.coalesce(F.col("business_model_desc") == settings.business_model, F.lit(False))
    like_model = F.lit(True) if settings.business_model is None else F.coalesce(plain(F.col("business_model_desc")) == plain(F.lit(settings.business_model)), F.lit(False))
    rows = articles.withColumn("exact_model", exact_model).where(like_model)
    for column, table, name in [("mcc_3_name", inputs.scope_categories, "mcc_3_name"), ("preferred_supplier_name", inputs.scope_suppliers, "supplier_name")]:
        listed = table.groupBy(plain(F.col(name)).alias("plain")).agg(F.collect_set(name).alias(f"listed_{column}"))
        rows = rows.withColumn("plain", plain(F.col(column))).join(lookup(listed), "plain").drop("plain")
    exact_scope = F.array_contains("listed_mcc_3_name", F.col("mcc_3_name")) & F.array_contains("listed_preferred_supplier_name", F.col("preferred_supplier_name"))
    rows = rows.select("article_id", "times", "exact_model", exact_scope.alias("exact_scope"))

    decimals = _decimal_components(inputs.article_properties, parsed, inputs.material_aliases, inputs.material_names, settings)
    as_decimals = F.transform("components", lambda c: F.struct(c["material"].alias("material"), c["pct"].cast("decimal(24,6)").alias("pct")))
    read = parsed.join(decimals, "article_id", "left").select("article_id", as_decimals.alias("components"), F.coalesce("decimal_components", as_decimals).alias("corrected"))

    sold = _corrected_sales(sales, settings).select("article_id", "qty", F.explode("corrections").alias("correction"))
    joined = sold.join(rows, "article_id").join(weights.select("article_id", reports.weight_column(settings)), "article_id").join(read, "article_id")
    corrects = lambda part: F.col("correction").isin(*[c for c, parts in CORRECTIONS.items() if part in parts])
    counted = joined.where((F.col("exact_model") | corrects("model")) & (F.col("exact_scope") | corrects("scope")))
    times = F.when(corrects("articles"), F.lit(1)).otherwise(F.col("times"))
    each = counted.select("correction", (F.col("qty") * times).alias("qty"), reports.weight_column(settings), F.inline(F.when(corrects("percent"), F.col("corrected")).otherwise(F.col("components"))))
    kg = F.col("pct").cast("double") / 100 * F.col(reports.weight_column(settings)) / 1000 * F.col("qty")
    sums = each.groupBy("correction", F.col("material").alias("Material")).agg(F.coalesce(F.sum(kg), F.lit(0.0)).alias("kg"))
    by_material = sums.groupBy("Material").agg(F.map_from_entries(F.collect_list(F.struct("correction", "kg"))).alias("kg"))
    corrections = F.explode(F.array(*[F.lit(c) for c in CORRECTIONS if c != "reported"])).alias("correction")
    found = by_material.select(corrections, "Material", F.try_element_at("kg", F.lit("reported")).alias("r"), "kg").withColumn("c", F.try_element_at("kg", F.col("correction")))
    return found.where("r IS NOT NULL OR c IS NOT NULL").select(
        "correction", "Material", F.coalesce("r", F.lit(0.0)).alias("reported_kg"), F.coalesce("c", F.lit(0.0)).alias("corrected_kg")
    )
