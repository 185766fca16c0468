"""Declaration jobs over a catalog folder.

Each function takes a Spark session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame. The
defaults are the calendar-2025 declaration for NL and BE; pass ``settings`` to
change period, countries, business model or targets.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.operators import analysis, approx, balance, composition, properties, quality, reports, sales
from matwise.plans.pipeline import DeclarationPipeline
from matwise.sources.tables import read_table

# -- properties -----------------------------------------------------------------


def discover_property_codes(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Property codes carrying material information."""
    return DeclarationPipeline.load(spark, root, settings).property_codes


def select_material_properties(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every property row of the discovered material codes."""
    return DeclarationPipeline.load(spark, root, settings).material_properties


def clean_properties(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned, labelled material property rows."""
    return DeclarationPipeline.load(spark, root, settings).clean_properties


def pivot_properties(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One text per (article, label), the long form of the wide per-article record."""
    return DeclarationPipeline.load(spark, root, settings).pivot_long


def collapse_other_materials(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per article: composition, main material and the other material texts."""
    return DeclarationPipeline.load(spark, root, settings).collapsed


def article_materials(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The final per-article material record."""
    return DeclarationPipeline.load(spark, root, settings).article_materials


def fallback_coverage(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Articles without both main material fields, by number of other material texts."""
    return properties.fallback_coverage(DeclarationPipeline.load(spark, root, settings).collapsed)


def property_code_profile(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per property code statistics for tuning discovery."""
    return properties.property_code_profile(read_table(spark, root, "article_properties"), settings)


def conflicting_compositions(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Articles with more than one different composition text."""
    p = DeclarationPipeline.load(spark, root, settings)
    return properties.conflicting_compositions(p.clean_properties, settings)


# -- composition parse ----------------------------------------------------------


def tokenize_compositions(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fragments and percents of each distinct composition text."""
    return DeclarationPipeline.load(spark, root, settings).tokens.select("text", F.col("pos").cast("int"), "fragment", "pct")


def normalize_material_names(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fragments with their bare material names."""
    return DeclarationPipeline.load(spark, root, settings).normalized.select(
        "text", F.col("pos").cast("int"), "fragment", "pct", "name"
    )


def resolve_aliases(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fragment names mapped through the alias table."""
    return DeclarationPipeline.load(spark, root, settings).resolved.select(
        "text", F.col("pos").cast("int"), "name", "pct", "resolved", "alias_hit"
    )


def recognize_materials(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fragments recognised as known materials."""
    return DeclarationPipeline.load(spark, root, settings).recognized.select(
        "text", F.col("pos").cast("int"), "material", "pct"
    )


def parse_compositions(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ordered recognised components and alias flag per distinct composition text."""
    return DeclarationPipeline.load(spark, root, settings).parsed


def alias_usage_count(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Combined rows whose composition used the alias table."""
    return reports.alias_usage_count(DeclarationPipeline.load(spark, root, settings).combined)


def unrecognized_fragment_frequency(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fragment names no dictionary entry recognises, by articles and fragments."""
    p = DeclarationPipeline.load(spark, root, settings)
    return composition_unrecognized(p)


def composition_unrecognized(p: DeclarationPipeline) -> DataFrame:
    """Unrecognised non-empty names: per name, distinct articles and fragments over articles."""
    vocab = p.inputs.material_names.select(F.col("material").alias("resolved")).distinct()
    frags = p.resolved.where(F.col("name") != "").join(vocab, "resolved", "left_anti")
    per_text = frags.groupBy("text", "name").agg(
        F.count(F.lit(1)).alias("_n"), F.max("alias_hit").alias("aliased")
    )
    return (
        per_text.join(p.text_usage, "text")
        .groupBy("name")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            F.sum(F.col("_n") * F.col("n_articles")).alias("n_fragments"),
            F.max("aliased").alias("aliased"),
        )
    )


def alias_hit_frequency(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per alias: articles using it and whether its target is a known material."""
    p = DeclarationPipeline.load(spark, root, settings)
    hits = (
        p.normalized.select("text", "name")
        .distinct()
        .join(p.text_usage, "text")
        .groupBy("name")
        .agg(F.sum("n_articles").alias("n_articles"))
    )
    aliases = p.inputs.material_aliases
    vocab = p.inputs.material_names.select(F.col("material").alias("_m")).distinct().withColumn("recognized", F.lit(True))
    out = aliases.join(hits, aliases["alias"] == hits["name"], "left").join(
        vocab, aliases["material"] == vocab["_m"], "left"
    )
    return out.select(
        "alias",
        "material",
        F.coalesce("n_articles", F.lit(0).cast("bigint")).alias("n_articles"),
        F.coalesce("recognized", F.lit(False)).alias("recognized"),
    )


# -- sales ----------------------------------------------------------------------


def period_country_sales(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sold and net despatched units per article and country over the period."""
    return sales.period_country_sales(read_table(spark, root, "daily_sales"), settings)


def enrich_sales(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Period sales with article attributes, zero-filled."""
    return DeclarationPipeline.load(spark, root, settings).enriched


def article_weights(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Supplier id and raw and capped gross weight per article."""
    return sales.article_weights(read_table(spark, root, "articles"), settings)


def sales_listing(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Enriched period sales in article order."""
    return sales.sales_listing(DeclarationPipeline.load(spark, root, settings).enriched)


def combined_article_sales(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Article x country rows with attributes, material record, parse and weights."""
    return DeclarationPipeline.load(spark, root, settings).combined


def combined_row_counts(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Combined rows and matched private-label rows."""
    return reports.pipeline_counts(DeclarationPipeline.load(spark, root, settings).combined, settings)


def sales_without_article(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Despatched article ids missing from the article master."""
    return quality.sales_without_article(
        read_table(spark, root, "daily_sales"),
        read_table(spark, root, "articles"),
        read_table(spark, root, "article_properties"),
        settings,
    )


def country_code_anomalies(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Country codes that are not clean two-letter codes."""
    return quality.country_code_anomalies(read_table(spark, root, "daily_sales"))


def late_sales_rows(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Late-loaded rows per business day."""
    return quality.late_sales_rows(read_table(spark, root, "daily_sales"))


def late_row_restatement(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Despatch restated after the next-morning load, per day and country."""
    return quality.late_row_restatement(read_table(spark, root, "daily_sales"), settings)


def duplicate_sales_rows(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sales rows delivered more than once."""
    return quality.duplicate_sales_rows(read_table(spark, root, "daily_sales"))


def negative_despatch_articles(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Article-country pairs with negative period net despatch."""
    return quality.negative_despatch_articles(
        sales.period_country_sales(read_table(spark, root, "daily_sales"), settings), read_table(spark, root, "articles")
    )


# -- reports --------------------------------------------------------------------


def matched_articles_listing(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Combined rows with at least one recognised component."""
    return reports.matched_listing(DeclarationPipeline.load(spark, root, settings).combined)


def unmatched_articles_listing(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Combined rows whose composition recognises no material."""
    return reports.unmatched_listing(DeclarationPipeline.load(spark, root, settings).combined)


def explode_components(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per component of matched private-label rows, with its kilograms."""
    return reports.allocate_material_weight(DeclarationPipeline.load(spark, root, settings).components)


def unmatched_line_weight(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Gross kilograms of each unmatched combined row."""
    p = DeclarationPipeline.load(spark, root, settings)
    return reports.unmatched_line_weight(p.unmatched, settings)


def category_material_weight(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unrounded kilograms per (mcc_1_name, bss_2_name, Material)."""
    return reports.with_kg(DeclarationPipeline.load(spark, root, settings).category_weights).drop("weight_units")


def target_material_groups(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All materials of the category groups holding a target material."""
    return reports.target_material_groups(DeclarationPipeline.load(spark, root, settings).group_rows)


def group_weight_totals(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying groups' materials with the group total."""
    return reports.group_weight_totals(DeclarationPipeline.load(spark, root, settings).group_rows)


def material_share_report(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report A: material shares of the target category groups."""
    return DeclarationPipeline.load(spark, root, settings).report_a


def ordered_material_share(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report A in presentation order, ties broken by material."""
    return DeclarationPipeline.load(spark, root, settings).report_a


def declaration_scope_filter(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Articles inside the declaration scope."""
    return reports.declaration_scope_filter(
        read_table(spark, root, "articles"),
        read_table(spark, root, "scope_categories"),
        read_table(spark, root, "scope_suppliers"),
    )


def _written(spark: SparkSession, root: str, name: str, report: DataFrame, settings: DeclarationSettings) -> DataFrame:
    """The report's table for the period, written to a new place in the shared work folder and read back.

    Results of earlier calls stay readable; remove their folders when nobody needs them.
    """
    from matwise.plans import runs
    from matwise.sources.workspace import catalog_key, job_dir

    return runs.write_report(report, job_dir(spark, catalog_key(root), "reports", settings.state_tag, uuid.uuid4().hex), name, settings)


def material_declaration_report(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report B: kilograms per material per in-scope article and country."""
    return _written(spark, root, "report_b", DeclarationPipeline.load(spark, root, settings).report_b, settings)


def unmatched_declaration_report(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report C: gross kilograms of in-scope articles without a recognised composition."""
    return _written(spark, root, "report_c", DeclarationPipeline.load(spark, root, settings).report_c, settings)


def material_declaration_totals(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Total quantity and kilograms of Report B."""
    return reports.report_totals(DeclarationPipeline.load(spark, root, settings).report_b)


def unmatched_declaration_totals(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Total quantity and kilograms of Report C."""
    return reports.report_totals(DeclarationPipeline.load(spark, root, settings).report_c)


def capped_weight_declaration(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report B with gross weights capped at the weight cap."""
    from dataclasses import replace

    return DeclarationPipeline.load(spark, root, replace(settings, use_capped_weight=True)).report_b


# -- further views ----------------------------------------------------------------


def monthly_material_weight(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kilograms per material, country and month of despatch."""
    p = DeclarationPipeline.load(spark, root, settings)
    rows = sales.period_sales_rows(p.inputs.daily_sales, settings).withColumn(
        "month", F.trunc(F.col("date_date"), "month")
    )
    monthly = sales.sum_sales(rows, ("article_id", "country_code", "month"))
    combined = p.combine(monthly)
    comps = reports.explode_components(reports.declaration_rows(combined, settings), settings)
    return analysis.monthly_components(comps)


def supplier_material_weight(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kilograms and articles per supplier and material."""
    return analysis.supplier_material_weight(DeclarationPipeline.load(spark, root, settings).components)


def country_material_weight(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kilograms and share per material within each country."""
    return analysis.country_material_weight(DeclarationPipeline.load(spark, root, settings).components)


def unknown_composition_weight_by_supplier(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per supplier, despatched weight with and without a recognised composition."""
    return analysis.unknown_composition_weight_by_supplier(DeclarationPipeline.load(spark, root, settings).combined)


def material_hierarchy_rollup(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kilograms per material rolled up over the merchandise hierarchy."""
    return analysis.material_hierarchy_rollup(DeclarationPipeline.load(spark, root, settings).components)


def composition_coverage_by_category(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of articles per top category with a recognised composition."""
    p = DeclarationPipeline.load(spark, root, settings)
    return analysis.composition_coverage_by_category(p.inputs.articles, p.article_materials_parsed)


def article_material_dimension(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Grams of each recognised material in one unit of each article."""
    p = DeclarationPipeline.load(spark, root, settings)
    return analysis.article_material_dimension(p.inputs.articles, p.article_materials_parsed)


def fallback_composition_declaration(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Private-label kilograms by material, falling back to main or other material texts."""
    p = DeclarationPipeline.load(spark, root, settings)
    chosen = analysis.choose_fallback_components(p.article_materials, p.inputs.material_aliases, p.inputs.material_names)
    rows = reports.filter_business_model(
        sales.combine_article_sales(p.enriched, chosen, p.weights), settings.business_model
    ).where(F.col("fallback").isNotNull())
    comps = reports.explode_components(rows.withColumnRenamed("fallback", "components"), settings)
    return analysis.material_kg(comps, ["article_id", "country_code", "source", "Material"])


def duplicate_article_records(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Article ids with several master rows and where they disagree."""
    return quality.duplicate_article_records(read_table(spark, root, "articles"))


def overweight_articles(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Articles with implausible weights and the kilograms they declare."""
    return quality.overweight_articles(read_table(spark, root, "articles"), read_table(spark, root, "daily_sales"), settings)


def business_model_variants(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Business model values that narrowly miss the declared one."""
    return quality.business_model_variants(read_table(spark, root, "articles"), read_table(spark, root, "daily_sales"), settings)


def supplier_name_conflicts(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Supplier ids with several names and names with several ids."""
    return quality.supplier_name_conflicts(read_table(spark, root, "articles"))


def dictionary_consistency(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Findings on the material vocabulary and alias table."""
    return quality.dictionary_consistency(read_table(spark, root, "material_names"), read_table(spark, root, "material_aliases"))


def declaration_scope_coverage(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scope list entries against the article master."""
    return quality.declaration_scope_coverage(
        read_table(spark, root, "articles"),
        read_table(spark, root, "scope_categories"),
        read_table(spark, root, "scope_suppliers"),
    )


def fuzzy_fragment_suggestions(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Dictionary entries within a small edit distance of unrecognised fragment names."""
    from matwise.operators import suggest

    p = DeclarationPipeline.load(spark, root, settings)
    return suggest.fuzzy_suggestions(composition_unrecognized(p), p.inputs.material_names, p.inputs.material_aliases)


def main_material_prediction(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Predicted main material of articles whose composition recognises nothing."""
    from matwise.operators import learn

    p = DeclarationPipeline.load(spark, root, settings)
    return learn.predict_main_material(p.inputs.articles, p.article_materials_parsed)


def article_weight_imputation(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated gross weight of articles without a plausible recorded weight."""
    from matwise.operators import learn

    return learn.impute_weights(read_table(spark, root, "articles"), settings.weight_cap_grams)


def composition_text_classifier(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Materials and percents read leniently from the fragments that the exact parser rejects, also in half-read texts."""
    p = DeclarationPipeline.load(spark, root, settings)
    read = p.read_rejected(p.composition_texts).select("text", F.col("pos").cast("int").alias("fragment_pos"), F.inline("found"))
    return read.select("text", "fragment_pos", "pos", "material", "pct")


def lenient_material_declaration(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report B, and apart from it the kilograms that the lenient reader recovers from rejected fragments."""
    p = DeclarationPipeline.load(spark, root, settings)
    columns = ["Material", *reports.DECLARATION_KEYS, "recovered", "Total_Weight"]
    return p.lenient_report_b.select(*columns)


def declaration_period_comparison(
    spark: SparkSession,
    root: str,
    settings: DeclarationSettings = DEFAULT_SETTINGS,
    before: tuple[dt.date, dt.date] = (dt.date(2025, 1, 1), dt.date(2025, 6, 30)),
    after: tuple[dt.date, dt.date] = (dt.date(2025, 7, 1), dt.date(2025, 12, 31)),
    loaded_before: dt.datetime = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Change of declared kilograms between two periods, and since the sales feed stood as at a load time."""
    from matwise.operators import comparison

    p = DeclarationPipeline.load(spark, root, settings)
    day = F.col("date_date")
    in_period = day.between(settings.period_start, settings.period_end)
    versions = {
        "first_period": day.between(*before), "second_period": day.between(*after),
        "first_run": in_period & (F.col("loaded_at") < F.lit(loaded_before)), "second_run": in_period,
    }
    start, end = min(before[0], after[0], settings.period_start), max(before[1], after[1], settings.period_end)
    rows = sales.filter_countries(p.inputs.daily_sales, settings).where(day.between(start, end))
    combined = p.combine(comparison.sum_versions(rows, versions))
    components = reports.explode_components(reports.declaration_rows(combined, settings), settings)
    report = reports.material_declaration_report(components, p.inputs.scope_categories, p.inputs.scope_suppliers, ("version",))
    return comparison.compare_reports(report, {"period": ("first_period", "second_period"), "rerun": ("first_run", "second_run")})


def declaration_error_impact(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kilograms per material that each known kind of input error adds to or hides from Report B."""
    from matwise.operators import comparison

    p = DeclarationPipeline.load(spark, root, settings)
    rows = sales.filter_period(p.inputs.daily_sales, settings)
    return comparison.error_impact(p.inputs, p.article_materials_parsed, p.weights, rows, settings)


def catalog_review_views(
    spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS, names: dict[str, str] | None = None
) -> DataFrame:
    """Publish matched and unmatched article sales as session views; returns their figures, read by name.

    Source tables are resolved by the catalog ``names`` given. Without them, the folder's
    tables are first named in the session catalog.
    """
    from matwise.sources.tables import DeclarationInputs, register_tables
    from matwise.sources.workspace import catalog_key

    if names is None:
        names = register_tables(spark, root, re.sub("[^A-Za-z0-9]", "_", f"matwise_{catalog_key(root)}_"))
    p = DeclarationPipeline(DeclarationInputs.from_catalog(spark, names), settings)
    reports.publish_views(p.matched, p.unmatched)
    return reports.review_figures(spark)


def unmatched_weight_by_material(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report C spread over materials by what similar articles are made of."""
    return DeclarationPipeline.load(spark, root, settings).report_c_by_material


def material_totals_with_range(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Declared and estimated kilograms per material, with a 90% range for the true total."""
    from matwise.operators import shares

    p = DeclarationPipeline.load(spark, root, settings)
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    declared = p.report_b.groupBy("Material").agg(zero(F.sum("Total_Weight")).alias("declared_kg"))
    weights = p.report_c.groupBy("article_id").agg(zero(F.sum("Total_Weight")).alias("kg"))
    estimated = p.report_c_by_material.groupBy("Material").agg(zero(F.sum("estimated_kg")).alias("estimated_kg"))
    ranges = shares.total_ranges(weights, p.expected_materials)
    return declared.join(estimated, "Material", "full").join(ranges, "Material", "left").select(
        "Material", zero("declared_kg").alias("declared_kg"), zero("estimated_kg").alias("estimated_kg"),
        (zero("declared_kg") + zero("low_kg")).alias("low_kg"), (zero("declared_kg") + zero("high_kg")).alias("high_kg"),
    )


def imputed_weight_declaration(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report C with estimates in place of missing and implausible gross weights."""
    from matwise.operators import learn

    p = DeclarationPipeline.load(spark, root, settings)
    estimates = learn.estimate_weights(p.inputs.articles, settings.weight_cap_grams)
    return reports.imputed_declaration_report(
        p.unmatched, estimates, p.inputs.scope_categories, p.inputs.scope_suppliers, settings
    )


# -- accounts and audits -----------------------------------------------------------


def despatched_weight_balance(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All despatched weight of the period per country: declared, or why not."""
    p = DeclarationPipeline.load(spark, root, settings)
    return balance.despatched_weight_balance(p.combined, p.inputs.scope_categories, p.inputs.scope_suppliers, settings)


def composition_percent_errors(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Declared articles whose percents do not total 100, with gross and declared kilograms."""
    p = DeclarationPipeline.load(spark, root, settings)
    return balance.composition_percent_errors(p.declared, p.inputs.scope_categories, p.inputs.scope_suppliers)


def composition_choice_range(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Least and greatest declared kilograms per material over all choices among conflicting composition texts."""
    from matwise.operators import choices

    p = DeclarationPipeline.load(spark, root, settings)
    percents = choices.material_percents(
        choices.candidate_texts(p.clean_properties, settings), p.inputs.material_aliases, p.inputs.material_names
    )
    weighed = sales.attach_weights(p.enriched, p.weights)
    weights = choices.scope_weight(weighed, p.inputs.scope_categories, p.inputs.scope_suppliers, settings)
    return choices.composition_choice_range(percents, weights)


def declaration_audit_sample(
    spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS, size: int = 200, seed: int = 0
) -> DataFrame:
    """A random sample of declared articles, heavier ones likelier, written with the source rows behind it."""
    from matwise.plans import runs
    from matwise.sources.workspace import catalog_key, job_dir

    out = job_dir(spark, catalog_key(root), "audit", settings.state_tag, uuid.uuid4().hex)
    return runs.declaration_audit_sample(spark, root, out, settings, size, seed)


def supplier_identity_groups(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Names that belong to one supplier, and those that the declaration scope leaves out."""
    from matwise.operators import supplier_groups

    return supplier_groups.supplier_identity_groups(read_table(spark, root, "articles"), read_table(spark, root, "scope_suppliers"))


# -- approximate views -------------------------------------------------------------


def approx_distinct_articles_per_material(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate distinct articles per declared material."""
    return approx.distinct_articles_per_material(DeclarationPipeline.load(spark, root, settings).components)


def approx_weight_quantiles(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate median and 99th percentile of gross weight per category."""
    return approx.weight_quantiles(read_table(spark, root, "articles"))


def approx_top_fragments(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The most frequent unrecognised fragment names."""
    p = DeclarationPipeline.load(spark, root, settings)
    return approx.top_fragments(composition_unrecognized(p))


# -- jobs that write tables ----------------------------------------------------------
# Their output goes to a folder of this job inside the session's shared work folder.


def ingest_daily_sales(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load the sales feed into a date-partitioned table; returns the written table."""
    from matwise.sources import ingest
    from matwise.sources.tables import table_path
    from matwise.sources.workspace import catalog_key, job_dir

    return ingest.ingest_daily_sales(spark, table_path(root, "daily_sales"), job_dir(spark, catalog_key(root), "tables", "daily_sales"))


def ingest_article_properties(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load the property export into a table; returns the written table."""
    from matwise.sources import ingest
    from matwise.sources.tables import table_path
    from matwise.sources.workspace import catalog_key, job_dir

    return ingest.ingest_article_properties(
        spark, table_path(root, "article_properties"), job_dir(spark, catalog_key(root), "tables", "article_properties")
    )


def ingest_articles(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load the article master into a table, with a side table of repeated ids; returns the table."""
    from matwise.sources import ingest
    from matwise.sources.tables import table_path
    from matwise.sources.workspace import catalog_key, job_dir

    return ingest.ingest_articles(
        spark,
        table_path(root, "articles"),
        job_dir(spark, catalog_key(root), "tables", "articles"),
        job_dir(spark, catalog_key(root), "tables", "articles_repeated_ids"),
    )


def annual_declaration_run(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write Reports A, B and C with totals for the period; returns the summary."""
    from matwise.plans import runs
    from matwise.sources.workspace import catalog_key, job_dir

    return runs.annual_declaration_run(spark, root, job_dir(spark, catalog_key(root), "declaration"), settings)


def declaration_export_by_country(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write Report B as one folder per country; returns the manifest."""
    from matwise.plans import runs
    from matwise.sources.workspace import catalog_key, job_dir

    return runs.declaration_export_by_country(spark, root, job_dir(spark, catalog_key(root), "export"), settings)


def incremental_sales_merge(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Merge every pending daily load into the maintained period totals; returns the table."""
    from matwise.plans import incremental
    from matwise.sources.workspace import catalog_key, job_dir

    return incremental.incremental_sales_merge(
        spark, read_table(spark, root, "daily_sales"), job_dir(spark, catalog_key(root), "incremental_sales", settings.state_tag), settings
    )


def streaming_sales_totals(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily totals per country maintained from the feed stream, processed to the end."""
    from matwise.sources.tables import table_path
    from matwise.sources.workspace import catalog_key, job_dir
    from matwise.streaming import jobs as streams

    feed = table_path(root, "daily_sales")
    out = job_dir(spark, catalog_key(root), "streaming_sales_totals")
    streams.start_sales_totals(spark, feed, out).awaitTermination()
    return streams.read_sales_totals(spark, out)


def streaming_material_weight(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily kilograms per material maintained from the feed stream, processed to the end."""
    from matwise.sources.tables import table_path
    from matwise.sources.workspace import catalog_key, job_dir
    from matwise.streaming import jobs as streams

    feed = table_path(root, "daily_sales")
    out = job_dir(spark, catalog_key(root), "streaming_material_weight", settings.state_tag)
    streams.start_material_weight(spark, root, feed, out, settings).awaitTermination()
    return streams.read_material_weight(spark, out)


def restartable_declaration_stream(spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report B maintained from the feed stream, processed to the end."""
    from matwise.sources.tables import table_path
    from matwise.sources.workspace import catalog_key, job_dir
    from matwise.streaming import jobs as streams

    feed = table_path(root, "daily_sales")
    out = job_dir(spark, catalog_key(root), "declaration_stream", settings.state_tag)
    streams.start_declaration_stream(spark, root, feed, out, settings).awaitTermination()
    return streams.read_declaration(spark, out)
