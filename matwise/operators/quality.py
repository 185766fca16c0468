"""Data-quality checks of the inputs that silently change declared weights.

Each check is a distributed aggregation over the input tables; none collects
data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.functions.joins import lookup
from matwise.functions.text import unicode_whitespace_class
from matwise.functions.weights import line_units, units_to_kg
from matwise.operators.sales import period_sales_rows, sum_sales

#: Rows that one task counts copies among, which takes about 200 MB of its memory.
ROWS_COUNTED_AT_ONCE = 500_000


def strip_unicode(col: Column) -> Column:
    """``col`` without leading and trailing Unicode white space."""
    ws = unicode_whitespace_class()
    return F.regexp_replace(col, f"^{ws}+|{ws}+$", "")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _late(settings_days: int = 2) -> Column:
    # Late: loaded at or after 00:00 UTC `settings_days` days after the business day.
    deadline = (F.unix_date(F.col("date_date")).cast("bigint") + F.lit(settings_days)) * F.lit(86400)
    return F.unix_seconds(F.col("loaded_at")) >= deadline


def sales_without_article(
    sales: DataFrame, articles: DataFrame, props: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Period sales of article ids missing from the master, with whether properties exist."""
    rows = period_sales_rows(sales, settings).where(F.col("article_id").isNotNull())
    # Summed before the join, so it moves a row per article, not per sale.
    per_article = rows.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("net_despatch_qty").alias("net_despatch_qty")
    ).join(articles.select("article_id"), "article_id", "left_anti")
    with_props = props.select("article_id").distinct().withColumn("has_properties", F.lit(True))
    return per_article.join(with_props, "article_id", "left").select(
        "article_id", "n_rows", "net_despatch_qty", F.coalesce("has_properties", F.lit(False)).alias("has_properties")
    )


TWO_LETTERS = "\\A[A-Z]{2}\\z"


def country_code_anomalies(sales: DataFrame) -> DataFrame:
    """Country code values that are not exactly two upper-case letters, with their volume."""
    per_code = sales.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("net_despatch_qty").alias("net_despatch_qty")
    )
    code = F.col("country_code")
    fixed = F.upper(strip_unicode(code))
    return per_code.where(code.isNull() | ~code.rlike(TWO_LETTERS)).select(
        "country_code", "n_rows", "net_despatch_qty", F.when(fixed.rlike(TWO_LETTERS), fixed).alias("cleaned")
    )


def late_sales_rows(sales: DataFrame) -> DataFrame:
    """Per business day: rows, late rows, late despatch and the largest load delay in days."""
    late = _late()
    delay = F.unix_date(utc_date(F.col("loaded_at"))) - F.unix_date(F.col("date_date"))
    return (
        sales.where(F.col("date_date").isNotNull())
        .groupBy("date_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
            F.coalesce(F.sum(F.when(late, F.col("net_despatch_qty"))), F.lit(0).cast("bigint")).alias("late_net_qty"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )


def late_row_restatement(sales: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day and country of the period: despatch that arrived after the next-morning load."""
    late = F.coalesce(_late(), F.lit(False))
    zero = F.lit(0).cast("bigint")
    per_day = (
        period_sales_rows(sales, settings)
        .groupBy("date_date", "country_code")
        .agg(
            F.coalesce(F.sum(F.when(~late, F.col("net_despatch_qty"))), zero).alias("on_time_net"),
            F.coalesce(F.sum("net_despatch_qty"), zero).alias("final_net"),
            F.count_if(late).alias("late_rows"),
        )
        .where(F.col("late_rows") > 0)
    )
    return per_day.select(
        "date_date",
        "country_code",
        "on_time_net",
        "final_net",
        (F.col("final_net") - F.col("on_time_net")).alias("restated"),
        "late_rows",
    )


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in all columns, with their number of copies.

    Few rows repeat, so counting them where they are read would hold nearly all rows of a file at once.
    They are dealt first, to as many tasks as keep each one's share small.
    """
    cols = sales.columns
    tasks = sales.count() // ROWS_COUNTED_AT_ONCE + 1
    return sales.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def negative_despatch_articles(period_sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Article-country pairs with negative period net despatch, with the article's model and category."""
    neg = period_sales.where(F.col("net_despatch_qty") < 0)
    attrs = articles.select("article_id", "business_model_desc", "mcc_1_name")
    return neg.join(attrs, "article_id", "left").select(
        "article_id", "country_code", "net_despatch_qty", "actualised_sales_qty", "business_model_desc", "mcc_1_name"
    )


def duplicate_article_records(articles: DataFrame) -> DataFrame:
    """Article ids with several master rows and the columns on which those rows disagree.

    Only the rows of repeated ids are examined column by column, so the wide
    distinct counts run over a small fraction of the master.
    """
    cols = articles.columns
    counts = articles.groupBy("article_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    rows = articles.join(counts.select("article_id"), "article_id", "left_semi")
    others = [c for c in cols if c != "article_id"]
    values = [
        (F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in others
    ]
    per_id = rows.groupBy("article_id").agg(F.countDistinct(F.struct(*cols)).alias("n_distinct"), *values)
    differing = F.array_compact(
        F.array(*[F.when(F.col(c) > 1, F.lit(c)) for c in sorted(others)])
    )
    return counts.join(per_id, "article_id").select("article_id", "n_rows", "n_distinct", differing.alias("differing"))


def overweight_articles(
    articles: DataFrame, sales: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Articles with a null, non-positive or over-cap weight, and the kilograms they declare."""
    w = F.col("article_gross_weight_num")
    cap = settings.weight_cap_grams
    issue = (
        F.when(w.isNull(), F.lit("null"))
        .when(w <= 0, F.lit("non_positive"))
        .when(w > cap, F.lit("over_cap"))
    )
    flagged = (
        articles.select("article_id", "article_gross_weight_num")
        .distinct()
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
    )
    qty = sum_sales(period_sales_rows(sales, settings), ("article_id",)).select("article_id", "net_despatch_qty")
    capped = F.least(w, F.lit(cap).cast("bigint"))
    joined = flagged.join(qty, "article_id", "left")
    return joined.select(
        "article_id",
        "article_gross_weight_num",
        "issue",
        "net_despatch_qty",
        units_to_kg(line_units(w, F.col("net_despatch_qty"))).alias("kg_raw"),
        units_to_kg(line_units(F.when(w.isNotNull(), capped), F.col("net_despatch_qty"))).alias("kg_capped"),
    )


def business_model_variants(
    articles: DataFrame, sales: DataFrame, settings: DeclarationSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Business model values that resemble the declared one but fail its exact match, or are null."""
    model = settings.business_model or ""
    v = F.col("business_model_desc")
    near = (v != model) & (F.lower(strip_unicode(v)) == model.lower())
    pairs = articles.select("business_model_desc", "article_id").where(v.isNull() | near).distinct()
    qty = sum_sales(period_sales_rows(sales, settings), ("article_id",)).select("article_id", "net_despatch_qty")
    return (
        pairs.join(qty, "article_id", "left")
        .groupBy("business_model_desc")
        .agg(F.countDistinct("article_id").alias("n_articles"), F.sum("net_despatch_qty").alias("net_despatch_qty"))
    )


def supplier_name_conflicts(articles: DataFrame) -> DataFrame:
    """Supplier ids with several names, and names shared by several ids."""
    pairs = (
        articles.select(F.col("preferred_supplier_id").alias("sid"), F.col("preferred_supplier_name").alias("sname"))
        .where(F.col("sid").isNotNull() & F.col("sname").isNotNull())
        .distinct()
    )
    by_id = (
        pairs.groupBy("sid")
        .agg(F.array_sort(F.collect_list("sname")).alias("names"))
        .where(F.size("names") > 1)
        .select(
            F.lit("id").alias("kind"),
            F.col("sid").cast("string").alias("value"),
            "names",
            F.array(F.col("sid")).alias("ids"),
        )
    )
    by_name = (
        pairs.groupBy("sname")
        .agg(F.array_sort(F.collect_list("sid")).alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.lit("name").alias("kind"), F.col("sname").alias("value"), F.array(F.col("sname")).alias("names"), "ids")
    )
    return by_id.unionByName(by_name)


def dictionary_consistency(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aliases pointing outside the vocabulary, mapping to themselves, or shadowing a material."""
    vocab = lookup(names.select(F.col("material").alias("_m")).distinct())
    a = aliases.select("alias", F.col("material").alias("target"))
    with_target = a.join(vocab, a["target"] == vocab["_m"], "left").withColumn(
        "not_in_vocabulary", F.col("_m").isNull()
    ).drop("_m")
    vocab2 = lookup(names.select(F.col("material").alias("_a")).distinct())
    checked = with_target.join(vocab2, with_target["alias"] == vocab2["_a"], "left").withColumn(
        "shadows_material", F.col("_a").isNotNull() & (F.col("alias") != F.col("target"))
    ).drop("_a")
    return checked.withColumn("self_mapping", F.col("alias") == F.col("target")).where(
        F.col("not_in_vocabulary") | F.col("self_mapping") | F.col("shadows_material")
    ).select("alias", "target", "not_in_vocabulary", "self_mapping", "shadows_material")


def declaration_scope_coverage(articles: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each scope entry's exact and case/space-insensitive matches in the article master."""

    def loose(col: Column) -> Column:
        return F.lower(strip_unicode(col))

    def coverage(kind: str, entries: DataFrame, entry_col: str, value_col: str) -> DataFrame:
        e = entries.select(F.col(entry_col).alias("name")).distinct().withColumn("_key", loose(F.col("name")))
        values = (
            articles.select("article_id", F.col(value_col).alias("_value"))
            .where(F.col("_value").isNotNull())
            .distinct()
            .withColumn("_key", loose(F.col("_value")))
        )
        hits = values.join(lookup(e), "_key")
        exact = F.col("_value") == F.col("name")
        per_id = hits.groupBy("name", "article_id").agg(F.max(exact.cast("int")).alias("_exact"))
        counts = per_id.groupBy("name").agg(
            F.count_if(F.col("_exact") == 1).alias("n_exact"), F.count_if(F.col("_exact") == 0).alias("n_loose")
        )
        zero = F.lit(0).cast("bigint")
        return e.select("name").join(counts, "name", "left").select(
            F.lit(kind).alias("list"),
            "name",
            F.coalesce("n_exact", zero).alias("n_exact"),
            F.coalesce("n_loose", zero).alias("n_loose"),
        )

    return coverage("category", categories, "mcc_3_name", "mcc_3_name").unionByName(
        coverage("supplier", suppliers, "supplier_name", "preferred_supplier_name")
    )
