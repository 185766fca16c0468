"""Groups of supplier names that belong to one supplier.

Names are linked when they share a form (letters and digits in lower case), when one
edit turns one long form into the other, or when one supplier id carries both. All
three are equalities of some shared trait, so links come from grouping by traits and
no pairs of names are compared:

* forms that differ in one replaced character agree once that place is blanked out;
* a form with one character more than another equals it once that character is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.functions.components import components
from matwise.sources.workspace import written

EDITED_FORM_LENGTH = 12  # shorter forms differ by one character too often by chance


def name_form(name: Column) -> Column:
    """The name in lower case with only its letters and decimal digits, of any script."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _each_place(form: Column, filler: str) -> Column:
    """Digests of the form with each character in turn replaced by ``filler``; their size is fixed, however long the form."""
    return F.transform(
        F.sequence(F.lit(1), F.length(form)),
        lambda i: F.sha2(F.concat(F.substring(form, F.lit(1), i - 1), F.lit(filler), F.substring(form, i + 1, F.length(form))), 256),
    )


def edited_forms(forms: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all long forms one edit apart."""
    long = forms.where(F.length("form") >= EDITED_FORM_LENGTH)
    blanked = long.select("form", F.explode(_each_place(F.col("form"), "*")).alias("trait"))
    # All forms that agree on a blanked place are one replacement apart, so each is linked to the least of them.
    least = blanked.groupBy("trait").agg(F.min("form").alias("least"))
    replaced = blanked.join(least, "trait").where("form <> least").select(F.col("form").alias("a"), F.col("least").alias("b"))
    shortened = long.where(F.length("form") > EDITED_FORM_LENGTH).select(
        F.col("form").alias("a"), F.explode(_each_place(F.col("form"), "")).alias("trait")
    )
    whole = long.select(F.col("form").alias("b"), F.sha2("form", 256).alias("trait"))
    return replaced.union(shortened.join(whole, "trait").select("a", "b")).distinct()


def supplier_identity_groups(articles: DataFrame, scope_suppliers: DataFrame) -> DataFrame:
    """One row per supplier name of the article master and the scope list, with its group's main name.

    The main name is the one on most articles rows, ties to the first in code-point order. ``left_out``
    marks names missing from the scope list although another name of their group is listed.
    """
    used = articles.where(F.col("preferred_supplier_name").isNotNull()).groupBy(
        F.col("preferred_supplier_name").alias("supplier_name"), F.col("preferred_supplier_id").alias("id")
    ).agg(F.count("*").alias("n_rows"), F.lit(False).alias("in_scope"))
    listed = scope_suppliers.where(F.col("supplier_name").isNotNull()).select(
        "supplier_name", F.lit(None).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("n_rows"), F.lit(True).alias("in_scope")
    )
    uses = written(used.unionByName(listed).withColumn("form", name_form(F.col("supplier_name"))), "supplier-names")

    # Names, forms and ids are all nodes; a prefix tells them apart.
    node = lambda kind, column: F.concat(F.lit(kind), F.col(column).cast("string"))
    by_form = uses.where("form <> ''").select(node("name ", "supplier_name").alias("a"), node("form ", "form").alias("b"))
    by_id = uses.where("id is not null").select(node("name ", "supplier_name").alias("a"), node("id ", "id").alias("b"))
    by_edit = edited_forms(uses.select("form").distinct()).select(node("form ", "a").alias("a"), node("form ", "b").alias("b"))
    roots = components(by_form.union(by_id).union(by_edit).distinct())

    names = uses.groupBy("supplier_name").agg(F.sum("n_rows").alias("n_rows"), F.bool_or("in_scope").alias("in_scope"))
    own = node("name ", "supplier_name")
    rooted = names.join(roots, own == F.col("node"), "left").withColumn("root", F.coalesce("root", own)).drop("node")
    groups = rooted.groupBy("root").agg(
        F.min(F.struct((-F.col("n_rows")).alias("n"), F.col("supplier_name").alias("name")))["name"].alias("group_name"),
        F.bool_or("in_scope").alias("_group_listed"),
    )
    return rooted.join(groups, "root").select(
        "supplier_name", "group_name", "n_rows", "in_scope", (~F.col("in_scope") & F.col("_group_listed")).alias("left_out")
    )
