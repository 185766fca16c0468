"""Reading free-text compositions such as ``80% katoen, 20% elastan``.

The parse is a chain of relational steps over the *distinct* composition
texts, so each text is read once however many articles and sales rows share it:

1. tokenize: split at ',' and '/', keep each fragment's position and percent;
2. normalize: reduce each fragment to a bare, ASCII-folded material name;
3. resolve: map the name through the alias table in one step, flagging hits;
4. recognize: keep names found in the material vocabulary, percent default 100;
5. parse: gather each text's recognised components in position order.

The dictionary tables are small lookups; Spark broadcasts them after checking
their size (see :func:`matwise.functions.joins.lookup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matwise.functions.joins import lookup
from matwise.functions.text import FRAGMENT_SEPARATORS, fragment_percent, normalize_material_name

COMPONENT_TYPE = "array<struct<pos:int,material:string,pct:bigint>>"


def composition_texts(materials: DataFrame, col: str = "composition_text") -> DataFrame:
    """The distinct non-null composition texts of the per-article material records."""
    return materials.select(F.col(col).alias("text")).where(F.col("text").isNotNull()).distinct()


def tokenize_compositions(texts: DataFrame) -> DataFrame:
    """One row per (text, pos) fragment of each non-empty text, with its percent."""
    return (
        texts.where(F.col("text") != "")
        .select("text", F.posexplode(F.split(F.col("text"), FRAGMENT_SEPARATORS, -1)).alias("pos", "fragment"))
        .withColumn("pct", fragment_percent(F.col("fragment")))
    )


def normalize_material_names(tokens: DataFrame) -> DataFrame:
    """Adds ``name``, the fragment reduced to a bare material name."""
    return tokens.withColumn("name", normalize_material_name(F.col("fragment")))


def resolve_aliases(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``resolved`` (the alias target, or the name itself) and ``alias_hit``."""
    table = lookup(aliases.select(F.col("alias").alias("_alias"), F.col("material").alias("_target")))
    joined = names.join(table, names["name"] == table["_alias"], "left")
    return joined.select(
        *[c for c in names.columns],
        F.coalesce(F.col("_target"), F.col("name")).alias("resolved"),
        F.col("_alias").isNotNull().alias("alias_hit"),
    )


def mark_recognized(resolved: DataFrame, vocabulary: DataFrame) -> DataFrame:
    known = lookup(vocabulary.select(F.col("material").alias("_known")).distinct())
    return resolved.join(known, resolved["resolved"] == known["_known"], "left").withColumn(
        "recognized", F.col("_known").isNotNull()
    ).drop("_known")


def mark_fragments(texts: DataFrame, aliases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every fragment of each text with its name, percent and whether it is ``recognized``."""
    return mark_recognized(resolve_aliases(normalize_material_names(tokenize_compositions(texts)), aliases), vocabulary)


def recognize_materials(resolved: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fragments whose resolved name is a known material; a missing percent becomes 100."""
    known = lookup(vocabulary.select(F.col("material").alias("_known")).distinct())
    return resolved.join(known, resolved["resolved"] == known["_known"], "left_semi").select(
        "text",
        "pos",
        F.col("resolved").alias("material"),
        F.coalesce(F.col("pct"), F.lit(100).cast("bigint")).alias("pct"),
    )


def _record_fragments(records: DataFrame, text_col: str) -> DataFrame:
    """Every record with one row per fragment of its text; a record without text keeps one row."""
    text = F.col(text_col)
    pieces = F.when(text != "", F.split(text, FRAGMENT_SEPARATORS, -1))
    return records.select("*", F.posexplode_outer(pieces).alias("pos", "fragment")).withColumn(
        "pct", fragment_percent(F.col("fragment"))
    )


def parse_records(
    records: DataFrame,
    text_col: str,
    aliases: DataFrame,
    vocabulary: DataFrame,
    components_col: str = "components",
    flag_col: str = "alias_flag",
) -> DataFrame:
    """Adds the parse of ``text_col`` to each record (records must be distinct rows).

    ``components`` is ``array<struct<pos, material, pct>>`` in fragment order,
    repeated materials kept apart; ``alias_flag`` is true when any fragment hit
    the alias table, recognised or not. A null or empty text has no components
    and a false flag.

    The fragments are regrouped on all record columns. When the records are
    already partitioned by one of them (as the per-article records are, by
    article_id), the explode, the broadcast dictionary joins and the regrouping
    run without any shuffle.
    """
    keys = records.columns
    fragments = mark_recognized(
        resolve_aliases(normalize_material_names(_record_fragments(records, text_col)), aliases), vocabulary
    )
    component = F.when(
        F.col("recognized"),
        F.struct(
            F.col("pos").cast("int").alias("pos"),
            F.col("resolved").alias("material"),
            F.coalesce(F.col("pct"), F.lit(100).cast("bigint")).alias("pct"),
        ),
    )
    return fragments.groupBy(*keys).agg(
        F.array_sort(F.collect_list(component)).alias(components_col),
        F.coalesce(F.bool_or("alias_hit"), F.lit(False)).alias(flag_col),
    )


def parse_compositions(texts: DataFrame, aliases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per distinct text: ordered recognised components and the alias flag."""
    return parse_records(texts.select("text"), "text", aliases, vocabulary)
