"""Dictionary suggestions for unrecognised fragment names within a small edit distance.

Comparing every name with every dictionary entry would be a cross join. Instead
names and candidates are blocked exactly with deletion neighbourhoods: if the
Levenshtein distance of a and b is at most k, then deleting at most k
characters from each yields a common string (a substitution is one deletion on
each side, an insertion one deletion on the other). Both sides are expanded to
their variants with up to k deletions, joined on the variant, and only the
candidate pairs found that way get an exact distance. Names longer than the
longest candidate plus k cannot be within k of any candidate and are skipped
without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matwise.functions.joins import lookup

MAX_DISTANCE = 2
MIN_NAME_LENGTH = 4


def _drop(s: Column, i: Column) -> Column:
    return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))


def _drop_two(s: Column, i: Column, j: Column) -> Column:
    # Delete positions i < j (1-based).
    return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, j - i - 1), F.substring(s, j + 1, F.length(s)))


def deletion_variants(s: Column) -> Column:
    """``s`` and every string made from it by deleting one or two characters."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1)))
    one = F.transform(positions, lambda i: _drop(s, i))
    two = F.flatten(
        F.transform(positions, lambda i: F.transform(F.filter(positions, lambda j: j > i), lambda j: _drop_two(s, i, j)))
    )
    return F.array_distinct(F.concat(F.array(s), one, two))


def dictionary_candidates(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every material name (target itself) and every alias (target its material).

    A string that is both resolves through the alias, as the parser would.
    """
    a = aliases.select(F.col("alias").alias("candidate"), F.col("material").alias("target"), F.lit(0).alias("_rank"))
    m = names.select(F.col("material").alias("candidate"), F.col("material").alias("target"), F.lit(1).alias("_rank"))
    both = a.unionByName(m)
    first = Window.partitionBy("candidate").orderBy("_rank", "target")
    return both.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).select("candidate", "target")


def fuzzy_suggestions(unrecognized_names: DataFrame, vocabulary: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per unrecognised name of at least 4 characters, the nearest candidates within distance 2."""
    cands = dictionary_candidates(vocabulary, aliases)
    max_len = cands.agg(F.max(F.length("candidate"))).first()[0] or 0
    names = unrecognized_names.select("name").where(
        (F.length("name") >= MIN_NAME_LENGTH) & (F.length("name") <= max_len + MAX_DISTANCE)
    ).distinct()
    name_vars = names.select("name", F.explode(deletion_variants(F.col("name"))).alias("v"))
    cand_vars = lookup(cands.select("candidate", "target", F.explode(deletion_variants(F.col("candidate"))).alias("v")))
    pairs = name_vars.join(cand_vars, "v").select("name", "candidate", "target").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("name", "candidate", MAX_DISTANCE)).where(F.col("distance") >= 0)
    best = Window.partitionBy("name")
    return (
        scored.withColumn("_best", F.min("distance").over(best))
        .where(F.col("distance") == F.col("_best"))
        .select("name", "candidate", "target", F.col("distance").cast("int"))
    )
