"""A lenient reader for the composition fragments that the exact parser rejects.

The exact parser needs a fragment to be one known name and nothing else. Real fragments add
words (``40% biologisch wol``), leave out separators (``80% katoen 20% polyester``) or label
their parts (``voering: 100% polyester``). The lenient reader:

1. finds the percents and the known names of a fragment, longer names before shorter ones;
2. cuts the fragment into parts, each a percent with its name in either order or one of them alone.
   Of all cuts it takes the likeliest, found by dynamic programming from left to right;
3. keeps the names that got a percent from 0 to 100.

How likely each kind of part is, the reader learns from the fragments that the exact parser accepts
(:func:`learn_parts`). A fragment in which a known name finds no percent is left alone, and so is one with a word that turns a
material into something else, such as ``kunst`` or ``geen``.

Every distinct fragment is read once, by built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.functions.joins import lookup
from matwise.functions.text import ascii_fold

#: A percent, or a word.
_TOKEN = "[0-9]+\\s*%|[a-z]+"
#: Words that make another material of the name beside them, or deny it.
CHANGING_WORDS = ("faux", "fake", "free", "geen", "imitatie", "kunst", "look", "namaak", "nep", "niet", "no", "non", "not", "vrij", "without", "zonder")


@dataclass(frozen=True)
class PartCosts:
    """Minus log-likelihood of each kind of part in a fragment."""

    percent_first: float = log(2)
    name_first: float = log(2)
    name_alone: float = log(100)
    percent_alone: float = log(100)


def learn_parts(fragments: DataFrame) -> PartCosts:
    """Learn from marked fragments (``fragment``, ``recognized``) how percents and names stand together.

    Each of the four kinds counts once more than seen, so none is impossible.
    """
    text, known = F.trim("fragment"), F.col("recognized")
    starts, ends = text.rlike("^[0-9]+%"), text.rlike("[0-9]+%$")
    seen = fragments.agg(
        F.count_if(known & starts), F.count_if(known & ends & ~starts), F.count_if(known & ~text.contains("%")), F.count_if(text.rlike("^[0-9]+%$"))
    ).first()
    total = sum(seen) + len(seen)
    return PartCosts(*[-log((n + 1) / total) for n in seen])


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(ascii_fold(F.lower(text)), F.lit(_TOKEN), 0)


def lexicon(vocabulary: DataFrame, aliases: DataFrame) -> DataFrame:
    """``phrase``, ``material`` and ``words``: known names and aliases of known materials, aliases first, as words."""
    names = vocabulary.select(F.col("material").alias("name"), "material", F.lit(1).alias("rank"))
    known = aliases.join(vocabulary.select("material").distinct(), "material", "left_semi").select(F.col("alias").alias("name"), "material", F.lit(0).alias("rank"))
    words = _tokens(F.col("name"))
    entries = known.unionByName(names).select(F.array_join(words, " ").alias("phrase"), F.size(words).alias("words"), "rank", "material").where("words > 0")
    return entries.groupBy("phrase", "words").agg(F.min(F.struct("rank", "material"))["material"].alias("material"))


def _best_cut(items: Column, costs: PartCosts) -> Column:
    """The names with their percents in the likeliest cut of a fragment's percents and names.

    Three cuts are carried along: one with nothing open, one whose last percent
    waits for a name, and one whose last name waits for a percent.
    """
    found = "array<struct<pos:int,material:string,pct:bigint>>"
    part = lambda cost, out, pos=F.lit(None), material=F.lit(None), pct=F.lit(None): F.struct(
        cost.cast("double").alias("cost"), out.cast(found).alias("out"), pos.cast("int").alias("pos"), material.cast("string").alias("material"), pct.cast("bigint").alias("pct")
    )
    never = F.lit(1e300)
    start = F.struct(part(F.lit(0.0), F.array()).alias("closed"), part(never, F.array()).alias("percent"), part(never, F.array()).alias("name"))

    def closed(s: Column) -> Column:
        """The cheapest cut once what waits is left alone."""
        ended = [part(s["closed"]["cost"], s["closed"]["out"]), part(s["percent"]["cost"] + costs.percent_alone, s["percent"]["out"]), part(s["name"]["cost"] + costs.name_alone, s["name"]["out"])]
        return F.array_min(F.array(*ended))

    def step(s: Column, item: Column) -> Column:
        before, out = closed(s), lambda side, pos, material, pct: F.concat(side["out"], F.array(F.struct(pos.alias("pos"), material.alias("material"), pct.alias("pct"))))
        percent, name = s["percent"], s["name"]
        with_percent = F.struct(
            part(name["cost"] + costs.name_first, out(name, name["pos"], name["material"], item["pct"])).alias("closed"),
            part(before["cost"], before["out"], pct=item["pct"]).alias("percent"),
            part(never, F.array()).alias("name"),
        )
        with_name = F.struct(
            part(percent["cost"] + costs.percent_first, out(percent, item["pos"], item["material"], percent["pct"])).alias("closed"),
            part(never, F.array()).alias("percent"),
            part(before["cost"], before["out"], item["pos"], item["material"]).alias("name"),
        )
        return F.when(item["material"].isNull(), with_percent).otherwise(with_name)

    return F.aggregate(items, start, step, lambda s: closed(s)["out"])


def read_fragments(fragments: DataFrame, vocabulary: DataFrame, aliases: DataFrame, costs: PartCosts = PartCosts()) -> DataFrame:
    """``fragment`` and its ``found`` materials (array of pos, material, pct) for every distinct fragment that gives any."""
    tokens = fragments.select("fragment").distinct().withColumn("tokens", _tokens(F.col("fragment")))
    plain = tokens.where(F.exists("tokens", lambda t: t.endswith("%")) & ~F.arrays_overlap("tokens", F.array(*map(F.lit, CHANGING_WORDS))))
    entries = lexicon(vocabulary, aliases)
    longest = F.broadcast(entries.agg(F.coalesce(F.max("words"), F.lit(1)).alias("longest")))  # a single row
    placed = plain.crossJoin(longest).select("fragment", "tokens", "longest", F.posexplode("tokens").alias("pos", "token"))
    lengths = F.sequence(F.lit(1), F.least("longest", F.size("tokens") - F.col("pos")))
    phrases = placed.select("fragment", "pos", "token", F.explode(lengths).alias("words"), "tokens").select(
        "fragment", "pos", "token", "words", F.array_join(F.slice("tokens", F.col("pos") + 1, F.col("words")), " ").alias("phrase")
    )
    hits = phrases.join(lookup(entries), ["phrase", "words"], "left").where("material IS NOT NULL OR (words = 1 AND token LIKE '%\\%')")
    pct = F.regexp_extract("token", "[0-9]+", 0).try_cast("bigint")
    item = F.struct("pos", "words", "material", F.when(F.col("material").isNull(), pct).alias("pct"))
    items = hits.groupBy("fragment").agg(F.array_sort(F.collect_list(item)).alias("items"))
    inside = lambda x, y: (y["words"] > x["words"]) & (y["pos"] <= x["pos"]) & (y["pos"] + y["words"] >= x["pos"] + x["words"])
    items = items.withColumn("items", F.filter("items", lambda x: ~F.exists("items", lambda y: inside(x, y))))
    cut = items.withColumn("found", _best_cut(F.col("items"), costs))
    named = lambda column: F.array_distinct(F.array_compact(F.transform(column, lambda x: x["material"])))
    complete = F.size(named("items")) == F.size(named("found"))
    fits = F.filter("found", lambda x: x["pct"].between(0, 100))
    return cut.where(complete).select("fragment", fits.alias("found")).where(F.size("found") > 0)


def rejected_fragments(marked: DataFrame) -> DataFrame:
    """Fragments with something in them that name no known material as they stand."""
    return marked.where(~F.col("recognized") & (F.col("name") != ""))
