"""Removal of personal data and of terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are protected entities.
Other words can identify one as well, such as its owner's name, so the corpus tells
how strongly words reveal entities. A term discloses an entity if a large share of
its documents hold the entity too, and if chance would hardly bring them together
so often, given how many documents hold each. Copies of a document are one
meeting. A single meeting tells nothing: every word of that document has it.

Entities are generalised to their kind and disclosing terms are removed. Every
step is a built-in expression, join or aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.functions.components import components
from matwise.llm.storage import written

#: Share of a term's documents that hold the entity.
DISCLOSURE = 0.5
#: Highest probability that a term and an entity meet so often by chance.
CHANCE = 0.05
#: Documents are copies if one of so many bands of least word hashes is equal; 9 of 10 words in common nearly always suffice, half hardly ever.
_BANDS, _BAND_HASHES = 6, 8

_PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_TERM = r"(?:\G|(?<!\p{L}))\p{L}{3,}+"
_SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, "[^0-9]", "")


def _valid_card(m: Column) -> Column:
    return F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m))


#: Per kind: a character that any match holds, the pattern, and the test a match must pass. Possessive
#: repeats and starts at the edge of a run (or where the last match ended) keep long runs linear.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{_PART}(\.{_PART}){{3}}$")),
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _valid_card),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15)),
}


def located(text: Column, kind: str, hint: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost matches that pass a test; places count characters, ends are exclusive."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(valid(pair["match"]), F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(hint), spans).otherwise(none)


def entity_spans(text: Column) -> Column:
    """All protected entities of a text by kind, then place; none in a null text."""
    filled = F.coalesce(text, F.lit(""))
    return F.concat(*[located(filled, kind, *how) for kind, how in KINDS.items()])


def _copies(rows: DataFrame) -> DataFrame:
    """``row`` and ``origin``, the group of copies it belongs to, for rows that have copies; takes ``row`` and ``terms``."""
    least = lambda seed: F.array_min(F.transform("terms", lambda t: F.xxhash64(t, F.lit(seed))))
    bands = [F.xxhash64(F.lit(b), *[least(b * _BAND_HASHES + i) for i in range(_BAND_HASHES)]) for b in range(_BANDS)]
    return components(rows.select(F.col("row").alias("a"), F.explode(F.array(*bands)).alias("b"))).select(F.col("node").alias("row"), F.col("root").alias("origin"))


def _beyond_chance(meetings: Column, documents: Column, holders: Column, total: int) -> Column:
    """Whether a term of ``documents`` meets an entity of ``holders`` documents more often than chance allows.

    The first meeting is given. Hoeffding's bound holds for the term's other documents, drawn from all others.
    """
    others = documents - 1
    seen, expected = (meetings - 1) / others, (holders - 1) / F.lit(max(total - 1, 1))
    rest = F.when(seen < 1, (1 - seen) * F.log((1 - seen) / (1 - expected))).otherwise(0.0)
    return (seen > expected) & (others * (seen * F.log(seen / expected) + rest) >= -math.log(CHANCE))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``terms``: the disclosing terms that each document holds, for those that hold any."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))
    entities = F.array_distinct(F.transform(entity_spans(F.col("text")), lambda s: F.xxhash64(s["value"])))
    mentions = texts.select("text", entities.alias("entities")).where(F.size("entities") > 0)
    mentions = written(mentions.select(F.monotonically_increasing_id().alias("row"), "entities", words.alias("terms")), "mentions")
    # Only entities of several documents can meet a term more than once.
    pairs = mentions.select("row", F.explode("entities").alias("entity"))
    holders = pairs.groupBy("entity").agg(F.count("*").alias("holders")).where("holders > 1")
    pairs = written(pairs.join(holders, "entity"), "pairs")
    rows = written(mentions.join(pairs.select("row").distinct(), "row").select("row", "terms"), "holders")
    pairs = pairs.join(_copies(rows), "row", "left").withColumn("origin", F.coalesce("origin", "row"))
    met = pairs.join(rows, "row").select("entity", "holders", "origin", F.explode("terms").alias("term"))
    met = met.groupBy("term", "entity", "holders", "origin").agg(F.count("*").alias("together"))
    met = met.groupBy("term", "entity", "holders").agg(F.sum("together").alias("together"), F.count("*").alias("meetings")).where("meetings > 1")
    # A term has at least as many documents as hold any entity beside it: most common words end here.
    least = mentions.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("least"))
    met = written(met.join(least, "term").where(F.col("together") >= DISCLOSURE * F.col("least")).drop("least"), "terms")

    held = texts.select("doc_id", F.explode(words).alias("term"))
    held = written(held.join(met.select("term").distinct(), "term"), "term-documents")
    counts = held.groupBy("term").agg(F.count("*").alias("documents")).join(met, "term")
    beyond = _beyond_chance(F.col("meetings"), F.col("documents"), F.col("holders"), docs.count())
    disclosing = counts.where((F.col("together") >= DISCLOSURE * F.col("documents")) & beyond).select("term").distinct()
    return written(held.join(disclosing, "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms")), "disclosing")


def find(docs: DataFrame) -> DataFrame:
    """Every column of ``docs``, as the struct ``row``, with ``spans``: entities and disclosing terms.

    Null texts have no spans. Repeated rows are each searched, and columns of any name are kept.
    """
    terms = disclosing_terms(docs).select(F.col("doc_id").alias("id"), "terms")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(terms, F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    text = F.coalesce("row.text", F.lit(""))
    in_terms = located(text, "term", r"\p{L}", _TERM, lambda m: F.array_contains("terms", F.lower(m)))
    return joined.select(
        "row", F.concat(entity_spans(F.col("row.text")), F.when(F.col("terms").isNotNull(), in_terms).otherwise(F.array().cast(_SPANS))).alias("spans")
    )


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with entities replaced by their kind, as in ``[email]``, and disclosing terms removed.

    Where spans overlap, the first one's label stands for all. Null texts stay null.
    """
    found = find(docs)
    text = F.col("row.text")

    def mask(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["text"], between, label)).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("text"))

    # An entity comes before a term that it starts with.
    in_order = lambda s: F.struct(s["start"].alias("start"), (s["kind"] == "term").alias("late"), s["end"].alias("end"), s["kind"].alias("kind"))
    ordered = F.array_sort(F.transform("spans", in_order))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    masked = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), mask, rest)
    clean = F.when(F.size("spans") > 0, masked).otherwise(text)
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
