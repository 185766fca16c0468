"""The lenient reader on made-up fragments, and on accepted texts whose separators are taken out."""

import pytest
from pyspark.sql import functions as F

from builders import ALIASES, VOCABULARY
from conftest import data_dir
from matwise.operators import composition, lenient
from matwise.plans import jobs
from matwise.plans.pipeline import DeclarationPipeline

# Made-up fragments in the shapes the exact parser rejects.
CASES = {
    "40% biologisch wol": [("wol", 40)],
    "80% katoen 20% polyester": [("katoen", 80), ("polyester", 20)],
    "katoen 60% polyester 40%": [("katoen", 60), ("polyester", 40)],
    "voering: 100% polyester; buitenstof 97% cotton 3 % lycra": [("polyester", 100), ("katoen", 97), ("elastaan", 3)],
    "gerecycled polyester 30%": [("polyester", 30)],
    "70% coated leer zwart": [("leer", 70)],
    "100% zacht linne": [], "100% velvet": [], "onbekend": [], "100% kunst leer": [], "150% zacht wol": [],
    "100% katoen of wol": [], "biologisch katoen": [], "": [], "%": [], "100%": [],
}


def test_hand_cases(spark):
    fragments = spark.createDataFrame([(t,) for t in [*CASES, *CASES, None]], "fragment string")
    vocab = spark.createDataFrame([(m,) for m in VOCABULARY], "material string")
    aliases = spark.createDataFrame(ALIASES, "alias string, material string")
    read = lenient.read_fragments(fragments, vocab, aliases).collect()
    got = {r.fragment: [(c["material"], c["pct"]) for c in r.found] for r in read}
    assert len(read) == len(got) and got == {t: found for t, found in CASES.items() if found}


def test_reads_texts_without_their_separators(spark):
    """Learned from four fifths of the texts, tried on the rest, where every fragment is recognised and percents total 100."""
    p = DeclarationPipeline.load(spark, data_dir("sf0.01"))
    names, aliases = p.inputs.material_names, p.inputs.material_aliases
    hidden = F.crc32("text") % 5 == 0
    costs = lenient.learn_parts(composition.mark_fragments(p.composition_texts.where(~hidden), aliases, names))
    marked = composition.mark_fragments(p.composition_texts.where(hidden), aliases, names)
    part = F.struct("pos", F.col("resolved").alias("material"), F.coalesce("pct", F.lit(100)).alias("pct"))
    whole = marked.groupBy("text").agg(F.array_sort(F.collect_list(part)).alias("parts"), F.every("recognized").alias("known"), F.sum("pct").alias("total"))
    tried = whole.where("known AND size(parts) > 1 AND total = 100").withColumn("fragment", F.regexp_replace("text", "[,/]", " "))
    read = lenient.read_fragments(tried, names, aliases, costs)
    pairs = lambda column: F.transform(column, lambda c: F.struct(c["material"].alias("material"), c["pct"].alias("pct")))
    same = tried.join(read, "fragment", "left").select(F.coalesce((pairs("parts") == pairs("found")).cast("int"), F.lit(0)).alias("same"))
    share, n = same.agg(F.avg("same"), F.count("*")).first()
    assert n > 50 and share >= 0.9, (share, n)


@pytest.mark.parametrize("catalog", ["sf0.001", "odd"])
def test_declaration_holds_the_exact_report(spark, catalog):
    root = data_dir(catalog)
    found = jobs.lenient_material_declaration(spark, root).collect()
    exact = sorted((tuple(r) for r in jobs.material_declaration_report(spark, root).collect()), key=str)
    assert sorted((tuple(v for k, v in r.asDict().items() if k != "recovered") for r in found if not r.recovered), key=str) == exact
    recovered = [r for r in found if r.recovered]
    assert recovered and {r.business_model_desc for r in recovered} == {"Private label"}
