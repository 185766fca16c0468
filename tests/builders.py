"""Small hand-made input tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from matwise.sources import schemas
from matwise.sources.tables import DeclarationInputs

# A small dictionary: vocabulary and aliases used by the hand-derived cases.
VOCABULARY = [
    "acryl", "elastaan", "katoen", "leer", "linnen", "lyocell", "polyamide", "polyester", "suede", "viscose", "wol",
]
ALIASES = [
    ("coated leer", "leer"),
    ("cotton", "katoen"),
    ("elastan", "elastaan"),
    ("linen", "linnen"),
    ("lycra", "elastaan"),
    ("nylon", "polyamide"),
    ("polyamide", "polyamide"),
    ("polyester", "polyester"),
    ("suede", "suede"),
    ("tencel", "lyocell"),
    ("velvet", "fluweel"),
]


def article_row(article_id, supplier="S1", model="Private label", mcc1="Women", bss2="Tops", mcc3="in", grams=100, **kw):
    row = dict(
        article_id=article_id,
        article_desc=f"article {article_id}",
        brand_name="B",
        brand_line_name="B line",
        preferred_supplier_id=1 if supplier == "S1" else 2,
        preferred_supplier_name=supplier,
        private_brand_ind=1,
        business_model_desc=model,
        mcc_1_name=mcc1,
        mcc_2_name="x",
        mcc_3_name=mcc3,
        bss_1_name="y",
        bss_2_name=bss2,
        article_type_id=1,
        article_gross_weight_num=grams,
    )
    row.update(kw)
    return tuple(row[f.name] for f in schemas.ARTICLES.fields)


def sale(article_id, country, qty, day=dt.date(2025, 6, 1), loaded=None):
    loaded = loaded or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(3, 0))
    return (article_id, country, day, qty, qty, "WEB", loaded)


def inputs(spark, articles=(), properties=(), sales=(), categories=("in",), suppliers=("S1",),
           vocabulary=VOCABULARY, aliases=ALIASES) -> DeclarationInputs:
    return DeclarationInputs(
        article_properties=spark.createDataFrame(list(properties), schemas.ARTICLE_PROPERTIES),
        daily_sales=spark.createDataFrame(list(sales), schemas.DAILY_SALES),
        articles=spark.createDataFrame(list(articles), schemas.ARTICLES),
        material_names=spark.createDataFrame([(m,) for m in vocabulary], schemas.MATERIAL_NAMES),
        material_aliases=spark.createDataFrame(list(aliases), schemas.MATERIAL_ALIASES),
        scope_categories=spark.createDataFrame([(c,) for c in categories], schemas.SCOPE_CATEGORIES),
        scope_suppliers=spark.createDataFrame([(s,) for s in suppliers], schemas.SCOPE_SUPPLIERS),
    )
