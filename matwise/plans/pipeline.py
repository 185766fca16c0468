"""The declaration pipeline as one lazy composition of operators.

Each property builds on the others and returns a DataFrame plan, which Catalyst
optimises as a whole when an action runs. Two small jobs run while plans are built: one
reads the list of material codes, one learns how fragments of compositions are written.
Properties are memoised only as Python objects, so a report that needs the
parse reuses the same plan nodes (and Spark can reuse exchanges).
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings
from matwise.operators import composition, lenient, properties, reports, sales, shares
from matwise.sources.tables import DeclarationInputs


class DeclarationPipeline:
    """All intermediate relations and reports of a declaration run."""

    def __init__(self, inputs: DeclarationInputs, settings: DeclarationSettings = DEFAULT_SETTINGS):
        self.inputs = inputs
        self.settings = settings

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, settings: DeclarationSettings = DEFAULT_SETTINGS
    ) -> "DeclarationPipeline":
        return cls(DeclarationInputs.load(spark, root), settings)

    def with_combined(self, combined: DataFrame) -> "DeclarationPipeline":
        """Use an already computed (for example written and read back) combined relation."""
        self.__dict__["combined"] = combined
        return self

    def with_sales(self, daily_sales: DataFrame) -> "DeclarationPipeline":
        """The same declaration over other sales rows."""
        return DeclarationPipeline(replace(self.inputs, daily_sales=daily_sales), self.settings)

    # -- properties -------------------------------------------------------

    @cached_property
    def property_codes(self) -> DataFrame:
        return properties.discover_property_codes(self.inputs.article_properties, self.settings.discovery_keywords)

    @cached_property
    def material_properties(self) -> DataFrame:
        return properties.select_material_properties(self.inputs.article_properties, self.property_codes)

    @cached_property
    def clean_properties(self) -> DataFrame:
        return properties.clean_properties(self.material_properties, self.settings)

    @cached_property
    def pivot_long(self) -> DataFrame:
        return properties.pivot_long(self.clean_properties)

    @cached_property
    def collapsed(self) -> DataFrame:
        return properties.collapse_other_materials(self.pivot_long, self.settings)

    @cached_property
    def article_materials(self) -> DataFrame:
        return properties.article_materials(self.collapsed)

    # -- composition parse --------------------------------------------------

    @cached_property
    def composition_texts(self) -> DataFrame:
        return composition.composition_texts(self.article_materials)

    @cached_property
    def text_usage(self) -> DataFrame:
        """``n_articles`` per composition text, so that joins on a text meet one row however common it is."""
        texts = self.article_materials.where(F.col("composition_text").isNotNull())
        return texts.groupBy(F.col("composition_text").alias("text")).agg(F.count("*").alias("n_articles"))

    @cached_property
    def tokens(self) -> DataFrame:
        return composition.tokenize_compositions(self.composition_texts)

    @cached_property
    def normalized(self) -> DataFrame:
        return composition.normalize_material_names(self.tokens)

    @cached_property
    def resolved(self) -> DataFrame:
        return composition.resolve_aliases(self.normalized, self.inputs.material_aliases)

    @cached_property
    def recognized(self) -> DataFrame:
        return composition.recognize_materials(self.resolved, self.inputs.material_names)

    @cached_property
    def parsed(self) -> DataFrame:
        return composition.parse_compositions(
            self.composition_texts, self.inputs.material_aliases, self.inputs.material_names
        )

    @cached_property
    def article_materials_parsed(self) -> DataFrame:
        return composition.parse_records(
            self.article_materials, "composition_text", self.inputs.material_aliases, self.inputs.material_names
        )

    def read_rejected(self, texts: DataFrame) -> DataFrame:
        """``text``, ``pos`` and what the lenient reader finds in each rejected fragment of ``texts``."""
        names, aliases = self.inputs.material_names, self.inputs.material_aliases
        marked = composition.mark_fragments(texts, aliases, names)
        rejected = lenient.rejected_fragments(marked)
        read = lenient.read_fragments(rejected, names, aliases, lenient.learn_parts(marked))
        return rejected.select("text", "pos", "fragment").join(read, "fragment").select("text", "pos", "found")

    # -- sales ----------------------------------------------------------------

    @cached_property
    def period_sales(self) -> DataFrame:
        return sales.period_country_sales(self.inputs.daily_sales, self.settings)

    @cached_property
    def enriched(self) -> DataFrame:
        return sales.enrich_sales(self.period_sales, self.inputs.articles)

    @cached_property
    def weights(self) -> DataFrame:
        return sales.article_weights(self.inputs.articles, self.settings)

    def combine(self, sales_sums: DataFrame) -> DataFrame:
        """Summed sales (article, country and any finer key) with attributes, parse and weights."""
        enriched = sales.enrich_sales(sales_sums, self.inputs.articles)
        joined = sales.combine_article_sales(enriched, self.article_materials_parsed, self.weights)
        # Sales of articles without a material record have no parse at all.
        return joined.withColumn(
            "components", F.coalesce(F.col("components"), F.array().cast(composition.COMPONENT_TYPE))
        ).withColumn("alias_flag", F.coalesce(F.col("alias_flag"), F.lit(False)))

    @cached_property
    def combined(self) -> DataFrame:
        """Combined article x country rows with material record, parse and weights."""
        return self.combine(self.period_sales)

    # -- reports ----------------------------------------------------------------

    @cached_property
    def matched(self) -> DataFrame:
        return reports.matched_rows(self.combined)

    @cached_property
    def unmatched(self) -> DataFrame:
        return reports.unmatched_rows(self.combined)

    @cached_property
    def declared(self) -> DataFrame:
        return reports.declaration_rows(self.combined, self.settings)

    @cached_property
    def components(self) -> DataFrame:
        return reports.explode_components(self.declared, self.settings)

    @cached_property
    def category_weights(self) -> DataFrame:
        return reports.category_material_weight(self.components)

    @cached_property
    def group_rows(self) -> DataFrame:
        return reports.group_shares(self.category_weights, self.settings)

    @cached_property
    def report_a(self) -> DataFrame:
        return reports.order_shares(reports.material_share(self.group_rows))

    @cached_property
    def report_b(self) -> DataFrame:
        return reports.material_declaration_report(
            self.components, self.inputs.scope_categories, self.inputs.scope_suppliers
        )

    @cached_property
    def report_c(self) -> DataFrame:
        return reports.unmatched_declaration_report(
            self.unmatched, self.inputs.scope_categories, self.inputs.scope_suppliers, self.settings
        )

    @cached_property
    def lenient_report_b(self) -> DataFrame:
        """Report B and, marked ``recovered``, the same report over leniently read components."""
        read = self.read_rejected(self.composition_texts).groupBy("text").agg(F.flatten(F.collect_list("found")).alias("recovered_components"))
        combined = self.combined.join(read, F.col("composition_text") == F.col("text"), "left")
        marked = lambda components, recovered: F.transform(
            components, lambda c: F.struct(c["pos"].alias("pos"), c["material"].alias("material"), c["pct"].alias("pct"), F.lit(recovered).alias("recovered"))
        )
        recovered = F.coalesce("recovered_components", F.array().cast(composition.COMPONENT_TYPE))
        both = combined.withColumn("components", F.concat(marked("components", False), marked(recovered, True))).drop("recovered_components", "text")
        components = reports.explode_components(reports.declaration_rows(both, self.settings), self.settings)
        return reports.material_declaration_report(components, self.inputs.scope_categories, self.inputs.scope_suppliers, ("recovered",))

    @cached_property
    def expected_materials(self) -> DataFrame:
        """What articles without a readable composition are expected to be made of."""
        evidence = shares.article_evidence(self.inputs.articles, self.article_materials, self.inputs.material_aliases)
        groups = shares.learn_groups(evidence, shares.known_shares(self.article_materials_parsed))
        return shares.expected_materials(evidence, groups)

    @cached_property
    def report_c_by_material(self) -> DataFrame:
        """Report C with every row's kilograms spread over materials."""
        spread = self.report_c.join(shares.estimated_shares(self.expected_materials), "article_id")
        return spread.select(*reports.DECLARATION_KEYS, "Material", "share", (F.col("share") * F.col("Total_Weight")).alias("estimated_kg"))
