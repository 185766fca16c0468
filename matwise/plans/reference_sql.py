"""DuckDB statements that state what the declaration jobs return.

They run over the input tables registered as views under their own names and
serve as an independent statement of each job's result in tests. They use the
default settings: calendar 2025, NL and BE, 'Private label', targets
polyester, katoen and viscose, cap 250000 g. Weights are summed as exact
integers of 1e-5 kg, like the Spark jobs, so both agree to the last bit.
"""

from __future__ import annotations

from matwise.functions.text import ascii_fold_table, unicode_whitespace_class

PERIOD = "DATE '2025-01-01' AND DATE '2025-12-31'"
COUNTRIES = "('NL', 'BE')"
TARGETS = "('polyester', 'katoen', 'viscose')"


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# Generated from unicodedata: each non-ASCII code point with the ASCII part of its
# compatibility decomposition.
ASCII_FOLD_VALUES = ", ".join(f"({_sql_str(c)}, {_sql_str(a)})" for c, a in ascii_fold_table().items())

WHITESPACE = unicode_whitespace_class()


def units_to_kg(x: str) -> str:
    return f"(({x})::BIGINT)::DOUBLE / 100000.0"


def rounded_kg(x: str) -> str:
    return f"((CASE WHEN ({x}) < 0 THEN -1 ELSE 1 END) * ((abs({x}) + 500) // 1000))::DOUBLE / 100.0"


def share_pct(part: str, total: str) -> str:
    return (
        f"CASE WHEN ({total}) > 0 THEN ((CASE WHEN ({part}) < 0 THEN -1 ELSE 1 END) * "
        f"((20000 * abs({part}) + ({total})) // (2 * ({total}))))::DOUBLE / 100.0 END"
    )


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


# -- shared prefix: properties, parse, sales, combined rows ----------------------

PROPERTIES_CTES = f"""
codes AS (
  SELECT DISTINCT property_code FROM article_properties
  WHERE property_code IS NOT NULL
    AND (contains(lower(property_desc), 'materiaal') OR contains(lower(property_desc), 'material'))
),
selected AS (
  SELECT article_id, property_code, property_desc, property_text FROM article_properties
  WHERE property_code IN (SELECT property_code FROM codes)
),
clean AS (
  SELECT article_id, property_code,
         CASE WHEN property_code = 'Y02' THEN 'materiaal' ELSE replace(property_desc, '.', '') END AS property_desc,
         replace(lower(property_text), '.', '') AS property_text
  FROM selected
),
labelled AS (SELECT *, property_code || ' - ' || lower(property_desc) AS code_desc FROM clean),
long AS (SELECT article_id, code_desc AS label, min(property_text) AS text FROM labelled GROUP BY article_id, code_desc),
others AS (
  SELECT article_id, text, bool_or(label IS NULL) AS null_label, min(label) AS first_label FROM long
  WHERE (label IS NULL OR label NOT IN ('Y02 - materiaal', 'QBC - materiaal')) AND text IS NOT NULL
  GROUP BY article_id, text
),
other_lists AS (
  SELECT article_id, list(text ORDER BY (NOT null_label), first_label) AS lst FROM others GROUP BY article_id
),
mains AS (
  SELECT article_id,
         max(CASE WHEN label = 'Y02 - materiaal' THEN text END) AS composition_text,
         max(CASE WHEN label = 'QBC - materiaal' THEN text END) AS main_material_text
  FROM long GROUP BY article_id
),
collapsed AS (
  SELECT m.article_id, m.composition_text, m.main_material_text,
         coalesce(o.lst, []::VARCHAR[]) AS list_other_material,
         len(coalesce(o.lst, []::VARCHAR[]))::INTEGER AS size_list_other
  FROM mains m LEFT JOIN other_lists o USING (article_id)
)"""

FOLD_CTES = f"""
fold(c, a) AS (VALUES {ASCII_FOLD_VALUES})"""


def parse_ctes(p: str, texts_sql: str) -> str:
    """CTEs parsing the distinct texts of ``texts_sql`` (column ``text``); names prefixed by ``p``."""
    return f"""
{p}texts AS ({texts_sql}),
{p}frag_lists AS (SELECT text, string_split_regex(text, '[,/]') AS parts FROM {p}texts WHERE text <> ''),
{p}tokens AS (
  SELECT text, unnest(generate_series(0, len(parts) - 1))::INTEGER AS pos, unnest(parts) AS fragment FROM {p}frag_lists
),
{p}tokens2 AS (
  SELECT text, pos, fragment, TRY_CAST(regexp_extract(fragment, '([0-9]+)%', 1) AS BIGINT) AS pct,
         lower(trim(regexp_replace(fragment, '[0-9%]+|{WHITESPACE}+', ' ', 'g'), ' ')) AS pre
  FROM {p}tokens
),
{p}to_fold AS (
  SELECT pre, regexp_extract_all(pre, '(?s).') AS chs FROM (SELECT DISTINCT pre FROM {p}tokens2)
  WHERE regexp_matches(pre, '[^\\x{{1}}-\\x{{7F}}]')
),
{p}fold_chars AS (SELECT pre, unnest(generate_series(1, len(chs))) AS i, unnest(chs) AS ch FROM {p}to_fold),
{p}folded AS (
  SELECT f.pre, string_agg(CASE WHEN ord(f.ch) < 128 THEN f.ch ELSE coalesce(fold.a, '') END, '' ORDER BY f.i) AS name
  FROM {p}fold_chars f LEFT JOIN fold ON f.ch = fold.c GROUP BY f.pre
),
{p}names AS (
  SELECT t.text, t.pos, t.fragment, t.pct, coalesce(fd.name, t.pre) AS name
  FROM {p}tokens2 t LEFT JOIN {p}folded fd USING (pre)
),
{p}resolved AS (
  SELECT n.text, n.pos, n.fragment, n.pct, n.name, coalesce(a.material, n.name) AS resolved,
         a.alias IS NOT NULL AS alias_hit
  FROM {p}names n LEFT JOIN material_aliases a ON n.name = a.alias
),
{p}marked AS (SELECT *, resolved IN (SELECT material FROM material_names) AS recognized FROM {p}resolved),
{p}per_text AS (
  SELECT text,
         list({{'pos': pos, 'material': resolved, 'pct': coalesce(pct, 100)}} ORDER BY pos) FILTER (WHERE recognized) AS components,
         bool_or(alias_hit) AS alias_flag
  FROM {p}marked GROUP BY text
),
{p}parsed AS (
  SELECT t.text,
         coalesce(pt.components, []::STRUCT(pos INTEGER, material VARCHAR, pct BIGINT)[]) AS components,
         coalesce(pt.alias_flag, false) AS alias_flag
  FROM {p}texts t LEFT JOIN {p}per_text pt USING (text)
)"""


PARSE_CTES = FOLD_CTES + "," + parse_ctes(
    "", "SELECT DISTINCT composition_text AS text FROM collapsed WHERE composition_text IS NOT NULL"
) + """,
materials_parsed AS (
  SELECT c.article_id, c.composition_text, c.main_material_text, c.list_other_material AS other_material_field,
         coalesce(p.components, []::STRUCT(pos INTEGER, material VARCHAR, pct BIGINT)[]) AS components,
         coalesce(p.alias_flag, false) AS alias_flag
  FROM collapsed c LEFT JOIN parsed p ON c.composition_text = p.text
)"""

SALES_CTES = f"""
period_rows AS (
  SELECT * FROM daily_sales WHERE date_date BETWEEN {PERIOD} AND country_code IN {COUNTRIES}
),
period_sales AS (
  SELECT article_id, country_code, sum(actualised_sales_qty)::BIGINT AS actualised_sales_qty,
         sum(net_despatch_qty)::BIGINT AS net_despatch_qty
  FROM period_rows GROUP BY article_id, country_code
),
enriched AS (
  SELECT coalesce(s.article_id, 0) AS article_id, s.country_code,
         coalesce(s.actualised_sales_qty, 0) AS actualised_sales_qty, coalesce(s.net_despatch_qty, 0) AS net_despatch_qty,
         a.article_desc, a.brand_name, a.brand_line_name, a.preferred_supplier_name,
         coalesce(a.private_brand_ind, 0) AS private_brand_ind, a.business_model_desc,
         a.mcc_1_name, a.mcc_2_name, a.mcc_3_name, a.bss_1_name, a.bss_2_name,
         coalesce(a.article_type_id, 0) AS article_type_id
  FROM period_sales s LEFT JOIN articles a ON s.article_id = a.article_id
),
weights AS (
  SELECT coalesce(article_id, 0) AS article_id, coalesce(preferred_supplier_id, 0) AS preferred_supplier_id,
         coalesce(article_gross_weight_num, 0) AS article_gross_weight_num,
         coalesce(article_gross_weight_num_corrected, 0) AS article_gross_weight_num_corrected
  FROM (
    SELECT DISTINCT article_id, preferred_supplier_id, article_gross_weight_num,
           CASE WHEN article_gross_weight_num > 250000 THEN 250000 ELSE article_gross_weight_num END
             AS article_gross_weight_num_corrected
    FROM articles
  )
)"""

COMBINED_CTES = f"""
combined AS (
  SELECT e.*, m.composition_text, m.main_material_text, m.other_material_field,
         coalesce(m.components, []::STRUCT(pos INTEGER, material VARCHAR, pct BIGINT)[]) AS components,
         coalesce(m.alias_flag, false) AS alias_flag,
         w.preferred_supplier_id, w.article_gross_weight_num, w.article_gross_weight_num_corrected
  FROM enriched e LEFT JOIN materials_parsed m ON e.article_id = m.article_id
  LEFT JOIN weights w ON e.article_id = w.article_id
),
declared AS (SELECT * FROM combined WHERE len(components) > 0 AND business_model_desc = 'Private label'),
exploded AS (SELECT *, unnest(components) AS c FROM declared),
components AS (
  SELECT *, c.pos AS pos, c.material AS Material, c.pct::DOUBLE AS Percentage,
         c.pct::HUGEINT * article_gross_weight_num::HUGEINT * net_despatch_qty::HUGEINT AS units,
         c.pct::HUGEINT * article_gross_weight_num_corrected::HUGEINT * net_despatch_qty::HUGEINT AS capped_units
  FROM exploded
),
unmatched AS (
  SELECT *, article_gross_weight_num::HUGEINT * net_despatch_qty::HUGEINT * 100 AS units
  FROM combined WHERE len(components) = 0
),
cat AS (SELECT mcc_1_name, bss_2_name, Material, sum(units) AS units FROM components GROUP BY ALL),
grp AS (
  SELECT *, bool_or(Material IN {TARGETS}) OVER w AS has_target, sum(units) OVER w AS group_units
  FROM cat WHERE mcc_1_name IS NOT NULL AND bss_2_name IS NOT NULL
  WINDOW w AS (PARTITION BY mcc_1_name, bss_2_name)
),
report_a AS (
  SELECT mcc_1_name, bss_2_name, Material, {share_pct('units', 'group_units')} AS Material_Share_Percentage,
         {units_to_kg('units')} AS Total_Material_Weight_kg, {units_to_kg('group_units')} AS Total_BSS2_Weight_kg
  FROM grp WHERE has_target AND group_units > 0 AND units IS NOT NULL
),
in_scope AS (
  SELECT * FROM components
  WHERE mcc_3_name IN (SELECT mcc_3_name FROM scope_categories)
    AND preferred_supplier_name IN (SELECT supplier_name FROM scope_suppliers)
),
report_b AS (
  SELECT Material, mcc_3_name, preferred_supplier_name, article_desc, article_id, business_model_desc, country_code,
         net_despatch_qty, {rounded_kg('sum(units)')} AS Total_Weight
  FROM in_scope GROUP BY ALL
),
report_c AS (
  SELECT mcc_3_name, preferred_supplier_name, article_desc, article_id, business_model_desc, country_code,
         net_despatch_qty, {rounded_kg('sum(units)')} AS Total_Weight
  FROM unmatched
  WHERE mcc_3_name IN (SELECT mcc_3_name FROM scope_categories)
    AND preferred_supplier_name IN (SELECT supplier_name FROM scope_suppliers)
  GROUP BY ALL
)"""

PREFIX = "WITH " + ",".join([PROPERTIES_CTES, PARSE_CTES, SALES_CTES, COMBINED_CTES]) + "\n"


def _q(body: str) -> str:
    return PREFIX + body


def _totals(report: str) -> str:
    return _q(
        f"SELECT sum(net_despatch_qty)::BIGINT AS total_net_despatch_qty, "
        f"(sum(round(Total_Weight * 100)::BIGINT))::DOUBLE / 100.0 AS total_weight FROM {report}"
    )


REPORT_B_COLUMNS = (
    "Material, mcc_3_name, preferred_supplier_name, article_desc, article_id, business_model_desc, "
    "country_code, net_despatch_qty, Total_Weight"
)

MATERIAL_DECLARATION_REPORT = _q("SELECT * FROM report_b")

QUERIES: dict[str, str] = {
    "discover_property_codes": _q("SELECT property_code FROM codes"),
    "select_material_properties": _q("SELECT * FROM selected"),
    "clean_properties": _q("SELECT article_id, property_code, property_desc, property_text, code_desc FROM labelled"),
    "pivot_properties": _q("SELECT * FROM long"),
    "collapse_other_materials": _q("SELECT * FROM collapsed"),
    "article_materials": _q(
        "SELECT article_id, composition_text, main_material_text, list_other_material AS other_material_field FROM collapsed"
    ),
    "fallback_coverage": _q(
        "SELECT size_list_other, count(*) AS count FROM collapsed "
        "WHERE composition_text IS NULL AND main_material_text IS NULL GROUP BY size_list_other"
    ),
    "property_code_profile": _q(
        f"""SELECT p.property_code, count(*) AS n_rows, count(DISTINCT p.article_id) AS n_articles,
               count(DISTINCT p.property_desc) AS n_desc, count(*) FILTER (WHERE p.property_desc IS NULL) AS n_null_desc,
               count(*) FILTER (WHERE p.property_text IS NULL OR NOT regexp_matches(p.property_text, '[^{WHITESPACE[1:-1]}]'))
                 AS n_blank_text,
               bool_or(c.property_code IS NOT NULL) AS discovered
        FROM article_properties p LEFT JOIN codes c ON p.property_code = c.property_code
        GROUP BY p.property_code"""
    ),
    "conflicting_compositions": _q(
        """SELECT article_id, count(*)::INTEGER AS n_texts, list(property_text ORDER BY property_text) AS texts
        FROM (SELECT DISTINCT article_id, property_text FROM labelled WHERE property_code = 'Y02' AND property_text IS NOT NULL)
        GROUP BY article_id HAVING count(*) >= 2"""
    ),
    "tokenize_compositions": _q("SELECT text, pos, fragment, pct FROM tokens2"),
    "normalize_material_names": _q("SELECT text, pos, fragment, pct, name FROM names"),
    "resolve_aliases": _q("SELECT text, pos, name, pct, resolved, alias_hit FROM resolved"),
    "recognize_materials": _q(
        "SELECT text, pos, resolved AS material, coalesce(pct, 100) AS pct FROM marked WHERE recognized"
    ),
    "parse_compositions": _q("SELECT * FROM parsed"),
    "alias_usage_count": _q("SELECT count(*) FILTER (WHERE alias_flag) AS Edge_Case_Flag_Count FROM combined"),
    "unrecognized_fragment_frequency": _q(
        """SELECT r.name, count(DISTINCT c.article_id) AS n_articles, count(*) AS n_fragments, bool_or(r.alias_hit) AS aliased
        FROM marked r JOIN collapsed c ON c.composition_text = r.text
        WHERE r.name <> '' AND NOT r.recognized GROUP BY r.name"""
    ),
    "alias_hit_frequency": _q(
        """SELECT a.alias, a.material, coalesce(h.n, 0) AS n_articles,
               a.material IN (SELECT material FROM material_names) AS recognized
        FROM material_aliases a LEFT JOIN (
          SELECT n.name, count(DISTINCT c.article_id) AS n FROM names n JOIN collapsed c ON c.composition_text = n.text
          GROUP BY n.name) h ON a.alias = h.name"""
    ),
    "period_country_sales": _q("SELECT * FROM period_sales"),
    "enrich_sales": _q("SELECT * FROM enriched"),
    "article_weights": _q("SELECT * FROM weights"),
    "sales_listing": _q(
        "SELECT article_id, country_code, actualised_sales_qty, net_despatch_qty, business_model_desc, mcc_1_name, "
        "mcc_3_name, preferred_supplier_name FROM enriched ORDER BY article_id"
    ),
    "combined_row_counts": _q(
        "SELECT count(*) AS combined_rows, count(*) FILTER (WHERE len(components) > 0 "
        "AND business_model_desc = 'Private label') AS matched_private_label FROM combined"
    ),
    "sales_without_article": _q(
        """SELECT s.article_id, count(*) AS n_rows, sum(s.net_despatch_qty)::BIGINT AS net_despatch_qty,
               s.article_id IN (SELECT article_id FROM article_properties) AS has_properties
        FROM period_rows s WHERE s.article_id IS NOT NULL AND s.article_id NOT IN (SELECT article_id FROM articles)
        GROUP BY s.article_id"""
    ),
    "country_code_anomalies": _q(
        f"""SELECT country_code, count(*) AS n_rows, sum(net_despatch_qty)::BIGINT AS net_despatch_qty,
               CASE WHEN regexp_full_match(upper({strip_ws('country_code')}), '[A-Z]{{2}}')
                    THEN upper({strip_ws('country_code')}) END AS cleaned
        FROM daily_sales WHERE country_code IS NULL OR NOT regexp_full_match(country_code, '[A-Z]{{2}}')
        GROUP BY country_code"""
    ),
    "late_sales_rows": _q(
        """SELECT date_date, count(*) AS n_rows,
               count(*) FILTER (WHERE epoch(loaded_at) >= ((date_date - DATE '1970-01-01') + 2) * 86400) AS n_late,
               coalesce(sum(net_despatch_qty) FILTER (WHERE epoch(loaded_at) >= ((date_date - DATE '1970-01-01') + 2) * 86400), 0)::BIGINT
                 AS late_net_qty,
               max((loaded_at AT TIME ZONE 'UTC')::DATE - date_date)::INTEGER AS max_delay_days
        FROM daily_sales WHERE date_date IS NOT NULL GROUP BY date_date"""
    ),
    "late_row_restatement": _q(
        """SELECT date_date, country_code, on_time_net, final_net, final_net - on_time_net AS restated, late_rows FROM (
          SELECT date_date, country_code,
                 coalesce(sum(net_despatch_qty) FILTER (WHERE NOT late), 0)::BIGINT AS on_time_net,
                 coalesce(sum(net_despatch_qty), 0)::BIGINT AS final_net,
                 count(*) FILTER (WHERE late) AS late_rows
          FROM (SELECT *, coalesce(epoch(loaded_at) >= ((date_date - DATE '1970-01-01') + 2) * 86400, false) AS late
                FROM period_rows)
          GROUP BY date_date, country_code) WHERE late_rows > 0"""
    ),
    "duplicate_sales_rows": _q(
        "SELECT *, count(*) AS copies FROM daily_sales GROUP BY ALL HAVING count(*) >= 2"
    ),
    "negative_despatch_articles": _q(
        """SELECT s.article_id, s.country_code, s.net_despatch_qty, s.actualised_sales_qty, a.business_model_desc, a.mcc_1_name
        FROM period_sales s LEFT JOIN articles a ON s.article_id = a.article_id WHERE s.net_despatch_qty < 0"""
    ),
    "matched_articles_listing": _q(
        'SELECT article_id, mcc_1_name, composition_text AS "Y02 - materiaal", components, alias_flag, bss_2_name '
        "FROM combined WHERE len(components) > 0"
    ),
    "unmatched_articles_listing": _q(
        'SELECT article_id, composition_text AS "Y02 - materiaal", mcc_1_name, mcc_2_name, preferred_supplier_name, '
        "net_despatch_qty, business_model_desc, article_gross_weight_num FROM combined WHERE len(components) = 0"
    ),
    "explode_components": _q(
        f"""SELECT article_id, country_code, mcc_1_name, bss_2_name, mcc_3_name, preferred_supplier_name,
               net_despatch_qty, article_gross_weight_num, pos, Material, Percentage,
               {units_to_kg('units')} AS Material_Weight_kg FROM components"""
    ),
    "unmatched_line_weight": _q(
        f"""SELECT article_id, country_code, mcc_3_name, preferred_supplier_name, article_desc, business_model_desc,
               net_despatch_qty, article_gross_weight_num, {units_to_kg('units')} AS Total_Weight FROM unmatched"""
    ),
    "category_material_weight": _q(
        f"SELECT mcc_1_name, bss_2_name, Material, {units_to_kg('units')} AS Total_Material_Weight_kg FROM cat"
    ),
    "target_material_groups": _q(
        f"SELECT mcc_1_name, bss_2_name, Material, {units_to_kg('units')} AS Total_Material_Weight_kg FROM grp WHERE has_target"
    ),
    "group_weight_totals": _q(
        f"""SELECT mcc_1_name, bss_2_name, Material, {units_to_kg('units')} AS Total_Material_Weight_kg,
               {units_to_kg('group_units')} AS Total_BSS2_Weight_kg FROM grp WHERE has_target"""
    ),
    "material_share_report": _q(
        "SELECT * FROM report_a ORDER BY mcc_1_name, bss_2_name, Material_Share_Percentage DESC, Material"
    ),
    "ordered_material_share": _q(
        "SELECT * FROM report_a ORDER BY mcc_1_name, bss_2_name, Material_Share_Percentage DESC, Material"
    ),
    "declaration_scope_filter": _q(
        """SELECT article_id, mcc_3_name, preferred_supplier_name FROM articles
        WHERE mcc_3_name IN (SELECT mcc_3_name FROM scope_categories)
          AND preferred_supplier_name IN (SELECT supplier_name FROM scope_suppliers)"""
    ),
    "material_declaration_report": MATERIAL_DECLARATION_REPORT,
    "unmatched_declaration_report": _q("SELECT * FROM report_c"),
    "material_declaration_totals": _totals("report_b"),
    "unmatched_declaration_totals": _totals("report_c"),
    "capped_weight_declaration": _q(
        f"""SELECT Material, mcc_3_name, preferred_supplier_name, article_desc, article_id, business_model_desc,
               country_code, net_despatch_qty, {rounded_kg('sum(capped_units)')} AS Total_Weight
        FROM in_scope GROUP BY ALL"""
    ),
    "monthly_material_weight": _q(
        f"""SELECT month, country_code, Material, {units_to_kg('sum(u)')} AS kg FROM (
          SELECT ms.month, ms.country_code, c.material AS Material,
                 c.pct::HUGEINT * w.article_gross_weight_num::HUGEINT * ms.qty::HUGEINT AS u
          FROM (SELECT article_id, country_code, date_trunc('month', date_date)::DATE AS month,
                       coalesce(sum(net_despatch_qty), 0)::BIGINT AS qty
                FROM period_rows GROUP BY ALL) ms
          JOIN articles a ON ms.article_id = a.article_id
          JOIN materials_parsed m ON ms.article_id = m.article_id
          LEFT JOIN weights w ON ms.article_id = w.article_id,
          unnest(m.components) AS u(c)
          WHERE a.business_model_desc = 'Private label' AND len(m.components) > 0)
        GROUP BY ALL"""
    ),
    "supplier_material_weight": _q(
        f"""SELECT preferred_supplier_name, Material, {units_to_kg('sum(units)')} AS kg,
               count(DISTINCT article_id) AS n_articles FROM components GROUP BY ALL"""
    ),
    "country_material_weight": _q(
        f"""SELECT country_code, Material, {units_to_kg('units')} AS kg, {share_pct('units', 'total')} AS share_pct FROM (
          SELECT *, sum(units) OVER (PARTITION BY country_code) AS total FROM (
            SELECT country_code, Material, sum(units) AS units FROM components GROUP BY ALL))"""
    ),
    "unknown_composition_weight_by_supplier": _q(
        f"""SELECT preferred_supplier_name, {units_to_kg('t')} AS total_kg, {units_to_kg('u')} AS unmatched_kg,
               {share_pct('u', 't')} AS unmatched_pct FROM (
          SELECT preferred_supplier_name, sum(x) AS t, sum(x) FILTER (WHERE len(components) = 0) AS u FROM (
            SELECT *, article_gross_weight_num::HUGEINT * net_despatch_qty::HUGEINT * 100 AS x FROM combined)
          GROUP BY preferred_supplier_name)"""
    ),
    "material_hierarchy_rollup": _q(
        f"""SELECT (3 - grouping(mcc_1_name) - grouping(mcc_2_name) - grouping(mcc_3_name))::INTEGER AS level,
               mcc_1_name, mcc_2_name, mcc_3_name, Material, {units_to_kg('sum(units)')} AS kg
        FROM components
        GROUP BY GROUPING SETS ((Material, mcc_1_name, mcc_2_name, mcc_3_name), (Material, mcc_1_name, mcc_2_name),
                                (Material, mcc_1_name), (Material))"""
    ),
    "composition_coverage_by_category": _q(
        f"""SELECT mcc_1_name, n_articles, n_with_text, n_recognised,
               {share_pct('n_recognised::HUGEINT', 'n_articles::HUGEINT')} AS recognised_pct FROM (
          SELECT a.mcc_1_name, count(DISTINCT a.article_id) AS n_articles,
                 count(DISTINCT a.article_id) FILTER (WHERE m.composition_text IS NOT NULL
                   AND {strip_ws('m.composition_text')} <> '') AS n_with_text,
                 count(DISTINCT a.article_id) FILTER (WHERE len(m.components) > 0) AS n_recognised
          FROM (SELECT DISTINCT article_id, mcc_1_name FROM articles) a
          LEFT JOIN materials_parsed m ON a.article_id = m.article_id
          GROUP BY a.mcc_1_name)"""
    ),
    "article_material_dimension": _q(
        """SELECT p.article_id, w.article_gross_weight_num, p.Material, p.pct_total,
               ((p.pct_total::HUGEINT * w.article_gross_weight_num::HUGEINT)::BIGINT)::DOUBLE / 100.0 AS grams_per_unit
        FROM (SELECT article_id, c.material AS Material, sum(c.pct)::BIGINT AS pct_total
              FROM (SELECT article_id, unnest(components) AS c FROM materials_parsed WHERE len(components) > 0)
              GROUP BY ALL) p
        LEFT JOIN (SELECT DISTINCT article_id, article_gross_weight_num FROM articles) w ON p.article_id = w.article_id"""
    ),
    "duplicate_article_records": _q(
        """SELECT article_id, n_rows, n_distinct, differing FROM (
          SELECT article_id, count(*) AS n_rows,
                 count(DISTINCT (article_desc, brand_name, brand_line_name, preferred_supplier_id, preferred_supplier_name,
                   private_brand_ind, business_model_desc, mcc_1_name, mcc_2_name, mcc_3_name, bss_1_name, bss_2_name,
                   article_type_id, article_gross_weight_num)) AS n_distinct,
                 list_filter([
                   CASE WHEN count(DISTINCT article_desc) + max((article_desc IS NULL)::INT) > 1 THEN 'article_desc' END,
                   CASE WHEN count(DISTINCT article_gross_weight_num) + max((article_gross_weight_num IS NULL)::INT) > 1 THEN 'article_gross_weight_num' END,
                   CASE WHEN count(DISTINCT article_type_id) + max((article_type_id IS NULL)::INT) > 1 THEN 'article_type_id' END,
                   CASE WHEN count(DISTINCT brand_line_name) + max((brand_line_name IS NULL)::INT) > 1 THEN 'brand_line_name' END,
                   CASE WHEN count(DISTINCT brand_name) + max((brand_name IS NULL)::INT) > 1 THEN 'brand_name' END,
                   CASE WHEN count(DISTINCT bss_1_name) + max((bss_1_name IS NULL)::INT) > 1 THEN 'bss_1_name' END,
                   CASE WHEN count(DISTINCT bss_2_name) + max((bss_2_name IS NULL)::INT) > 1 THEN 'bss_2_name' END,
                   CASE WHEN count(DISTINCT business_model_desc) + max((business_model_desc IS NULL)::INT) > 1 THEN 'business_model_desc' END,
                   CASE WHEN count(DISTINCT mcc_1_name) + max((mcc_1_name IS NULL)::INT) > 1 THEN 'mcc_1_name' END,
                   CASE WHEN count(DISTINCT mcc_2_name) + max((mcc_2_name IS NULL)::INT) > 1 THEN 'mcc_2_name' END,
                   CASE WHEN count(DISTINCT mcc_3_name) + max((mcc_3_name IS NULL)::INT) > 1 THEN 'mcc_3_name' END,
                   CASE WHEN count(DISTINCT preferred_supplier_id) + max((preferred_supplier_id IS NULL)::INT) > 1 THEN 'preferred_supplier_id' END,
                   CASE WHEN count(DISTINCT preferred_supplier_name) + max((preferred_supplier_name IS NULL)::INT) > 1 THEN 'preferred_supplier_name' END,
                   CASE WHEN count(DISTINCT private_brand_ind) + max((private_brand_ind IS NULL)::INT) > 1 THEN 'private_brand_ind' END
                 ], lambda x: x IS NOT NULL) AS differing
          FROM articles GROUP BY article_id HAVING count(*) > 1)"""
    ),
    "overweight_articles": _q(
        f"""SELECT f.article_id, f.article_gross_weight_num, f.issue, q.qty AS net_despatch_qty,
               {units_to_kg('f.article_gross_weight_num::HUGEINT * q.qty::HUGEINT * 100')} AS kg_raw,
               {units_to_kg('(CASE WHEN f.article_gross_weight_num > 250000 THEN 250000 ELSE f.article_gross_weight_num END)::HUGEINT * q.qty::HUGEINT * 100')} AS kg_capped
        FROM (SELECT DISTINCT article_id, article_gross_weight_num,
                     CASE WHEN article_gross_weight_num IS NULL THEN 'null'
                          WHEN article_gross_weight_num <= 0 THEN 'non_positive' ELSE 'over_cap' END AS issue
              FROM articles WHERE article_gross_weight_num IS NULL OR article_gross_weight_num <= 0
                 OR article_gross_weight_num > 250000) f
        LEFT JOIN (SELECT article_id, sum(net_despatch_qty)::BIGINT AS qty FROM period_rows GROUP BY article_id) q
          ON f.article_id = q.article_id"""
    ),
    "business_model_variants": _q(
        f"""SELECT v.business_model_desc, count(DISTINCT v.article_id) AS n_articles, sum(q.qty)::BIGINT AS net_despatch_qty
        FROM (SELECT DISTINCT business_model_desc, article_id FROM articles
              WHERE business_model_desc IS NULL OR (business_model_desc <> 'Private label'
                AND lower({strip_ws('business_model_desc')}) = 'private label')) v
        LEFT JOIN (SELECT article_id, sum(net_despatch_qty) AS qty FROM period_rows GROUP BY article_id) q
          ON v.article_id = q.article_id
        GROUP BY v.business_model_desc"""
    ),
    "supplier_name_conflicts": _q(
        """SELECT 'id' AS kind, sid::VARCHAR AS value, list(sname ORDER BY sname) AS names, [sid] AS ids
        FROM (SELECT DISTINCT preferred_supplier_id AS sid, preferred_supplier_name AS sname FROM articles
              WHERE preferred_supplier_id IS NOT NULL AND preferred_supplier_name IS NOT NULL)
        GROUP BY sid HAVING count(*) > 1
        UNION ALL
        SELECT 'name', sname, [sname], list(sid ORDER BY sid)
        FROM (SELECT DISTINCT preferred_supplier_id AS sid, preferred_supplier_name AS sname FROM articles
              WHERE preferred_supplier_id IS NOT NULL AND preferred_supplier_name IS NOT NULL)
        GROUP BY sname HAVING count(*) > 1"""
    ),
    "dictionary_consistency": _q(
        """SELECT * FROM (
          SELECT alias, material AS target, material NOT IN (SELECT material FROM material_names) AS not_in_vocabulary,
                 alias = material AS self_mapping,
                 alias IN (SELECT material FROM material_names) AND alias <> material AS shadows_material
          FROM material_aliases) WHERE not_in_vocabulary OR self_mapping OR shadows_material"""
    ),
    "declaration_scope_coverage": _q(
        f"""SELECT list, name,
               count(DISTINCT article_id) FILTER (WHERE ex) AS n_exact,
               count(DISTINCT article_id) FILTER (WHERE NOT ex AND article_id NOT IN (
                 SELECT article_id FROM articles a2 WHERE (CASE WHEN list = 'category' THEN a2.mcc_3_name
                   ELSE a2.preferred_supplier_name END) = name)) AS n_loose
        FROM (
          SELECT e.list, e.name, a.article_id, a.v = e.name AS ex
          FROM (SELECT DISTINCT 'category' AS list, mcc_3_name AS name FROM scope_categories
                UNION ALL SELECT DISTINCT 'supplier', supplier_name FROM scope_suppliers) e
          LEFT JOIN (SELECT article_id, mcc_3_name AS v, 'category' AS list FROM articles WHERE mcc_3_name IS NOT NULL
                     UNION ALL SELECT article_id, preferred_supplier_name, 'supplier' FROM articles
                     WHERE preferred_supplier_name IS NOT NULL) a
            ON a.list = e.list AND lower({strip_ws('a.v')}) = lower({strip_ws('e.name')}))
        GROUP BY list, name"""
    ),
    "approx_top_fragments": _q(
        """SELECT name, n_fragments_est FROM (
          SELECT r.name, count(*) AS n_fragments_est
          FROM marked r JOIN collapsed c ON c.composition_text = r.text
          WHERE r.name <> '' AND NOT r.recognized GROUP BY r.name)
        ORDER BY n_fragments_est DESC, name LIMIT 50"""
    ),
}


def _summary_row(name: str, report: str) -> str:
    return (
        f"SELECT '{name}' AS report, count(*) AS row_count, sum(net_despatch_qty)::BIGINT AS total_qty, "
        f"(sum(round(Total_Weight * 100)::BIGINT))::DOUBLE / 100.0 AS total_kg FROM {report}"
    )


QUERIES.update({
    "ingest_daily_sales": "SELECT * FROM daily_sales",
    "ingest_article_properties": "SELECT * FROM article_properties",
    "ingest_articles": "SELECT * FROM articles",
    "incremental_sales_merge": _q("SELECT * FROM period_sales"),
    "restartable_declaration_stream": MATERIAL_DECLARATION_REPORT,
    "streaming_sales_totals": (
        "SELECT date_date, country_code, count(*) AS n_rows, sum(actualised_sales_qty)::BIGINT AS actualised_sales_qty, "
        "sum(net_despatch_qty)::BIGINT AS net_despatch_qty FROM daily_sales GROUP BY date_date, country_code"
    ),
    "streaming_material_weight": _q(
        f"""SELECT date_date, country_code, Material, {units_to_kg('sum(u)')} AS kg FROM (
          SELECT r.date_date, r.country_code, c.material AS Material,
                 c.pct::HUGEINT * w.article_gross_weight_num::HUGEINT * r.net_despatch_qty::HUGEINT AS u
          FROM period_rows r
          JOIN articles a ON r.article_id = a.article_id
          JOIN materials_parsed m ON r.article_id = m.article_id
          JOIN weights w ON r.article_id = w.article_id,
          unnest(m.components) AS t(c)
          WHERE a.business_model_desc = 'Private label' AND len(m.components) > 0)
        GROUP BY ALL"""
    ),
    "annual_declaration_run": _q(
        "SELECT 'A' AS report, count(*) AS row_count, NULL::BIGINT AS total_qty, NULL::DOUBLE AS total_kg FROM report_a "
        f"UNION ALL {_summary_row('B', 'report_b')} UNION ALL {_summary_row('C', 'report_c')}"
    ),
    "declaration_export_by_country": _q(
        "SELECT country_code, count(*) AS n_rows, sum(net_despatch_qty)::BIGINT AS total_qty, "
        "(sum(round(Total_Weight * 100)::BIGINT))::DOUBLE / 100.0 AS total_kg FROM report_b GROUP BY country_code"
    ),
})


QUERIES["fuzzy_fragment_suggestions"] = _q(
    """SELECT name, candidate, target, distance FROM (
      SELECT *, min(distance) OVER (PARTITION BY name) AS best FROM (
        SELECT n.name, c.candidate, c.target, levenshtein(n.name, c.candidate)::INTEGER AS distance
        FROM (SELECT DISTINCT name FROM marked WHERE name <> '' AND NOT recognized AND length(name) >= 4
                AND text IN (SELECT composition_text FROM collapsed)) n,
             (SELECT alias AS candidate, material AS target FROM material_aliases
              UNION ALL SELECT material, material FROM material_names
                WHERE material NOT IN (SELECT alias FROM material_aliases)) c)
      WHERE distance <= 2)
    WHERE distance = best"""
)

QUERIES["fallback_composition_declaration"] = _q(
    ","
    + parse_ctes(
        "any_",
        """SELECT DISTINCT text FROM (
             SELECT main_material_text AS text FROM collapsed
             UNION ALL SELECT list_other_material[1] FROM collapsed) WHERE text IS NOT NULL""",
    )
    + f""",
fb AS (
  SELECT m.article_id,
         CASE WHEN len(m.components) > 0 THEN 'Y02' WHEN len(q.components) > 0 THEN 'QBC'
              WHEN len(o.components) > 0 THEN 'other' END AS source,
         CASE WHEN len(m.components) > 0 THEN m.components WHEN len(q.components) > 0 THEN q.components
              WHEN len(o.components) > 0 THEN o.components END AS fallback
  FROM materials_parsed m
  LEFT JOIN any_parsed q ON m.main_material_text = q.text
  LEFT JOIN any_parsed o ON m.other_material_field[1] = o.text
)
SELECT article_id, country_code, source, Material, {units_to_kg('sum(u)')} AS kg FROM (
  SELECT e.article_id, e.country_code, fb.source, c.material AS Material,
         c.pct::HUGEINT * w.article_gross_weight_num::HUGEINT * e.net_despatch_qty::HUGEINT AS u
  FROM enriched e JOIN fb ON e.article_id = fb.article_id
  LEFT JOIN weights w ON e.article_id = w.article_id,
  unnest(fb.fallback) AS t(c)
  WHERE fb.source IS NOT NULL AND e.business_model_desc = 'Private label')
GROUP BY ALL"""
)

IN_SCOPE = """mcc_3_name IN (SELECT mcc_3_name FROM scope_categories WHERE mcc_3_name IS NOT NULL)
    AND preferred_supplier_name IN (SELECT supplier_name FROM scope_suppliers WHERE supplier_name IS NOT NULL)"""

QUERIES["despatched_weight_balance"] = _q(
    f""",
outcomes AS (
  SELECT c.*, CASE
           WHEN c.article_id NOT IN (SELECT article_id FROM articles) THEN 'no_master'
           WHEN NOT coalesce({IN_SCOPE}, false) THEN 'out_of_scope'
           WHEN len(components) = 0 THEN 'unmatched'
           WHEN business_model_desc IS DISTINCT FROM 'Private label' THEN 'other_model'
           ELSE 'declared' END AS outcome,
         article_gross_weight_num::HUGEINT * net_despatch_qty::HUGEINT AS gross
  FROM combined c
)
SELECT country_code, outcome, count(*) AS n_rows, sum(net_despatch_qty)::BIGINT AS net_despatch_qty,
       {units_to_kg('sum(gross) * 100')} AS gross_kg,
       {units_to_kg("sum(CASE outcome WHEN 'declared' THEN gross * list_sum([c.pct FOR c IN components])::HUGEINT WHEN 'unmatched' THEN gross * 100 ELSE 0 END)")} AS declared_kg
FROM outcomes GROUP BY country_code, outcome"""
)

QUERIES["composition_percent_errors"] = _q(
    f"""SELECT article_id, country_code, any_value(composition_text) AS composition,
       any_value(list_sum([c.pct FOR c IN components]))::DOUBLE AS pct_total,
       {units_to_kg('sum(article_gross_weight_num::HUGEINT * net_despatch_qty::HUGEINT) * 100')} AS gross_kg,
       {units_to_kg('sum(article_gross_weight_num::HUGEINT * net_despatch_qty::HUGEINT * list_sum([c.pct FOR c IN components])::HUGEINT)')} AS declared_kg
    FROM declared WHERE {IN_SCOPE} AND list_sum([c.pct FOR c IN components]) <> 100
    GROUP BY article_id, country_code"""
)

QUERIES["composition_choice_range"] = _q(
    ","
    + parse_ctes("choice_", "SELECT DISTINCT property_text AS text FROM labelled WHERE property_code = 'Y02' AND property_text IS NOT NULL")
    + f""",
options AS (
  SELECT DISTINCT article_id, property_text AS text FROM labelled WHERE property_code = 'Y02' AND property_text IS NOT NULL
),
gross AS (
  SELECT article_id, sum(article_gross_weight_num::HUGEINT * net_despatch_qty::HUGEINT) AS gross
  FROM combined WHERE business_model_desc = 'Private label' AND {IN_SCOPE} GROUP BY article_id
),
mentioned AS (
  SELECT DISTINCT o.article_id, c.material FROM options o JOIN choice_parsed p USING (text), unnest(p.components) AS t(c)
),
by_choice AS (
  SELECT m.article_id, m.material, o.text,
         g.gross * coalesce(list_sum([c.pct FOR c IN p.components IF c.material = m.material]), 0)::HUGEINT AS units
  FROM mentioned m JOIN options o USING (article_id) JOIN choice_parsed p USING (text) JOIN gross g USING (article_id)
),
by_article AS (
  SELECT article_id, material, arg_min(units, text) AS used, min(units) AS low, max(units) AS high FROM by_choice GROUP BY ALL
)
SELECT material AS Material, {units_to_kg('sum(used)')} AS reported_kg, {units_to_kg('sum(low)')} AS low_kg,
       {units_to_kg('sum(high)')} AS high_kg, count(*) FILTER (WHERE low <> high) AS n_articles
FROM by_article GROUP BY material"""
)
