"""Each job's result stated in SQL for DuckDB, over the input tables registered as views
under their names (``trade_lines``, ``trade_flows``, ``gdp_series``, ...).

The statements follow the definitions directly -- windows where the Spark plan uses
joins, full joins where it uses roll-ups -- so that comparing a job with its statement
checks the plan. Base year 2021, target year 2026, standard profile unless named.
"""

from __future__ import annotations

# Missing-value tokens of the loaders and the number pattern of parseable values.
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {_TOKENS})"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {_NUM}) AND isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END)"


_YEAR = f"(CASE WHEN {_num('ref_year')} = floor({_num('ref_year')}) THEN CAST({_num('ref_year')} AS INTEGER) END)"

_REASON = f"""CASE
  WHEN ref_year IS NOT NULL AND ref_year = 'RefYear' THEN 'header'
  WHEN {_missing('ref_year')} OR {_missing('reporter_desc')} OR {_missing('flow_desc')}
    OR {_missing('partner_desc')} OR {_missing('cmd_code')} OR {_missing('primary_value')} THEN 'missing'
  WHEN {_YEAR} IS NULL OR {_num('primary_value')} IS NULL THEN 'unparseable'
  WHEN length(cmd_code) <> 6 THEN 'not_hs6'
  WHEN partner_desc = 'World' THEN 'world'
END"""

CLASSIFIED_LINES = f"""
SELECT source_file, line_no, received_at, {_YEAR} AS ref_year, reporter_desc AS reporter, flow_desc AS flow,
       partner_desc AS partner, cmd_code AS hs_code, {_num('primary_value')} AS value, {_REASON} AS reason
FROM trade_lines"""

KEPT_LINES = f"SELECT * FROM ({CLASSIFIED_LINES}) WHERE reason IS NULL"

SELECT_TRADE_COLUMNS = """
SELECT ref_year, reporter_desc AS reporter, flow_desc AS flow, partner_desc AS partner, cmd_code AS hs_code,
       primary_value AS value, source_file FROM trade_lines"""

DROP_REPEATED_HEADERS = """
SELECT source_file, line_no, ref_year, reporter_desc, flow_desc, partner_desc, cmd_code, primary_value
FROM trade_lines WHERE ref_year IS NULL OR ref_year <> 'RefYear'"""

DROP_INCOMPLETE = f"""
SELECT source_file, line_no, ref_year, reporter_desc, flow_desc, partner_desc, cmd_code, primary_value
FROM trade_lines WHERE NOT ({_missing('ref_year')} OR {_missing('reporter_desc')} OR {_missing('flow_desc')}
  OR {_missing('partner_desc')} OR {_missing('cmd_code')} OR {_missing('primary_value')})"""

CAST_TRADE_TYPES = f"""
SELECT source_file, line_no, {_YEAR} AS ref_year, {_num('primary_value')} AS value, cmd_code AS hs_code
FROM ({DROP_INCOMPLETE}) WHERE (ref_year IS NULL OR ref_year <> 'RefYear')
  AND {_YEAR} IS NOT NULL AND {_num('primary_value')} IS NOT NULL"""

KEEP_HS6 = "SELECT source_file, line_no, cmd_code FROM trade_lines WHERE length(cmd_code) = 6"

DROP_WORLD_PARTNER = """
SELECT source_file, line_no, partner_desc FROM trade_lines WHERE partner_desc IS NULL OR partner_desc <> 'World'"""

QUARANTINE_BAD_LINES = f"""
SELECT source_file, line_no, reason FROM ({CLASSIFIED_LINES})
WHERE reason IS NOT NULL AND (source_file LIKE 'exports/%' OR source_file LIKE 'imports/%')"""

EXPORT_LOAD = f"""
SELECT ref_year, reporter, flow, partner, hs_code, value, source_file FROM ({KEPT_LINES})
WHERE source_file LIKE 'exports/%'"""

IMPORT_LOAD = f"""
SELECT ref_year, reporter, flow, partner, hs_code, value, source_file FROM ({KEPT_LINES})
WHERE source_file LIKE 'imports/%'"""

MERGE_FACT_TABLES = f"""
SELECT CASE WHEN source_file LIKE 'exports/%' THEN 'exports' ELSE 'imports' END AS side,
       ref_year, reporter, flow, partner, hs_code, value
FROM ({KEPT_LINES}) WHERE source_file LIKE 'exports/%' OR source_file LIKE 'imports/%'"""

DATABASE_EXPORT = f"SELECT ref_year, reporter, flow, partner, hs_code, value FROM ({EXPORT_LOAD})"

INCREMENTAL_FILE_INGEST = f"SELECT * FROM ({EXPORT_LOAD}) UNION ALL SELECT * FROM ({IMPORT_LOAD})"

STREAMING_REPORTER_TOTALS = f"""
SELECT reporter, flow, ref_year, count(*) AS n_rows, sum(value) AS total_value
FROM ({INCREMENTAL_FILE_INGEST}) GROUP BY ALL"""

REPLACE_BY_ARRIVAL = f"""
WITH kept AS ({INCREMENTAL_FILE_INGEST.replace("source_file FROM", "source_file, received_at FROM")}),
ranked AS (
  SELECT *, max(received_at) OVER (PARTITION BY flow, ref_year, reporter) AS last_at FROM kept),
last AS (
  SELECT *, max(source_file) OVER (PARTITION BY flow, ref_year, reporter) AS last_file
  FROM ranked WHERE received_at = last_at)
SELECT ref_year, reporter, flow, partner, hs_code, value, source_file FROM last WHERE source_file = last_file"""

LOAD_MANIFEST = f"""
SELECT source_file, reporter, flow, ref_year,
       regexp_replace(reporter || '_' || flow || '_' || CAST(ref_year AS VARCHAR), '[^\\p{{L}}\\p{{Nd}}_]+', '_', 'g') AS label,
       count(*) AS rows_kept
FROM ({INCREMENTAL_FILE_INGEST}) GROUP BY source_file, reporter, flow, ref_year"""

REVISION_HISTORY = f"""
WITH f AS (
  SELECT source_file, flow, ref_year, reporter, max(received_at) AS arrived, count(*) AS rows_kept, sum(value) AS total_value
  FROM ({KEPT_LINES}) GROUP BY source_file, flow, ref_year, reporter)
SELECT source_file, flow, ref_year, reporter, CAST(row_number() OVER w AS INTEGER) AS version, rows_kept, total_value,
       lag(rows_kept) OVER w AS rows_before, lag(total_value) OVER w AS value_before,
       row_number() OVER w = count(*) OVER (PARTITION BY flow, ref_year, reporter) AS is_current
FROM f WINDOW w AS (PARTITION BY flow, ref_year, reporter ORDER BY arrived, source_file)"""

# -- facts and marginals ----------------------------------------------------------------
_FLOWS = """flows AS (
  SELECT ref_year, reporter, upper(left(flow, 1)) || lower(substr(flow, 2)) AS flow, partner, hs_code, value
  FROM trade_flows)"""

CANONICAL_FLOWS = f"WITH {_FLOWS} SELECT * FROM flows"

SLICE_FLOW = f"WITH {_FLOWS} SELECT * FROM flows WHERE ref_year = 2021 AND flow = 'Export' AND lower(hs_code) <> 'total'"

FACT_PREVIEW = "SELECT * FROM trade_flows ORDER BY ref_year, reporter, flow, partner, hs_code, value LIMIT 1000"

_MARGINALS = f"""{_FLOWS},
ex AS (SELECT reporter AS exporter, partner AS importer, hs_code, value FROM flows
       WHERE ref_year = 2021 AND flow = 'Export' AND lower(hs_code) <> 'total'),
im AS (SELECT reporter AS importer, partner, hs_code, value FROM flows
       WHERE ref_year = 2021 AND flow = 'Import' AND lower(hs_code) <> 'total'),
v_ik AS (SELECT exporter, hs_code, sum(value) AS v_ik FROM ex GROUP BY ALL),
v_k AS (SELECT hs_code, sum(value) AS v_k FROM ex GROUP BY ALL),
v_ij AS (SELECT exporter, importer, sum(value) AS v_ij FROM ex GROUP BY ALL),
v_jk AS (SELECT importer, hs_code, sum(value) AS v_jk FROM im GROUP BY ALL)"""

OBSERVED_EXPORTS = f"WITH {_MARGINALS} SELECT exporter, importer, hs_code, sum(value) AS trade_value FROM ex GROUP BY ALL"
EXPORTER_PRODUCT_TOTALS = f"WITH {_MARGINALS} SELECT * FROM v_ik"
WORLD_PRODUCT_TOTALS = f"WITH {_MARGINALS} SELECT * FROM v_k"
BILATERAL_TOTALS = f"WITH {_MARGINALS} SELECT * FROM v_ij"
MARKET_PRODUCT_TOTALS = f"WITH {_MARGINALS} SELECT * FROM v_jk"
PARTNER_IMPORT_TOTALS = f"WITH {_MARGINALS} SELECT partner AS country, hs_code, sum(value) AS m_partner FROM im GROUP BY ALL"

REPEATED_LOAD_AUDIT = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY reporter, flow, ref_year, partner, hs_code, value) > 1 AS again FROM trade_flows)
SELECT reporter, flow, ref_year, count(*) AS n_rows, count(*) FILTER (WHERE again) AS n_repeats,
       sum(value) AS total_value, sum(value) FILTER (WHERE again) AS repeated_value
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE again) > 0"""

MIRROR_DISCREPANCY = f"""
WITH {_FLOWS},
e AS (SELECT ref_year, reporter AS exporter, partner AS importer, hs_code, sum(value) AS export_value
      FROM flows WHERE flow = 'Export' GROUP BY ALL),
m AS (SELECT ref_year, partner AS exporter, reporter AS importer, hs_code, sum(value) AS import_value
      FROM flows WHERE flow = 'Import' GROUP BY ALL)
SELECT ref_year, exporter, importer, hs_code, export_value, import_value,
       CASE WHEN export_value <> 0 THEN import_value / export_value END AS ratio
FROM e FULL OUTER JOIN m USING (ref_year, exporter, importer, hs_code)"""

COMPLETED_EXPORTS = f"""
WITH m AS ({MIRROR_DISCREPANCY}),
f AS (SELECT ref_year, median(import_value / export_value) AS freight FROM m WHERE export_value > 0 AND import_value > 0 GROUP BY ALL)
SELECT ref_year, exporter, importer, hs_code, coalesce(export_value, import_value / coalesce(freight, 1)) AS value,
       CASE WHEN export_value IS NULL THEN 'partner' ELSE 'exporter' END AS origin
FROM m LEFT JOIN f USING (ref_year)"""

DIVERSIFICATION_PRODUCTS = f"""
WITH {_MARGINALS},
v AS (SELECT *, sum(v_ik) OVER (PARTITION BY exporter) AS e, sum(v_ik) OVER (PARTITION BY hs_code) AS w, sum(v_ik) OVER () AS t
      FROM v_ik WHERE v_ik > 0),
r AS (SELECT exporter, hs_code, (v_ik / e) / (w / t) AS rca FROM v),
s AS (SELECT *, count(*) OVER (PARTITION BY hs_code) AS n FROM r WHERE rca >= 1 - 1e-9),
c AS (SELECT a.hs_code, b.hs_code AS other, count(*) / greatest(a.n, b.n) AS closeness
      FROM s a JOIN s b ON a.exporter = b.exporter AND a.hs_code <> b.hs_code GROUP BY a.hs_code, b.hs_code, a.n, b.n),
total AS (SELECT hs_code, sum(closeness) AS total FROM c GROUP BY ALL),
near AS (SELECT s.exporter, c.hs_code, sum(closeness) AS near FROM c JOIN s ON s.hs_code = c.other GROUP BY ALL)
SELECT x.exporter, p.hs_code, coalesce(rca, 0) AS rca, coalesce(near / total, 0) AS density, p.world_exports
FROM (SELECT DISTINCT exporter FROM v) x CROSS JOIN (SELECT hs_code, sum(v_ik) AS world_exports FROM v GROUP BY ALL) p
LEFT JOIN r USING (exporter, hs_code) LEFT JOIN near USING (exporter, hs_code) LEFT JOIN total USING (hs_code)
WHERE coalesce(rca, 0) < 1 - 1e-9"""

TRADE_BALANCE_BY_YEAR = f"""
WITH {_FLOWS},
x AS (SELECT ref_year, reporter AS exporter, hs_code, sum(value) AS x_ik FROM flows WHERE flow = 'Export' GROUP BY ALL),
m AS (SELECT ref_year, reporter AS exporter, hs_code, sum(value) AS m_ik FROM flows WHERE flow = 'Import' GROUP BY ALL),
r AS (SELECT x.*, m.m_ik, coalesce(CASE WHEN m.m_ik <> 0 THEN x_ik / m.m_ik END, x_ik) AS ratio
      FROM x LEFT JOIN m USING (ref_year, exporter, hs_code))
SELECT ref_year, exporter, hs_code, x_ik, m_ik, CASE WHEN ratio < 1 THEN ratio ELSE 1 END AS tb FROM r"""

# -- lookups -----------------------------------------------------------------------------
TARIFF_KEY_REPEATS = """
SELECT country, hs_code, count(*) AS n_rows, count(tariff_pct) AS n_rates, min(tariff_pct) AS min_rate,
       max(tariff_pct) AS max_rate, avg(tariff_pct) AS mean_rate
FROM tariff_rates GROUP BY ALL HAVING count(*) >= 2"""


CONSTANT_MARKET_SHARE = f"""
WITH {_FLOWS},
v AS (SELECT ref_year AS y, reporter AS i, partner AS j, hs_code AS k, sum(value) AS v FROM flows WHERE flow = 'Export' GROUP BY ALL HAVING sum(value) > 0),
years AS (SELECT y, sum(v) AS w FROM v GROUP BY y),
pairs AS (SELECT b.y, b.w / a.w AS g FROM years a JOIN years b ON b.y = a.y + 1),
products AS (SELECT y, k, sum(v) AS w FROM v GROUP BY ALL),
markets AS (SELECT y, j, k, sum(v) AS w FROM v GROUP BY ALL),
kept AS (
  SELECT v.i, p.y, sum(v.v) AS v0, sum(v.v * p.g) AS at_world, sum(v.v * coalesce(k1.w, 0) / k0.w) AS at_products,
         sum(v.v * coalesce(m1.w, 0) / m0.w) AS at_markets
  FROM v JOIN pairs p ON p.y = v.y + 1
  JOIN products k0 ON k0.y = v.y AND k0.k = v.k LEFT JOIN products k1 ON k1.y = p.y AND k1.k = v.k
  JOIN markets m0 ON m0.y = v.y AND m0.j = v.j AND m0.k = v.k LEFT JOIN markets m1 ON m1.y = p.y AND m1.j = v.j AND m1.k = v.k
  GROUP BY ALL),
now AS (
  SELECT v.i, v.y, sum(v.v) AS v1, coalesce(sum(v.v) FILTER (WHERE m0.w IS NULL), 0) AS new
  FROM v JOIN pairs p ON p.y = v.y LEFT JOIN markets m0 ON m0.y = v.y - 1 AND m0.j = v.j AND m0.k = v.k GROUP BY ALL),
both_years AS (
  SELECT i, y, coalesce(v0, 0) AS v0, coalesce(v1, 0) AS v1, coalesce(at_world, 0) AS at_world, coalesce(at_products, 0) AS at_products,
         coalesce(at_markets, 0) AS at_markets, coalesce(new, 0) AS new
  FROM kept FULL JOIN now USING (i, y))
SELECT i AS exporter, y AS ref_year, v0 AS exports_before, v1 AS exports, at_world - v0 AS world_growth, at_products - at_world AS product_mix,
       at_markets - at_products AS market_mix, new AS new_markets, v1 - new - at_markets AS competitiveness
FROM both_years"""


def _key_check(table: str, keys: list[str], repeats_ok: bool) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    grp = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {null}) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT {grp} FROM {table} WHERE NOT ({null}) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
FROM {table}"""


LOOKUP_VALIDATION = "SELECT *, null_keys = 0 AND (repeated_keys = 0 OR table_name = 'tariff_rates') AS accepted FROM (" + " UNION ALL ".join(
    _key_check(t, k, t == "tariff_rates")
    for t, k in [
        ("gdp_series", ["country"]), ("population_series", ["country"]), ("revenue_elasticity", ["country"]),
        ("country_geo", ["country"]), ("tariff_rates", ["country", "hs_code"]), ("substitution_elasticity", ["hs_code"]),
    ]
) + ")"

COUNTRY_LOOKUP_COVERAGE = """
WITH c AS (SELECT reporter AS country FROM trade_flows UNION SELECT partner FROM trade_flows)
SELECT c.country,
  c.country IN (SELECT country FROM gdp_series) AS has_gdp,
  c.country IN (SELECT country FROM population_series) AS has_population,
  c.country IN (SELECT country FROM revenue_elasticity) AS has_elasticity,
  c.country IN (SELECT country FROM country_geo) AS has_geo,
  c.country IN (SELECT country FROM gdp_series WHERE gdp_2021 IS NOT NULL)
  AND c.country IN (SELECT country FROM population_series WHERE pop_2021 IS NOT NULL)
  AND c.country IN (SELECT country FROM revenue_elasticity WHERE elasticity IS NOT NULL)
  AND c.country IN (SELECT country FROM country_geo WHERE lat IS NOT NULL AND lon IS NOT NULL) AS usable
FROM c"""

COUNTRY_NAME_MATCHES = """
WITH c AS (SELECT reporter AS country FROM trade_flows UNION SELECT partner FROM trade_flows),
n AS (SELECT 'gdp_series' AS table_name, country AS name FROM gdp_series
      UNION SELECT 'population_series', country FROM population_series
      UNION SELECT 'revenue_elasticity', country FROM revenue_elasticity
      UNION SELECT 'country_geo', country FROM country_geo),
m AS (SELECT c.country, t.table_name, max(name) FILTER (WHERE name = c.country) AS exact, min(name) AS first, count(name) AS n_names
      FROM c CROSS JOIN (SELECT DISTINCT table_name FROM n) t
      LEFT JOIN n ON n.table_name = t.table_name AND strip_accents(lower(n.name)) = strip_accents(lower(c.country))
      GROUP BY ALL)
SELECT country, table_name, coalesce(exact, first) AS lookup_name,
       CASE WHEN exact IS NOT NULL THEN 'exact' WHEN first IS NOT NULL THEN 'folded' ELSE 'none' END AS match, n_names
FROM m"""

PRODUCT_LOOKUP_COVERAGE = """
SELECT p.hs_code, p.hs_code IN (SELECT hs_code FROM substitution_elasticity WHERE sigma IS NOT NULL) AS has_sigma,
  (SELECT count(DISTINCT country) FROM tariff_rates t WHERE t.hs_code = p.hs_code AND t.tariff_pct IS NOT NULL) AS n_tariff_countries
FROM (SELECT DISTINCT hs_code FROM trade_flows) p"""

_GROWTH = """gdp AS (
  SELECT country, CASE WHEN gdp_2021 IS NULL OR gdp_2021 = 0 THEN 0 ELSE gdp_2026 / gdp_2021 END AS g,
         100 * CASE WHEN gdp_2020 IS NULL OR gdp_2020 = 0 THEN 0 ELSE (gdp_2021 - gdp_2020) / gdp_2020 END AS gdp_change
  FROM gdp_series),
pop AS (SELECT country, CASE WHEN pop_2021 IS NULL OR pop_2021 = 0 THEN 0 ELSE pop_2026 / pop_2021 END AS p
        FROM population_series)"""

GDP_GROWTH = f"WITH {_GROWTH} SELECT * FROM gdp"
POPULATION_GROWTH = f"WITH {_GROWTH} SELECT * FROM pop"

# -- the model ---------------------------------------------------------------------------
_MODEL = f"""{_MARGINALS}, {_GROWTH},
tar AS (SELECT country, hs_code, sum(tariff_pct) AS ts, count(tariff_pct) AS tc, count(*) AS tr
        FROM tariff_rates GROUP BY ALL),
grid AS (
  SELECT a.exporter, b.importer, a.hs_code, a.v_ik, p.v_ij, b.v_jk, k.v_k
  FROM v_ik a JOIN v_jk b ON a.hs_code = b.hs_code
  JOIN v_ij p ON p.exporter = a.exporter AND p.importer = b.importer
  JOIN v_k k ON k.hs_code = a.hs_code),
g1 AS (
  SELECT *, CASE WHEN v_k IS NULL OR v_k = 0 THEN 0 ELSE v_ik / v_k END AS global_share,
         CASE WHEN v_k IS NULL OR v_k = 0 THEN 0 ELSE v_ik * v_jk / v_k END AS export_amount
  FROM grid),
g2 AS (SELECT *, sum(export_amount) OVER (PARTITION BY exporter, importer) AS s_ij FROM g1),
g3 AS (SELECT *, global_share * CASE WHEN s_ij IS NULL OR s_ij = 0 THEN 0 ELSE v_ij / s_ij END AS nt FROM g2),
g4 AS (SELECT *, nt * v_jk AS v_eq2, sum(nt) OVER (PARTITION BY importer, hs_code) AS norm_jk FROM g3),
g5 AS (SELECT *, CASE WHEN norm_jk IS NULL OR norm_jk = 0 THEN 0 ELSE 1 / norm_jk END AS norm_factor FROM g4),
g6 AS (SELECT *, v_eq2 * norm_factor AS v_ijk FROM g5),
ms0 AS (SELECT a.exporter, a.hs_code, a.v_ik, g.g AS g_i FROM v_ik a JOIN gdp g ON g.country = a.exporter),
ms AS (SELECT *, CASE WHEN w_k IS NULL OR w_k = 0 THEN 0 ELSE v_ik * g_i / w_k END AS ms
       FROM (SELECT *, sum(v_ik * g_i) OVER (PARTITION BY hs_code) AS w_k,
                    sum(v_ik) OVER (PARTITION BY hs_code) AS v_gdp FROM ms0)),
tb AS (
  SELECT exporter, hs_code, x_ik, m_ik, CASE WHEN ratio < 1 THEN ratio ELSE 1 END AS tb
  FROM (SELECT a.exporter, a.hs_code, a.v_ik AS x_ik, b.v_jk AS m_ik,
               coalesce(CASE WHEN b.v_jk <> 0 THEN a.v_ik / b.v_jk END, a.v_ik) AS ratio
        FROM v_ik a LEFT JOIN v_jk b ON b.importer = a.exporter AND b.hs_code = a.hs_code)),
st0 AS (
  SELECT ms.*, tb.tb, tb.m_ik, t.ts, t.tc, CASE WHEN t.tc > 0 THEN t.ts / t.tc END AS t_ik, s.sigma,
         CASE WHEN v_gdp IS NULL OR v_gdp = 0 THEN 0 ELSE ms.v_ik / v_gdp END AS share0
  FROM ms JOIN tb USING (exporter, hs_code)
  LEFT JOIN tar t ON t.country = ms.exporter AND t.hs_code = ms.hs_code
  LEFT JOIN substitution_elasticity s ON s.hs_code = ms.hs_code),
st1 AS (SELECT *, CASE WHEN sum(tc) OVER (PARTITION BY hs_code) > 0
                       THEN sum(ts) OVER (PARTITION BY hs_code) / sum(tc) OVER (PARTITION BY hs_code) END AS t_k
        FROM st0),
st AS (SELECT *, CASE WHEN 1 + t_k <> 0 AND isfinite(pow((1 + t_ik) / (1 + t_k), sigma))
                      THEN pow((1 + t_ik) / (1 + t_k), sigma) END AS gta,
              tb * ms AS supply FROM st1),
geo_d AS (
  SELECT p.exporter, p.importer,
    CASE WHEN a.lat IS NULL OR a.lon IS NULL OR b.lat IS NULL OR b.lon IS NULL THEN NULL
         WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
         ELSE 6371 * acos(greatest(-1, least(1,
           cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon) - radians(a.lon))
           + sin(radians(a.lat)) * sin(radians(b.lat))))) END AS distance_km
  FROM v_ij p LEFT JOIN country_geo a ON a.country = p.exporter LEFT JOIN country_geo b ON b.country = p.importer),
pd AS (SELECT *, CASE WHEN distance_km > 0 THEN ln(distance_km) END AS log_distance FROM geo_d),
mk AS (
  SELECT b.importer, b.hs_code, g.g AS g_j, p.p AS p_j, e.elasticity,
    CASE WHEN p.p IS NULL OR p.p = 0 THEN 0
         WHEN g.g IS NULL OR e.elasticity IS NULL THEN NULL
         ELSE pow(g.g / p.p, e.elasticity) * p.p END AS growth_j
  FROM v_jk b LEFT JOIN gdp g ON g.country = b.importer LEFT JOIN pop p ON p.country = b.importer
  LEFT JOIN revenue_elasticity e ON e.country = b.importer),
g7 AS (
  SELECT g6.*, t.ts, t.tc, t.tr, CASE WHEN t.tc > 0 THEN t.ts / t.tc END AS t_ijk, s.sigma,
         pd.distance_km, pd.log_distance, mk.g_j, mk.p_j, mk.elasticity, mk.growth_j,
         g6.exporter IN (SELECT country FROM gdp_series) AS has_gdp
  FROM g6 LEFT JOIN tar t ON t.country = g6.exporter AND t.hs_code = g6.hs_code
  LEFT JOIN substitution_elasticity s ON s.hs_code = g6.hs_code
  JOIN pd ON pd.exporter = g6.exporter AND pd.importer = g6.importer
  JOIN mk ON mk.importer = g6.importer AND mk.hs_code = g6.hs_code),
g8 AS (
  SELECT *, count(*) OVER w AS n_jk,
         CASE WHEN sum(tc) OVER w > 0 THEN sum(ts) OVER w / sum(tc) OVER w END AS t_jk,
         avg(log_distance) OVER w AS mean_log_distance
  FROM g7 WINDOW w AS (PARTITION BY importer, hs_code)),
g9 AS (
  SELECT *,
    CASE WHEN 1 + t_ijk <> 0 AND isfinite(pow((1 + t_jk) / (1 + t_ijk), sigma))
         THEN pow((1 + t_jk) / (1 + t_ijk), sigma) END AS mta,
    exp(-abs(mean_log_distance - log_distance)) AS dist_factor,
    CASE WHEN isfinite(v_jk * growth_j) THEN v_jk * growth_j END AS m_jk
  FROM g8),
gd AS (SELECT *, m_jk * mta * dist_factor AS demand FROM g9),
obs AS (SELECT exporter, importer, hs_code, sum(value) AS trade_value FROM ex GROUP BY ALL),
sr AS (
  SELECT gd.exporter, gd.importer, gd.hs_code, st.ms, st.tb, st.gta, gd.v_ijk, gd.sigma, gd.t_jk, gd.t_ijk,
         gd.mta, gd.g_j, gd.p_j, gd.elasticity, gd.m_jk, gd.log_distance, gd.mean_log_distance,
         gd.dist_factor, gd.demand, gd.v_ij, st.supply, obs.trade_value,
         st.tb * st.share0 * (gd.v_jk * gd.mta * gd.dist_factor) AS ease_term
  FROM gd JOIN st ON st.exporter = gd.exporter AND st.hs_code = gd.hs_code
  LEFT JOIN obs ON obs.exporter = gd.exporter AND obs.importer = gd.importer AND obs.hs_code = gd.hs_code),
se AS (SELECT *, sum(ease_term) OVER (PARTITION BY exporter, importer) AS ease_denominator FROM sr),
sp AS (SELECT *, CASE WHEN ease_denominator IS NULL OR ease_denominator = 0 THEN 0 ELSE v_ij / ease_denominator END AS ease
       FROM se),
rep AS (SELECT *, supply * demand * ease AS potential FROM sp),
report AS (
  SELECT *, CASE WHEN potential IS NULL THEN NULL
                 WHEN coalesce(trade_value, 0) < potential THEN potential - coalesce(trade_value, 0)
                 ELSE 0 END AS unrealized
  FROM rep)"""

CANDIDATE_GRID = f"WITH {_MODEL} SELECT * FROM grid"
GLOBAL_SHARE = f"WITH {_MODEL} SELECT exporter, importer, hs_code, global_share, export_amount FROM g1"
BILATERAL_ESTIMATE = f"WITH {_MODEL} SELECT exporter, importer, hs_code, s_ij, v_eq2 FROM g4"
NORMALIZED_ESTIMATE = f"WITH {_MODEL} SELECT exporter, importer, hs_code, norm_factor, v_ijk FROM g6"
MARKET_DEMAND_TOTALS = f"""WITH {_MODEL}
SELECT importer, hs_code, count(*) AS n_jk, any_value(v_jk) AS base_jk, count(*) * any_value(v_jk) AS base_literal
FROM grid GROUP BY ALL"""
GRID_SIZE_ESTIMATE = f"""WITH {_MODEL}
SELECT p.exporter, CAST(coalesce(n, 0) AS DOUBLE) AS rows_estimate
FROM (SELECT DISTINCT exporter FROM v_ij) p LEFT JOIN (SELECT exporter, count(*) AS n FROM grid GROUP BY ALL) c USING (exporter)"""

PROJECTED_WORLD_TOTALS = f"WITH {_MODEL} SELECT hs_code, sum(v_ik * g_i) AS w_k FROM ms0 GROUP BY ALL"
PROJECTED_MARKET_SHARE = f"WITH {_MODEL} SELECT exporter, hs_code, g_i, ms FROM ms"
TRADE_BALANCE = f"WITH {_MODEL} SELECT * FROM tb"
TRADE_BALANCE_MIRROR = f"""WITH {_MODEL},
mp AS (SELECT partner AS country, hs_code, sum(value) AS m_partner FROM im GROUP BY ALL),
r AS (SELECT a.exporter, a.hs_code, a.v_ik AS x_ik, mp.m_partner AS m_ik,
             coalesce(CASE WHEN mp.m_partner <> 0 THEN a.v_ik / mp.m_partner END, a.v_ik) AS ratio
      FROM v_ik a LEFT JOIN mp ON mp.country = a.exporter AND mp.hs_code = a.hs_code)
SELECT exporter, hs_code, x_ik, m_ik, CASE WHEN ratio < 1 THEN ratio ELSE 1 END AS tb FROM r"""
SUPPLY_TARIFF_MEANS = f"WITH {_MODEL} SELECT exporter, hs_code, t_ik, t_k FROM st"
GLOBAL_TARIFF_ADVANTAGE = f"WITH {_MODEL} SELECT exporter, hs_code, sigma, gta FROM st"
SUPPLY_INDEX = f"WITH {_MODEL} SELECT exporter, hs_code, ms, tb, supply FROM st"
SUPPLY_COMPONENTS = f"WITH {_MODEL} SELECT exporter, importer, hs_code, ms, tb, gta, v_ijk, CAST(1 AS BIGINT) AS row_weight FROM sr"

PROJECTED_IMPORTS = f"""WITH {_MODEL}
SELECT DISTINCT importer, hs_code, g_j, p_j, elasticity, m_jk FROM g9"""
MARKET_TARIFF_MEANS = f"WITH {_MODEL} SELECT exporter, importer, hs_code, t_ijk, t_jk FROM g9"
MARKET_TARIFF_ADVANTAGE = f"WITH {_MODEL} SELECT exporter, importer, hs_code, sigma, mta FROM g9"
PAIR_DISTANCES = f"WITH {_MODEL} SELECT exporter, importer, distance_km, log_distance FROM pd"
MEAN_LOG_DISTANCE = f"WITH {_MODEL} SELECT DISTINCT importer, hs_code, mean_log_distance FROM g9"
DISTANCE_FACTOR = f"WITH {_MODEL} SELECT exporter, importer, hs_code, log_distance, mean_log_distance, dist_factor FROM g9"
DEMAND = f"WITH {_MODEL} SELECT exporter, importer, hs_code, m_jk, mta, dist_factor, demand FROM gd"

EASE_DENOMINATOR = f"WITH {_MODEL} SELECT DISTINCT exporter, importer, ease_denominator AS denominator FROM se"
EASE_OF_TRADE = f"WITH {_MODEL} SELECT DISTINCT exporter, importer, v_ij, ease FROM sp"
# Least squares by making each factor independent of those before it.
GRAVITY_BENCHMARK = f"""WITH {_MODEL},
d AS (SELECT exporter, importer, v_ij, ln(v_ij) AS y, ln(a.gdp_2021) AS x1, ln(b.gdp_2021) AS x2, log_distance AS x3
      FROM v_ij JOIN pd USING (exporter, importer) JOIN gdp_series a ON a.country = exporter JOIN gdp_series b ON b.country = importer
      WHERE v_ij > 0 AND a.gdp_2021 > 0 AND b.gdp_2021 > 0 AND log_distance IS NOT NULL),
d0 AS (SELECT *, avg(y) OVER () AS mean, x1 - avg(x1) OVER () AS z1, x2 - avg(x2) OVER () AS c2, x3 - avg(x3) OVER () AS c3 FROM d),
d1 AS (SELECT *, c2 - z1 * (sum(c2 * z1) OVER () / sum(z1 * z1) OVER ()) AS z2, c3 - z1 * (sum(c3 * z1) OVER () / sum(z1 * z1) OVER ()) AS e3 FROM d0),
d2 AS (SELECT *, e3 - z2 * (sum(e3 * z2) OVER () / sum(z2 * z2) OVER ()) AS z3 FROM d1),
d3 AS (SELECT *, exp(mean + z1 * (sum(y * z1) OVER () / sum(z1 * z1) OVER ()) + z2 * (sum(y * z2) OVER () / sum(z2 * z2) OVER ())
                     + z3 * (sum(y * z3) OVER () / sum(z3 * z3) OVER ())) AS expected FROM d2)
SELECT d3.exporter, d3.importer, d3.v_ij, expected, d3.v_ij / expected AS ratio, e.ease
FROM d3 LEFT JOIN (SELECT DISTINCT exporter, importer, ease FROM sp) e USING (exporter, importer)"""

EXPORT_POTENTIAL = f"WITH {_MODEL} SELECT exporter, importer, hs_code, supply, demand, ease, potential FROM report"
UNREALIZED_POTENTIAL = f"WITH {_MODEL} SELECT exporter, importer, hs_code, potential, trade_value, unrealized FROM report"
POTENTIAL_REPORT = f"""WITH {_MODEL}
SELECT exporter, importer, hs_code, ms, tb, gta, v_ijk, sigma, t_jk, t_ijk, mta, g_j, p_j, elasticity, m_jk,
       log_distance, mean_log_distance, dist_factor, demand, ease_denominator, ease, potential, unrealized, trade_value
FROM report"""

TOP_PRODUCTS = f"""WITH {_MODEL},
t AS (SELECT exporter, hs_code, sum(potential) AS total_potential, sum(unrealized) AS total_unrealized
      FROM report GROUP BY ALL HAVING sum(potential) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY exporter ORDER BY total_potential DESC, hs_code) AS INTEGER) AS rank FROM t)
SELECT exporter, rank, hs_code, total_potential, total_unrealized FROM r WHERE rank <= 10"""

TOP_MARKETS = f"""WITH {_MODEL},
t AS (SELECT exporter, importer, sum(unrealized) AS total_unrealized, sum(potential) AS total_potential
      FROM report GROUP BY ALL HAVING sum(unrealized) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY exporter ORDER BY total_unrealized DESC, importer) AS INTEGER) AS rank FROM t)
SELECT exporter, rank, importer, total_unrealized, total_potential FROM r WHERE rank <= 10"""

TOP_EXPORTERS = f"""WITH {_MODEL},
t AS (SELECT hs_code, exporter, sum(potential) AS total_potential FROM report GROUP BY ALL HAVING sum(potential) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hs_code ORDER BY total_potential DESC, exporter) AS INTEGER) AS rank FROM t)
SELECT hs_code, rank, exporter, total_potential FROM r WHERE rank <= 5"""

EXPORTER_SUMMARY = f"""WITH {_MODEL}
SELECT exporter, count(*) AS n_rows, count(*) FILTER (WHERE potential IS NULL) AS n_null_potential,
       sum(trade_value) AS total_trade, sum(potential) AS total_potential, sum(unrealized) AS total_unrealized
FROM report GROUP BY ALL"""

NEW_MARKET_OPPORTUNITIES = f"""WITH {_MODEL}
SELECT exporter, importer, hs_code, potential FROM report WHERE trade_value IS NULL AND potential > 0"""

OPPORTUNITY_BACKTEST = f"""WITH {_MODEL},
l AS (SELECT reporter AS exporter, partner AS importer, hs_code, sum(value) AS later_value FROM flows
      WHERE ref_year IN (2022, 2023) AND flow = 'Export' GROUP BY ALL),
o AS (SELECT potential, CASE WHEN later_value > 0 THEN later_value END AS later_value
      FROM report LEFT JOIN l USING (exporter, importer, hs_code) WHERE trade_value IS NULL AND potential > 0)
SELECT CAST(floor(log10(potential)) AS INTEGER) AS band, count(*) AS n_opportunities, count(later_value) AS n_realized,
       count(later_value) / count(*) AS hit_rate, sum(potential) AS total_potential, coalesce(sum(later_value), 0) AS later_trade
FROM o GROUP BY 1"""

SUPPLY_POTENTIAL_SUMMARY = f"""WITH {_MODEL},
r AS (SELECT *, row_number() OVER (PARTITION BY exporter ORDER BY round(supply, 9) DESC NULLS LAST, hs_code) AS place FROM st)
SELECT exporter, count(*) AS n_products, count(*) FILTER (WHERE tb = 1) AS n_net_export, sum(v_ik) AS total_exports,
       max(hs_code) FILTER (WHERE place = 1 AND supply IS NOT NULL) AS best_hs_code, max(supply) FILTER (WHERE place = 1) AS best_supply
FROM r GROUP BY ALL"""

MARKET_GROWTH_OUTLOOK = f"""WITH {_MODEL},
t AS (SELECT importer, sum(v_jk) AS imports_2021, sum(m_jk) AS imports_2026
      FROM (SELECT DISTINCT importer, hs_code, v_jk, m_jk FROM g9) GROUP BY ALL)
SELECT t.importer, CAST(row_number() OVER (ORDER BY imports_2026 - imports_2021 DESC NULLS LAST, t.importer) AS INTEGER) AS rank,
       s.gdp_2020, s.gdp_2021, s.gdp_2026, gdp.gdp_change, p.pop_2021, p.pop_2026, e.elasticity, imports_2021, imports_2026,
       imports_2026 - imports_2021 AS increase
FROM t LEFT JOIN gdp_series s ON s.country = t.importer LEFT JOIN gdp ON gdp.country = t.importer
LEFT JOIN population_series p ON p.country = t.importer LEFT JOIN revenue_elasticity e ON e.country = t.importer"""

TRADE_OUTSIDE_MODEL = f"""WITH {_MODEL},
r AS (
  SELECT o.exporter, o.trade_value, CASE
    WHEN d.exporter IS NULL THEN 'import_record'
    WHEN x.g IS NULL OR x.g = 0 THEN 'exporter_gdp'
    WHEN d.g_j IS NULL OR d.g_j = 0 OR d.p_j IS NULL OR d.p_j = 0 OR d.elasticity IS NULL THEN 'importer_outlook'
    WHEN d.mta IS NULL THEN 'tariff' WHEN d.dist_factor IS NULL THEN 'distance'
    WHEN p.potential IS NULL THEN 'other' ELSE 'assessed' END AS reason
  FROM obs o LEFT JOIN gd d ON d.exporter = o.exporter AND d.importer = o.importer AND d.hs_code = o.hs_code
  LEFT JOIN gdp x ON x.country = o.exporter
  LEFT JOIN report p ON p.exporter = o.exporter AND p.importer = o.importer AND p.hs_code = o.hs_code)
SELECT exporter, reason, count(*) AS n_flows, sum(trade_value) AS trade_value FROM r GROUP BY ALL"""

GROWTH_CONTRIBUTIONS = f"""WITH {_MODEL},
t AS (
  SELECT p.exporter, sum(p.ease_term * ease) AS base, sum(p.supply * b.v_jk * mta * dist_factor * ease) AS home, sum(potential) AS potential_2026
  FROM report p JOIN ms0 ON ms0.exporter = p.exporter AND ms0.hs_code = p.hs_code
  JOIN v_jk b ON b.importer = p.importer AND b.hs_code = p.hs_code
  WHERE potential IS NOT NULL AND g_i <> 0 AND g_j <> 0 AND p_j <> 0 GROUP BY ALL)
SELECT exporter, base AS base_potential, CASE WHEN base <> 0 THEN home / base END AS supply_growth,
       CASE WHEN home <> 0 THEN potential_2026 / home END AS market_growth, potential_2026 FROM t"""

POTENTIAL_BY_CHAPTER = f"""WITH {_MODEL}
SELECT exporter, substr(hs_code, 1, 2) AS chapter, count(DISTINCT hs_code) AS n_products,
       sum(trade_value) AS total_trade, sum(potential) AS total_potential, sum(unrealized) AS total_unrealized
FROM report GROUP BY ALL"""

MARKET_SUMMARY = f"""WITH {_MODEL}
SELECT importer, count(DISTINCT exporter) AS n_exporters, count(DISTINCT hs_code) AS n_products,
       sum(trade_value) AS total_trade, sum(potential) AS total_potential, sum(unrealized) AS total_unrealized
FROM report GROUP BY ALL"""

# The report over the kept report lines instead of the staged facts.
REPORTS_TO_POTENTIAL = POTENTIAL_REPORT.replace("FROM trade_flows", f"FROM ({INCREMENTAL_FILE_INGEST}) trade_flows")

# -- literal profile -----------------------------------------------------------------------
_LITERAL_GRID = f"""{_MARGINALS},
cik AS (SELECT * FROM v_ik),
ck AS (SELECT * FROM v_k),
cij AS (SELECT * FROM v_ij),
cjk AS (SELECT * FROM v_jk),
lgrid AS (
  SELECT a.exporter, b.importer, a.hs_code, a.v_ik, p.v_ij, b.v_jk, k.v_k
  FROM cik a JOIN cjk b ON a.hs_code = b.hs_code
  JOIN cij p ON p.exporter = a.exporter AND p.importer = b.importer
  JOIN ck k ON k.hs_code = a.hs_code)"""

LITERAL_CANDIDATE_GRID = f"WITH {_LITERAL_GRID} SELECT * FROM lgrid"

LITERAL_ROW_WEIGHTS = f"""WITH {_LITERAL_GRID},
w AS (SELECT exporter, importer, hs_code, count(*) OVER (PARTITION BY exporter, hs_code) AS n_ik FROM lgrid
      WHERE exporter IN (SELECT country FROM gdp_series)),
t AS (SELECT country, hs_code, count(*) AS n FROM tariff_rates GROUP BY ALL)
SELECT w.exporter, w.importer, w.hs_code, w.n_ik, coalesce(t.n, 0) AS n_tariff,
       w.n_ik * greatest(1, coalesce(t.n, 0)) AS row_weight
FROM w LEFT JOIN t ON t.country = w.exporter AND t.hs_code = w.hs_code"""


def _report_for_year(year: int) -> str:
    body = _MODEL.replace("ref_year = 2021", f"ref_year = {year}")
    return f"""SELECT * FROM (WITH {body}
SELECT CAST({year} AS INTEGER) AS base_year, exporter, sum(potential) AS total_potential,
       sum(unrealized) AS total_unrealized FROM report GROUP BY exporter)"""


POTENTIAL_BY_BASE_YEAR = " UNION ALL ".join(_report_for_year(y) for y in range(2017, 2024))

POTENTIAL_SHIFT_BY_BASE_YEAR = f"""
SELECT exporter, base_year, total_potential, lag(base_year) OVER w AS previous_base_year,
       lag(total_potential) OVER w AS previous_potential,
       total_potential - lag(total_potential) OVER w AS potential_change
FROM ({POTENTIAL_BY_BASE_YEAR}) WINDOW w AS (PARTITION BY exporter ORDER BY base_year)"""

# The literal report with the original SQL's repeated rows made physical: supply rows fan
# out over the exporter's tariff rows (n_ik times each), the ease denominator sums over the
# copies, and every recorded export of any year is joined on.
POTENTIAL_REPORT_LITERAL_EXPANDED = f"""WITH {_LITERAL_GRID}, {_GROWTH},
l1 AS (SELECT *, CASE WHEN v_k IS NULL OR v_k = 0 THEN 0 ELSE v_ik / v_k END AS gs,
              CASE WHEN v_k IS NULL OR v_k = 0 THEN 0 ELSE v_ik * v_jk / v_k END AS ea FROM lgrid),
l2 AS (SELECT *, sum(ea) OVER (PARTITION BY exporter, importer) AS s_ij FROM l1),
l3 AS (SELECT *, gs * CASE WHEN s_ij IS NULL OR s_ij = 0 THEN 0 ELSE v_ij / s_ij END AS nt FROM l2),
l4 AS (SELECT *, nt * v_jk AS v_eq2, sum(nt) OVER (PARTITION BY importer, hs_code) AS norm_jk,
              count(*) OVER (PARTITION BY importer, hs_code) AS n_jk FROM l3),
l5 AS (SELECT *, v_eq2 * CASE WHEN norm_jk IS NULL OR norm_jk = 0 THEN 0 ELSE 1 / norm_jk END AS v_ijk FROM l4),
t3 AS (SELECT l5.*, gdp.g AS g_i FROM l5 JOIN gdp ON gdp.country = l5.exporter),
t3m AS (SELECT *, CASE WHEN sum(v_ik * g_i) OVER (PARTITION BY hs_code) IS NULL OR sum(v_ik * g_i) OVER (PARTITION BY hs_code) = 0
                       THEN 0 ELSE v_ik * g_i / sum(v_ik * g_i) OVER (PARTITION BY hs_code) END AS ms FROM t3),
t5 AS (SELECT t3m.exporter, t3m.hs_code, t.tariff_pct,
              avg(t.tariff_pct) OVER (PARTITION BY t3m.exporter, t3m.hs_code) AS t_ik,
              avg(t.tariff_pct) OVER (PARTITION BY t3m.hs_code) AS t_k
       FROM t3m LEFT JOIN tariff_rates t ON t.country = t3m.exporter AND t.hs_code = t3m.hs_code),
gta AS (SELECT DISTINCT t5.exporter, t5.hs_code,
              CASE WHEN 1 + t_k <> 0 AND isfinite(pow((1 + t_ik) / (1 + t_k), s.sigma))
                   THEN pow((1 + t_ik) / (1 + t_k), s.sigma) END AS gta
        FROM t5 LEFT JOIN substitution_elasticity s ON s.hs_code = t5.hs_code),
mt AS (SELECT l5.exporter, l5.importer, l5.hs_code, s.sigma,
              avg(t.tariff_pct) OVER (PARTITION BY l5.exporter, l5.importer, l5.hs_code) AS t_ijk,
              avg(t.tariff_pct) OVER (PARTITION BY l5.importer, l5.hs_code) AS t_jk
       FROM l5 LEFT JOIN tariff_rates t ON t.country = l5.exporter AND t.hs_code = l5.hs_code
       LEFT JOIN substitution_elasticity s ON s.hs_code = l5.hs_code),
mta AS (SELECT DISTINCT exporter, importer, hs_code,
              CASE WHEN 1 + t_ijk <> 0 AND isfinite(pow((1 + t_jk) / (1 + t_ijk), sigma))
                   THEN pow((1 + t_jk) / (1 + t_ijk), sigma) END AS mta FROM mt),
geo_d AS (
  SELECT p.exporter, p.importer,
    CASE WHEN a.lat IS NULL OR a.lon IS NULL OR b.lat IS NULL OR b.lon IS NULL THEN NULL
         WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
         ELSE 6371 * acos(greatest(-1, least(1,
           cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon) - radians(a.lon))
           + sin(radians(a.lat)) * sin(radians(b.lat))))) END AS km
  FROM (SELECT DISTINCT exporter, importer FROM l5) p
  LEFT JOIN country_geo a ON a.country = p.exporter LEFT JOIN country_geo b ON b.country = p.importer),
dist AS (SELECT l5.exporter, l5.importer, l5.hs_code, CASE WHEN km > 0 THEN ln(km) END AS ld
         FROM l5 JOIN geo_d USING (exporter, importer)),
df AS (SELECT *, exp(-abs(avg(ld) OVER (PARTITION BY importer, hs_code) - ld)) AS dist_factor FROM dist),
mk AS (
  SELECT DISTINCT l5.importer, l5.hs_code,
    CASE WHEN p.p IS NULL OR p.p = 0 THEN 0
         WHEN g.g IS NULL OR e.elasticity IS NULL THEN NULL
         WHEN isfinite(l5.n_jk * l5.v_jk * pow(g.g / p.p, e.elasticity) * p.p)
         THEN l5.n_jk * l5.v_jk * pow(g.g / p.p, e.elasticity) * p.p END AS m_jk
  FROM l5 LEFT JOIN gdp g ON g.country = l5.importer LEFT JOIN pop p ON p.country = l5.importer
  LEFT JOIN revenue_elasticity e ON e.country = l5.importer),
rows3 AS (
  SELECT t3m.exporter, t3m.importer, t3m.hs_code, t3m.ms, gta.gta, t3m.v_ijk, mta.mta, mk.m_jk,
         mk.m_jk * mta.mta * df.dist_factor AS demand
  FROM t3m JOIN gta USING (exporter, hs_code) JOIN mta USING (exporter, importer, hs_code)
  JOIN mk USING (importer, hs_code) JOIN df USING (exporter, importer, hs_code)),
copies AS (SELECT rows3.* FROM rows3 JOIN t5 USING (exporter, hs_code)),
eased AS (SELECT *, sum(ms * demand) OVER (PARTITION BY exporter, importer) AS ease_denominator FROM copies),
pot AS (SELECT *, CASE WHEN ease_denominator IS NULL OR ease_denominator = 0 THEN 0 ELSE v_ijk / ease_denominator END AS ease
        FROM eased),
fin AS (SELECT *, ms * demand * ease AS potential FROM pot),
recs AS (SELECT reporter AS exporter, partner AS importer, hs_code, value AS trade_value FROM flows WHERE flow = 'Export')
SELECT fin.exporter, fin.importer, fin.hs_code, ms, gta, v_ijk, mta, m_jk, demand, ease_denominator, ease, potential,
       potential - CASE WHEN v_ijk < potential THEN v_ijk ELSE potential END AS unrealized, recs.trade_value
FROM fin LEFT JOIN recs USING (exporter, importer, hs_code)"""
