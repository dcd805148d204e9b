"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state directly.

Each statement runs over views named after the source tables (responses,
waves, margins, frame_units, areas, selection_factors, coefficients) and
returns the same columns as the job of the same name. Jobs built on raking,
models or p-values have no statement here; their tests use direct
computations instead.
"""

from __future__ import annotations

from surveyspark.codebook import INDICATORS, LABELS


def _clean_label_sql(column: str) -> str:
    """CASE expression mapping a raw label onto its codebook spelling (NULL when none)."""
    x = f"regexp_replace(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
    if column == "income":
        x = f"replace({x}, '-', '–')"
    whens = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in LABELS[column])
    return f"CASE lower({x}) {whens} END"


def _uniform_sql(salt: str, key: str) -> str:
    return (
        f"((CAST(concat('0x', substr(md5(concat('{salt}:', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT) + 0.5e0)"
        " / 4294967296e0)"
    )


# The clean response table: known waves, latest version per interview, codebook labels.
CLEAN_RESPONSES_SQL = f"""
WITH known AS (
  SELECT * FROM responses WHERE wave_id IN (SELECT wave_id FROM waves)
), latest AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
)
SELECT response_id, unit_id, wave_id, panel_source, completed_at, received_at, area_id,
  {_clean_label_sql('age')} AS age,
  {_clean_label_sql('gender')} AS gender,
  {_clean_label_sql('educ')} AS educ,
  {_clean_label_sql('region')} AS region,
  {_clean_label_sql('income')} AS income,
  {_clean_label_sql('q1_policy_likert')} AS q1_policy_likert,
  q1_support_binary,
  {_clean_label_sql('q2_worry')} AS q2_worry,
  q3_financial_stress, q4_econ_confidence,
  nullif(support_prob, 'NaN'::DOUBLE) AS support_prob,
  comment
FROM latest
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_RESPONSES_SQL})\n{body}"


INGEST_RESPONSES_SQL = CLEAN_RESPONSES_SQL

DUPLICATE_DELIVERIES_SQL = """
SELECT response_id,
  CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT received_at) AS BIGINT) AS versions,
  min(received_at) AS first_received,
  max(received_at) AS last_received,
  count(DISTINCT (unit_id, wave_id, panel_source, completed_at, area_id, age, gender, educ, region, income,
    q1_policy_likert, q1_support_binary, q2_worry, q3_financial_stress, q4_econ_confidence, support_prob,
    comment)) > 1 AS changed
FROM responses
GROUP BY response_id
HAVING count(*) >= 2
"""

_LABEL_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS variable, {c} AS raw_value, {_clean_label_sql(c)} AS canonical, "
    f"{c} IN ({', '.join(repr(label) for label in LABELS[c])}) AS exact FROM responses"
    for c in LABELS
)
LABEL_VARIANTS_SQL = f"""
SELECT variable, raw_value, any_value(canonical) AS canonical, CAST(count(*) AS BIGINT) AS rows
FROM ({_LABEL_UNION}) t
WHERE raw_value IS NOT NULL AND NOT exact
GROUP BY variable, raw_value
"""

QUARANTINE_REPORT_SQL = """
SELECT response_id, max(wave_id) AS wave_id, CAST(count(*) AS BIGINT) AS copies, 'unknown_wave' AS reason
FROM responses
WHERE wave_id IS NULL OR wave_id NOT IN (SELECT wave_id FROM waves)
GROUP BY response_id
"""

LATE_ARRIVALS_SQL = _with_clean("""
SELECT c.wave_id,
  CAST(count(*) AS BIGINT) AS interviews,
  CAST(count(*) FILTER (WHERE c.received_at >= w.field_end) AS BIGINT) AS late,
  count(*) FILTER (WHERE c.received_at >= w.field_end) / count(*) AS late_share,
  max(CASE WHEN c.received_at >= w.field_end
      THEN (epoch_us(c.received_at) - epoch_us(w.field_end)) / 3.6e9 END) AS max_delay_hours
FROM clean c JOIN waves w USING (wave_id)
GROUP BY c.wave_id
""")

AREA_COVERAGE_SQL = _with_clean("""
, listed AS (SELECT area_id, count(*) AS units FROM frame_units GROUP BY area_id)
, responding AS (
  SELECT f.area_id, count(DISTINCT c.unit_id) AS units, count(*) AS interviews
  FROM clean c JOIN frame_units f ON c.unit_id = f.unit_id
  GROUP BY f.area_id
)
SELECT a.area_id,
  CAST(coalesce(l.units, 0) AS BIGINT) AS frame_units,
  CAST(coalesce(r.units, 0) AS BIGINT) AS responding_units,
  CAST(coalesce(r.interviews, 0) AS BIGINT) AS interviews,
  CASE WHEN coalesce(l.units, 0) > 0 THEN coalesce(r.units, 0) / l.units END AS coverage
FROM areas a LEFT JOIN listed l USING (area_id) LEFT JOIN responding r USING (area_id)
""")

DOMAIN_SUBSET_SQL = _with_clean("""
SELECT response_id, wave_id, age, gender, educ, region, income, q1_support_binary, q2_worry,
  q3_financial_stress, q4_econ_confidence, support_prob
FROM clean WHERE q1_support_binary IN (0, 1)
""")

LOAD_MARGINS_SQL = """
SELECT DISTINCT var_order, variable, category, share FROM margins WHERE target_set = 'core'
"""


def _indicator_sql(name: str, column: str, level: str) -> str:
    if column == "income":
        return f"CASE WHEN income IS NULL THEN NULL WHEN income = '{level}' THEN 1.0 ELSE 0.0 END AS {name}"
    return f"CASE WHEN {column} = '{level}' THEN 1.0 ELSE 0.0 END AS {name}"


_FEATURE_SQL = {name: _indicator_sql(name, column, level) for name, column, level in INDICATORS}
_FEATURE_SQL["financial_stress"] = (
    "CASE WHEN q3_financial_stress BETWEEN 1 AND 5 THEN CAST(q3_financial_stress AS DOUBLE) END AS financial_stress"
)
_FEATURE_SQL["econ_confidence"] = (
    "CASE WHEN q4_econ_confidence BETWEEN 1 AND 5 THEN CAST(q4_econ_confidence AS DOUBLE) END AS econ_confidence"
)
_FEATURE_ORDER = (
    "age_35_49 age_50_64 age_65plus gender_man educ_some_coll educ_bach_plus region_midwest region_south "
    "region_west income_mid income_high financial_stress econ_confidence worry_wages worry_jobs"
).split()
_MATRIX_SELECT = ",\n  ".join(_FEATURE_SQL[f] for f in _FEATURE_ORDER)

DESIGN_MATRIX_SQL = _with_clean(f"""
SELECT response_id, wave_id,
  {_MATRIX_SELECT},
  CASE WHEN q1_support_binary IN (0, 1) THEN q1_support_binary END AS label
FROM clean
""")

_MATRIX_CTE = f"""
, matrix AS (
  SELECT response_id, wave_id,
    {_MATRIX_SELECT},
    CASE WHEN q1_support_binary IN (0, 1) THEN q1_support_binary END AS label
  FROM clean
)"""

SCORE_KNOWN_MODEL_SQL = _with_clean(
    _MATRIX_CTE
    + """
, long AS (
  UNPIVOT (SELECT response_id, wave_id, age_35_49, age_50_64, age_65plus, gender_man, educ_some_coll,
      educ_bach_plus, region_midwest, region_south, region_west, income_mid, income_high, financial_stress,
      econ_confidence, worry_wages, worry_jobs FROM matrix)
  ON COLUMNS(* EXCLUDE (response_id, wave_id)) INTO NAME feature VALUE value
)
, eta AS (
  SELECT m.response_id, m.wave_id,
    (SELECT coalesce(sum(coef), 0) FROM coefficients WHERE feature = 'intercept')
    + coalesce((SELECT sum(c.coef * l.value) FROM long l JOIN coefficients c USING (feature)
                WHERE l.response_id = m.response_id), 0) AS eta
  FROM matrix m
)
SELECT response_id, wave_id, 1 / (1 + exp(-eta)) AS score FROM eta
"""
)

LIKERT_BINS_SQL = _with_clean("""
SELECT response_id, support_prob,
  CASE WHEN support_prob <= 0.18 THEN 'Strongly oppose' WHEN support_prob <= 0.38 THEN 'Somewhat oppose'
       WHEN support_prob <= 0.58 THEN 'Neither' WHEN support_prob <= 0.78 THEN 'Somewhat support'
       ELSE 'Strongly support' END AS likert_expected,
  coalesce(q1_policy_likert = CASE WHEN support_prob <= 0.18 THEN 'Strongly oppose'
       WHEN support_prob <= 0.38 THEN 'Somewhat oppose' WHEN support_prob <= 0.58 THEN 'Neither'
       WHEN support_prob <= 0.78 THEN 'Somewhat support' ELSE 'Strongly support' END, false) AS agrees
FROM clean WHERE support_prob IS NOT NULL
""")

SCALE_ROUNDING_SQL = _with_clean("""
SELECT response_id,
  CAST(round_even(least(greatest((1 - support_prob) * 3e0 + 2e0, 1e0), 5e0), 0) AS INTEGER) AS stress_expected,
  CAST(round_even(least(greatest(support_prob * 3e0 + 1e0, 1e0), 5e0), 0) AS INTEGER) AS confidence_expected
FROM clean WHERE support_prob IS NOT NULL
""")

ASSIGN_RESPONDENT_CODES_SQL = _with_clean("""
SELECT response_id, wave_id,
  CAST(row_number() OVER (PARTITION BY wave_id ORDER BY completed_at, response_id) - 1 AS BIGINT) AS row_number,
  'R' || CASE WHEN row_number() OVER (PARTITION BY wave_id ORDER BY completed_at, response_id) - 1 < 10000
    THEN lpad(CAST(row_number() OVER (PARTITION BY wave_id ORDER BY completed_at, response_id) - 1 AS VARCHAR), 4, '0')
    ELSE CAST(row_number() OVER (PARTITION BY wave_id ORDER BY completed_at, response_id) - 1 AS VARCHAR)
  END AS respondent_code
FROM clean
""")

_FRAME_PROB = """
WITH factors AS (SELECT DISTINCT variable, category, factor FROM selection_factors),
long AS (
  SELECT unit_id, 'age' AS variable, age AS category FROM frame_units
  UNION ALL SELECT unit_id, 'gender', gender FROM frame_units
  UNION ALL SELECT unit_id, 'educ', educ FROM frame_units
  UNION ALL SELECT unit_id, 'region', region FROM frame_units
  UNION ALL SELECT unit_id, 'income', income FROM frame_units
),
prod AS (
  SELECT l.unit_id, coalesce(exp(sum(ln(f.factor))), 1e0) AS factor
  FROM long l LEFT JOIN factors f ON l.variable = f.variable AND l.category = f.category
  GROUP BY l.unit_id
),
framed AS (
  SELECT u.*, least(0.99e0, greatest(0.001e0, 0.04e0 * p.factor)) AS incl_prob
  FROM frame_units u JOIN prod p USING (unit_id)
)
"""

INCLUSION_PROBABILITY_SQL = _FRAME_PROB + "SELECT unit_id, incl_prob FROM framed"

POISSON_SAMPLE_SQL = (
    _FRAME_PROB
    + f"""
SELECT unit_id, incl_prob, {_uniform_sql('sel', 'unit_id')} AS u
FROM framed WHERE {_uniform_sql('sel', 'unit_id')} < incl_prob
"""
)

EXACT_RANDOM_SAMPLE_SQL = (
    _FRAME_PROB
    + f"""
, drawn AS (SELECT unit_id FROM framed WHERE {_uniform_sql('sel', 'unit_id')} < incl_prob)
, picked AS (
  SELECT unit_id, {_uniform_sql('pick', 'unit_id')} AS u_pick FROM drawn
)
SELECT unit_id, CAST(row_number() OVER (ORDER BY u_pick, unit_id) AS INTEGER) AS pick_rank, u_pick
FROM picked ORDER BY u_pick, unit_id LIMIT 1200
"""
)

DRAW_PANEL_SAMPLE_SQL = (
    _FRAME_PROB
    + f"""
, drawn AS (SELECT * FROM framed WHERE {_uniform_sql('sel', 'unit_id')} < incl_prob)
SELECT unit_id, listing_key, area_id, age, gender, educ, region, income, incl_prob
FROM drawn ORDER BY {_uniform_sql('pick', 'unit_id')}, unit_id LIMIT 1200
"""
)

EXPECTED_SAMPLE_SIZE_SQL = (
    _FRAME_PROB
    + """
, per_area AS (SELECT area_id, count(*) AS units, sum(incl_prob) AS draws FROM framed GROUP BY area_id)
SELECT a.area_id, CAST(coalesce(p.units, 0) AS BIGINT) AS units, coalesce(p.draws, 0e0) AS expected_draws,
  CASE WHEN coalesce(p.units, 0) > 0 THEN p.draws / p.units END AS mean_incl_prob
FROM areas a LEFT JOIN per_area p USING (area_id)
"""
)

_FULL_TARGETS = "(SELECT DISTINCT variable, category, share FROM margins WHERE target_set = 'full')"


def _shares_sql(source: str, by: list[str]) -> str:
    """Unweighted share of each target category per group, NULL values in the denominator."""
    keys = ", ".join(by)
    key_sel = (keys + ", ") if by else ""
    join_on = " AND ".join([f"g.{b} = c.{b}" for b in by] + ["t.variable = c.variable", "t.category = c.category"])
    long = " UNION ALL ".join(
        f"SELECT {key_sel}'{v}' AS variable, {v} AS category FROM {source}"
        for v in ("age", "gender", "educ", "region", "income")
    )
    group_by = f"GROUP BY {keys}" if by else ""
    gsel = ", ".join(f"g.{b}" for b in by)
    return f"""
, grp AS (SELECT {key_sel}count(*) AS rows FROM {source} {group_by})
, cnt AS (SELECT {key_sel}variable, category, count(*) AS n FROM ({long}) x
          WHERE category IS NOT NULL GROUP BY {key_sel}variable, category)
, shares AS (
  SELECT {gsel + ', ' if by else ''}g.rows, t.variable, t.category, t.share AS pop_share,
    coalesce(c.n, 0) / g.rows AS sample_share
  FROM grp g CROSS JOIN {_FULL_TARGETS} t LEFT JOIN cnt c ON {join_on}
)
"""


def _bias_cols(share: str) -> str:
    return (
        f"{share} - pop_share AS gap, CASE WHEN {share} - pop_share > 0 THEN 'over' WHEN {share} - pop_share < 0 "
        f"THEN 'under' ELSE 'even' END AS direction, abs({share} - pop_share) > 0.05 AS flagged"
    )


FRAME_COMPOSITION_BIAS_SQL = (
    "WITH base AS (SELECT 1)"
    + _shares_sql("frame_units", [])
    + f"SELECT variable, category, sample_share AS frame_share, pop_share, {_bias_cols('sample_share')} FROM shares"
)

COMPOSITION_BIAS_SQL = _with_clean(
    _shares_sql("clean", ["wave_id"])
    + f"SELECT wave_id, variable, category, sample_share, pop_share, {_bias_cols('sample_share')} FROM shares"
)

SOURCE_COMPOSITION_BIAS_SQL = _with_clean(
    _shares_sql("clean", ["wave_id", "panel_source"])
    + "SELECT wave_id, panel_source, variable, category, CAST(rows AS BIGINT) AS n, sample_share, pop_share, "
    "sample_share - pop_share AS gap, abs(sample_share - pop_share) > 0.05 AS flagged FROM shares"
)

ROC_AUC_SQL = _with_clean("""
, scored AS (
  SELECT wave_id, q1_support_binary AS y, support_prob AS s FROM clean
  WHERE q1_support_binary IN (0, 1) AND support_prob IS NOT NULL
)
, ranked AS (
  SELECT wave_id, y,
    rank() OVER (PARTITION BY wave_id ORDER BY s) + (count(*) OVER (PARTITION BY wave_id, s) - 1) / 2e0 AS r
  FROM scored
)
, sums AS (
  SELECT wave_id, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS q,
    sum(r) FILTER (WHERE y = 1) AS rp
  FROM ranked GROUP BY wave_id
)
SELECT wave_id, CAST(p AS BIGINT) AS n_pos, CAST(q AS BIGINT) AS n_neg,
  CASE WHEN p > 0 AND q > 0 THEN (rp - p * (p + 1) / 2e0) / (p * q) END AS auc
FROM sums
""")

BRIER_SCORE_SQL = _with_clean("""
SELECT wave_id, CAST(count(*) AS BIGINT) AS n, avg(power(support_prob - q1_support_binary, 2)) AS brier
FROM clean WHERE q1_support_binary IN (0, 1) AND support_prob IS NOT NULL
GROUP BY wave_id
""")

MEDIAN_IMPUTE_SQL = _with_clean(
    _MATRIX_CTE
    + """
, train AS (SELECT * FROM matrix WHERE label IS NOT NULL)
, stacked AS (
  SELECT unnest(['age_35_49', 'age_50_64', 'age_65plus', 'gender_man', 'educ_some_coll', 'educ_bach_plus',
     'region_midwest', 'region_south', 'region_west', 'income_mid', 'income_high', 'financial_stress',
     'econ_confidence', 'worry_wages', 'worry_jobs']) AS feature,
    unnest([age_35_49, age_50_64, age_65plus, gender_man, educ_some_coll, educ_bach_plus, region_midwest,
     region_south, region_west, income_mid, income_high, financial_stress, econ_confidence, worry_wages,
     worry_jobs]) AS value
  FROM train
)
SELECT feature, quantile_cont(value, 0.5) AS median, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_missing
FROM stacked GROUP BY feature
"""
)

STANDARDIZE_FEATURES_SQL = _with_clean(
    _MATRIX_CTE
    + """
, train AS (SELECT * FROM matrix WHERE label IS NOT NULL)
, stacked AS (
  SELECT unnest(['age_35_49', 'age_50_64', 'age_65plus', 'gender_man', 'educ_some_coll', 'educ_bach_plus',
     'region_midwest', 'region_south', 'region_west', 'income_mid', 'income_high', 'financial_stress',
     'econ_confidence', 'worry_wages', 'worry_jobs']) AS feature,
    unnest([age_35_49, age_50_64, age_65plus, gender_man, educ_some_coll, educ_bach_plus, region_midwest,
     region_south, region_west, income_mid, income_high, financial_stress, econ_confidence, worry_wages,
     worry_jobs]) AS value
  FROM train
)
, med AS (SELECT feature, quantile_cont(value, 0.5) AS m FROM stacked GROUP BY feature)
, imputed AS (SELECT s.feature, coalesce(s.value, m.m) AS v FROM stacked s JOIN med m USING (feature))
SELECT feature, avg(v) AS mean, stddev_pop(v) AS sd,
  CASE WHEN stddev_pop(v) = 0 THEN 1e0 ELSE stddev_pop(v) END AS scale
FROM imputed GROUP BY feature
"""
)

STRATIFIED_FOLDS_SQL = _with_clean(
    _MATRIX_CTE
    + f"""
SELECT response_id, label,
  CAST((row_number() OVER (PARTITION BY label ORDER BY {_uniform_sql('fold', 'response_id')}, response_id) - 1) % 5
       AS INTEGER) AS fold
FROM matrix WHERE label IS NOT NULL
"""
)

APPROX_DISTINCT_UNITS_SQL = _with_clean("""
SELECT wave_id, area_id, CAST(count(DISTINCT unit_id) AS BIGINT) AS units FROM clean
WHERE area_id IS NOT NULL GROUP BY wave_id, area_id
""")


def all_sql() -> dict[str, str]:
    """Reference statements by job name."""
    return {
        "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
        "label_variants": LABEL_VARIANTS_SQL,
        "quarantine_report": QUARANTINE_REPORT_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "area_coverage": AREA_COVERAGE_SQL,
        "domain_subset": DOMAIN_SUBSET_SQL,
        "load_margins": LOAD_MARGINS_SQL,
        "design_matrix": DESIGN_MATRIX_SQL,
        "score_known_model": SCORE_KNOWN_MODEL_SQL,
        "likert_bins": LIKERT_BINS_SQL,
        "scale_rounding": SCALE_ROUNDING_SQL,
        "assign_respondent_codes": ASSIGN_RESPONDENT_CODES_SQL,
        "inclusion_probability": INCLUSION_PROBABILITY_SQL,
        "poisson_sample": POISSON_SAMPLE_SQL,
        "exact_random_sample": EXACT_RANDOM_SAMPLE_SQL,
        "draw_panel_sample": DRAW_PANEL_SAMPLE_SQL,
        "expected_sample_size": EXPECTED_SAMPLE_SIZE_SQL,
        "frame_composition_bias": FRAME_COMPOSITION_BIAS_SQL,
        "composition_bias": COMPOSITION_BIAS_SQL,
        "source_composition_bias": SOURCE_COMPOSITION_BIAS_SQL,
        "roc_auc": ROC_AUC_SQL,
        "brier_score": BRIER_SCORE_SQL,
        "median_impute": MEDIAN_IMPUTE_SQL,
        "standardize_features": STANDARDIZE_FEATURES_SQL,
        "stratified_folds": STRATIFIED_FOLDS_SQL,
        "approx_distinct_units": APPROX_DISTINCT_UNITS_SQL,
    }
