"""The questionnaire's codebook: label columns, their exact labels, and model features.

Labels are matched by exact string after cleaning. The middle income band is
spelled with an en dash (U+2013); age bands use an ASCII hyphen.
"""

from __future__ import annotations

# Codebook labels of every label column, in codebook order (the first label of a
# demographic is the baseline level of its indicator features).
LABELS: dict[str, tuple[str, ...]] = {
    "age": ("18-34", "35-49", "50-64", "65+"),
    "gender": ("Woman", "Man", "Another identity"),
    "educ": ("No college", "Some college", "Bachelor+"),
    "region": ("Northeast", "Midwest", "South", "West"),
    "income": ("Under $40k", "$40k–$80k", "Over $80k"),
    "q1_policy_likert": (
        "Strongly oppose",
        "Somewhat oppose",
        "Neither",
        "Somewhat support",
        "Strongly support",
    ),
    "q2_worry": (
        "Job loss / automation",
        "Wages not keeping up",
        "Healthcare costs",
        "Housing costs",
        "Retirement security",
    ),
}

LABEL_COLUMNS: tuple[str, ...] = tuple(LABELS)

# Demographics used for one-way summaries (tallies, cell-size checks).
DEMOGRAPHICS: tuple[str, ...] = ("age", "gender", "educ", "region", "income")

# Columns whose missing rate the delivery QA reports.
CORE_COLUMNS: tuple[str, ...] = (
    "age",
    "gender",
    "educ",
    "region",
    "income",
    "q1_support_binary",
    "q3_financial_stress",
    "q4_econ_confidence",
)

# Answer scales: (column, lowest valid code, highest valid code).
SCALES: tuple[tuple[str, int, int], ...] = (
    ("q3_financial_stress", 1, 5),
    ("q4_econ_confidence", 1, 5),
    ("q1_support_binary", 0, 1),
)

OUTCOME = "q1_support_binary"
BENCHMARK = "support_prob"

# Indicator features of the support models: (feature, column, level). Income
# indicators stay missing when income is missing; every other indicator reads
# a missing answer as 0.
INDICATORS: tuple[tuple[str, str, str], ...] = (
    ("age_35_49", "age", "35-49"),
    ("age_50_64", "age", "50-64"),
    ("age_65plus", "age", "65+"),
    ("gender_man", "gender", "Man"),
    ("educ_some_coll", "educ", "Some college"),
    ("educ_bach_plus", "educ", "Bachelor+"),
    ("region_midwest", "region", "Midwest"),
    ("region_south", "region", "South"),
    ("region_west", "region", "West"),
    ("income_mid", "income", "$40k–$80k"),
    ("income_high", "income", "Over $80k"),
    ("worry_wages", "q2_worry", "Wages not keeping up"),
    ("worry_jobs", "q2_worry", "Job loss / automation"),
)
KEEP_NULL_COLUMNS: tuple[str, ...] = ("income",)

# Numeric features: (feature, column, lowest valid, highest valid).
NUMERIC_FEATURES: tuple[tuple[str, str, int, int], ...] = (
    ("financial_stress", "q3_financial_stress", 1, 5),
    ("econ_confidence", "q4_econ_confidence", 1, 5),
)

# The fifteen model features in design-matrix order.
FEATURES: tuple[str, ...] = (
    "age_35_49",
    "age_50_64",
    "age_65plus",
    "gender_man",
    "educ_some_coll",
    "educ_bach_plus",
    "region_midwest",
    "region_south",
    "region_west",
    "income_mid",
    "income_high",
    "financial_stress",
    "econ_confidence",
    "worry_wages",
    "worry_jobs",
)

# Likert recode of a support probability: a value at or below a cut takes that label.
LIKERT_CUTS: tuple[float, ...] = (0.18, 0.38, 0.58, 0.78)
