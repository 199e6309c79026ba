"""Cleaning of the city dimension and the raw prescription rows.

Prescription cleaning has two modes for the claim count:

* ``numeric`` (default): ``trx_cnt`` is a DOUBLE, the raw text read as a
  decimal number after removing surrounding spaces, NULL when malformed.
* ``text``: ``trx_cnt`` keeps the raw text exactly, malformed values included,
  which is the original cleaned schema. Ranking then compares texts.

In both modes a NULL raw count, and only a NULL one, is replaced by the mean
of the prescriber's readable counts over the kept rows. Malformed counts are
never imputed and are ignored by the mean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import decimal_or_null, first_integer, full_name, plain_decimal_text
from claimlens.operators.impute import group_means, impute_group_mean

NUMERIC = "numeric"
TEXT = "text"
MODES = (NUMERIC, TEXT)

DEFAULT_COUNTRY = "USA"

FACT_COLUMNS = [
    "presc_id",
    "presc_city",
    "presc_state",
    "presc_spclt",
    "years_of_exp",
    "drug_name",
    "trx_cnt",
    "total_day_supply",
    "total_drug_cost",
    "country_name",
    "presc_fullname",
]

# Raw field -> cleaned name, for the fields copied unchanged.
FACT_RENAMES = {
    "npi": "presc_id",
    "nppes_provider_city": "presc_city",
    "nppes_provider_state": "presc_state",
    "specialty_description": "presc_spclt",
    "drug_name": "drug_name",
    "total_day_supply": "total_day_supply",
    "total_drug_cost": "total_drug_cost",
}

REQUIRED_FIELDS = ["npi", "drug_name"]

RAW_COUNT = "_raw_trx_cnt"

# Columns that vary among one prescriber's rows; they spread a large prescriber over tasks.
_SPREAD = ["drug_name", "total_drug_cost"]


def clean_cities(city_dim: DataFrame) -> DataFrame:
    """Six dimension columns with city, state and county names upper-cased.
    No row is removed or merged and nothing is trimmed."""
    return city_dim.select(
        F.upper("city").alias("city"),
        F.col("state_id"),
        F.upper("state_name").alias("state_name"),
        F.upper("county_name").alias("county_name"),
        F.col("population"),
        F.col("zips"),
    )


def complete_facts(presc_raw: DataFrame) -> Column:
    """The filter of rows that have every required field."""
    condition = F.lit(True)
    for field in REQUIRED_FIELDS:
        condition = condition & F.col(field).isNotNull()
    return condition


def _as_text(presc_raw: DataFrame) -> DataFrame:
    """The rows with every field as text, whatever types a reader inferred."""
    return presc_raw.select(*[F.col(name).cast("string").alias(name) for name in presc_raw.columns])


def kept_rows(presc_raw: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The cleaned rows before missing claim counts are filled: all columns but
    ``trx_cnt``, and the raw count's text. Enough for whatever uses no claims."""
    presc_raw = _as_text(presc_raw)
    return presc_raw.where(complete_facts(presc_raw)).select(
        *[F.col(raw).alias(clean) for raw, clean in FACT_RENAMES.items()],
        first_integer("years_of_exp").alias("years_of_exp"),
        F.col("total_claim_count").alias(RAW_COUNT),
        F.lit(country).alias("country_name"),
        full_name("nppes_provider_first_name", "nppes_provider_last_org_name").alias("presc_fullname"),
    )


def prescriber_claim_means(presc_raw: DataFrame) -> DataFrame:
    """Per prescriber id of the kept rows: the mean readable claim count
    (``_group_mean``), the number of rows whose count is missing
    (``_missing_rows``) and how they spread (``_missing_parts``)."""
    raw = F.col(RAW_COUNT)
    return group_means(kept_rows(presc_raw), ["presc_id"], decimal_or_null(raw), raw.isNull(), _SPREAD)


def claim_count_values(mode: str) -> tuple[Column, Callable[[Column], Column]]:
    """How a mode writes a claim count that is there, and a mean that fills a missing one."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    raw = F.col(RAW_COUNT)
    return (decimal_or_null(raw), lambda mean: mean) if mode == NUMERIC else (raw, plain_decimal_text)


def clean_prescriptions(
    presc_raw: DataFrame, mode: str = NUMERIC, country: str = DEFAULT_COUNTRY, means: DataFrame | None = None
) -> DataFrame:
    """Renames, adds the country, parses experience, merges names, drops rows
    lacking an id or drug, then imputes NULL claim counts by prescriber mean.

    ``means`` may pass a precomputed ``prescriber_claim_means(presc_raw)``.
    """
    present, fill = claim_count_values(mode)
    imputed = impute_group_mean(
        kept_rows(presc_raw, country),
        prescriber_claim_means(presc_raw) if means is None else means,
        keys=["presc_id"],
        missing=F.col(RAW_COUNT).isNull(),
        spread=_SPREAD,
        output="trx_cnt",
        present=present,
        fill=fill,
    )
    return imputed.select(*FACT_COLUMNS)


def prescriber_sums(presc_raw: DataFrame, *keys: str | Column) -> DataFrame:
    """One row per combination of ``keys`` (columns of the kept rows) and prescriber,
    with sums that can be added to those of other rows (see ``add_sums``)."""
    raw = F.col(RAW_COUNT)
    value = decimal_or_null(raw)
    return kept_rows(presc_raw).groupBy(*keys, "presc_id").agg(
        F.max("presc_fullname").alias("presc_fullname"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(decimal_or_null("total_drug_cost")).alias("drug_cost"),
        F.sum(value).alias("_readable"),
        F.count(value).alias("_readable_rows"),
        F.count(F.when(raw.isNull(), 1)).alias("_missing_rows"),
    )


def add_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """Adds up several ``prescriber_sums`` of the same keys."""
    counted = ["fact_rows", "drug_cost", "_readable", "_readable_rows", "_missing_rows"]
    return sums.groupBy(*keys, "presc_id").agg(
        F.max("presc_fullname").alias("presc_fullname"), *(F.sum(c).alias(c) for c in counted)
    )


def fill_missing_claims(sums: DataFrame) -> DataFrame:
    """Turns ``prescriber_sums`` into totals: ``claims`` counts each missing claim count as the prescriber's mean."""
    prescriber = Window.partitionBy("presc_id")
    mean = F.try_divide(F.sum("_readable").over(prescriber), F.sum("_readable_rows").over(prescriber))
    filled = F.when(F.col("_missing_rows") > 0, mean * F.col("_missing_rows"))
    claims = F.coalesce(F.col("_readable") + filled, F.col("_readable"), filled)
    return sums.withColumn("claims", claims).drop("_readable", "_readable_rows", "_missing_rows")


def prescriber_totals(presc_raw: DataFrame, *keys: str | Column) -> DataFrame:
    """One row per combination of ``keys`` (columns of the kept rows) and
    prescriber: ``presc_fullname``, ``fact_rows``, ``claims`` and ``drug_cost``.

    ``claims`` equals the sum of the cleaned claim counts, but no row is filled
    one by one: the rows are added up first, and a missing count adds the
    prescriber's mean, taken over these few totals. So the raw rows are read
    once and a prescriber with very many rows is added up where they lie."""
    return fill_missing_claims(prescriber_sums(presc_raw, *keys))


def claim_value(facts: DataFrame) -> Column:
    """The cleaned claim count as a number, in either mode."""
    dtype = dict(facts.dtypes)["trx_cnt"]
    return F.col("trx_cnt") if dtype == "double" else decimal_or_null("trx_cnt")


def incomplete_facts(presc_raw: DataFrame) -> DataFrame:
    """Raw rows lacking a prescriber id or a drug name, with the reason."""
    npi_missing = F.col("npi").isNull()
    drug_missing = F.col("drug_name").isNull()
    reason = (
        F.when(npi_missing & drug_missing, "missing_both")
        .when(npi_missing, "missing_npi")
        .otherwise("missing_drug")
    )
    return presc_raw.where(npi_missing | drug_missing).select(
        "source_file", "line_no", "npi", "drug_name", reason.alias("reason")
    )


# Reference SQL (DuckDB dialect, over tables registered as views under their
# names) stating what the cleaning returns; tests compare the plans with it.

# A text read as a decimal number after removing surrounding spaces, or NULL.
DECIMAL_SQL = (
    "CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({x}) AS DOUBLE) END"
)

CLEAN_CITIES_SQL = """
SELECT upper(city) AS city, state_id, upper(state_name) AS state_name,
       upper(county_name) AS county_name, population, zips
FROM city_dim
"""

_KEPT_FACTS_SQL = f"""
SELECT npi AS presc_id, nppes_provider_city AS presc_city, nppes_provider_state AS presc_state,
       specialty_description AS presc_spclt,
       TRY_CAST(regexp_extract(years_of_exp, '[0-9]+', 0) AS INTEGER) AS years_of_exp,
       drug_name, total_claim_count AS raw_cnt,
       {DECIMAL_SQL.format(x="total_claim_count")} AS num_cnt,
       total_day_supply, total_drug_cost, 'USA' AS country_name,
       concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) AS presc_fullname
FROM presc_raw
WHERE npi IS NOT NULL AND drug_name IS NOT NULL
"""

CLEAN_PRESCRIPTIONS_SQL = f"""
WITH kept AS ({_KEPT_FACTS_SQL}),
means AS (SELECT presc_id, avg(num_cnt) AS mean_cnt FROM kept GROUP BY presc_id)
SELECT presc_id, presc_city, presc_state, presc_spclt, years_of_exp, drug_name,
       CASE WHEN raw_cnt IS NULL THEN mean_cnt ELSE num_cnt END AS trx_cnt,
       total_day_supply, total_drug_cost, country_name, presc_fullname
FROM kept JOIN means USING (presc_id)
"""

CLEAN_PRESCRIPTIONS_TEXT_SQL = f"""
WITH kept AS ({_KEPT_FACTS_SQL}),
means AS (SELECT presc_id, avg(num_cnt) AS mean_cnt FROM kept GROUP BY presc_id)
SELECT presc_id, presc_city, presc_state, presc_spclt, years_of_exp, drug_name,
       CASE WHEN raw_cnt IS NULL THEN CAST(mean_cnt AS VARCHAR) ELSE raw_cnt END AS trx_cnt,
       total_day_supply, total_drug_cost, country_name, presc_fullname
FROM kept JOIN means USING (presc_id)
"""

DROP_INCOMPLETE_FACTS_SQL = """
SELECT source_file, line_no, npi, drug_name,
       CASE WHEN npi IS NULL AND drug_name IS NULL THEN 'missing_both'
            WHEN npi IS NULL THEN 'missing_npi' ELSE 'missing_drug' END AS reason
FROM presc_raw
WHERE npi IS NULL OR drug_name IS NULL
"""

WINDOW_GROUP_MEAN_SQL = f"""
SELECT presc_id, avg(num_cnt) AS mean_trx_cnt, count(*) FILTER (WHERE raw_cnt IS NULL) AS missing_rows
FROM ({_KEPT_FACTS_SQL}) GROUP BY presc_id
"""

AUDIT_ROW_COUNTS_SQL = """
SELECT 'city_dim' AS table_name, count(*) AS row_count FROM city_dim
UNION ALL
SELECT 'presc_raw' AS table_name, count(*) AS row_count FROM presc_raw
"""
