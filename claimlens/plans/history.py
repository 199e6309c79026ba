"""Plans over the landed prescription rows as they arrived: repeats, restated
versions, late files and per-prescriber history.

A landed line is identified by (source_file, line_no); rows equal in those are
copies of one line. A prescription line is keyed by (npi, drug_name,
claim_month); its versions are ordered by (loaded_at, source_file, line_no).
Every plan is a grouped aggregation with map-side partial aggregation, so a key
or prescriber holding a large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import decimal_or_null, first_integer
from claimlens.operators.latest import first_and_last_per_key, latest_per_key
from claimlens.operators.repeats import split_repeated
from claimlens.plans.cleaning import DECIMAL_SQL, complete_facts
from claimlens.tables import PRESC_COLUMNS

LINE_KEY = ["source_file", "line_no"]
VERSION_KEY = ["npi", "drug_name", "claim_month"]
VERSION_ORDER = ["loaded_at", "source_file", "line_no"]

# What reports on claims, and on their cost, need of the current versions.
CLAIM_COLUMNS = [*VERSION_KEY, "total_claim_count"]
COST_COLUMNS = [*CLAIM_COLUMNS, "total_drug_cost"]

DEFAULT_LATE_DAYS = 60


def duplicate_fact_lines(presc_raw: DataFrame) -> DataFrame:
    """Landed lines present more than once, with their number of copies."""
    _, repeated = split_repeated(presc_raw, LINE_KEY)
    return (
        repeated.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("source_file", "line_no", "copies")
    )


def deduplicated_lines(presc_raw: DataFrame) -> DataFrame:
    """The landed table with each distinct row once. Only rows that may have a copy are grouped."""
    alone, repeated = split_repeated(presc_raw, presc_raw.columns)
    return alone.unionByName(repeated.distinct())


def current_fact_versions(presc_raw: DataFrame, columns: Sequence[str] = PRESC_COLUMNS) -> DataFrame:
    """One current row per (npi, drug_name, claim_month) of the complete rows:
    the latest landed version, unchanged, plus ``versions``, the key's row
    count (duplicates included). A report names the ``columns`` it needs, since
    all of them are sorted and moved with each row."""
    complete = presc_raw.where(complete_facts(presc_raw))
    return latest_per_key(complete, VERSION_KEY, VERSION_ORDER, count_col="versions", columns=columns)


def revision_diffs(presc_raw: DataFrame) -> DataFrame:
    """Keys with at least two distinct versions: first and current raw claim
    count and landing time, and the number of distinct versions."""
    complete = presc_raw.where(complete_facts(presc_raw))
    spans = first_and_last_per_key(complete, VERSION_KEY, VERSION_ORDER, ["total_claim_count"])
    return spans.where(F.col("_versions") >= 2).select(
        "npi",
        "drug_name",
        "claim_month",
        F.col("_first.total_claim_count").alias("first_claims"),
        F.col("_last.total_claim_count").alias("current_claims"),
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("current_loaded_at"),
        F.col("_versions").alias("versions"),
    )


def prescriber_attribute_conflicts(presc_raw: DataFrame) -> DataFrame:
    """Prescriber ids whose rows disagree on name, place or specialty. NULL is
    a value of its own (each attribute is wrapped in a struct, which is never
    NULL itself, before counting distinct values)."""
    with_id = presc_raw.where(F.col("npi").isNotNull())
    counts = with_id.groupBy("npi").agg(
        F.count_distinct(F.struct("nppes_provider_last_org_name", "nppes_provider_first_name")).alias("names"),
        F.count_distinct(F.struct("nppes_provider_city", "nppes_provider_state")).alias("places"),
        F.count_distinct(F.struct("specialty_description")).alias("specialties"),
        F.count(F.lit(1)).alias("rows"),
    )
    return counts.where((F.col("names") > 1) | (F.col("places") > 1) | (F.col("specialties") > 1))


def monthly_cost_per_claim_by_state(current: DataFrame) -> DataFrame:
    """Price per claim of each claim month and prescriber state, over current
    versions. Only lines with both a readable claim count and a readable cost
    count, so that a line lacking one can't distort the price."""
    priced = current.select(
        "claim_month",
        "nppes_provider_state",
        decimal_or_null("total_claim_count").alias("claims"),
        decimal_or_null("total_drug_cost").alias("cost"),
    ).where("claims IS NOT NULL AND cost IS NOT NULL")
    sums = priced.groupBy("claim_month", "nppes_provider_state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("claims").alias("total_claims"), F.sum("cost").alias("total_drug_cost")
    )
    price = F.when(F.col("total_claims") != 0, F.col("total_drug_cost") / F.col("total_claims"))
    return sums.withColumn("cost_per_claim", price)


def _place_name(column: str) -> Column:
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def prescriber_moves(presc_raw: DataFrame) -> DataFrame:
    """Each change of a prescriber's place from one claim month to the next one
    with a place. A month's place is that of its latest landed row; letter case
    and surrounding white space don't count, and a missing place is no move.
    The window sees one row per prescriber and month."""
    placed = presc_raw.select(
        "npi",
        "claim_month",
        *VERSION_ORDER,
        _place_name("nppes_provider_city").alias("city"),
        _place_name("nppes_provider_state").alias("state"),
    ).where("npi IS NOT NULL AND city <> '' AND state <> ''")
    latest = F.max(F.struct(*VERSION_ORDER, "city", "state")).alias("latest")
    months = placed.groupBy("npi", "claim_month").agg(latest)
    place = months.select("npi", "claim_month", F.struct("latest.city", "latest.state").alias("after"))
    before = F.lag("after").over(Window.partitionBy("npi").orderBy("claim_month"))
    return (
        place.withColumn("before", before)
        .where("before <> after")
        .select(
            "npi",
            F.col("claim_month").alias("move_month"),
            F.col("before.city").alias("city_before"),
            F.col("before.state").alias("state_before"),
            F.col("after.city").alias("city_after"),
            F.col("after.state").alias("state_after"),
        )
    )


def prescriber_directory(presc_raw: DataFrame) -> DataFrame:
    """One row per prescriber id: attributes of its latest landed row, its
    row count and first and last landing times."""
    with_id = presc_raw.where(F.col("npi").isNotNull())
    latest = F.max(
        F.struct(
            *VERSION_ORDER,
            "nppes_provider_last_org_name",
            "nppes_provider_first_name",
            "nppes_provider_city",
            "nppes_provider_state",
            "specialty_description",
            "years_of_exp",
        )
    )
    per_id = with_id.groupBy("npi").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_id.select(
        "npi",
        F.col("_latest.nppes_provider_last_org_name").alias("last_org_name"),
        F.col("_latest.nppes_provider_first_name").alias("first_name"),
        F.col("_latest.nppes_provider_city").alias("city"),
        F.col("_latest.nppes_provider_state").alias("state"),
        F.col("_latest.specialty_description").alias("specialty"),
        first_integer("_latest.years_of_exp").alias("years_of_exp"),
        "rows",
        "first_loaded_at",
        "last_loaded_at",
    )


def prescriber_drug_totals(current: DataFrame) -> DataFrame:
    """Per (npi, drug_name) over current versions: months reported and the
    sums of readable claim counts and drug costs (no imputation). A month has
    one current version, so counting rows counts months."""
    return current.groupBy("npi", "drug_name").agg(
        F.count("claim_month").alias("months"),
        F.sum(decimal_or_null("total_claim_count")).alias("total_claims"),
        F.sum(decimal_or_null("total_drug_cost")).alias("total_drug_cost"),
    )


def monthly_claims_by_state(current: DataFrame) -> DataFrame:
    """Per (claim_month, nppes_provider_state) over current versions: lines,
    distinct prescribers and the sum of readable claim counts. A late line
    counts in the month it reports."""
    return current.groupBy("claim_month", "nppes_provider_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("npi").alias("prescribers"),
        F.sum(decimal_or_null("total_claim_count")).alias("total_claims"),
    )


def month_end(claim_month) -> F.Column:
    """The first instant after a 'YYYY-MM' month, as TIMESTAMP_NTZ; NULL for
    any other text."""
    valid = claim_month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    first_day = F.make_date(
        F.substr(claim_month, F.lit(1), F.lit(4)).cast("int"), F.substr(claim_month, F.lit(6), F.lit(2)).cast("int"), F.lit(1)
    )
    return F.when(valid, F.add_months(first_day, 1).cast("timestamp_ntz"))


def late_landed_files(presc_raw: DataFrame, threshold_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """(source_file, claim_month) groups first landed more than
    ``threshold_days`` whole days after the end of their claim month."""
    groups = presc_raw.groupBy("source_file", "claim_month").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows")
    )
    micros = F.timestamp_diff("MICROSECOND", month_end(F.col("claim_month")), F.col("loaded_at"))
    days_late = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return (
        groups.select("source_file", "claim_month", "loaded_at", days_late.alias("days_late"), "rows")
        .where(F.col("days_late") > threshold_days)
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the plans above return; tests compare the plans with it.

_ALL = ", ".join(PRESC_COLUMNS)
_COMPLETE = "SELECT * FROM presc_raw WHERE npi IS NOT NULL AND drug_name IS NOT NULL"
_DEC = DECIMAL_SQL

DUPLICATE_FACT_LINES_SQL = f"""
SELECT source_file, line_no, count(*) AS copies
FROM presc_raw GROUP BY {_ALL} HAVING count(*) > 1
"""

CURRENT_FACT_VERSIONS_SQL = f"""
SELECT {_ALL}, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY npi, drug_name, claim_month
                               ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY npi, drug_name, claim_month) AS versions
  FROM ({_COMPLETE})) WHERE rn = 1
"""

REVISION_DIFFS_SQL = f"""
WITH v AS (SELECT DISTINCT npi, drug_name, claim_month, loaded_at, source_file, line_no, total_claim_count
           FROM ({_COMPLETE})),
r AS (SELECT *, row_number() OVER (PARTITION BY npi, drug_name, claim_month
                                   ORDER BY loaded_at, source_file, line_no) AS a,
              row_number() OVER (PARTITION BY npi, drug_name, claim_month
                                 ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS b,
              count(*) OVER (PARTITION BY npi, drug_name, claim_month) AS n
      FROM v)
SELECT f.npi, f.drug_name, f.claim_month, f.total_claim_count AS first_claims,
       l.total_claim_count AS current_claims, f.loaded_at AS first_loaded_at,
       l.loaded_at AS current_loaded_at, f.n AS versions
FROM r f JOIN r l ON f.npi = l.npi AND f.drug_name = l.drug_name AND f.claim_month = l.claim_month
WHERE f.a = 1 AND l.b = 1 AND f.n >= 2
"""

PRESCRIBER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT npi, names, places, specialties, rows FROM (
  SELECT npi,
         count(DISTINCT [nppes_provider_last_org_name, nppes_provider_first_name]) AS names,
         count(DISTINCT [nppes_provider_city, nppes_provider_state]) AS places,
         count(DISTINCT [specialty_description]) AS specialties,
         count(*) AS rows
  FROM presc_raw WHERE npi IS NOT NULL GROUP BY npi)
WHERE names > 1 OR places > 1 OR specialties > 1
"""

PRESCRIBER_DIRECTORY_SQL = """
SELECT npi, nppes_provider_last_org_name AS last_org_name, nppes_provider_first_name AS first_name,
       nppes_provider_city AS city, nppes_provider_state AS state, specialty_description AS specialty,
       TRY_CAST(regexp_extract(years_of_exp, '[0-9]+', 0) AS INTEGER) AS years_of_exp,
       rows, first_loaded_at, last_loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY npi ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY npi) AS rows,
             min(loaded_at) OVER (PARTITION BY npi) AS first_loaded_at,
             max(loaded_at) OVER (PARTITION BY npi) AS last_loaded_at
      FROM presc_raw WHERE npi IS NOT NULL)
WHERE rn = 1
"""

PRESCRIBER_DRUG_TOTALS_SQL = f"""
SELECT npi, drug_name, count(DISTINCT claim_month) AS months,
       sum({_DEC.format(x="total_claim_count")}) AS total_claims,
       sum({_DEC.format(x="total_drug_cost")}) AS total_drug_cost
FROM ({CURRENT_FACT_VERSIONS_SQL}) GROUP BY npi, drug_name
"""

MONTHLY_CLAIMS_BY_STATE_SQL = f"""
SELECT claim_month, nppes_provider_state, count(*) AS lines, count(DISTINCT npi) AS prescribers,
       sum({_DEC.format(x="total_claim_count")}) AS total_claims
FROM ({CURRENT_FACT_VERSIONS_SQL}) GROUP BY claim_month, nppes_provider_state
"""

LATE_LANDED_FILES_SQL = """
SELECT source_file, claim_month, loaded_at, days_late, rows FROM (
  SELECT source_file, claim_month, min(loaded_at) AS loaded_at, count(*) AS rows,
         CAST(floor(datediff('microsecond',
                             CAST(strptime(claim_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP),
                             min(loaded_at)) / 86400000000.0) AS INTEGER) AS days_late
  FROM presc_raw GROUP BY source_file, claim_month)
WHERE days_late > 60
"""
