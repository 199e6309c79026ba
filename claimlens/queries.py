"""Named queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns a lazy DataFrame. Queries with required side effects
(writing a quarantine table, a de-duplicated copy, the published reports)
perform them under the session's shared work folder and return what they wrote.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import tables
from claimlens.operators.audit import row_counts
from claimlens.plans import (
    access,
    city_names,
    cleaning,
    costs,
    current_versions,
    development,
    drug_pairs,
    history,
    quality,
    resent_files,
    summaries,
)
from claimlens.session import check_session, fresh_dir, saved, work_dir
from claimlens.sources import staging

log = logging.getLogger("claimlens")


def _source_tag(data_dir: str) -> str:
    """A short stable tag of a data folder, so that different source
    environments land into different tables."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def _clean(spark: SparkSession, data_dir: str, mode: str = cleaning.NUMERIC) -> DataFrame:
    return cleaning.clean_prescriptions(tables.presc_raw(spark, data_dir), mode=mode)


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the current version of each prescription line."""
    return history.current_fact_versions(tables.presc_raw(spark, data_dir), columns)


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each loaded input: the city dimension and the prescription rows."""
    return row_counts({"city_dim": tables.city_dim(spark, data_dir), "presc_raw": tables.presc_raw(spark, data_dir)})


def window_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prescriber id: the mean readable claim count that fills missing
    counts, and the number of rows that need it."""
    return cleaning.prescriber_claim_means(tables.presc_raw(spark, data_dir)).select(
        "presc_id", F.col("_group_mean").alias("mean_trx_cnt"), F.col("_missing_rows").alias("missing_rows")
    )


def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dimension's six report columns, names upper-cased."""
    return cleaning.clean_cities(tables.city_dim(spark, data_dir))


def clean_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prescription rows, claim count as a number."""
    return _clean(spark, data_dir)


def clean_prescriptions_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prescription rows, claim count kept as text."""
    return _clean(spark, data_dir, cleaning.TEXT)


def state_claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, prescribers, claims and cost per prescriber state."""
    return summaries.state_claims_summary(tables.presc_raw(spark, data_dir))


def specialty_claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers, rows, claims and claims per prescriber per specialty."""
    return summaries.specialty_claims_summary(tables.presc_raw(spark, data_dir))


def drug_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers, claims, cost and cost per claim per drug."""
    return summaries.drug_cost_summary(tables.presc_raw(spark, data_dir))


def approx_claim_count_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim counts per state."""
    return summaries.claim_count_quantiles_by_state(_clean(spark, data_dir))


def current_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines merged into a new table of current versions, one row per prescription line."""
    path = fresh_dir(spark, "current", _source_tag(data_dir), "fact_versions")
    current_versions.merge_versions(tables.presc_raw(spark, data_dir), path, 0)
    return current_versions.read_versions(spark, path)


def revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and current claim count of each restated prescription line."""
    return history.revision_diffs(tables.presc_raw(spark, data_dir))


def prescriber_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriber ids whose rows disagree on name, place or specialty."""
    return history.prescriber_attribute_conflicts(tables.presc_raw(spark, data_dir))


def prescriber_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest attributes and first and last landing of each prescriber id."""
    return history.prescriber_directory(tables.presc_raw(spark, data_dir))


def prescriber_drug_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months, claims and cost per prescriber and drug over current versions."""
    return history.prescriber_drug_totals(_current(spark, data_dir, *history.COST_COLUMNS))


def monthly_claims_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, prescribers and claims per claim month and state over current versions."""
    return history.monthly_claims_by_state(_current(spark, data_dir, *history.CLAIM_COLUMNS, "nppes_provider_state"))


def monthly_cost_per_claim_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per claim for each claim month and state over current versions."""
    return history.monthly_cost_per_claim_by_state(_current(spark, data_dir, *history.COST_COLUMNS, "nppes_provider_state"))


def prescriber_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers who moved: the month of each move and the places before and after."""
    return history.prescriber_moves(tables.presc_raw(spark, data_dir))


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived more than 60 days after their claim month ended."""
    return history.late_landed_files(tables.presc_raw(spark, data_dir))


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empties, distinct values and malformed numbers per raw prescription field."""
    return quality.field_profile(tables.presc_raw(spark, data_dir))


def city_dim_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys, missing values and unclean names of the city dimension."""
    return quality.city_dim_profile(tables.city_dim(spark, data_dir))


def staging_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files by format, ignored entries and a load verdict per staging folder."""
    return staging.staging_inventory(tables.staged_files(spark, data_dir))


def load_staged_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data files and format of every loadable staged dataset; datasets
    that are empty or mix formats are named in an error log and give no rows."""
    listing = tables.staged_files(spark, data_dir)
    for dataset, verdict in staging.rejected_datasets(listing):
        log.error("Staged dataset %s cannot be loaded: %s", dataset, verdict)
    return staging.load_plan(listing)


def specialty_access_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city without a prescriber of some specialty, the nearest city that has one."""
    return access.specialty_access_gaps(tables.city_dim(spark, data_dir), tables.presc_raw(spark, data_dir))


def city_access_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each city's inhabitants are supplied with prescribers within 100 km."""
    return access.city_access_scores(tables.city_dim(spark, data_dir), tables.presc_raw(spark, data_dir))


def drugs_prescribed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of drugs with the prescribers they have in common."""
    return drug_pairs.drugs_prescribed_together(tables.presc_raw(spark, data_dir))


def suggest_city_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension cities closest in spelling to each prescriber city that the city report misses."""
    return city_names.suggest_city_corrections(tables.city_dim(spark, data_dir), tables.presc_raw(spark, data_dir))


def claims_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each claim month at the end of each month in which rows of it landed."""
    return development.claims_development(tables.presc_raw(spark, data_dir))


def projected_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that each month will have once late files and revisions are in."""
    return development.projected_month_totals(tables.presc_raw(spark, data_dir))


def prescriber_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescriber's drug cost against the cost of the same claims at average prices."""
    return costs.prescriber_cost_index(_current(spark, data_dir, *history.COST_COLUMNS))


def landed_copy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines on which landed files differ from the copies that the source sent again."""
    return resent_files.landed_copy_differences(tables.presc_raw(spark, data_dir), tables.resent_csv_lines(spark, data_dir))


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the prescriptions by claim month, then puts files sent again in place of
    their old lines; the landed table afterwards, without the landing time."""
    path = fresh_dir(spark, "landing", _source_tag(data_dir), "fact_by_month")
    current_versions.replace_months(tables.presc_raw(spark, data_dir), path)
    resent_files.replace_resent_files(tables.resent_csv_lines(spark, data_dir), path)
    return resent_files.read_landed(spark, path).drop("loaded_at")
