"""Names and readers of the raw input tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers are lazy: Spark only lists files here, and column pruning and filters
reach the scan when the plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITY_DIM = "city_dim"
PRESC_RAW = "presc_raw"
FACT_CSV_LINES = "fact_csv_lines"
RESENT_CSV_LINES = "resent_csv_lines"
STAGED_FILES = "staged_files"

# The first 15 columns of a landed prescription row, in file order; these are
# the fields of a staged prescription file.
PRESC_FILE_FIELDS = [
    "npi",
    "nppes_provider_last_org_name",
    "nppes_provider_first_name",
    "nppes_provider_city",
    "nppes_provider_state",
    "specialty_description",
    "description_flag",
    "drug_name",
    "generic_name",
    "bene_count",
    "total_claim_count",
    "total_30_day_fill_count",
    "total_day_supply",
    "total_drug_cost",
    "years_of_exp",
]

# Columns added when a file lands.
PRESC_LANDING_FIELDS = ["claim_month", "source_file", "line_no", "loaded_at"]

PRESC_COLUMNS = PRESC_FILE_FIELDS + PRESC_LANDING_FIELDS

PRESC_SCHEMA = ", ".join(
    [f"{c} STRING" for c in PRESC_FILE_FIELDS]
    + ["claim_month STRING", "source_file STRING", "line_no BIGINT", "loaded_at TIMESTAMP_NTZ"]
)

# Numeric fields of a prescription row, kept as text on landing.
PRESC_NUMERIC_FIELDS = [
    "bene_count",
    "total_claim_count",
    "total_30_day_fill_count",
    "total_day_supply",
    "total_drug_cost",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def city_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CITY_DIM)


def presc_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRESC_RAW)


def fact_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FACT_CSV_LINES)


def resent_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESENT_CSV_LINES)


def staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_FILES)
