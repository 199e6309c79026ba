"""Validation profiles of the raw inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import (
    has_non_ascii,
    has_surrounding_white_space,
    is_malformed_number,
)
from claimlens.tables import PRESC_FILE_FIELDS, PRESC_NUMERIC_FIELDS

REQUIRED_FACT_FIELDS = ("npi", "drug_name", "total_claim_count")


class MissingFieldError(ValueError):
    """An input lacks a field the profile requires."""


def field_profile(
    df: DataFrame,
    fields: Sequence[str] = PRESC_FILE_FIELDS,
    numeric_fields: Sequence[str] = PRESC_NUMERIC_FIELDS,
    required: Sequence[str] = REQUIRED_FACT_FIELDS,
) -> DataFrame:
    """One row per field: NULLs, empty strings, distinct non-NULL values and,
    for numeric fields, non-NULL values that do not read as a decimal number.

    Raises MissingFieldError when a required field is absent. The table is
    unpivoted to (field, value) pairs and counted per distinct pair first, so
    repeated values collapse on the map side; the second aggregation sees one
    row per distinct value.
    """
    missing = [f for f in required if f not in df.columns]
    if missing:
        raise MissingFieldError(f"required field(s) missing from the input: {', '.join(missing)}")
    values = [(F.col(f) if f in df.columns else F.lit(None)).cast("string").alias(f) for f in fields]
    pairs = df.select(*values).unpivot(ids=[], values=list(fields), variableColumnName="column_name", valueColumnName="value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Each field once more with no rows, so that it is listed for an empty table too.
    listed = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, fields))).alias("column_name"))
    per_value = per_value.unionByName(listed.select("column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n")))
    numeric = F.col("column_name").isin(*numeric_fields)
    profile = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empty_count"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(is_malformed_number("value"), F.col("n"))), F.lit(0)).alias("_malformed"),
    )
    return profile.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("empty_count").cast("bigint").alias("empty_count"),
        "distinct_values",
        F.when(numeric, F.col("_malformed").cast("bigint")).alias("malformed_count"),
    )


def city_dim_profile(city_dim: DataFrame) -> DataFrame:
    """One row over the city dimension: rows, repeated (upper-cased city,
    state_id) pairs and the rows holding them, missing population and zip
    lists, empty and malformed zip lists, non-ASCII and untrimmed names."""
    zips = F.col("zips")
    flags = city_dim.select(
        F.upper("city").alias("_city"),
        "state_id",
        F.col("population").isNull().cast("int").alias("null_population"),
        zips.isNull().cast("int").alias("null_zips"),
        (zips == "").cast("int").alias("empty_zips"),
        ((zips != "") & (zips.startswith(" ") | zips.endswith(" ") | zips.contains("  "))).cast("int").alias("zips_with_empty_pieces"),
        has_non_ascii("city").cast("int").alias("non_ascii_names"),
        has_surrounding_white_space("city").cast("int").alias("untrimmed_names"),
    )
    counters = ["null_population", "null_zips", "empty_zips", "zips_with_empty_pieces", "non_ascii_names", "untrimmed_names"]
    per_pair = flags.groupBy("_city", "state_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in counters]
    )
    return per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_pairs"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_repeated_pairs"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counters],
    )


# Reference SQL (DuckDB dialect) stating what the profiles return.
_MALFORMED_SQL = (
    "count(*) FILTER (WHERE {x} IS NOT NULL AND NOT regexp_full_match(trim({x}), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"
)

FACT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, count(*) - count({f}) AS null_count, "
    f"count(*) FILTER (WHERE {f} = '') AS empty_count, count(DISTINCT {f}) AS distinct_values, "
    + (f"{_MALFORMED_SQL.format(x=f)}" if f in PRESC_NUMERIC_FIELDS else "CAST(NULL AS BIGINT)")
    + " AS malformed_count FROM presc_raw"
    for f in PRESC_FILE_FIELDS
)

CITY_DIM_QUALITY_PROFILE_SQL = """
WITH p AS (SELECT upper(city) AS c, state_id, count(*) AS n FROM city_dim GROUP BY 1, 2)
SELECT count(*) AS rows,
       (SELECT count(*) FROM p WHERE n > 1) AS repeated_pairs,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM p WHERE n > 1) AS rows_in_repeated_pairs,
       count(*) FILTER (WHERE population IS NULL) AS null_population,
       count(*) FILTER (WHERE zips IS NULL) AS null_zips,
       count(*) FILTER (WHERE zips = '') AS empty_zips,
       count(*) FILTER (WHERE zips <> '' AND (starts_with(zips, ' ') OR ends_with(zips, ' ') OR contains(zips, '  ')))
         AS zips_with_empty_pieces,
       count(*) FILTER (WHERE regexp_matches(city, '[^\\x00-\\x7F]')) AS non_ascii_names,
       count(*) FILTER (WHERE regexp_matches(city, '^\\s|\\s$')) AS untrimmed_names
FROM city_dim
"""
