"""Corrections of misspelt prescriber cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import normalized_key
from claimlens.operators.spelling import join_by_spelling
from claimlens.plans.cities import unmatched_fact_cities

MOST_ERRORS = 2


def suggest_city_corrections(city_dim: DataFrame, presc_raw: DataFrame, errors: int = MOST_ERRORS) -> DataFrame:
    """For each (state, city) of the prescriptions that the city report misses, the
    dimension cities of that state that are closest in spelling, ties included.

    Letter case and surrounding white space don't count, and either of a city's two
    names will do. Suggestions are written as the report has them. Cities more than
    ``errors`` characters away are no candidates."""
    missing = unmatched_fact_cities(city_dim, presc_raw).select(
        "presc_state",
        "presc_city",
        "fact_rows",
        normalized_key("presc_state").alias("state"),
        normalized_key("presc_city").alias("written"),
    )
    names = F.array_distinct(F.array(normalized_key("city"), normalized_key("city_ascii")))
    known = city_dim.select(
        F.col("state_id").alias("suggested_state"),
        F.upper("city").alias("suggested_city"),
        normalized_key("state_id").alias("state"),
        F.explode(names).alias("name"),
    ).distinct()
    key = ["presc_state", "presc_city", "suggested_state", "suggested_city"]
    candidates = join_by_spelling(missing.dropna(), known, "written", "name", ["state"], errors)
    candidates = candidates.groupBy(*key).agg(F.min("distance").alias("distance"), F.max("fact_rows").alias("fact_rows"))
    least = F.min("distance").over(Window.partitionBy("presc_state", "presc_city"))
    return candidates.withColumn("least", least).where("distance = least").select(*key, "distance", "fact_rows")
