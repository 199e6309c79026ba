"""Which drugs go together, by the prescribers they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.overlap import shared_owners


def drugs_prescribed_together(presc_raw: DataFrame) -> DataFrame:
    """For every two drugs that some prescriber has both of: the prescribers of both
    and of each, and ``overlap``, the share that has both among those who have either.

    A prescriber counts once, however many lines, claims or drugs they have."""
    shared = shared_owners(presc_raw, "npi", "drug_name")
    both, a, b = F.col("owners_both"), F.col("owners_a"), F.col("owners_b")
    return shared.select(
        F.col("item_a").alias("drug_a"),
        F.col("item_b").alias("drug_b"),
        both.alias("prescribers_both"),
        a.alias("prescribers_a"),
        b.alias("prescribers_b"),
        (both / (a + b - both)).alias("overlap"),
    )


# Reference SQL (DuckDB dialect): joins every prescriber's drugs with themselves.
DRUGS_PRESCRIBED_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT npi, drug_name FROM presc_raw WHERE npi IS NOT NULL AND drug_name IS NOT NULL),
n AS (SELECT drug_name, count(*) AS n FROM p GROUP BY drug_name),
s AS (SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, count(*) AS prescribers_both
      FROM p a JOIN p b ON a.npi = b.npi AND a.drug_name < b.drug_name GROUP BY ALL)
SELECT drug_a, drug_b, prescribers_both, na.n AS prescribers_a, nb.n AS prescribers_b,
       prescribers_both / (na.n + nb.n - prescribers_both) AS overlap
FROM s JOIN n na ON na.drug_name = drug_a JOIN n nb ON nb.drug_name = drug_b
"""
