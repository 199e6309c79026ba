"""Drug costs of prescribers, made comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import decimal_or_null
from claimlens.operators.joins import broadcast_if_small
from claimlens.plans.cleaning import DECIMAL_SQL
from claimlens.plans.history import CURRENT_FACT_VERSIONS_SQL
from claimlens.session import saved


def prescriber_cost_index(current: DataFrame) -> DataFrame:
    """Each prescriber's drug cost against what the same claims would cost at every
    drug's average price (indirect standardisation), over current versions.

    An index above 1 marks a prescriber whose claims cost more than usual for their
    drugs. Only lines with a readable count and cost take part; lines of a drug without
    any claims have no price and are left out. The lines are added up per prescriber and
    drug once and saved; prices and expected costs both come from these sums."""
    claims, cost = decimal_or_null("total_claim_count"), decimal_or_null("total_drug_cost")
    priced = current.select("npi", "drug_name", claims.alias("claims"), cost.alias("cost")).dropna(subset=["claims", "cost"])
    sums = saved(
        priced.groupBy("npi", "drug_name").agg(F.count("*").alias("lines"), F.sum("claims").alias("claims"), F.sum("cost").alias("cost"))
    )
    prices = sums.groupBy("drug_name").agg(F.sum("claims").alias("all_claims"), F.sum("cost").alias("all_cost"))
    prices = prices.where("all_claims <> 0").select("drug_name", (F.col("all_cost") / F.col("all_claims")).alias("price"))
    index = sums.join(broadcast_if_small(prices), "drug_name").groupBy("npi").agg(
        F.sum("lines").alias("lines"),
        F.sum("claims").alias("total_claims"),
        F.sum("cost").alias("total_drug_cost"),
        F.sum(F.col("claims") * F.col("price")).alias("expected_cost"),
    )
    return index.withColumn("cost_index", F.try_divide("total_drug_cost", "expected_cost"))


# Reference SQL (DuckDB dialect).
PRESCRIBER_COST_INDEX_SQL = f"""
WITH l AS (SELECT npi, drug_name, {DECIMAL_SQL.format(x="total_claim_count")} AS claims,
                  {DECIMAL_SQL.format(x="total_drug_cost")} AS cost FROM ({CURRENT_FACT_VERSIONS_SQL})),
k AS (SELECT * FROM l WHERE claims IS NOT NULL AND cost IS NOT NULL),
p AS (SELECT drug_name, sum(cost) / sum(claims) AS price FROM k GROUP BY drug_name HAVING sum(claims) <> 0)
SELECT npi, count(*) AS lines, sum(claims) AS total_claims, sum(cost) AS total_drug_cost,
       sum(claims * price) AS expected_cost, sum(cost) / nullif(sum(claims * price), 0) AS cost_index
FROM k JOIN p USING (drug_name) GROUP BY npi
"""
