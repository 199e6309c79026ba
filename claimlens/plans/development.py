"""How the totals of claim months grow while late files and revisions land.

Each landed version of a prescription line counts as the difference to the version it
replaces. Added up by claim month and landing month these differences are few rows,
whose running sums give what was known at the end of any month; the landed rows are
read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import decimal_or_null
from claimlens.operators.latest import latest_per_key
from claimlens.plans.cleaning import DECIMAL_SQL, complete_facts
from claimlens.plans.history import VERSION_KEY, VERSION_ORDER
from claimlens.session import saved


def _month_number(claim_month: Column) -> Column:
    """Months since year 0 of a 'YYYY-MM' text."""
    return F.substring(claim_month, 1, 4).try_cast("int") * 12 + F.substring(claim_month, 6, 2).try_cast("int")


def _known_totals(presc_raw: DataFrame) -> DataFrame:
    """Per claim month and months after it in which rows of it landed: current lines and claims at that month's end."""
    landed = F.year("loaded_at") * 12 + F.month("loaded_at") - _month_number(F.col("claim_month"))
    rows = presc_raw.where(complete_facts(presc_raw)).withColumn("months_after", landed)
    key = [*VERSION_KEY, "months_after"]
    latest = latest_per_key(rows, key, VERSION_ORDER, columns=[*key, "total_claim_count"])
    latest = latest.withColumn("claims", decimal_or_null("total_claim_count"))
    before = Window.partitionBy(*VERSION_KEY).orderBy("months_after")
    changes = latest.select(
        "claim_month",
        "months_after",
        "claims",
        F.lag("claims").over(before).alias("replaced"),
        F.when(F.row_number().over(before) == 1, 1).otherwise(0).alias("new_line"),
    )

    def added(f) -> Column:
        return F.sum(f(F.col("claims")) - f(F.col("replaced")))

    sums = changes.groupBy("claim_month", "months_after").agg(
        F.sum("new_line").alias("lines"),
        added(lambda c: F.coalesce(c, F.lit(0.0))).alias("claims"),
        added(lambda c: c.isNotNull().cast("int")).alias("readable"),
    )
    so_far = Window.partitionBy("claim_month").orderBy("months_after")
    total = F.when(F.sum("readable").over(so_far) > 0, F.sum("claims").over(so_far))
    return sums.select("claim_month", "months_after", F.sum("lines").over(so_far).alias("lines"), total.alias("total_claims"))


def claims_development(presc_raw: DataFrame) -> DataFrame:
    """Per claim month and month in which rows of it landed: the lines and claims
    known by then, and which share of the latest known claims that was.

    ``months_after`` counts calendar months from the claim month to the landing. The
    claims are null while no claim count can be read."""
    known = _known_totals(presc_raw)
    whole = Window.partitionBy("claim_month").orderBy("months_after").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    final = F.last("total_claims").over(whole)
    return known.withColumn("completeness", F.try_divide("total_claims", final))


def projected_month_totals(presc_raw: DataFrame) -> DataFrame:
    """How many claims each month will have once late files and revisions are in.

    Seen from the end of the latest claim month. From one month after the claim month
    to the next, claims are expected to grow as those of all older months together did.
    A month's projection is null where older months had no claims to grow from."""
    last = _month_number(presc_raw.agg(F.max("claim_month")).scalar())
    landed = F.year("loaded_at") * 12 + F.month("loaded_at")
    known = saved(_known_totals(presc_raw.where(landed <= last)).withColumn("age", last - _month_number(F.col("claim_month"))))
    steps = F.sort_array(F.collect_list(F.struct("months_after", "total_claims"))).alias("steps")
    months = known.groupBy("claim_month", "age").agg(steps)

    def known_at(month: Column) -> Column:
        """Claims known at the end of a month; 0 before any landed."""
        step = F.try_element_at(F.filter("steps", lambda s: s["months_after"] <= month), F.lit(-1))
        return F.coalesce(step["total_claims"], F.lit(0.0))

    older = months.where("age > 0").withColumn("month", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))
    growth = older.groupBy("month").agg(
        F.sum(known_at(F.col("month"))).alias("before"), F.sum(known_at(F.col("month") + 1)).alias("after")
    )
    growths = F.coalesce(
        growth.agg(F.collect_list(F.struct("month", "before", "after"))).scalar(),
        F.array().cast("array<struct<month: int, before: double, after: double>>"),
    )
    projected = F.aggregate(
        F.filter("growths", lambda g: g["month"] >= F.col("age")),
        F.col("claims_so_far"),
        lambda total, g: total * F.try_divide(g["after"], g["before"]),
    )
    months = months.select("claim_month", "age", known_at(F.col("age")).alias("claims_so_far"), growths.alias("growths"))
    return months.select("claim_month", "age", "claims_so_far", projected.alias("projected_claims"))


# Reference SQL (DuckDB dialect): looks up the latest versions as of every landing month.

_NUMBER = "CAST({x}[1:4] AS INTEGER) * 12 + CAST({x}[6:7] AS INTEGER)"

_KNOWN_SQL = f"""
WITH r AS (SELECT *, year(loaded_at) * 12 + month(loaded_at) - ({_NUMBER.format(x="claim_month")}) AS after
           FROM presc_raw WHERE npi IS NOT NULL AND drug_name IS NOT NULL {{only}}),
m AS (SELECT DISTINCT claim_month, after FROM r),
v AS (SELECT m.claim_month, m.after, r.total_claim_count
      FROM m JOIN r ON r.claim_month = m.claim_month AND r.after <= m.after
      QUALIFY row_number() OVER (PARTITION BY m.claim_month, m.after, npi, drug_name
                                 ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1),
k AS (SELECT claim_month, after, count(*) AS lines, sum({DECIMAL_SQL.format(x="total_claim_count")}) AS total_claims
      FROM v GROUP BY ALL)
"""

CLAIMS_DEVELOPMENT_SQL = f"""{_KNOWN_SQL.format(only="")}
SELECT claim_month, CAST(after AS INTEGER) AS months_after, lines, total_claims,
       total_claims / nullif(last_value(total_claims) OVER (PARTITION BY claim_month ORDER BY after
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS completeness
FROM k
"""

_LAST_SQL = f"(SELECT {_NUMBER.format(x='max(claim_month)')} FROM presc_raw)"

PROJECTED_MONTH_TOTALS_SQL = f"""{_KNOWN_SQL.format(only=f"AND year(loaded_at) * 12 + month(loaded_at) <= {_LAST_SQL}")},
a AS (SELECT DISTINCT claim_month, {_LAST_SQL} - ({_NUMBER.format(x="claim_month")}) AS age FROM k),
f AS (SELECT a.claim_month, age, t AS after,
             coalesce((SELECT arg_max_null(total_claims, k.after) FROM k WHERE k.claim_month = a.claim_month AND k.after <= t), 0) AS known
      FROM a, range(200) s(t) WHERE t <= age),
g AS (SELECT x.after, sum(y.known) AS later, sum(x.known) AS earlier
      FROM f x JOIN f y ON y.claim_month = x.claim_month AND y.after = x.after + 1 GROUP BY x.after)
SELECT claim_month, CAST(age AS INTEGER) AS age, known AS claims_so_far,
       CASE WHEN (SELECT count(*) FROM g WHERE g.after >= age AND earlier = 0) = 0
            THEN known * coalesce((SELECT product(later / earlier) FROM g WHERE g.after >= age), 1) END AS projected_claims
FROM f WHERE after = age
"""
