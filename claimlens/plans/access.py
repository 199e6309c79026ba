"""How far people have to go for a prescriber."""

from __future__ import annotations

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.sphere import EARTH_RADIUS_KM, distance_km, nearest, unit_vectors
from claimlens.operators.joins import broadcast_if_small
from claimlens.plans.cleaning import kept_rows
from claimlens.session import saved
from claimlens.plans.cleaning import CLEAN_PRESCRIPTIONS_SQL as _CLEAN

CATCHMENT_KM = 100.0

GAP_SCHEMA = "city_id LONG, specialty STRING, nearest_city_id LONG, distance_km DOUBLE"


def _city_specialties(city_dim: DataFrame, presc_raw: DataFrame) -> DataFrame:
    """Each dimension row that prescriptions match, with each specialty they carry."""
    held = kept_rows(presc_raw).select("presc_state", "presc_city", F.col("presc_spclt").alias("specialty"))
    held = held.where("specialty IS NOT NULL").distinct()
    cities = broadcast_if_small(city_dim.select("city_id", "state_id", F.upper("city").alias("city"), "lat", "lng"))
    matched = held.join(cities, (held["presc_state"] == cities["state_id"]) & (held["presc_city"] == cities["city"]))
    return matched.select("specialty", "city_id", "lat", "lng")


def _nearest_cities(gaps: pd.DataFrame, having: pd.DataFrame) -> pd.DataFrame:
    """The nearest city that has a specialty, for each city that lacks it."""
    at = nearest(
        unit_vectors(gaps["lat"].to_numpy(), gaps["lng"].to_numpy()),
        unit_vectors(having["lat"].to_numpy(), having["lng"].to_numpy()),
        having["city_id"].to_numpy(),
    )
    chosen = having.iloc[at]
    distance = distance_km(*(frame[c].to_numpy() for frame in (gaps, chosen) for c in ("lat", "lng")))
    return pd.DataFrame(
        {
            "city_id": gaps["city_id"],
            "specialty": gaps["specialty"],
            "nearest_city_id": chosen["city_id"].to_numpy(),
            "distance_km": distance,
        }
    )


def specialty_access_gaps(city_dim: DataFrame, presc_raw: DataFrame) -> DataFrame:
    """For each city row and each specialty that it lacks but another one has: the
    nearest city with it (the least id if several are equally near) and the distance.

    The prescriptions are reduced to the specialties of each city where they lie and
    saved. What follows is bounded by the dimension: the search runs specialty by
    specialty, over at most all cities at a time, and compares only near ones."""
    having = saved(_city_specialties(city_dim, presc_raw))
    known = having.agg(F.collect_set("specialty")).scalar()
    own = having.groupBy("city_id").agg(F.collect_set("specialty").alias("own"))
    cities = city_dim.select("city_id", "lat", "lng").join(own, "city_id", "left").withColumn("known", known)
    lacking = F.array_except("known", F.coalesce("own", F.array().cast("array<string>")))
    place = [F.col(c).alias(c) for c in ("city_id", "lat", "lng")]
    gaps = cities.select(*place, F.explode(lacking).alias("specialty"))
    return gaps.groupBy("specialty").cogroup(having.groupBy("specialty")).applyInPandas(_nearest_cities, GAP_SCHEMA)


def _near_cities(city_dim: DataFrame, km: float) -> DataFrame:
    """Every two city rows at most ``km`` apart (``city_id``, ``near_id``), each row with itself too.

    Cities meet over a grid of cubes as wide as the distance: whatever is near lies in
    the same cube or one that touches it."""
    lat, lng = F.radians("lat"), F.radians("lng")
    spot = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    cube = F.struct(*(F.floor(c * (EARTH_RADIUS_KM / km)).alias(axis) for c, axis in zip(spot, "xyz", strict=True)))
    cities = city_dim.select(F.col("city_id").alias("near_id"), lat.alias("near_lat"), lng.alias("near_lng"), cube.alias("cube"))
    steps = F.array(*(F.struct(*(F.lit(v).alias(a) for v, a in zip(s, "xyz", strict=True))) for s in product((-1, 0, 1), repeat=3)))
    seekers = city_dim.select("city_id", lat.alias("lat"), lng.alias("lng"), cube.alias("own"), F.explode(steps).alias("step"))
    touching = F.struct(*((F.col(f"own.{a}") + F.col(f"step.{a}")).alias(a) for a in "xyz"))
    pairs = seekers.withColumn("cube", touching).join(cities, "cube")
    across = F.sin((F.col("near_lat") - F.col("lat")) / 2) ** 2
    along = F.cos("lat") * F.cos("near_lat") * F.sin((F.col("near_lng") - F.col("lng")) / 2) ** 2
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across + along, F.lit(1.0))))
    return pairs.where(distance <= km).select("city_id", "near_id")


def city_access_scores(city_dim: DataFrame, presc_raw: DataFrame, km: float = CATCHMENT_KM) -> DataFrame:
    """How well each city's inhabitants are supplied with prescribers within ``km``.

    Each city's prescribers are shared among all people near it; a city's score is the
    sum of such shares over all cities near it, for 1000 people (a two-step floating
    catchment area). A missing population counts as 0, and cities with no people near
    them share nothing."""
    counts = kept_rows(presc_raw).select("presc_state", "presc_city", "presc_id").distinct()
    counts = counts.groupBy("presc_state", "presc_city").agg(F.count("presc_id").alias("presc_counts"))
    rows = city_dim.select("city_id", "state_id", F.upper("city").alias("city"), F.coalesce("population", F.lit(0)).alias("people"))
    matched = (rows["state_id"] == counts["presc_state"]) & (rows["city"] == counts["presc_city"])
    cities = saved(rows.join(counts, matched, "left").select("city_id", "people", F.coalesce("presc_counts", F.lit(0)).alias("prescribers")))
    near = saved(_near_cities(city_dim, km))

    people = near.join(cities.select(F.col("city_id").alias("near_id"), "people"), "near_id").groupBy("city_id")
    supply = saved(cities.join(people.agg(F.sum("people").alias("people_near")), "city_id"))
    share = F.coalesce(F.try_divide("prescribers", "people_near"), F.lit(0.0))
    shares = near.join(supply.select(F.col("city_id").alias("near_id"), share.alias("share")), "near_id").groupBy("city_id")
    scores = supply.join(shares.agg((F.sum("share") * 1000).alias("access_per_1000")), "city_id")
    return scores.select("city_id", "prescribers", "people_near", "access_per_1000")


# Reference SQL (DuckDB dialect): compares every two cities.
SPECIALTY_ACCESS_GAPS_SQL = f"""
WITH c AS (SELECT city_id, state_id, upper(city) AS city, radians(lat) AS lat, radians(lng) AS lng FROM city_dim),
h AS (SELECT DISTINCT c.*, presc_spclt AS specialty FROM c
      JOIN ({_CLEAN}) f ON f.presc_state = c.state_id AND f.presc_city = c.city WHERE presc_spclt IS NOT NULL),
g AS (SELECT c.*, s.specialty FROM c CROSS JOIN (SELECT DISTINCT specialty FROM h) s
      ANTI JOIN h ON h.city_id = c.city_id AND h.specialty = s.specialty),
d AS (SELECT g.city_id, g.specialty, h.city_id AS nearest_city_id,
             2 * 6371 * asin(least(1, sqrt(sin((h.lat - g.lat) / 2) ** 2
                                           + cos(g.lat) * cos(h.lat) * sin((h.lng - g.lng) / 2) ** 2))) AS distance_km
      FROM g JOIN h USING (specialty))
SELECT city_id, specialty, nearest_city_id, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY city_id, specialty ORDER BY distance_km, nearest_city_id) = 1
"""

CITY_ACCESS_SCORES_SQL = f"""
WITH p AS (SELECT presc_state, presc_city, count(DISTINCT presc_id) AS n FROM ({_CLEAN}) GROUP BY ALL),
c AS (SELECT city_id, radians(lat) AS lat, radians(lng) AS lng, coalesce(population, 0) AS people, coalesce(n, 0) AS prescribers
      FROM city_dim LEFT JOIN p ON presc_state = state_id AND presc_city = upper(city)),
d AS (SELECT a.city_id, b.city_id AS near_id, b.people, b.prescribers FROM c a JOIN c b
      ON 2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
                                       + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2))) <= 100),
s AS (SELECT city_id, CAST(sum(people) AS BIGINT) AS people_near FROM d GROUP BY city_id)
SELECT d.city_id, any_value(c.prescribers) AS prescribers, any_value(own.people_near) AS people_near,
       1000 * sum(CASE WHEN s.people_near > 0 THEN d.prescribers / s.people_near ELSE 0 END) AS access_per_1000
FROM d JOIN s ON s.city_id = d.near_id JOIN c ON c.city_id = d.city_id JOIN s own ON own.city_id = d.city_id
GROUP BY d.city_id
"""
