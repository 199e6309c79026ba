"""Hand-computed results on a tiny invented fixture, in both claim-count
modes, with ANSI mode on and off (results must not depend on it)."""

from __future__ import annotations

from collections import Counter

import pytest

from claimlens.plans import cleaning
from claimlens.tables import PRESC_COLUMNS, PRESC_SCHEMA

# Made-up cities for the test: a repeated (city, state) pair, the same name in
# two states, a doubled space, an empty and a NULL zip list, a city without facts.
CITY_ROWS = [
    (1, "Ashford", "AA", "Alpha", "North", 1000, "00001 00002 00003"),
    (2, "Ashford", "AA", "Alpha", "South", 50, "00004"),
    (3, "Ashford", "BB", "Beta", "Lake", 700, "00005  00006"),
    (4, "Brook", "AA", "Alpha", "North", None, ""),
    (5, "Cove", "BB", "Beta", "Lake", 20, "00007"),
    (6, "Dale", "BB", "Beta", "Hill", 30, None),
]

# Made-up prescription rows: label, npi, last, first, city, state, years, drug, claims.
FACT_ROWS = [
    (1, "1", "Lee", "Ann", "ASHFORD", "AA", "= 20.0", "d1", "100"),
    (2, "1", "Lee", "Ann", "ASHFORD", "AA", "= 20.0", "d2", "9"),
    (3, "1", "Lee", "Ann", "ASHFORD", "AA", "= 20.0", "d3", None),
    (4, "1", "Lee", "Ann", "ASHFORD", "AA", "= 20.0", None, "5000"),
    (5, "2", "Org", None, "ASHFORD", "AA", "50 yrs", "d1", "99"),
    (6, "2", "Org", None, "ASHFORD", "AA", "50 yrs", "d2", "99"),
    (7, "2", "Org", None, "ASHFORD", "AA", "50 yrs", "d3", "x"),
    (8, "3", None, None, "Ashford", "AA", "30-40", "d1", "80"),
    (9, "3", None, None, "Ashford", "AA", "30-40", "d2", "8"),
    (10, "4", "Kim", "Bo", "ASHFORD", "AA", "51", "d1", "500"),
    (11, "5", "Roy", "Cy", "BROOK", "AA", "25", "d1", None),
    (12, None, "Doe", "Jo", "ASHFORD", "AA", "30", "d1", "900"),
    (13, "6", "Fox", "Di", "ASHFORD", "BB", "n/a", "d1", "7"),
    (14, "7", "Day", "Ed", "ASHFORD", "BB", "19", "d1", "3"),
    (15, "8", "Orr", "Flo", "DALE", "BB", "35", "d1", None),
    (16, "9", "Poe", "Gil", "ASHFORD", None, "40", "d1", "1"),
]

EXPECTED_CITY_REPORT = {
    ("ASHFORD", "ALPHA", "NORTH", 1000, 3, 861.5, 3),
    ("ASHFORD", "ALPHA", "SOUTH", 50, 1, 861.5, 3),
    ("ASHFORD", "BETA", "LAKE", 700, 3, 10.0, 2),
    ("BROOK", "ALPHA", "NORTH", None, 1, None, 1),
    ("DALE", "BETA", "HILL", 30, None, None, 1),
}


def _inputs(spark):
    city = spark.createDataFrame(
        CITY_ROWS,
        "city_id BIGINT, city STRING, state_id STRING, state_name STRING, county_name STRING, population INT, zips STRING",
    )
    rows = []
    for label, npi, last, first, city_name, state, years, drug, claims in FACT_ROWS:
        values = {
            "npi": npi,
            "nppes_provider_last_org_name": last,
            "nppes_provider_first_name": first,
            "nppes_provider_city": city_name,
            "nppes_provider_state": state,
            "specialty_description": "Spec",
            "description_flag": "S",
            "drug_name": drug,
            "generic_name": "g",
            "bene_count": "11",
            "total_claim_count": claims,
            "total_30_day_fill_count": "1.0",
            "total_day_supply": f"supply-{label}",
            "total_drug_cost": "1.00",
            "years_of_exp": years,
            "claim_month": "2023-01",
            "source_file": "f.csv",
            "line_no": label,
            "loaded_at": None,
        }
        rows.append(tuple(values[c] for c in PRESC_COLUMNS))
    facts = spark.createDataFrame(rows, PRESC_SCHEMA)
    return city, facts


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_cleaned_rows(spark, ansi):
    city, raw = _inputs(spark)
    numeric = {r.total_day_supply: r for r in cleaning.clean_prescriptions(raw).collect()}
    text = {r.total_day_supply: r for r in cleaning.clean_prescriptions(raw, mode=cleaning.TEXT).collect()}
    assert len(numeric) == len(text) == 14  # rows 4 and 12 lack a drug or an id
    assert numeric["supply-3"].trx_cnt == 54.5 and text["supply-3"].trx_cnt == "54.5"
    assert numeric["supply-7"].trx_cnt is None and text["supply-7"].trx_cnt == "x"
    assert numeric["supply-11"].trx_cnt is None and text["supply-11"].trx_cnt is None
    assert numeric["supply-5"].presc_fullname == "Org"
    assert numeric["supply-8"].presc_fullname == ""
    assert numeric["supply-1"].years_of_exp == 20 and numeric["supply-8"].years_of_exp == 30
    assert numeric["supply-13"].years_of_exp is None
    assert all(r.country_name == "USA" for r in numeric.values())


def test_text_mode_keeps_original_schema(spark):
    city, raw = _inputs(spark)
    schema = cleaning.clean_prescriptions(raw, mode=cleaning.TEXT).schema.simpleString()
    assert schema == (
        "struct<presc_id:string,presc_city:string,presc_state:string,presc_spclt:string,years_of_exp:int,"
        "drug_name:string,trx_cnt:string,total_day_supply:string,total_drug_cost:string,country_name:string,"
        "presc_fullname:string>"
    )
    nullable = {f.name: f.nullable for f in cleaning.clean_prescriptions(raw).schema.fields}
    assert nullable["country_name"] is False and nullable["presc_fullname"] is False


def _many_rows(spark, n, claims):
    """``n`` made-up rows of one prescriber in state AA, whose claim count is the SQL text ``claims``."""
    values = {
        "npi": "'1'",
        "nppes_provider_state": "'AA'",
        "nppes_provider_city": "'ASHFORD'",
        "drug_name": "concat('d', id % 7)",
        "total_claim_count": claims,
        "total_drug_cost": "string(id % 100)",
        "years_of_exp": "'30'",
        "line_no": "id",
    }
    return spark.range(n).selectExpr(*[f"CAST({values.get(c, 'NULL')} AS STRING) AS {c}" for c in PRESC_COLUMNS])


@pytest.mark.parametrize("mode", cleaning.MODES)
def test_large_prescriber_is_filled_in_every_part(spark, mode):
    # 10 of 5,000 rows hold a count, half of them 20 and half 30; the others get 25.
    raw = _many_rows(spark, 5000, "CASE WHEN id < 5 THEN '20' WHEN id < 10 THEN '30' END")
    got = Counter(float(r.trx_cnt) for r in cleaning.clean_prescriptions(raw, mode=mode).collect())
    assert got == Counter({25.0: 4990, 20.0: 5, 30.0: 5})


def test_prescriber_totals_fill_from_all_of_a_prescribers_rows(spark, ansi):
    raw = _inputs(spark)[1]
    got = {(r.drug_name, r.presc_id): (r.fact_rows, r.claims) for r in cleaning.prescriber_totals(raw, "drug_name").collect()}
    assert got[("d3", "1")] == (1, 54.5)  # the mean of 100 and 9, which stand on other drugs
    assert got[("d3", "2")] == (1, None)  # a malformed count is neither read nor filled
    assert got[("d1", "5")] == (1, None)  # no readable count to take a mean of
