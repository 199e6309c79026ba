"""Files that come again, newer files in the reports, and running lists. All lines are made up for these tests."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from claimlens import queries
from claimlens.plans import current_versions, resent_files
from claimlens.plans.quality import field_profile
from claimlens.sources.staging import read_staged_dataset
from claimlens.streaming import facts, frequent
from claimlens.tables import PRESC_COLUMNS, PRESC_FILE_FIELDS, PRESC_SCHEMA

LINES_SCHEMA = "file_name STRING, line_no LONG, line STRING"


def _fresh() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _landed(spark, rows):
    """Landed rows of (file, line, month, id, drug, claims, city)."""
    names = ["source_file", "line_no", "claim_month", "npi", "drug_name", "total_claim_count", "nppes_provider_city"]
    full = [dict.fromkeys(PRESC_COLUMNS) | {"loaded_at": datetime(2024, 1, 1), "nppes_provider_state": "CA"} | dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(row[c] for c in PRESC_COLUMNS) for row in full], PRESC_SCHEMA)


LANDED = [
    ("presc_202301_a.csv", 2, "2023-01", "1", "x", "5", "A"),
    ("presc_202301_a.csv", 2, "2023-01", "1", "x", "5", "A"),  # landed twice
    ("presc_202301_a.csv", 3, "2023-01", "2", "x", "", "A"),
    ("presc_202301_b.csv", 2, "2023-01", "3", "y", "7", "A"),
    ("presc_202302_a.csv", 2, "2023-02", "4", "y", "8", "A"),
    ("presc_202303_a.csv", 2, "2023-03", "5", "y", "9", "A"),
]
RESENT = [
    ("presc_202301_a.csv", 1, "drug_name,record_status,nppes_provider_state,npi,total_claim_count,nppes_provider_city\r"),
    ("presc_202301_a.csv", 2, 'x,ok,CA,2,,"A"\r'),
    ("presc_202301_a.csv", 3, "x,ok,CA,1,6,A\r"),
    ("presc_202301_a.csv", 4, "x,ok,CA,1,6,A\r"),
    ("presc_202302_a.csv", 1, "npi,drug_name"),  # lost all its lines
]


def test_differences_to_copies_sent_again(spark):
    found = resent_files.landed_copy_differences(_landed(spark, LANDED), spark.createDataFrame(RESENT, LINES_SCHEMA))
    rows = {(r.source_file, r.npi, r.total_claim_count, r.landed_lines, r.resent_lines) for r in found.collect()}
    assert rows == {
        ("presc_202301_a.csv", "1", "5", 1, 0),
        ("presc_202301_a.csv", "1", "6", 0, 2),
        ("presc_202302_a.csv", "4", "8", 1, 0),
    }


def test_unequal_ranges_are_few(spark):
    """One changed line makes one or two ranges of its file unequal; a field that moved to another column counts too."""
    rows = [("f", i, "2023-01", str(i), "x", None, "A") for i in range(500)]
    old = resent_files._with_digest(_landed(spark, rows))
    assert resent_files._unequal_ranges(old, old).count() == 0
    changed = resent_files._with_digest(_landed(spark, [*rows[:-1], ("f", 499, "2023-01", "499", None, "x", "A")]))
    assert 1 <= resent_files._unequal_ranges(old, changed).count() <= 2


def test_files_sent_again_replace_their_lines(spark):
    path = str(_fresh() / "landed")
    current_versions.replace_months(_landed(spark, LANDED), path)
    untouched = sorted((Path(path) / "claim_month=2023-03").iterdir())
    for _ in range(2):
        resent_files.replace_resent_files(spark.createDataFrame(RESENT, LINES_SCHEMA), path)
        rows = resent_files.read_landed(spark, path).select("source_file", "line_no", "claim_month", "npi", "total_claim_count")
        assert sorted(map(tuple, rows.collect()), key=str) == [
            ("presc_202301_a.csv", 2, "2023-01", "2", None),
            ("presc_202301_a.csv", 3, "2023-01", "1", "6"),
            ("presc_202301_a.csv", 4, "2023-01", "1", "6"),
            ("presc_202301_b.csv", 2, "2023-01", "3", "7"),
            ("presc_202303_a.csv", 2, "2023-03", "5", "9"),
        ]
    assert sorted((Path(path) / "claim_month=2023-03").iterdir()) == untouched


@pytest.mark.parametrize("order", ["mixed", "rising"])
def test_frequent_ids_within_the_stated_error(spark, order):
    share = 1 / 20
    rnd = random.Random(4)
    ids = [f"big{i}" for i in range(8) for _ in range(60 * i)] + [f"small{i}" for i in range(3000)] + [None] * 50
    rnd.shuffle(ids)
    if order == "rising":
        ids.sort(key=lambda i: (i is None, i))
    target, n, exact = str(_fresh() / "summary"), len(ids) - 50, Counter(ids)
    for batch in range(6):
        rows = spark.createDataFrame([(i,) for i in ids[batch::6]] if order == "mixed" else [(i,) for i in ids[batch * 800 : (batch + 1) * 800]], "npi STRING")
        for _ in range(1 + batch % 2):  # every other batch comes twice
            frequent.add_lines(rows, batch, target, share)
    assert spark.read.parquet(f"{target}/*").count() <= 2 * (4 / share + 1)
    found = {r.npi: r for r in frequent.read_frequent_prescribers(spark, target, share).collect()}
    assert {r.total_lines for r in found.values()} == {n}
    assert {i for i, c in exact.items() if i and c >= n * share} <= set(found)
    for npi, row in found.items():
        assert exact[npi] >= n * share / 2 and abs(exact[npi] - row.approx_lines) <= n * share / 2


def test_frequent_ids_survive_restarts(spark):
    base = _fresh()
    for part in range(3):
        _landed(spark, LANDED[part * 2 : part * 2 + 2]).write.mode("append").parquet(str(base / "arrivals"))
        stream = facts.fact_line_stream(spark, str(base / "arrivals"), max_files_per_trigger=1)
        query = frequent.start_frequent_prescribers(stream, str(base / "summary"), str(base / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    found = frequent.read_frequent_prescribers(spark, str(base / "summary")).collect()
    assert {(r.npi, r.approx_lines, r.total_lines) for r in found} == {("1", 2, 6), *((str(i), 1, 6) for i in range(2, 6))}


def test_staged_files_may_order_their_columns_differently(spark):
    folder = _fresh()
    (folder / "a.csv").write_text('npi,drug_name\n1,"a, b"\n\n2, c\n')
    (folder / "b.csv").write_text("drug_name,npi,more\r\nd,3,7\r\n")
    (folder / "c.csv").write_text("npi,drug_name\n")
    for infer, number in ((False, str), (True, int)):
        rows = read_staged_dataset(spark, str(folder), infer_schema=infer).select("npi", "drug_name", "more")
        assert sorted(map(tuple, rows.collect())) == [(number(1), "a, b", None), (number(2), " c", None), (number(3), "d", number(7))]


def test_profile_lists_every_field_of_an_empty_table(spark):
    profile = field_profile(_landed(spark, []).drop("generic_name")).collect()
    assert sorted(r.column_name for r in profile) == sorted(PRESC_FILE_FIELDS)
    assert {(r.null_count, r.empty_count, r.distinct_values) for r in profile} == {(0, 0, 0)}
