"""Streaming queries over made-up arrivals: results after several runs with
restarts equal the batch results, and a replayed batch changes nothing."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimlens.plans import current_versions, history
from claimlens.streaming import facts
from claimlens.tables import PRESC_COLUMNS, PRESC_SCHEMA


def _fresh() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _line(npi, drug, month, state, city, claims, source, line_no, minutes):
    values = dict.fromkeys(PRESC_COLUMNS)
    values.update(
        npi=npi,
        drug_name=drug,
        claim_month=month,
        nppes_provider_state=state,
        nppes_provider_city=city,
        total_claim_count=claims,
        source_file=source,
        line_no=line_no,
        loaded_at=datetime(2024, 1, 1) + timedelta(minutes=minutes),
    )
    return tuple(values[c] for c in PRESC_COLUMNS)


# Made-up landed lines in three arrival rounds: a revision, a late line for an
# old month, an exact duplicate, a line without npi and a state change.
ROUNDS = [
    [
        _line("1", "a", "2023-01", "CA", "X", "10", "f1.csv", 2, 0),
        _line("1", "b", "2023-01", "CA", "X", "5", "f1.csv", 3, 0),
        _line("2", "a", "2023-01", "NY", "Y", " 7", "f1.csv", 4, 0),
        _line(None, "a", "2023-01", "NY", "Y", "9", "f1.csv", 5, 0),
    ],
    [
        _line("1", "a", "2023-01", "CA", "X", "12", "f1_rev1.csv", 2, 60),
        _line("2", "a", "2023-02", "NY", "Y", "x", "f2.csv", 2, 61),
        _line("2", "a", "2023-02", "NY", "Y", "x", "f2.csv", 2, 61),
    ],
    [
        _line("3", "c", "2022-12", None, "Z", "4", "late.csv", 2, 120),
        _line("1", "b", "2023-01", "NV", "X", "6", "f1_rev2.csv", 3, 121),
    ],
]


def _run_rounds(spark, start):
    base = _fresh()
    arrivals = str(base / "arrivals")
    for rows in ROUNDS:
        spark.createDataFrame(rows, PRESC_SCHEMA).write.mode("append").parquet(arrivals)
        query = start(facts.fact_line_stream(spark, arrivals, max_files_per_trigger=1), base)
        query.awaitTermination()
        assert query.exception() is None
    return base


def _all_rows(spark):
    return spark.createDataFrame([r for rows in ROUNDS for r in rows], PRESC_SCHEMA)


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_appends_each_line_once(spark):
    base = _run_rounds(spark, lambda s, b: facts.start_landing(s, str(b / "landed"), str(b / "ckpt")))
    _same(spark.read.parquet(str(base / "landed")).select(*PRESC_COLUMNS), _all_rows(spark))


def test_current_versions_match_batch(spark):
    base = _run_rounds(spark, lambda s, b: facts.start_current_versions(s, str(b / "current"), str(b / "ckpt")))
    expected = history.current_fact_versions(_all_rows(spark))
    target = str(base / "current")
    _same(current_versions.read_versions(spark, target), expected)
    # A plain read gives one row per key too: nothing superseded is left behind.
    assert spark.read.parquet(target).count() == expected.count()


def test_merge_run_again_counts_once(spark):
    target = str(_fresh() / "current")
    first, second, third = (spark.createDataFrame(rows, PRESC_SCHEMA) for rows in ROUNDS)
    current_versions.merge_versions(first, target, 0)
    current_versions.merge_versions(second, target, 1)
    # As after a crash before the stream noted the batch as done, it comes again.
    current_versions.merge_versions(second, target, 1)
    _same(current_versions.read_versions(spark, target), history.current_fact_versions(first.union(second)))
    current_versions.merge_versions(third, target, 2)
    _same(current_versions.read_versions(spark, target), history.current_fact_versions(_all_rows(spark)))


def test_writers_number_their_batches_apart(spark):
    target = str(_fresh() / "current")
    first, second, third = (spark.createDataFrame(rows, PRESC_SCHEMA) for rows in ROUNDS)
    current_versions.merge_versions(first, target, 0)
    current_versions.merge_versions(second, target, 0, run="stream")
    current_versions.merge_versions(third, target, 0, run="other")
    for _ in range(2):  # comes again after another writer's turn
        again = current_versions.merge_versions(second, target, 0, run="stream")
    expected = history.current_fact_versions(_all_rows(spark))
    _same(current_versions.read_versions(spark, target), expected)
    _same(again, expected.where("claim_month IN ('2023-01', '2023-02')"))


def test_merge_resumes_after_its_months_were_staged(spark, monkeypatch):
    target = str(_fresh() / "current")
    first, second, _ = (spark.createDataFrame(rows, PRESC_SCHEMA) for rows in ROUNDS)
    current_versions.merge_versions(first, target, 0)

    def fail(*_):
        raise OSError("made-up failure before the months are replaced")

    with monkeypatch.context() as broken:
        broken.setattr(current_versions, "replace_months", fail)
        with pytest.raises(OSError, match="made-up"):
            current_versions.merge_versions(second, target, 1)
    _same(current_versions.read_versions(spark, target), history.current_fact_versions(first))
    current_versions.merge_versions(second, target, 1)
    _same(current_versions.read_versions(spark, target), history.current_fact_versions(first.union(second)))


def test_merge_touches_only_its_months(spark):
    base = _fresh()
    target = str(base / "current")
    current_versions.merge_versions(spark.createDataFrame(ROUNDS[0] + ROUNDS[1], PRESC_SCHEMA), target, 0)
    before = sorted(p.name for p in (base / "current" / "claim_month=2023-02").glob("*.parquet"))
    missing_month = [
        _line("4", "a", month, "CA", "X", "1", "f9.csv", n, 200 + n) for n, month in enumerate(["2023-01", None, "", None])
    ]
    for number, row in enumerate(missing_month, 1):
        current_versions.merge_versions(spark.createDataFrame([row], PRESC_SCHEMA), target, number)
    assert before == sorted(p.name for p in (base / "current" / "claim_month=2023-02").glob("*.parquet"))
    got = current_versions.read_versions(spark, target).where("npi = '4'")
    assert sorted((r.claim_month or "", r.versions) for r in got.collect()) == [("", 3), ("2023-01", 1)]
    assert current_versions.merge_versions(spark.createDataFrame([], PRESC_SCHEMA), target, 9) is None


def test_city_totals_match_batch(spark):
    base = _run_rounds(spark, lambda s, b: facts.start_city_totals(s, str(b / "totals"), str(b / "ckpt")))
    got = facts.read_city_totals(spark, str(base / "totals"))
    complete = _all_rows(spark).where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull())
    expected = complete.groupBy(*facts.CITY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("npi").alias("prescribers"),
        F.sum(F.trim("total_claim_count").try_cast("double")).alias("total_claims"),
    )
    _same(got, expected)


def test_monthly_totals_follow_revisions(spark):
    base = _run_rounds(
        spark, lambda s, b: facts.start_monthly_totals(s, str(b / "current"), str(b / "totals"), str(b / "ckpt"))
    )
    got = facts.read_monthly_totals(spark, str(base / "totals"))
    expected = history.monthly_claims_by_state(history.current_fact_versions(_all_rows(spark)))
    _same(got, expected)
    rows = {(r.claim_month, r.nppes_provider_state): r for r in got.collect()}
    # The second revision moved (1, b, 2023-01) from CA to NV; CA keeps only (1, a) at 12.
    assert rows[("2023-01", "CA")].total_claims == 12.0 and rows[("2023-01", "CA")].lines == 1
    assert rows[("2023-01", "NV")].total_claims == 6.0
    assert rows[("2022-12", None)].lines == 1


def test_compacted_log_reads_the_same(spark):
    from claimlens.streaming import changelog

    base = _run_rounds(spark, lambda s, b: facts.start_city_totals(s, str(b / "totals"), str(b / "ckpt")))
    snapshot = str(base / "snapshot")
    changelog.compact(spark, str(base / "totals"), facts.CITY_KEY, facts.CITY_TOTAL_COLUMNS, snapshot)
    _same(spark.read.parquet(snapshot), facts.read_city_totals(spark, str(base / "totals")))
