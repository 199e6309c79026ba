"""Identities that tie queries to their inputs and to each other."""

from __future__ import annotations

import pytest

from claimlens import queries, tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staging_counts_cover_every_entry(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries = {r.dataset: r["count"] for r in tables.staged_files(spark, data_dir).groupBy("dataset").count().collect()}
    for r in queries.staging_inventory(spark, data_dir).collect():
        assert r.csv_files + r.parquet_files + r.ignored_files == entries[r.dataset]
