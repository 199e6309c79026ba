"""Row audits of loaded inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named input: ``table_name`` and ``row_count``. Each count
    is a global aggregation (per-task partial counts, one small final task);
    Parquet inputs answer it from file metadata."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in inputs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
