"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.session import can_checkpoint


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, which cuts its lineage."""
    if not can_checkpoint(df.sparkSession):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    return df.checkpoint()
