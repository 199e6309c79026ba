"""A keyed table kept as a log of per-batch changes.

A streaming query's ``foreachBatch`` sink writes the rows its micro-batch
changed to ``<root>/batch_id=<n>``, replacing that folder. Spark hands a batch
that was interrupted to the sink again with the same id and the same rows
(the state store and source offsets are replayed from the checkpoint), so the
replacement makes each batch land exactly once. Readers resolve the table as
the row of the latest batch per key (merge on read); ``compact`` folds the log
into one snapshot when it grows long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.latest import latest_per_key

BATCH_COL = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one batch's changed rows, replacing any earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_log(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All logged rows with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COL} BIGINT")
    return reader.parquet(root)


def resolve_latest(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    return latest_per_key(log, keys, [BATCH_COL], columns=list(columns))


def compact(spark: SparkSession, root: str, keys: Sequence[str], columns: Sequence[str], destination: str) -> None:
    """Writes the resolved table as a single snapshot at ``destination``."""
    resolve_latest(read_log(spark, root), keys, columns).write.mode("overwrite").parquet(destination)
