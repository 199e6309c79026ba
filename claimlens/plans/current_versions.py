"""A table of current prescription lines, one row per (npi, drug_name,
claim_month), into which arrivals are merged.

The table is partitioned by claim month and a merge rewrites only the months
that the arrivals touch. Plain Parquet can't replace several folders at once, so
a merge into a filled table first writes the new months beside it, then notes the
batch, and then copies the months over the old ones. A new table is noted and then
written directly.

Each writer names its run, numbers its batches and notes the last one, so a batch
that comes again counts once: before the note the merge starts afresh, after it the
months are copied once more. One writer at a time may merge into a table, and one
whose merge broke off must run it again before another writer's turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.repeats import split_repeated
from claimlens.plans.cleaning import complete_facts
from claimlens.plans.history import VERSION_KEY, VERSION_ORDER
from claimlens.plans.landing import exists, read_parquet_if_present
from claimlens.sinks.files import write_overwrite
from claimlens.tables import PRESC_COLUMNS, PRESC_SCHEMA

# Where the rows of a run's last batch are: written as a new table, staged to be copied, or merged before another run's.
DIRECT, STAGED, MERGED = "direct", "staged", "merged"

# Months whose files a task writes side by side.
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64

CURRENT_COLUMNS = [*PRESC_COLUMNS, "versions"]
CURRENT_SCHEMA = f"{PRESC_SCHEMA}, versions BIGINT"


def read_versions(spark: SparkSession, target: str) -> DataFrame:
    """The current row of each prescription line, with its number of landed versions."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(target).select(*CURRENT_COLUMNS)


def _write_months(df: DataFrame, target: str, overwrite: str) -> None:
    """Writes ``df`` partitioned by claim month. Each task keeps the files of several months open,
    so rows are neither moved nor sorted by month first; a task with more months sorts the rest."""
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY)
    conf.set(OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        df.write.mode("overwrite").partitionBy("claim_month").option("partitionOverwriteMode", overwrite).parquet(target)
    finally:
        conf.set(OPEN_FILES_KEY, before)


def replace_months(df: DataFrame, target: str) -> None:
    """Writes ``df`` to a table partitioned by claim month, replacing just the months it holds."""
    _write_months(df, target, "dynamic")


def claim_months(df: DataFrame) -> list[str | None]:
    """The claim months of ``df``: one value per month of the calendar, so the list stays small."""
    return [row.claim_month for row in df.select("claim_month").distinct().collect()]


def in_months(months: list[str | None]) -> Column:
    """Whether a row's claim month is among ``months``, null included."""
    named = F.col("claim_month").isin([m for m in months if m is not None])
    return F.coalesce(named, F.lit(False)) | (F.col("claim_month").isNull() if None in months else F.lit(False))


def _read_notes(spark: SparkSession, target: str) -> dict[str, Row]:
    """The last batch of each run, with the place its rows went to."""
    slots = [read_parquet_if_present(spark, f"{target}_notes/{slot}") for slot in (0, 1)]
    notes = [row for slot in slots if slot is not None for row in slot.collect()]
    newest = max((row.merge for row in notes), default=0)
    return {row.run: row for row in notes if row.merge == newest}


def _write_notes(spark: SparkSession, target: str, notes: dict[str, Row], run: str, batch: int, place: str) -> None:
    """Notes a batch. Two folders take turns, so the notes before it stay until these are complete."""
    merge = max((row.merge for row in notes.values()), default=0) + 1
    rows = [(merge, name, row.batch, MERGED) for name, row in notes.items() if name != run] + [(merge, run, batch, place)]
    rows = spark.createDataFrame(rows, "merge BIGINT, run STRING, batch BIGINT, place STRING")
    write_overwrite(rows.coalesce(1), f"{target}_notes/{merge % 2}")


def _latest_versions(rows: DataFrame) -> DataFrame:
    """One row per key. Most keys have just one, which is the latest as it stands; only the others are grouped."""
    alone, repeated = split_repeated(rows.select(*CURRENT_COLUMNS), VERSION_KEY)
    rest = [c for c in PRESC_COLUMNS if c not in [*VERSION_KEY, *VERSION_ORDER]]
    merged = repeated.groupBy(*VERSION_KEY).agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("_latest"), F.sum("versions").alias("versions"))
    latest = [F.col(c if c in VERSION_KEY else f"_latest.{c}").alias(c) for c in PRESC_COLUMNS]
    return alone.unionByName(merged.select(*latest, "versions"))


def merge_versions(arrivals: DataFrame, target: str, batch: int, run: str = "") -> DataFrame | None:
    """Merges landed lines into the table at ``target``. Lines without an id or
    a drug are left out, the latest version of each key stays, and ``versions``
    counts all that landed, repeats included. An empty claim month counts as a
    missing one. ``run`` names the writer (a stream's checkpoint folder, say) and
    ``batch`` differs from its last number. Returns the months that the batch touched,
    as they now stand in the table, or None when it touched none."""
    spark = arrivals.sparkSession
    arrivals = arrivals.where(complete_facts(arrivals)).withColumn("claim_month", F.expr("nullif(claim_month, '')"))
    months = claim_months(arrivals)
    if not months:
        return None
    staged = f"{target}_staged"
    notes = _read_notes(spark, target)
    last = notes.get(run)
    if not exists(spark, target) or (last and last.batch == batch and last.place == DIRECT):
        _write_notes(spark, target, notes, run, batch, DIRECT)
        rows = arrivals.select(*PRESC_COLUMNS, F.lit(1).cast("bigint").alias("versions"))
        _write_months(_latest_versions(rows), target, "static")
        return read_versions(spark, target)
    touched = read_versions(spark, target).where(in_months(months))
    if last and last.batch == batch and last.place == MERGED:
        return touched
    if not last or last.batch != batch:
        rows = arrivals.select(*PRESC_COLUMNS, F.lit(1).cast("bigint").alias("versions"))
        write_overwrite(_latest_versions(rows.unionByName(touched)), staged)
        _write_notes(spark, target, notes, run, batch, STAGED)
    new = read_versions(spark, staged)
    replace_months(new, target)
    return new
