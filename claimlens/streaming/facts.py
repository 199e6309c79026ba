"""Streaming queries over landed prescription lines.

Each function takes a streaming DataFrame with the landed table's columns
(``spark.readStream`` over wherever lines land) and starts a query whose
progress is recorded in ``checkpoint``. With ``trigger(availableNow=True)``
a run consumes what has arrived and stops; the next run resumes from the
checkpoint, so stops and restarts neither skip nor repeat input.

* ``start_landing``: appends every line to a Parquet table. The file sink
  commits each batch in its metadata log, so a batch is visible once.
* ``start_current_versions``: merges each batch into a table of current rows per
  (npi, drug_name, claim_month), rewriting only the months it touches. The table
  itself is the state, so none is kept beside it.
* ``start_city_totals``: running lines, distinct prescribers and claims per
  (state, city). Distinct prescribers are counted exactly by streaming
  deduplication of (state, city, npi): the first arrival of each triple adds
  one, later arrivals nothing.
* ``start_monthly_totals``: monthly totals over current versions. A revision
  takes back the version it replaces, so the months that a batch touched are
  added up anew from their merged rows and replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions import decimal_or_null
from claimlens.plans.cleaning import complete_facts
from claimlens.plans.current_versions import merge_versions, replace_months
from claimlens.plans.history import monthly_claims_by_state
from claimlens.streaming import changelog
from claimlens.tables import PRESC_COLUMNS, PRESC_SCHEMA

CITY_KEY = ["nppes_provider_state", "nppes_provider_city"]
CITY_TOTAL_COLUMNS = [*CITY_KEY, "lines", "prescribers", "total_claims"]
MONTH_TOTAL_COLUMNS = ["claim_month", "nppes_provider_state", "lines", "prescribers", "total_claims"]
MONTH_TOTAL_SCHEMA = (
    "claim_month STRING, nppes_provider_state STRING, lines BIGINT, prescribers BIGINT, total_claims DOUBLE"
)


def fact_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(PRESC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_landing(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends every arriving line, unchanged, to the Parquet table at ``target``."""
    writer = stream.select(*PRESC_COLUMNS).writeStream.format("parquet").outputMode("append").option("path", target)
    return _run(writer, checkpoint, available_now)


def start_current_versions(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the current version of each prescription line up to date at ``target``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_versions(batch, target, batch_id, run=checkpoint)

    return _run(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def city_total_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation of running totals per (state, city) over complete
    lines; the distinct prescriber count comes from first arrivals of each
    (state, city, npi)."""
    complete = stream.where(complete_facts(stream))
    lines = complete.select(
        *CITY_KEY,
        F.lit(1).alias("_line"),
        F.lit(0).alias("_new_prescriber"),
        decimal_or_null("total_claim_count").alias("_claims"),
    )
    first_seen = complete.dropDuplicates([*CITY_KEY, "npi"]).select(
        *CITY_KEY, F.lit(0).alias("_line"), F.lit(1).alias("_new_prescriber"), F.lit(None).cast("double").alias("_claims")
    )
    return (
        lines.unionByName(first_seen)
        .groupBy(*CITY_KEY)
        .agg(
            F.sum("_line").cast("bigint").alias("lines"),
            F.sum("_new_prescriber").cast("bigint").alias("prescribers"),
            F.sum("_claims").alias("total_claims"),
        )
    )


def start_city_totals(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emits updated (state, city) totals to a change log at ``target`` as lines arrive."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, target, batch_id)

    writer = city_total_updates(stream).writeStream.outputMode("update").foreachBatch(sink)
    return _run(writer, checkpoint, available_now)


def read_city_totals(spark: SparkSession, target: str) -> DataFrame:
    return changelog.resolve_latest(changelog.read_log(spark, target), CITY_KEY, CITY_TOTAL_COLUMNS)


def merge_monthly_batch(batch: DataFrame, batch_id: int, current_target: str, totals_target: str, run: str = "") -> None:
    """Merges a batch into the current versions and replaces the totals of every month it touched."""
    touched = merge_versions(batch, current_target, batch_id, run)
    if touched is not None:
        replace_months(monthly_claims_by_state(touched), totals_target)


def start_monthly_totals(
    stream: DataFrame, current_target: str, totals_target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps monthly claim totals per state over current versions at ``totals_target``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_monthly_batch(batch, batch_id, current_target, totals_target, run=checkpoint)

    return _run(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_monthly_totals(spark: SparkSession, totals_target: str) -> DataFrame:
    """The totals of each month and state."""
    return spark.read.schema(MONTH_TOTAL_SCHEMA).parquet(totals_target).select(*MONTH_TOTAL_COLUMNS)
