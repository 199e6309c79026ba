"""The prescribers who account for most landed lines, in bounded memory.

The state is a Misra-Gries summary: counts of at most ``counters`` prescribers. After
each batch its exact counts are added, and if more prescribers have one than there are
counters, the largest count left over is taken off all others. A count is then too low
by at most the number of lines divided by the number of counters, whatever the order
and size of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.plans.landing import read_parquet_if_present
from claimlens.sinks.files import write_overwrite

# Prescribers with at least this share of the lines are reported.
DEFAULT_SHARE = 1 / 1000
# Counts are off by at most this part of that share of the lines.
ERROR_PARTS = 4

_SCHEMA = "batch BIGINT, npi STRING, lines BIGINT"


def _summaries(spark: SparkSession, target: str) -> dict[int, DataFrame]:
    """The stored summaries by their batch: the last one and the one before it."""
    slots = [read_parquet_if_present(spark, f"{target}/{slot}") for slot in (0, 1)]
    return {slot.first().batch: slot for slot in slots if slot is not None}


def add_lines(lines: DataFrame, batch: int, target: str, share: float = DEFAULT_SHARE) -> None:
    """Adds landed lines to the summary at ``target``; lines without an id don't count.

    The summary of each batch is written beside that of the one before, from which a
    batch that comes again starts anew. The row without an id holds the number of lines."""
    spark, counters = lines.sparkSession, round(ERROR_PARTS / share)
    counts = lines.where("npi IS NOT NULL").groupBy("npi").agg(F.count("*").alias("lines"))
    earlier = {number: summary for number, summary in _summaries(spark, target).items() if number < batch}
    total = 0
    if earlier:
        summary = earlier[max(earlier)]
        total = summary.where("npi IS NULL").first().lines
        counts = counts.unionByName(summary.where("npi IS NOT NULL").select("npi", "lines"))
        counts = counts.groupBy("npi").agg(F.sum("lines").alias("lines"))
    total += lines.agg(F.count("npi")).first()[0]
    top = counts.orderBy(F.desc("lines"), "npi").limit(counters + 1).collect()
    off = top[counters].lines if len(top) > counters else 0
    rows = [(batch, None, total), *((batch, row.npi, row.lines - off) for row in top if row.lines > off)]
    write_overwrite(spark.createDataFrame(rows, _SCHEMA).coalesce(1), f"{target}/{batch % 2}")


def start_frequent_prescribers(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, share: float = DEFAULT_SHARE
) -> StreamingQuery:
    """Keeps the summary at ``target`` up to date as lines arrive. A new checkpoint needs a new target."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_lines(batch, batch_id, target, share)

    writer = stream.select("npi").writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_frequent_prescribers(spark: SparkSession, target: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """Every prescriber with at least ``share`` of the lines and none with less than half
    of it: ``npi``, ``approx_lines`` (at most a quarter of the share too low) and
    ``total_lines``, which is exact. ``share`` is the one that the summary was kept for."""
    summaries = _summaries(spark, target)
    summary = summaries[max(summaries)]
    total = summary.where("npi IS NULL").first().lines
    frequent = summary.where(F.col("npi").isNotNull() & (F.col("lines") >= total * share * (1 - 1 / ERROR_PARTS)))
    return frequent.select("npi", F.col("lines").alias("approx_lines"), F.lit(total).cast("long").alias("total_lines"))
