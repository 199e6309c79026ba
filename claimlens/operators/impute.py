"""Filling missing values with the mean of their group.

The mean is computed with a grouped aggregation (partial sums and counts are
combined on the map side, so a group holding a large share of the rows costs no
more than any other) and joined back only to the rows that need it. Rows that
already have a value never take part in a shuffle.

The join is always split: each row that needs a mean falls into one of ``PARTS``
parts of its group, by a hash of columns that vary within the group, and the
mean is repeated once for each part that has such rows. A group's rows so reach
many tasks, and the repeated means never outnumber the rows that need them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEAN_COL = "_group_mean"
MISSING_COL = "_missing_rows"
PARTS_COL = "_missing_parts"

# Parts of a group in the join; one bit of a LONG says whether a part has rows.
PARTS = 64


def _part(spread: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*spread), F.lit(PARTS)).cast("int")


def group_means(df: DataFrame, keys: Sequence[str], value: Column, missing: Column, spread: Sequence[str]) -> DataFrame:
    """One row per group: the keys, the mean of ``value`` (NULLs ignored, NULL
    when the group has no value), the number of rows for which ``missing``
    holds, and a bit for each part, by the columns ``spread``, that has some."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _part(spread))
    return df.groupBy(*keys).agg(
        F.avg(value).alias(MEAN_COL),
        F.count(F.when(missing, 1)).alias(MISSING_COL),
        F.bit_or(F.when(missing, bit)).alias(PARTS_COL),
    )


def impute_group_mean(
    df: DataFrame,
    means: DataFrame,
    *,
    keys: Sequence[str],
    missing: Column,
    spread: Sequence[str],
    output: str,
    present: Column,
    fill: Callable[[Column], Column] = lambda mean: mean,
) -> DataFrame:
    """Adds column ``output``: ``present`` where ``missing`` is false, else
    ``fill(mean)`` with the group's mean.

    ``means`` is ``group_means`` of the same rows with the same ``keys``,
    ``missing`` and ``spread``. ``missing`` must never be NULL (test the raw
    value with ``isNull``). Column order is kept, with ``output`` last; row
    order is not.
    """
    columns = [c for c in df.columns if c != output]
    have = df.where(~missing).select(*columns, present.alias(output))
    parts = F.filter(
        F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.call_function("getbit", F.col(PARTS_COL), part) == 1
    )
    repeated = means.where(F.col(MISSING_COL) > 0).select(*keys, MEAN_COL, F.explode(parts).alias("_part"))
    need = df.where(missing).withColumn("_part", _part(spread))
    filled = need.join(repeated, [*keys, "_part"], "left").select(*columns, fill(F.col(MEAN_COL)).alias(output))
    return have.unionByName(filled)
