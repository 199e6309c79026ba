"""Places of rows in a total order, found by counting digits instead of comparing keys.

A least-significant-digit radix sort over partitions. The keys are cut into
digits; for each digit, from the last to the first, every partition numbers its
rows within each digit value, the counts of all partitions are summed into
offsets, and offset plus number is the row's next place. Equal digits keep their
order, so after the first key's leading digit the rows are in full order.

A partition streams its rows and remembers one count per digit value; no task
holds a partition whole, and all partitions have the same size whatever the keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimlens.llm.storage import saved
from claimlens.operators.joins import broadcast_if_small

# Widest digit, in bits: a task keeps one count for each of its values.
DIGIT_BITS = 14
# Rows of a partition, at most; by default there are as many partitions as in any shuffle.
PARTITION_ROWS = 5_000_000

_PLACE, _DIGIT, _PART, _NUMBER = "_place", "_digit", "_part", "_number"


def number_within(digits: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many earlier rows have the same digit, for each row; ``seen`` holds the counts so far and is updated."""
    order = np.argsort(digits, kind="stable")
    ordered = digits[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(first, len(ordered)))
    out = np.empty(len(digits), np.int64)
    out[order] = np.arange(len(digits)) - np.repeat(first, counts) + seen[ordered]
    seen[ordered[first]] += counts
    return out


def _digits(low: int, high: int) -> list[tuple[int, int]]:
    """(shift, bits) of the digits of a key between ``low`` and ``high``, last digit first; none if it is constant."""
    width = (high - low).bit_length()
    if not width:
        return []
    n = -(-width // DIGIT_BITS)
    bits = -(-width // n)
    return [(i * bits, bits) for i in range(n)]


def _count(rows: DataFrame, key: str, low: int, shift: int, bits: int) -> DataFrame:
    """Adds each row's digit, its partition, and its number among the partition's rows with that digit."""
    added = [_DIGIT, _PART, _NUMBER]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        seen = np.zeros(1 << bits, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            digits = ((batch[key].to_numpy(zero_copy_only=False) - low) >> shift) & ((1 << bits) - 1)
            new = [digits, np.full(len(digits), part), number_within(digits, seen)]
            yield pa.record_batch([*batch.columns, *(pa.array(a, pa.int64()) for a in new)], [*batch.schema.names, *added])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, *(StructField(name, LongType()) for name in added)]))


def with_places(rows: DataFrame, keys: Sequence[str], place: str) -> DataFrame:
    """Adds column ``place``: 0 for the row that comes first by ``keys``, then 1, and so on.

    ``keys`` are LONG columns without nulls, the one that decides first in front;
    rows equal in all of them take adjoining places in any order. A key's greatest
    and least value may lie at most 2**63 - 1 apart. ``rows`` is read twice, so save
    it before if it is costly or may come out differently."""
    spark = rows.sparkSession
    ends = rows.agg(F.count("*").alias("n"), *(f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max))).first()
    passes = [
        (key, ends[f"min_{key}"], *digit)
        for key in reversed(keys)
        for digit in (_digits(ends[f"min_{key}"], ends[f"max_{key}"]) if ends.n else [])
    ]
    if not ends.n:
        return rows.withColumn(place, F.lit(None).cast("long"))
    passes = passes or [(keys[-1], ends[f"min_{keys[-1]}"], 0, 1)]  # all rows are equal
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-ends.n // PARTITION_ROWS))
    size = -(-ends.n // parts)
    for number, (key, low, shift, bits) in enumerate(passes):
        if number:  # the first pass takes the rows in any order
            rows = rows.repartitionById(parts, F.floor(F.col(_PLACE) / size).cast("int")).sortWithinPartitions(_PLACE).drop(_PLACE)
        counted = saved(_count(rows, key, low, shift, bits))
        counts = counted.groupBy(_DIGIT, _PART).agg(F.count("*").alias("n"))
        totals = sorted(counts.groupBy(_DIGIT).agg(F.sum("n")).collect())  # one row per digit value
        starts = np.cumsum([0, *(n for _, n in totals)]).tolist()
        first = spark.createDataFrame([(d, s) for (d, _), s in zip(totals, starts)], f"{_DIGIT} LONG, _start LONG")
        before = F.sum("n").over(Window.partitionBy(_DIGIT).orderBy(_PART)) - F.col("n")
        offsets = counts.withColumn("_before", before).join(F.broadcast(first), _DIGIT)
        offsets = broadcast_if_small(offsets.select(_DIGIT, _PART, (F.col("_before") + F.col("_start")).alias("_offset")))
        rows = counted.join(offsets, [_DIGIT, _PART]).withColumn(_PLACE, F.col("_offset") + F.col(_NUMBER))
        rows = rows.drop(_DIGIT, _PART, _NUMBER, "_offset")
    return rows.withColumnRenamed(_PLACE, place)
