"""Joining texts that are at most a few typing errors apart.

A name is cut into one segment more than errors are allowed, so at least one segment
of it stands unharmed in any misspelling, at most that many places away. Both sides
meet on such segments, and only texts that share one are compared in full. The number
of segments looked up doesn't depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.joins import broadcast_if_small


def _whole(value: Column) -> Column:
    return F.floor(value).cast("int")


def _segments(text: Column, length: Column, n: int) -> list[Column]:
    """The ``n`` segments of a text: its length, the segment's number and the segment."""
    out = []
    for i in range(n):
        start, end = _whole(length * i / n), _whole(length * (i + 1) / n)
        out.append(F.struct(length.alias("length"), F.lit(i).alias("number"), F.substr(text, start + 1, end - start).alias("segment")))
    return out


def _lookups(text: Column, length: Column, errors: int) -> Column:
    """Where the segments of a text within ``errors`` of this one may stand in it."""
    found = []
    for longer in range(-errors, errors + 1):
        other = length + longer
        for i in range(errors + 1):
            start, end = _whole(other * i / (errors + 1)), _whole(other * (i + 1) / (errors + 1))
            for shift in range(-errors, errors + 1):
                at = start + shift
                fits = (other >= 0) & (at >= 0) & (at + end - start <= length)
                segment = F.substr(text, at + 1, end - start)
                key = F.struct(other.alias("length"), F.lit(i).alias("number"), segment.alias("segment"))
                found.append(F.when(fits, key))
    return F.array_distinct(F.array_compact(F.array(*found)))


def join_by_spelling(left: DataFrame, right: DataFrame, text: str, other: str, same: Sequence[str], errors: int = 2) -> DataFrame:
    """Rows of both sides that agree in the columns ``same`` and whose ``text`` (left)
    and ``other`` (right) are at most ``errors`` apart, with that ``distance``: the fewest
    insertions, deletions or replacements of one character. Nulls match nothing.

    Both sides may have no other column in common."""
    keys = right.withColumn("_key", F.explode(F.array(*_segments(F.col(other), F.length(other), errors + 1))))
    found = left.withColumn("_key", F.explode(_lookups(F.col(text), F.length(text), errors)))
    joined = found.join(broadcast_if_small(keys), [*same, "_key"]).drop("_key")
    distance = F.levenshtein(text, other, errors)
    return joined.withColumn("distance", distance).where("distance >= 0").distinct()
