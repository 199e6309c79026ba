"""Keeping rows whose key stands alone out of a shuffle.

Where most keys have one row, grouping moves and sorts wide rows that it then
returns unchanged. Here a first pass groups only a 64-bit hash of each key. The
hashes that come more than once are marked in a bitmap of bounded size, which every
task gets. Rows without a mark have a key of their own and stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the whole bitmap (32 MB) and of one page of it, as Spark's bitmap functions make them.
MARKS = 2**28
PAGE = 32_768


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``keys`` no other row has, and the rest.

    Rows with equal keys, nulls counting as equal, are all in the second part, together with a few
    whose hashes share a mark; the more keys are repeated, the more these are. ``df``
    is read once for the marks and once for each part, so it must give the same rows each time."""
    mark = F.pmod(F.xxhash64(*keys), F.lit(MARKS))
    repeated = df.select(F.xxhash64(*keys).alias("_key")).groupBy("_key").agg(F.count("*").alias("_rows")).where("_rows > 1")
    marks = repeated.select(F.pmod("_key", F.lit(MARKS)).alias("_mark")).withColumn("_page", F.expr(f"_mark div {PAGE}"))
    pages = marks.repartition("_page").groupBy("_page").agg(F.bitmap_construct_agg(F.expr(f"_mark % {PAGE}")).alias("_marks"))
    marked = df.withColumn("_mark", mark).join(F.broadcast(pages), F.expr(f"_mark div {PAGE}") == F.col("_page"), "left")
    byte = F.expr(f"cast(conv(hex(substring(_marks, cast(_mark % {PAGE} div 8 as int) + 1, 1)), 16, 10) as int)")
    shared = F.coalesce(F.getbit(byte, (F.col("_mark") % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~shared).select(*df.columns), marked.where(shared).select(*df.columns)
