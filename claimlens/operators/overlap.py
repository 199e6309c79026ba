"""How many owners each two items share.

The pairs of items that owners have in common are counted in matrices, one for every
two tiles of items, so they never leave a task one by one: what is shuffled is one
count for each pair of items and task. An owner of very many items is split over the
tiles, and a task holds one matrix and a few owners' parts of it at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.joins import broadcast_if_small
from claimlens.session import saved

# Items in a tile, about; a matrix has the square of this many counts.
TILE_ITEMS = 2048
# Pairs gathered before they are added to the matrix.
PAIRS_AT_ONCE = 4_000_000


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin, with the end of the last."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(), offsets


def pair_codes(left: pa.Array, right: pa.Array, same: bool, width: int) -> Iterator[np.ndarray]:
    """``a * width + b`` for every ``a`` in a row's left list and ``b`` in its right one;
    if the lists are the ``same``, each two values once, the lesser one first."""
    a, a_bounds = _lists(left)
    b, b_bounds = _lists(left if same else right)
    row = np.repeat(np.arange(len(left)), np.diff(a_bounds))
    place = np.arange(a_bounds[0], a_bounds[-1])
    partner, end = (place + 1 if same else b_bounds[row]), b_bounds[row + 1]
    while len(place):  # each value's next partner
        more = partner < end
        place, partner, end = place[more], partner[more], end[more]
        first, second = a[place], b[partner]
        yield np.minimum(first, second) * width + np.maximum(first, second) if same else first * width + second
        partner = partner + 1


class _Counts:
    """How often each pair code came up."""

    def __init__(self, codes: int) -> None:
        self.counts, self.waiting, self.n = np.zeros(codes, np.int64), [], 0

    def add(self, codes: np.ndarray) -> None:
        self.waiting.append(codes)
        self.n += len(codes)
        if self.n > PAIRS_AT_ONCE:
            self.total()

    def total(self) -> np.ndarray:
        if self.n:
            self.counts += np.bincount(np.concatenate(self.waiting), minlength=len(self.counts))
        self.waiting, self.n = [], 0
        return self.counts


def _count_pairs(parts: DataFrame, width: int) -> DataFrame:
    """Owners in common of every two items, a row for each task that saw some; items are numbered by tile and place."""

    def rows(tiles: tuple[int, int], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = np.flatnonzero(counts)
        for i in range(0, len(found), 100_000):
            code = found[i : i + 100_000]
            columns = (tiles[0] * width + code // width, tiles[1] * width + code % width, counts[code])
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["first", "second", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, counts = None, None
        for batch in batches:
            low, high = batch["low"].to_numpy(), batch["high"].to_numpy()
            cuts = np.flatnonzero((low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(low)]):
                if start == end:
                    continue
                if tiles != (low[start], high[start]):
                    if tiles:
                        yield from rows(tiles, counts.total())
                    tiles, counts = (low[start], high[start]), _Counts(width * width)
                part = batch.slice(start, end - start)
                for codes in pair_codes(part["left"], part["right"], tiles[0] == tiles[1], width):
                    counts.add(codes)
        if tiles:
            yield from rows(tiles, counts.total())

    return parts.sortWithinPartitions("low", "high").mapInArrow(run, "first LONG, second LONG, n LONG")


def shared_owners(rows: DataFrame, owner: str, item: str) -> DataFrame:
    """For every two items with a common owner: ``item_a`` and ``item_b``, the lesser text
    first, ``owners_both``, and ``owners_a`` and ``owners_b``, the owners of each.

    Rows without an owner or an item don't count, and repeated ones count once."""
    pairs = saved(rows.select(F.col(owner).alias("owner"), F.col(item).alias("item")).dropna().distinct())
    items = pairs.groupBy("item").agg(F.count("*").alias("owners"))
    tiles = max(1, -(-items.count() // TILE_ITEMS))
    tile = F.pmod(F.xxhash64("item"), F.lit(tiles))
    place = F.row_number().over(Window.partitionBy("tile").orderBy("item")).cast("long") - 1
    items = saved(items.withColumn("tile", tile).withColumn("place", place))
    width = (items.agg(F.max("place")).first()[0] or 0) + 1
    numbered = pairs.join(broadcast_if_small(items.select("item", "tile", "place")), "item")

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))
    parts = numbered.select("owner", "tile", "place", other.alias("other"))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    parts = parts.groupBy("owner", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("tile") == low, F.col("place"))).alias("left"),
        F.collect_list(F.when(F.col("tile") == high, F.col("place"))).alias("right"),
    )
    shared = _count_pairs(parts, width).groupBy("first", "second").agg(F.sum("n").alias("both"))

    number = (F.col("tile") * width + F.col("place")).alias("number")
    named = broadcast_if_small(items.select(number, F.struct("item", "owners").alias("named")))
    for side in ("first", "second"):
        shared = shared.join(named.select(F.col("number").alias(side), F.col("named").alias(f"{side}_named")), side)
    a, b = F.least("first_named", "second_named"), F.greatest("first_named", "second_named")
    return shared.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        F.col("both").alias("owners_both"),
        a["owners"].alias("owners_a"),
        b["owners"].alias("owners_b"),
    )
