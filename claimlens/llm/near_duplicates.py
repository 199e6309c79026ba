"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents link when their sets of word shingles reach the similarity; linked
documents form groups. Signatures that similar sets must share (see
``signatures``) give clusters of documents that may link; only inside a cluster
are sets compared, in blocks of bounded size. What leaves a block is one row per
document, never its pairs, so a group of any size stays small on the wire.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import shingle_sets
from claimlens.llm.components import connected_components
from claimlens.llm.signatures import Similarity, band, signatures
from claimlens.llm.storage import saved
from claimlens.operators.joins import broadcast_if_small

# Bounds of a block of sets that one task compares with another block.
BLOCK_SETS = 1024
BLOCK_ELEMENTS = 2_000_000
# Signatures that a task holds before it passes them on.
HELD_SIGNATURES = 500_000
# Shingles, on average, whose signatures meet in one part of the hash domain. A task holds one part at a time.
PART_SHINGLES = 250_000
# Bytes of sets that a task deals out to blocks before it passes them on.
DEALT_BYTES = 16_000_000


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: tuple[int, int] = (4, 5),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document with its group of near duplicates.

    ``words`` is the shingle length and ``similarity`` the least Jaccard
    similarity of linked documents, as a ratio. Returns the id, ``n_shingles``
    and ``component_id``, the smallest id reachable by links. Words are what
    stands between ASCII white space, with A-Z lower-cased. A text of fewer words
    is one shingle; a text without words, or a null one, links with nothing. A
    row without an id comes back with a null component. Ids are whole numbers;
    repeated rows come back as often as they stand in ``docs``.
    """
    least = Similarity(*similarity)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = saved(docs.mapInArrow(_measure(words), "id LONG, n_shingles LONG, key BINARY"))
    same = sets.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
    firsts = sets.join(same.where("n > 1").drop("n"), "key", "left").select("id", "n_shingles", first.alias("first"))
    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    group = connected_components(_links(docs, words, least, shingles)).withColumnsRenamed({"node": "first"})
    return firsts.join(group, "first", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def _measure(words: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size of each shingle set, and a key that equal sets share."""
        for batch in batches:
            sizes, keys = np.zeros(len(batch), np.int64), [None] * len(batch)
            for row, elements in shingle_sets(batch["text"], words):
                sizes[row] = len(elements)
                if len(elements):
                    keys[row] = _key(elements)
            yield pa.record_batch([batch["id"], pa.array(sizes), pa.array(keys, pa.binary())], ["id", "n_shingles", "key"])

    return measure


def _key(elements: np.ndarray) -> bytes:
    return np.array([len(elements), elements.sum(), np.bitwise_xor.reduce(elements * elements)], np.uint64).tobytes()


def _links(docs: DataFrame, words: int, least: Similarity, shingles: int) -> DataFrame:
    """Links (``a``, ``b``) that join each document to the others of its group. The documents have so many ``shingles``."""
    parts = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shingles // PART_SHINGLES)
    docs = docs.where("id IS NOT NULL")
    candidates = (
        docs.mapInArrow(_sign(words, least, parts), "part INT, found BINARY, ids BINARY, bands BINARY")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_meet, "a STRUCT<band: INT, id: LONG>, b STRUCT<band: INT, id: LONG>")
    )
    clusters = saved(connected_components(candidates))
    blocks = F.greatest(F.ceil(F.count("*") / _block_sets(least)("component.band")), F.lit(1)).cast("int")
    sizes = clusters.groupBy("component").agg(blocks.alias("blocks"))
    members = (
        clusters.join(sizes, "component")
        .groupBy(F.col("node.id").alias("id"))
        .agg(F.collect_list(F.struct("component", "blocks")).alias("clusters"))  # of at most two size bands
    )
    return saved(
        docs.join(broadcast_if_small(members), "id")
        .mapInArrow(_deal(words), "cluster BINARY, id LONG, elements BINARY")
        .repartition("cluster")
        .sortWithinPartitions("cluster")
        .mapInArrow(_compare(least), "a LONG, b LONG")
    )


def _block_sets(least: Similarity):
    @F.udf("int")
    def sets(number: int) -> int:
        return max(1, min(BLOCK_SETS, BLOCK_ELEMENTS // band(least, number).high))

    return sets


def _sign(words: int, least: Similarity, parts: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The signatures of distinct sets, packed by the part of the hash domain where they meet."""
        for batch in batches:
            ids, sets, n = np.asarray(batch["id"]), {}, 0
            for row, elements in shingle_sets(batch["text"], words):
                if len(elements):
                    key = _key(elements)
                    if key in sets:
                        sets[key] = min(sets[key][0], ids[row]), sets[key][1]
                    else:
                        sets[key] = ids[row], signatures(elements, least)
                        n += sum(len(values) for _, values in sets[key][1])
                if n >= HELD_SIGNATURES:
                    yield _packed(*_folded(sets), parts)
                    sets, n = {}, 0
            yield _packed(*_folded(sets), parts)

    return sign


def _folded(sets: dict[bytes, tuple[int, list[tuple[int, np.ndarray]]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures, owners and bands, with one owner per signature. The others are tied to it by a
    signature of their own, so a signature shared by very many documents leaves a task once at a time."""
    rows = [(values, owner, number) for owner, signed in sets.values() for number, values in signed]
    sizes = [len(values) for values, _, _ in rows]
    found = np.concatenate([np.zeros(0, np.uint64), *(values for values, _, _ in rows)])
    ids = np.repeat(np.array([owner for _, owner, _ in rows], np.int64), sizes)
    bands = np.repeat(np.array([number for _, _, number in rows], np.int32), sizes)
    order = np.argsort(found, kind="stable")
    found, ids, bands = found[order], ids[order], bands[order]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1][~new]
    ties = np.unique(np.stack([ids[~new], ids[head], bands[~new].astype(np.int64)], axis=1), axis=0)
    own = (ties.astype(np.uint64) * np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)).sum(axis=1)
    return (
        np.concatenate([found[new], own, own]),
        np.concatenate([ids[new], ties[:, 0], ties[:, 1]]),
        np.concatenate([bands[new], ties[:, 2], ties[:, 2]]).astype(np.int32),
    )


def _packed(found: np.ndarray, ids: np.ndarray, bands: np.ndarray, parts: int) -> pa.RecordBatch:
    part = (found >> np.uint64(40)).astype(np.int64) % parts
    order = np.lexsort((ids, part))
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    rows = {"part": [], "found": [], "ids": [], "bands": []}
    for k in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[k] : cuts[k + 1]]
        for name, value in zip(rows, (k, found[own].tobytes(), ids[own].tobytes(), bands[own].tobytes()), strict=True):
            rows[name].append(value)
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], list(rows))


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, list[tuple]]]:
    """Consecutive rows with the same key, across batches."""
    last, rows = None, []
    for batch in batches:
        others = [batch[name].to_pylist() for name in batch.schema.names if name != key]
        for value, *row in zip(batch[key].to_pylist(), *others, strict=True):
            if rows and value != last:
                yield last, rows
                rows = []
            last = value
            rows.append(row)
    if rows:
        yield last, rows


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties the owners of each signature to its first one."""
    node = pa.struct([("band", pa.int32()), ("id", pa.int64())])
    for _, rows in _groups(batches, "part"):
        found, ids, bands = (
            np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate((np.uint64, np.int64, np.int32))
        )
        order = np.argsort(found, kind="stable")
        found, ids, bands = found[order], ids[order], bands[order]
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        head = np.flatnonzero(new)[np.cumsum(new) - 1][~new]
        ties = np.unique(np.stack([bands[~new].astype(np.int64), ids[~new], ids[head]], axis=1), axis=0)
        ties = ties[ties[:, 1] != ties[:, 2]]
        number = pa.array(ties[:, 0].astype(np.int32))
        ends = [pa.StructArray.from_arrays([number, pa.array(ties[:, i])], fields=list(node)) for i in (1, 2)]
        yield pa.record_batch(ends, ["a", "b"])


def _deal(words: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's set for every pair of blocks it takes part in; a large cluster
        has many, so the sets are passed on a bounded number of bytes at a time."""
        for batch in batches:
            ids, clusters = batch["id"].to_pylist(), batch["clusters"].to_pylist()
            rows: list[tuple[bytes, int, bytes]] = []
            held = 0
            for row, elements in shingle_sets(batch["text"], words):
                packed = elements.tobytes()
                for c in clusters[row]:
                    name = np.array([c["component"]["band"], c["component"]["id"]], np.int64).tobytes()
                    n = c["blocks"]
                    own = hash((ids[row], 1)) % n
                    for other in range(n) if n > 1 else [own]:
                        if other != own or n == 1:
                            pair = np.array([min(own, other), max(own, other)], np.int32).tobytes()
                            rows.append((name + pair, ids[row], packed))
                            held += len(packed)
                            if held >= DEALT_BYTES:
                                yield _dealt(rows)
                                rows, held = [], 0
            yield _dealt(rows)

    return deal


def _dealt(rows: list[tuple[bytes, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    kinds = (pa.binary(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["cluster", "id", "elements"])


def _compare(least: Similarity):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ties each set to the smallest id that it reaches by links inside its two blocks."""
        for _, rows in _groups(batches, "cluster"):
            rows.sort()
            ids = np.array([r[0] for r in rows])
            sets = [np.frombuffer(r[1], np.uint64) for r in rows]
            reached = ids[_reach(sets, least)]
            yield pa.record_batch([pa.array(ids[reached != ids]), pa.array(reached[reached != ids])], ["a", "b"])

    return compare


def _reach(sets: list[np.ndarray], least: Similarity) -> np.ndarray:
    """For each set, the first set that it reaches by links."""
    sizes = np.array([len(s) for s in sets])
    shared = shared_elements(sets)
    linked = least.reached(shared, sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    first = linked.argmax(axis=1)
    while True:
        after = np.where(linked, first[None, :], len(sets)).min(axis=1)
        after = np.minimum(after, after[after])
        if (after == first).all():
            return first
        first = after


def shared_elements(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of elements that each two sets share, by products of bounded slices of the set-by-element matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n > 1
    number = np.cumsum(common) - 1
    keep = common[element]
    element, owner = number[element[keep]], owner[keep]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(common.sum()), columns):
        a, b = np.searchsorted(element, [low, low + columns])
        slice_ = np.zeros((len(sets), columns), np.float32)
        slice_[owner[a:b], element[a:b] - low] = 1
        total += slice_ @ slice_.T
    return total.astype(np.int64)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word shingles, by their smallest id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words=4, similarity=(85, 100))
