"""Allow and block rules for URLs, held in Bloom filter cascades.

A plain Bloom filter takes some keys for listed that aren't. A cascade mends
that for a corpus whose keys are all known: the first filter holds the listed
keys, the second the corpus keys that the first wrongly lets through, the third
the listed keys that the second wrongly lets through, and so on until none is
left. A key's answer is then exact for every key of the corpus, and no URL has
to meet the list in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimlens.llm.arrays import mix
from claimlens.llm.storage import saved

BITS_PER_KEY = 8
PROBES = 5
# A filter that would be larger than this is refused: every task holds the whole cascade.
FILTER_BYTES = 256_000_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit a URL, longest first: the host and each domain above it, with
    each beginning of the path that is as long as some rule's path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.filter(
        F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)), lambda p: p.isNotNull()
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    by_length = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(host != "", F.transform(by_length, lambda k: k["key"])).otherwise(F.array().cast("array<string>"))


def _places(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key on one level, from its two hashes."""
    salt = np.uint64(level * 2 + 1) * np.uint64(0x9E3779B97F4A7C15)
    start, step = mix(first.view(np.uint64) ^ salt), mix(second.view(np.uint64) + salt) | np.uint64(1)
    return np.stack([(start + np.uint64(k) * step) % np.uint64(bits) for k in range(PROBES)])


class Cascade(NamedTuple):
    """Filters by level, each a bit array packed into bytes."""

    levels: tuple[np.ndarray, ...]

    def passes(self, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
        packed = self.levels[level]
        places = _places(first, second, level, len(packed) * 8)
        return ((packed[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: it is if it gets through an odd number of filters before one stops it."""
        depth = np.zeros(len(first), np.int64)
        going = np.ones(len(first), bool)
        for level in range(len(self.levels)):
            going &= self.passes(first, second, level)
            depth += going
        return depth % 2 == 1


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that holds every key of ``listed`` and none of ``others``.

    Both have the columns ``first`` and ``second``, two hashes of the key. Each
    level is summed up by Spark and only its packed bits come to the driver.
    """
    inside, outside = saved(listed.distinct()), saved(others.distinct())
    levels: list[np.ndarray] = []
    while size := inside.count():
        if len(levels) == 64:
            raise ValueError("Listed keys and other keys have equal hashes")
        n_bytes = max(8, math.ceil(size * BITS_PER_KEY / 64) * 8)
        if n_bytes > FILTER_BYTES:
            raise ValueError(f"{size} keys need a filter of {n_bytes} bytes; split the list or raise FILTER_BYTES")
        levels.append(_filled(inside, len(levels), n_bytes))
        cascade = Cascade(tuple(levels))
        inside, outside = saved(outside.mapInArrow(_passing(cascade), "first LONG, second LONG")), inside
    return Cascade(tuple(levels))


def _filled(keys: DataFrame, level: int, n_bytes: int) -> np.ndarray:
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(_places(np.asarray(batch["first"]), np.asarray(batch["second"]), level, n_bytes * 8))
            word, bit = (places >> np.uint64(3)).astype(np.int64), np.uint64(1) << (places & np.uint64(7))
            yield pa.record_batch([pa.array(word), pa.array(bit.astype(np.int64))], ["place", "bits"])

    packed = np.zeros(n_bytes, np.uint8)
    found = keys.mapInArrow(bits, "place LONG, bits LONG").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    packed[np.asarray(found["place"])] = np.asarray(found["bits"])
    return packed


def _passing(cascade: Cascade):
    level = len(cascade.levels) - 1

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = cascade.passes(np.asarray(batch["first"]), np.asarray(batch["second"]), level)
            yield batch.filter(pa.array(keep))

    return passing


def hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit("second")).alias("second")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all hosts below it, if the URL's path begins with the
    rule's; the longest fitting rule wins. Of two verdicts for one rule, block
    wins. URLs that no rule fits, null ones and ones without ``://`` get a null
    rule and the verdict ``default``. Rows come back one for one; columns of
    ``urls`` that are named like the new ones are replaced.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = sorted({r[0] for r in rules.select(F.length("path")).distinct().collect()}, reverse=True)
    judged = urls.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    judged = judged.drop("rule", "verdict")
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    corpus = saved(judged.select(F.explode(keys).alias("key")).distinct().select(*hashes(F.col("key"))))
    cascades = {}
    for verdict in ("allow", "block"):
        listed = rules.where(F.col("verdict") == verdict).select(*hashes(F.concat("host", "path")))
        cascades[verdict] = build_cascade(listed, corpus.join(listed, ["first", "second"], "left_anti"))
    shipped = urls.sparkSession.sparkContext.broadcast(cascades)  # of a size that build_cascade has checked

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["rule_keys"].flatten()
            first, second = (np.asarray(keys.field(i)) for i in (1, 2))
            row = np.repeat(np.arange(len(batch)), np.asarray(batch["rule_keys"].value_lengths()))
            held = {verdict: cascade.holds(first, second) for verdict, cascade in shipped.value.items()}
            at = np.flatnonzero(held["allow"] | held["block"])
            found, longest = np.unique(row[at], return_index=True)
            rule, verdict = np.full(len(batch), None, object), np.full(len(batch), default, object)
            rule[found] = keys.field(0).take(pa.array(at[longest])).to_pylist()
            verdict[found] = np.where(held["block"][at[longest]], "block", "allow")
            others = [c for c in batch.schema.names if c != "rule_keys"]
            new = [pa.array(rule, pa.string()), pa.array(verdict, pa.string())]
            yield pa.record_batch([*(batch[c] for c in others), *new], [*others, "rule", "verdict"])

    schema = StructType(judged.schema.fields + [StructField("rule", StringType()), StructField("verdict", StringType())])
    with_hashes = F.transform(keys, lambda k: F.struct(k.alias("key"), *hashes(k)))
    return judged.withColumn("rule_keys", with_hashes).mapInArrow(judge, schema)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that decides on its URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES)).select("page_id", "host", "path", "rule", "verdict")
