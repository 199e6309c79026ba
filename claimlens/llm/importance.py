"""Importance resampling: draws documents that resemble a target collection.

Both collections are summed up as counts of hashed word runs. A bucket's gain
says how much more common it is in the target; a document's weight is the sum of
its gains. Gumbel noise on the weights makes the highest scores a random draw
without replacement in which a document's chance follows its weight. The ranks
come from a radix sort over partitions, so no task sees all scores.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import LOWER, PUNCTUATION
from claimlens.llm.radix_sort import with_places
from claimlens.llm.storage import saved

BUCKETS = 10_000
LONGEST_RUN = 1  # words
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
GAIN_UNITS = 1000  # gains, weights and scores are whole thousandths

# Lower-cases A-Z and turns whatever separates words into a space.
_WORD_BYTES = bytes(32 if PUNCTUATION[b] else int(LOWER[b]) for b in range(256))
# Features whose bucket a task remembers.
_REMEMBERED = 500_000


class _Buckets(dict):
    """The bucket of each feature, computed once while it is remembered."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % BUCKETS
        return bucket

    def of(self, text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the bucket of each run of up to ``longest`` of them."""
        words = (text or b"").translate(_WORD_BYTES).split()
        runs = list(words)
        for n in range(2, longest + 1):
            runs += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, column: str = "text", longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket. A task passes on one count per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(buckets.of(text.as_py(), longest)[1], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    texts = texts.select(F.col(column).cast("binary").alias("text"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(run, "bucket LONG, n LONG").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of how much more common it is in the target, in whole units rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((float(t) + 1) * all_corpus / ((float(s) + 1) * all_target) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(GAIN_UNITS * math.log(r)) for r in ratios], np.int64)


def noise(row_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise that depends on the id and the seed alone, in whole units rounded down."""
    digest = hashlib.sha256(f"{seed}:{'' if row_id is None else row_id}".encode()).hexdigest()
    return math.floor(-GAIN_UNITS * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """Each document's id, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight plus noise).

    ``target`` has a column of the same name with the texts to resemble. Rows come
    back one for one; a null text has no features and weight 0, and all rows without
    an id share one noise."""
    gain = gains(bucket_counts(docs, text_column, longest), bucket_counts(target, text_column, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            rows = []
            for row_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                n_words, found = buckets.of(text.as_py(), longest)
                weight = int(gain[found].sum())
                rows.append((n_words, len(found), weight, weight + noise(row_id, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch["id"], *map(pa.array, columns)], ["id", "n_words", "n_features", "weight", "score"])

    found = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    found = found.mapInArrow(run, "id LONG, n_words LONG, n_features LONG, weight LONG, score LONG")
    return found.withColumnRenamed("id", id_column)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """``importance_scores`` with ``rank``: 1, 2, 3... for the drawn documents, null for the others.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    (rounded down) are drawn, highest scores first. Ties go to the smaller id, and
    rows without an id come last among them; repeated rows take adjoining ranks.
    Ids are whole numbers. An empty table gives an empty result."""
    scored = saved(importance_scores(docs, target, id_column, text_column, longest, seed))
    long_enough = F.col("n_words") >= least_words
    row_id = F.col(id_column)
    ordered = scored.where(long_enough).select(
        *scored.columns,
        (-F.col("score")).alias("_by_score"),
        F.coalesce(F.shiftright(row_id, 32), F.lit(2**31)).alias("_by_high_id"),
        F.coalesce(row_id.bitwiseAND(F.lit(2**32 - 1)), F.lit(0)).cast("long").alias("_by_low_id"),
    )
    ranked = with_places(ordered, ["_by_score", "_by_high_id", "_by_low_id"], "_before")
    drawn = scored.where(long_enough).count() * percent // 100
    rank = F.when(F.col("_before") < drawn, F.col("_before") + 1)
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(others)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on to do well on the benchmark's kind of text: weights, scores and ranks."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
