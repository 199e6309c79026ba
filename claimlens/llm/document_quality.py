"""Quality scores of documents, learnt from labelled ones.

Each text is reduced to a few statistics. Random Fourier features of these
approximate a Gaussian kernel, ridge regression on the features is solved from
normal equations that every partition sums up for its own rows, and an isotonic
curve turns the regression's values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import text_slices, word_hashes
from claimlens.llm.storage import saved

# Features of the kernel, its width in standard deviations of the statistics, and the ridge penalty per labelled row.
FEATURES = 160
WIDTH = 4.0
PENALTY = 1e-4
# The calibration curve is fitted on this many equal steps of the raw score.
STEPS = 2000
THRESHOLD = 0.3

_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[10] = True
_CLASS = np.full(256, 5, dtype=np.int64)  # other letters
_CLASS[:128] = 3  # marks
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58] = 0, 1, 2
_CLASS[[32, *range(9, 14)]] = 4
_CLASS[[ord(c) for c in ".,;:'\"-()?!"]] = 6  # marks of ordinary prose
STATISTICS = (
    "words", "word length", "capitals", "small letters", "digits", "marks", "white space", "prose marks",
    "line length", "distinct words", "distinct lines", "longest word",
)


class Model(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return features(statistics, self) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.curve)


def _distinct(hashes: np.ndarray) -> float:
    return len(np.unique(hashes)) / len(hashes) if len(hashes) else 1.0


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty or null text has zero words and no share of anything."""
    out = np.zeros((len(column), len(STATISTICS)))
    for row, data, offsets in text_slices(column):
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        text = np.repeat(np.arange(n), sizes)
        counts = np.bincount(text * 7 + _CLASS[data], minlength=7 * n).reshape(n, 7)
        share = counts / np.maximum(sizes, 1)[:, None]
        words, start, end, bounds = word_hashes(data, offsets)
        lines, _, _, line_bounds = word_hashes(data, offsets, _NEWLINE)
        n_words, n_lines = np.diff(bounds), np.diff(line_bounds)
        longest = np.zeros(n)
        if len(words):
            np.maximum.at(longest, np.repeat(np.arange(n), n_words), end - start)
        out[row : row + n] = np.column_stack([
            np.log1p(n_words),
            np.log1p((sizes - counts[:, 4]) / np.maximum(n_words, 1)),
            share[:, 0], share[:, 1] + share[:, 5], share[:, 2], share[:, 3], share[:, 4], share[:, 6],
            np.log1p(n_words / np.maximum(n_lines, 1)),
            [_distinct(words[a:b]) for a, b in zip(bounds, bounds[1:])],
            [_distinct(lines[a:b]) for a, b in zip(line_bounds, line_bounds[1:])],
            np.log1p(longest),
        ])
    return out


def features(statistics: np.ndarray, model: Model) -> np.ndarray:
    """Random Fourier features and a constant one."""
    x = np.clip((statistics - model.centre) / model.spread, -6, 6)
    waves = np.cos(x @ model.directions + model.phases) * np.sqrt(2 / model.directions.shape[1])
    return np.column_stack([waves, np.ones(len(x))])


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``statistics`` of each text; rows come back one for one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array(list(text_statistics(batch["text"])))], ["id", "statistics"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return found.mapInArrow(run, f"id {kind}, statistics ARRAY<DOUBLE>").withColumnRenamed("id", id_column)


def fit(labelled: DataFrame, seed: int = 7) -> Model:
    """Learns from rows of ``statistics`` and ``label`` (0 or 1; rows with a null label are left out).

    Only sums leave the executors: two per statistic, one per pair of features,
    two per step of the calibration curve. Without labelled rows every document
    scores 0.5; with labels of one kind only, that kind.
    """
    labelled = saved(labelled.where("label IS NOT NULL").select("statistics", F.col("label").cast("double").alias("label")))
    cells = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = labelled.agg(F.count("*"), *(F.avg(c) for c in cells), *(F.stddev_pop(c) for c in cells)).first()
    k = len(STATISTICS)
    random = np.random.default_rng(seed)
    model = Model(
        np.array([m or 0.0 for m in moments[1 : k + 1]]),
        np.maximum([m or 0.0 for m in moments[k + 1 :]], 1e-3),
        random.normal(size=(k, FEATURES)) / WIDTH,
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        (np.array([0.0, 1.0]), np.array([0.5, 0.5])),
    )
    if not moments[0]:
        return model
    side = FEATURES + 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            x = np.column_stack([features(_matrix(batch), model), np.asarray(batch["label"])])
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(side * side)), pa.array(total.ravel())], ["cell", "value"])

    found = labelled.mapInArrow(sums, "cell LONG, value DOUBLE").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(side * side)
    for cell, value in found:
        total[cell] = value
    total = total.reshape(side, side)
    penalty = np.full(side - 1, PENALTY * moments[0])
    penalty[-1] = 0  # of the constant
    weights = np.linalg.solve(total[:-1, :-1] + np.diag(penalty + 1e-9), total[:-1, -1])
    model = model._replace(weights=weights)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.rint(np.clip(model.raw(_matrix(batch)), -0.5, 1.5) * STEPS).astype(np.int64)
            yield pa.record_batch([pa.array(step), batch["label"]], ["step", "label"])

    found = (
        labelled.mapInArrow(steps, "step LONG, label DOUBLE")
        .groupBy("step")
        .agg(F.count("*"), F.sum("label"))
        .orderBy("step")
        .collect()
    )
    step, n, ones = np.array(found, dtype=float).T
    return model._replace(curve=isotonic(step / STEPS, n, ones))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["statistics"].flatten()).reshape(len(batch), len(STATISTICS))


def isotonic(x: np.ndarray, n: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the share of ones at each ``x``, as the middle and height of its levels."""
    levels: list[list[float]] = []
    for at, count, total in zip(x, n, ones, strict=True):
        levels.append([at * count, count, total])
        while len(levels) > 1 and levels[-2][2] * levels[-1][1] >= levels[-1][2] * levels[-2][1]:
            last = levels.pop()
            levels[-1] = [a + b for a, b in zip(levels[-1], last, strict=True)]
    middle, count, total = np.array(levels).T
    return middle / count, total / count


def score(measured: DataFrame, model: Model) -> DataFrame:
    """Adds ``score``, the probability of label 1, in place of ``statistics``."""
    others = [c for c in measured.columns if c != "statistics"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(np.clip(model.score(_matrix(batch)), 0, 1))
            yield pa.record_batch([*(batch[c] for c in others), found], [*others, "score"])

    kinds = ", ".join(f"`{c}` {measured.schema[c].dataType.simpleString()}" for c in others)
    return measured.mapInArrow(run, f"{kinds}, score DOUBLE")


def held_out(id_column: str, parts: int, part: int):
    """Whether a document is kept away from learning, by the CRC-32 of its id."""
    return F.crc32(F.col(id_column).cast("string")) % parts == part


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's ``held_out``, quality ``score`` and ``predicted`` label.

    Learns from ``labels`` (``doc_id``, ``quality``) of a fixed four fifths of
    all ids. Empty and null texts are scored like any other; a row without an id
    is scored but never learnt from.
    """
    measured = saved(measure(docs))
    known = labels.where(~held_out("doc_id", 5, 0)).select("doc_id", F.col("quality").alias("label"))
    scored = score(measured, fit(measured.join(known, "doc_id")))
    return scored.select(
        "doc_id",
        F.coalesce(held_out("doc_id", 5, 0), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality_scores(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")))
