"""Toxicity scores of texts, from a string kernel that sees through disguised insults.

Two words are alike when they share subsequences of four letters; a
subsequence counts less for every letter that stands between its own, so
``idxiot`` is still close to ``idiot``. Short words get a mark at both ends, so
that even three letters make subsequences. Marks inside words are skipped and single
letters in a row are read as one word. A support vector machine on this kernel
learns which words mark toxic texts; its Nyström landmarks are words that
labelled texts single out, and plain ones. The kernel is a sum over
subsequences, so the machine folds into one weight per subsequence, and texts
are scored without comparing words one by one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import mix, text_slices
from claimlens.llm.storage import saved

# Where the second to fourth letter of a subsequence may stand after the first, and the cost of each letter between.
STEPS = tuple(combinations(range(1, 6), 3))
GAP = 0.5
SYMBOLS = 32
# Subsequences of these symbols have a weight each; those with letters of other scripts share as many by a hash.
WEIGHTS = 2 * SYMBOLS**4
# Words of up to this many letters are marked at both ends.
SHORT = 4
EDGE, MARK = 31, 255

# Labelled texts to learn from at most (the first by a hash of the id), and landmarks.
SAMPLE_TEXTS = 20_000
LANDMARKS = 400
# Plain words of these texts to learn from at most: the most common ones, and as many others by a hash.
PLAIN_WORDS = 20_000
# A word is taken for an insult if chance would single out fewer than one word in this many vocabularies.
CERTAINTY = 1000
THRESHOLD = 0.3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A symbol for each character: 1-26 for Latin letters without their accents, 27-30 for
    digits and further Latin letters, 32-63 for those of other scripts, 0 for white space,
    ``MARK`` for marks, which are skipped."""
    out = np.empty(0x10000, dtype=np.uint8)
    for code in range(len(out)):
        char = chr(code)
        base = unicodedata.normalize("NFD", char)[0].lower()
        if "a" <= base <= "z":
            out[code] = ord(base) - 96
        else:
            letter = char.isalnum() or unicodedata.category(char) == "Cn"
            out[code] = (27 + code % 4 if code < 0x250 else 32 + code % 32) if letter else 0 if char.isspace() else MARK
    return out


class Words(NamedTuple):
    symbols: np.ndarray  # all letters of all words
    starts: np.ndarray  # first letter of each word
    lengths: np.ndarray
    texts: np.ndarray  # the text of each word


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of several texts, given as UTF-8 bytes."""
    table = _letters()
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    symbols = table[np.minimum(codes, 0xFFFF)]
    symbols[codes > 0xFFFF] = 32 + codes[codes > 0xFFFF] % 32
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
    shown = symbols != MARK
    symbols, text = symbols[shown], text[shown]
    inside = symbols > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (text[1:] != text[:-1])
    word = np.cumsum(new)[inside] - 1
    symbols, texts = symbols[inside], text[new]
    lengths = np.bincount(word, minlength=len(texts))
    single = lengths == 1
    joined = np.zeros(len(texts), bool)  # to the word before
    joined[1:] = single[1:] & single[:-1] & (texts[1:] == texts[:-1])
    number = np.cumsum(~joined) - 1
    lengths = np.bincount(number, weights=lengths).astype(np.int64)
    ends, short = np.cumsum(lengths), lengths <= SHORT
    symbols = np.insert(symbols, np.concatenate([(ends - lengths)[short], ends[short]]), EDGE)
    lengths += 2 * short
    return Words(symbols, np.cumsum(lengths) - lengths, lengths, texts[~joined])


def subsequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip letters: the letters where a subsequence begins, its number, and its weight."""
    left = np.repeat(words.starts + words.lengths, words.lengths) - np.arange(len(words.symbols))
    foreign = words.symbols >= SYMBOLS
    symbols = np.where(foreign, 0, words.symbols).astype(np.int32)
    pairs = {a: (symbols[:-a] * SYMBOLS + symbols[a:]) if a < len(symbols) else symbols[:0] for a in range(1, 5)}
    for a, b, c in STEPS:
        at = np.flatnonzero(left > c)
        number = pairs[a][at] * SYMBOLS**2 + pairs[c - b][at + b]
        if foreign.any():
            letters = [at + k for k in (0, a, b, c)]
            other = np.flatnonzero(np.logical_or.reduce([foreign[i] for i in letters]))
            packed = np.zeros(len(other), np.uint64)
            for i in letters:
                packed = packed * np.uint64(64) + words.symbols[i[other]]
            number[other] = WEIGHTS // 2 + mix(packed) % np.uint64(WEIGHTS // 2)
        yield at, number, GAP ** (c - 3)


@lru_cache(maxsize=1)
def _norms(longest: int = 64) -> np.ndarray:
    """Length of a word's feature vector by its number of letters; constant beyond ``longest``."""
    return np.sqrt([max(sum(max(n - c, 0) * GAP ** (2 * (c - 3)) for _, _, c in STEPS), 1) for n in range(longest + 1)])


def _norm(words: Words) -> np.ndarray:
    norms = _norms()
    return norms[np.minimum(words.lengths, len(norms) - 1)]


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The machine's value for each word, without its constant."""
    total = np.zeros(len(words.symbols) + 1)
    for at, number, weight in subsequences(words):
        total[at + 1] += weight * weights[number]
    sums = np.cumsum(total)
    return (sums[words.starts + words.lengths] - sums[words.starts]) / _norm(words)


def strongest(column: pa.Array, weights: np.ndarray, constant: float) -> np.ndarray:
    """The two highest word values of each text; texts with fewer words fall back to the constant."""
    out = np.full((len(column), 2), constant)
    for row, data, offsets in text_slices(column):
        words = read_words(data, offsets)
        if not len(words.texts):
            continue
        values = word_scores(words, weights) + constant
        starts = np.flatnonzero(np.diff(words.texts, prepend=-1))
        own = row + words.texts[starts]
        best = np.maximum.reduceat(values, starts)
        sizes = np.diff(np.append(starts, len(values)))
        is_best = np.flatnonzero(values == np.repeat(best, sizes))
        _, first = np.unique(words.texts[is_best], return_index=True)
        values[is_best[first]] = constant
        out[own, 0] = np.maximum(best, constant)
        out[own, 1] = np.maximum(np.maximum.reduceat(values, starts), constant)
    return out


class Model(NamedTuple):
    weights: np.ndarray  # one per subsequence of four symbols
    constant: float
    slope: np.ndarray  # of the two strongest words and of one
    base: float  # share of toxic texts, the score where nothing was learnt

    def score(self, column: pa.Array) -> np.ndarray:
        if not self.slope.any():
            return np.full(len(column), self.base)
        found = np.column_stack([strongest(column, self.weights, self.constant), np.ones(len(column))])
        return 1 / (1 + np.exp(-np.clip(found @ self.slope, -30, 30)))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The subsequence kernel between each word and each landmark, scaled by their lengths."""
    marks, others = _from_list(landmarks), _from_list(words)
    used = np.unique(np.concatenate([number for _, number, _ in subsequences(marks)]))
    place = np.full(WEIGHTS, len(used))
    place[used] = np.arange(len(used))
    table = np.zeros((len(used) + 1, len(landmarks)))
    for at, number, weight in subsequences(marks):
        np.add.at(table, (place[number], np.searchsorted(marks.starts, at, side="right") - 1), weight)
    table[-1] = 0
    table /= _norm(marks)
    out = np.zeros((len(words), len(landmarks)))
    for at, number, weight in subsequences(others):
        known = place[number] < len(used)
        at, number = at[known], place[number[known]]
        for low in range(0, len(at), 4000):
            part = slice(low, low + 4000)
            np.add.at(out, np.searchsorted(others.starts, at[part], side="right") - 1, weight * table[number[part]])
    return out / _norm(others)[:, None]


def _from_list(words: list[str]) -> Words:
    (_, data, offsets), = text_slices(pa.array([" ".join(words)]))
    found = read_words(data, offsets)
    if len(found.lengths) != len(words):
        raise ValueError("Each entry must be one word of two letters or more")
    return found


def _squared_hinge(parts: list[tuple[np.ndarray, float, float]], rounds: int = 30) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method. Each part
    has rows, whose last column is constant, their label (1 or -1) and the cost of an error."""
    size = parts[0][0].shape[1]
    w = np.zeros(size)
    ridge = np.eye(size)
    ridge[-1, -1] = 1e-6
    active = None
    for _ in range(rounds):
        now = [y * (x @ w) < 1 for x, y, _ in parts]
        if active is not None and all(map(np.array_equal, now, active)):
            break
        active = now
        left, right = ridge.copy(), np.zeros(size)
        for (x, y, cost), inside in zip(parts, active, strict=True):
            rows = x[inside].astype(float)
            left += cost * (rows.T @ rows)
            right += cost * y * rows.sum(axis=0)
        w = np.linalg.solve(left, right)
    return w


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, seed: int = 7) -> Model:
    """Learns from the texts in ``docs`` (``id``, ``text``) that ``labels`` (``id``, ``label``; 1: toxic) knows.

    At most ``SAMPLE_TEXTS`` labels are used, the first by a hash of their ids,
    and of copies only one, known by their longest sentence. Where no word stands
    out, every text scores the share of toxic ones; without labels, 0.
    """
    known = labels.where("label IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)
    sample = saved(
        docs.where("text IS NOT NULL")
        .join(F.broadcast(known), "id")
        .withColumn("sentences", F.split("text", r"[.!?\n]+"))
        .withColumn("longest", F.array_max(F.transform("sentences", lambda s: F.struct(F.length(s), s))))
        .groupBy("longest")
        .agg(F.min_by(F.struct("text", "label"), "id").alias("kept"))
        .select("kept.*")
    )
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    base = toxic / n if n else 0.0
    nothing = Model(np.zeros(WEIGHTS, np.float32), 0.0, np.zeros(3), base)
    if not 0 < toxic < n:
        return nothing

    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    words = saved(
        sample.select("label", word.alias("word"))
        .where(F.length("word") >= 2)
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    )
    share = F.col("toxic") / F.col("n")
    clean = F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    found = F.when(share > 0.8, F.col("toxic") * F.log(share / base) + clean).otherwise(0.0)
    limit = np.log(CERTAINTY * max(words.count(), 1))
    insults = [r.word for r in words.where(found > limit).orderBy(found.desc(), "word").collect()]
    all_plain = words.where("toxic < n").where(~(found > limit))
    common = all_plain.orderBy(F.desc("n"), "word").limit(PLAIN_WORDS // 2)
    others = all_plain.orderBy(F.xxhash64("word"), "word").limit(PLAIN_WORDS // 2)
    plain = sorted({r.word for r in common.union(others).select("word").collect()})
    if not insults or not plain:
        return nothing

    random = np.random.default_rng(seed)
    picked = insults[: LANDMARKS // 2]
    picked += [plain[i] for i in random.permutation(len(plain))[: LANDMARKS - len(picked)]]
    values, vectors = np.linalg.eigh(kernel(picked, picked))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    marks = _from_list(picked)

    def parts(chosen: list[str], label: float, cost: float) -> Iterator[tuple[np.ndarray, float, float]]:
        for i in range(0, len(chosen), 2000):
            found = kernel(chosen[i : i + 2000], picked) @ whiten
            yield np.column_stack([found, np.ones(len(found))]).astype(np.float32), label, cost

    w = _squared_hinge([*parts(insults, 1, max(len(plain) / len(insults), 10)), *parts(plain, -1, 10)])
    weights, alpha = np.zeros(WEIGHTS), whiten @ w[:-1]
    for at, number, weight in subsequences(marks):
        owner = np.searchsorted(marks.starts, at, side="right") - 1
        np.add.at(weights, number, weight * alpha[owner] / _norm(marks)[owner])
    weights, constant = weights.astype(np.float32), float(w[-1])

    def strongest_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = strongest(batch["text"], weights, constant).T
            yield pa.record_batch([pa.array(first), pa.array(second), batch["label"]], ["first", "second", "label"])

    rows = sample.select("text", F.col("label").cast("double")).mapInArrow(strongest_words, "first DOUBLE, second DOUBLE, label DOUBLE")
    first, second, label = np.array(rows.collect()).T
    return Model(weights, constant, _logistic(np.column_stack([first, second, np.ones(n)]), label), base)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and toxicity ``score`` of each text; rows come back one for one, and a null text counts as empty."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array(shipped.value.score(batch["text"]))], ["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return found.mapInArrow(run, f"id {kind}, score DOUBLE").withColumnRenamed("id", id_column)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's ``held_out``, toxicity ``score`` and ``predicted`` label.

    Learns from ``labels`` (``doc_id``, ``toxic``) of a fixed three quarters of all ids.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = labels.where(~held_out).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return score(docs, fit(docs.select(F.col("doc_id").alias("id"), "text"), known)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity_scores(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")))
