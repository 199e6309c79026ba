"""Benchmark passages that leaked into training documents.

Spaced seeds are masks over a window of words: only the words under the mask
count, so a changed word between them does no harm. The seeds of the benchmark
and of the documents are joined by hash; around each hit the two texts are
compared word by word to see how far they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import PUNCTUATION, mix, text_slices, word_hashes
from claimlens.llm.storage import saved

# Any ten words with at most two changed ones agree under one of these masks at some place.
WINDOW, CHANGED = 10, 2
MASKS = ((0, 1, 2, 3, 5), (0, 1, 5, 7, 8), (0, 2, 3, 6, 7))
# Passages of fewer words turn up anywhere by chance, so they leak only as a whole text of their own.
# Those shorter than the window must agree in every word.
SHORTEST = 5
# Words of passages and texts compared at once.
WORDS_AT_ONCE = 4_000_000
# Benchmark characters that are searched for in one pass over the documents.
PASS_CHARS = 20_000_000


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    n = max(len(words) - mask[-1], 0)
    out = np.full(n, mask[-1] * 64 + len(mask), dtype=np.uint64)
    for k in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(out)


class Passages:
    """The benchmark passages of one pass, ready to be searched for."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words = [], []
        self.short: dict[bytes, list[int]] = {}  # by their word hashes
        column = pa.array(texts, pa.string())
        for row, data, offsets in text_slices(column):
            words, _, _, bounds = word_hashes(data, offsets, PUNCTUATION)
            for i in range(len(offsets) - 1):
                passage = words[bounds[i] : bounds[i + 1]]
                if len(passage) >= SHORTEST:
                    self.ids.append(ids[row + i])
                    self.words.append(passage)
                elif len(passage):
                    self.short.setdefault(passage.tobytes(), []).append(ids[row + i])
        seeds: dict[tuple[int, ...], list[tuple[np.ndarray, int]]] = {}
        for item, words in enumerate(self.words):
            for mask in MASKS if len(words) >= WINDOW else (tuple(range(len(words))),):
                seeds.setdefault(mask, []).append((_seeds(words, mask), item))
        self.tables = []
        for mask, found in seeds.items():
            values = np.concatenate([s for s, _ in found])
            items = np.repeat([item for _, item in found], [len(s) for s, _ in found])
            places = np.concatenate([np.arange(len(s)) for s, _ in found])
            order = np.argsort(values, kind="stable")
            bits = max(16, int(len(values)).bit_length() + 4)
            marked = np.zeros(1 << bits, bool)  # a cheap first look at the lowest bits
            marked[values & np.uint64(len(marked) - 1)] = True
            self.tables.append((mask, values[order], items[order], places[order], marked))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """(passage, shift) of each seed that the words share with a passage; the passage's first word stands at the shift."""
        # Both numbers in one, which sorts much faster; a passage may begin that many words before the first.
        before = max(map(len, self.words), default=0)
        span = len(words) + before + 1
        out = []
        for mask, values, items, places, marked in self.tables:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(marked[seeds & np.uint64(len(marked) - 1)])
            low, high = np.searchsorted(values, seeds[at]), np.searchsorted(values, seeds[at], side="right")
            ends = np.cumsum(high - low)
            start = 0
            while start < len(at):  # repetitive texts meet repetitive passages at very many places
                end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + WORDS_AT_ONCE, side="right")))
                n = (high - low)[start:end]
                entry = np.repeat(low[start:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
                out.append(np.unique(items[entry] * span + np.repeat(at[start:end], n) - places[entry] + before))
                start = end
        found = np.unique(np.concatenate(out)) if out else np.zeros(0, np.int64)
        return np.column_stack([found // span, found % span - before])

    def overlaps(self, item: int, shifts: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where a passage laid over the words at each of ``shifts`` agrees with a text, the
        best place in each text: its number, first word, number of words and of equal words."""
        passage = self.words[item]
        length, window = len(passage), min(WINDOW, len(passage))
        least = window - (CHANGED if window == WINDOW else 0)
        # A passage may begin before a text does or end after it, so it can lie over several.
        first = np.maximum(np.searchsorted(bounds, shifts, side="right") - 1, 0)
        last = np.minimum(np.searchsorted(bounds, shifts + length), len(bounds) - 1)
        n = last - first
        text = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        shifts = np.repeat(shifts, n)
        out, place, starts = [], np.arange(length), np.arange(length - window + 1)
        step = max(1, WORDS_AT_ONCE // length)
        for part in (slice(i, i + step) for i in range(0, len(shifts), step)):
            shift, low, high = shifts[part, None], bounds[text[part], None], bounds[text[part] + 1, None]
            equal = np.zeros((len(shift), length + 1), np.int32)
            at = shift + place
            np.cumsum((words[np.clip(at, 0, len(words) - 1)] == passage) & (at >= low) & (at < high), axis=1, out=equal[:, 1:])
            agree = equal[:, window:] - equal[:, :-window] >= least
            agree &= (shift + starts >= low) & (shift + starts + window <= high)
            row = np.flatnonzero(agree.any(axis=1))
            begin = agree[row].argmax(axis=1)
            end = length - agree[row, ::-1].argmax(axis=1)
            columns = text[part][row], (shift - low)[row, 0] + begin, end - begin, equal[row, end] - equal[row, begin]
            out.append(np.column_stack(columns))
        found = np.concatenate(out) if out else np.zeros((0, 4), np.int64)
        found = found[np.lexsort((found[:, 1], -found[:, 3], found[:, 0]))]
        return found[np.diff(found[:, 0], prepend=-1) > 0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a passage of ``benchmark`` (``item_id``, ``text``), whole or in part.

    Returns one row per document and passage: ``first_word``, ``n_words`` and
    ``n_equal`` of the best overlap, at least ten words of which any window of
    ten at its ends has at most two changed ones. Letter case (A-Z) and
    punctuation don't count. A passage of fewer than five words is found only where
    a document consists of it. Null and empty texts match nothing, nor do rows without
    an id; rows that repeat an id count as one document. The benchmark is searched for
    in passes of bounded size, one after the other, so it may be as large as it likes.
    """
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(chars // PASS_CHARS) + 1
    found = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    out = None
    for number in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).distinct().collect()
        passages = Passages([r.item_id for r in rows], [r.text for r in rows])
        part = found.mapInArrow(_search(passages), "id LONG, item_id LONG, first_word LONG, n_words LONG, n_equal LONG")
        part = part if passes == 1 else saved(part)  # so that only one pass is held at a time
        out = part if out is None else out.union(part)
    best = F.max_by(F.struct("first_word", "n_words", "n_equal"), F.struct("n_equal", -F.col("first_word"))).alias("best")
    return out.groupBy(F.col("id").alias(id_column), "item_id").agg(best).select(id_column, "item_id", "best.*")


def _search(passages: Passages):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = np.asarray(batch["id"]), [np.zeros((0, 5), np.int64)]
            for row, data, offsets in text_slices(batch["text"]):
                words, _, _, bounds = word_hashes(data, offsets, PUNCTUATION)
                hits = passages.hits(words)
                for shifts in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1):
                    if len(shifts):
                        item = int(shifts[0, 0])
                        text, *found = passages.overlaps(item, shifts[:, 1], words, bounds).T
                        rows.append(np.column_stack([ids[row + text], np.full(len(text), passages.ids[item]), *found]))
                sizes = np.diff(bounds)
                for text in np.flatnonzero((sizes > 0) & (sizes < SHORTEST)) if passages.short else ():
                    for item in passages.short.get(words[bounds[text] : bounds[text + 1]].tobytes(), ()):
                        rows.append(np.array([[ids[row + text], item, 0, sizes[text], sizes[text]]]))
            columns = np.unique(np.concatenate(rows), axis=0).T
            yield pa.record_batch([pa.array(c) for c in columns], ["id", "item_id", "first_word", "n_words", "n_equal"])

    return search


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and how much of it."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
