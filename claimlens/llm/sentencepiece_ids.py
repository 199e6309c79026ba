"""Token ids of whole texts by a SentencePiece model, and back.

Pieces of the model never run from a word into the white space after it, so
each run of spaces with the word that follows can be segmented by itself. Texts
repeat most of their words: every task makes a table of the distinct ones,
segments each once and joins the ids back by the position of the words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import mix, span_hashes, text_slices, word_spans

MODEL = "piece_bpe_32k.model"
MARKER = "▁"

# A task segments the distinct words of about so many bytes of text at once; one longer text makes a batch of its own.
TABLE_BYTES = 8_000_000

_SPACE = np.arange(256) == 32
_AS_IS = np.arange(256, dtype=np.uint8)


class WordTable:
    """Segments texts by their distinct words, each taken with the spaces before it."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("The model has pieces that run across white space; its words can't be segmented alone")
        self.before = self.processor.encode("a")
        self.space = self.processor.encode("a ")[len(self.before) :]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[int, str]]:
        """Ids of all texts with an end id after each, the bounds of each text's ids, and the
        decoded text of those texts that don't decode to themselves."""
        number, words, spaces, bounds = _distinct_words(data, offsets)
        # The library puts a space before each text by itself.
        ids = self.processor.encode([" " * (n - 1) + word for n, word in zip(spaces, words, strict=True)], num_threads=1)
        ids = [i or self.space for i in ids]  # one space that ends a text
        parts = self.processor.decode([self.before + i for i in ids], num_threads=1) if ids else []
        changed = [part != "a" + " " * n + word for part, n, word in zip(parts, spaces, words, strict=True)]
        decoded = {}
        if any(changed):
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
            for i in np.unique(text[np.array(changed)[number]]).tolist():
                decoded[i] = "".join([parts[k][1:] for k in number[bounds[i] : bounds[i + 1]]])[1:]

        ids.append([self.processor.eos_id()])
        sizes = np.array([len(i) for i in ids])
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        number = np.insert(number, bounds[1:], len(ids) - 1)
        bounds = bounds + np.arange(len(bounds))
        n = sizes[number]
        ends = np.concatenate([[0], np.cumsum(n)])
        place = np.repeat((np.cumsum(sizes) - sizes)[number] - ends[:-1], n) + np.arange(ends[-1])
        return flat[place], ends[bounds], decoded


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[str], list[int], np.ndarray]:
    """For each word of the texts its number in the table; the table's words and the spaces before
    them; the bounds of each text's words. Spaces that end a text count as a word without letters."""
    start, end = word_spans(data, offsets, _SPACE)
    filled = offsets[1:][np.diff(offsets) > 0]
    trailing = filled[data[filled - 1] == 32]
    at = np.searchsorted(end, trailing, side="right")
    start, end = np.insert(start, at, trailing), np.insert(end, at, trailing)
    bounds = np.searchsorted(end, offsets, side="right")
    first = np.zeros(len(end), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    before = np.where(first, 0, np.concatenate([[0], end[:-1]]))
    before[first] = offsets[:-1][np.diff(bounds) > 0]
    spaces = start - before + first
    keys = span_hashes(data, start, end, _AS_IS) + mix(spaces.astype(np.uint64))
    _, chosen, number = np.unique(keys, return_index=True, return_inverse=True)
    text = data.tobytes()
    words = [text[a:b].decode() for a, b in zip(start[chosen].tolist(), end[chosen].tolist(), strict=True)]
    return number, words, spaces[chosen].tolist(), bounds


def encode(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``ids``, an end id last, and ``decoded``, the text that those ids stand for.

    ``model`` is the path of a SentencePiece model file on the machine that
    starts the job. A null text counts as empty and has the end id alone. Rows
    come back one for one, repeated ones and ones without an id included.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())  # the file, well under a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shipped.value)
        for batch in batches:
            texts = pc.replace_substring(batch["text"].fill_null(""), MARKER, " ")  # the model can't tell them apart
            for row, data, offsets in text_slices(texts, TABLE_BYTES):
                ids, bounds, changed = table.encode(data, offsets)
                decoded = texts.slice(row, len(offsets) - 1)
                if changed:
                    decoded = pa.array([changed.get(i, text.as_py()) for i, text in enumerate(decoded)], pa.string())
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))
                yield pa.record_batch([batch["id"].slice(row, len(offsets) - 1), lists, decoded], ["id", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return found.mapInArrow(run, f"id {kind}, ids ARRAY<INT>, decoded STRING").withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to.

    The model is taken from the folder that ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Replaces ``ids`` and ``decoded`` by the number of ids and a digest of each."""
    return encoded.select(
        *(c for c in encoded.columns if c not in ("ids", "decoded")),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
