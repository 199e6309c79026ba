"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over a text's words. The expression behind a tag, such as
``MIT OR (Apache-2.0 WITH LLVM-exception AND BSD-3-Clause)``, is parsed with
the shunting-yard method and evaluated: what the reader must comply with, and
how free that is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import LOWER, PUNCTUATION

# Notice phrases, as lower-case words, and the label of each.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "boost software license": "boost",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "cc0": "public-domain",
    # How the usual notices begin that don't name their licence.
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software": "public-domain",
}
# How freely a text under a label may be used, from 0 to 1; other identifiers count as half free.
FREEDOM = {
    "public-domain": 1.0,
    "mit": 0.9,
    "apache": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "boost": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6,
    "epl": 0.6,
    "gpl": 0.4,
    "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5
# Beginnings of licence identifiers and the label that each stands for.
IDENTIFIERS = {
    "cc-by": "cc-by",
    "cc0": "public-domain",
    "mit": "mit",
    "apache": "apache",
    "bsd": "bsd",
    "mpl": "mpl",
    "epl": "epl",
    "isc": "isc",
    "bsl": "boost",
    "gpl": "gpl",
    "lgpl": "gpl",
    "agpl": "gpl",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKEN = re.compile(r"\(|\)|[a-z0-9.+:-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z and turns whatever separates words into a space.
_WORD_BYTES = bytes(32 if PUNCTUATION[b] else int(LOWER[b]) for b in range(256))


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of a licence expression, or None where it isn't one.

    ``and`` binds both sides, so the least free counts; ``or`` leaves the choice,
    so the freest does; an exception after ``with`` changes neither.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (min if operator == "and" else max)(left[1], right[1])))

    operand = True  # what may come next: an identifier or "(", else an operator or ")"
    for token in TOKEN.findall(expression.lower()):
        if token in PRECEDENCE or token == ")":
            if operand:
                break
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE.get(token, 0):
                apply()
            if token != ")":
                waiting.append(token)
                operand = True
            elif waiting:
                waiting.pop()
            else:
                break
        elif not operand:
            break  # text after the expression
        elif token == "(":
            waiting.append(token)
        else:
            label = next((v for k, v in IDENTIFIERS.items() if token.startswith(k)), token)
            values.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
            operand = False
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


class Scanner:
    """Finds notices in one text after the other."""

    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase, label in {**PHRASES, **MORE_PHRASES, TAG: None}.items():
            self.automaton.add_word(f" {phrase} ", (phrase, label))
        self.automaton.make_automaton()

    def scan(self, text: str) -> tuple:
        """Number of words; (first word, phrase) of each notice; labels; freedom."""
        data = text.encode("utf-8", "surrogatepass")
        words = data.translate(_WORD_BYTES).split(b" ")
        words = [w for w in words if w]
        joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
        places, labels, freedom, tagged = [], set(), [], False
        word, at = 0, 0
        for end, (phrase, label) in self.automaton.iter(joined):
            start = end - len(phrase) - 1
            if start >= at:
                word += joined.count(" ", at, start)
                at = start
            else:
                word -= joined.count(" ", start, at)
                at = start
            if label is None:
                tagged = True
                continue
            places.append((word, phrase))
            labels.add(label)
            freedom.append(FREEDOM[label])
        if tagged:
            for line in TAG_LINE.findall(data.lower()):
                if found := evaluate(line.decode("utf-8", "replace")):
                    labels |= found[0]
                    freedom.append(found[1])
        return len(words), places, sorted(labels), min(freedom, default=None)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licence notices of each document.

    Returns the id, ``n_words``, ``notices`` (word number and phrase, in order of
    the text), ``labels`` (distinct, sorted; also those of tagged expressions)
    and ``freedom`` (the least free notice, from 0 to 1; null without one). A
    null text counts as empty. Rows come back one for one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        notice = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string())]))
        kinds = (pa.int64(), notice, pa.list_(pa.string()), pa.float64())
        for batch in batches:
            found = [scanner.scan(text.as_py() or "") for text in batch["text"]]
            columns = [[f[i] for f in found] for i in range(4)]
            columns[1] = [[{"word": w, "phrase": p} for w, p in places] for places in columns[1]]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch["id"], *arrays], ["id", "n_words", "notices", "labels", "freedom"])

    kind = docs.schema[id_column].dataType.simpleString()
    out = f"id {kind}, n_words LONG, notices ARRAY<STRUCT<word: LONG, phrase: STRING>>, labels ARRAY<STRING>, freedom DOUBLE"
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return found.mapInArrow(run, out).withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: notices of the three main phrases, all labels, and how free its use is.

    A document without any notice scores as half free."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    main = F.filter("notices", lambda n: n["phrase"].isin(*PHRASES))
    labels = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    return found.withColumn("main", main).select(
        "doc_id",
        "n_words",
        F.size("main").cast("long").alias("n_base"),
        F.array_min("main.word").alias("first_word"),
        F.array_max("main.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("main.phrase", lambda p: labels[p]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.coalesce("freedom", F.lit(UNKNOWN_FREEDOM)).alias("score"),
    )
