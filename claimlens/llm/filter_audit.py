"""What each of several document filters removes, in every order they can run.

A document's outcome in any order follows from the set of filters it fails, so the
corpus shrinks to one count per set. The orders are paths through the lattice of
filter subsets: an edge is one filter running after a given set of others, and its
removals are the documents that fail it and none of that set. Counting the paths
that reach an edge's start and those that leave its end gives the number of orders
that use the edge, which weights its removals for the filter's Shapley value. The
steps of each single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

AUDIT_SCHEMA = (
    "part STRING, filter_order STRING, step INT, kept LONG, removed LONG, redundant LONG, unique_fails LONG, "
    "good_lost LONG, toxic_lost LONG, shapley LONG"
)
COUNTS = ["documents", "good", "toxic"]


def path_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each subset of ``n`` filters (as bits): the orders of its members that
    reach it from no filter, and those of the rest that lead on to all of them."""
    forward, backward = np.zeros(1 << n, np.int64), np.zeros(1 << n, np.int64)
    forward[0] = backward[-1] = 1
    for state in range(1, 1 << n):
        forward[state] = sum(forward[state ^ 1 << f] for f in range(n) if state >> f & 1)
    for state in range((1 << n) - 2, -1, -1):
        backward[state] = sum(backward[state | 1 << f] for f in range(n) if not state >> f & 1)
    return forward, backward


def audit_orders(counts: np.ndarray, names: Sequence[str]) -> list[tuple]:
    """One row per order and step: order, step, kept, removed, redundant, unique
    fails, good lost, toxic lost, Shapley value.

    ``counts[fails]`` holds how many documents fail exactly the filters ``fails``
    (as bits, in the order of ``names``), how many of them are good and how many toxic."""
    n = len(names)
    fails = np.arange(1 << n)
    edges = {
        (state, f): counts[(fails & state == 0) & (fails >> f & 1 == 1)].sum(axis=0)
        for state in range(1 << n)
        for f in range(n)
        if not state >> f & 1
    }
    forward, backward = path_counts(n)
    shapley = [sum(int(forward[s] * backward[s | 1 << f] * e[0]) for (s, g), e in edges.items() if g == f) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        state, kept = 0, int(counts[:, 0].sum())
        for step, f in enumerate(order, start=1):
            removed, good, toxic = map(int, edges[state, f])
            kept -= removed
            redundant = int(edges[0, f][0]) - removed
            unique = int(counts[1 << f, 0])
            rows.append(("".join(names[g] for g in order), step, kept, removed, redundant, unique, good, toxic, shapley[f]))
            state |= 1 << f
    return rows


def fail_bits(conditions: Mapping[str, Column]) -> Column:
    """The filters that a row fails as bits, the first one lowest; a null condition doesn't fail it."""
    bits = F.lit(0)
    for i, failed in enumerate(conditions.values()):
        bits = bits + F.when(failed, F.lit(1 << i)).otherwise(F.lit(0))
    return bits


def without_copies(marked: DataFrame, text: str, row_id: str, copy_bit: int, group: Sequence[str]) -> DataFrame:
    """Counts rows per ``group`` columns, after adding ``copy_bit`` to ``fails`` for
    each row whose ``text`` (or digest of it) a row with a smaller id has too.

    ``fails`` is among the group columns. Copies are added up where they lie, so a
    text with very many of them costs no more than any other; only one row per text
    and combination of group columns is left to compare. Of repeated rows with one
    id all but one count as copies, and rows without an id come after all others."""
    combined = marked.groupBy(text, *group).agg(F.count("*").alias("n"), F.min(row_id).alias("first"))
    number = F.row_number().over(Window.partitionBy(text).orderBy(F.col("first").asc_nulls_last(), *group))
    combined = combined.withColumn("originals", F.when(number == 1, 1).otherwise(0).cast("long"))
    fails, originals = F.col("fails"), F.col("originals")
    outcomes = [(fails, originals), (fails + copy_bit, F.col("n") - originals)]
    outcomes = F.array(*(F.struct(f.alias("fails"), n.alias("n")) for f, n in outcomes))
    split = combined.select(*(c for c in group if c != "fails"), F.inline(outcomes))
    return split.where("n > 0").groupBy(*group).agg(F.sum("n").alias("n"))


def audit_filters(counted: DataFrame, names: Sequence[str]) -> DataFrame:
    """Audits the filters ``names`` in every order, part by part.

    ``counted`` has ``part``, ``fails`` (bits, see ``fail_bits``), ``good``, ``toxic``
    (booleans) and ``n`` documents. All orders of all steps come back, zeros
    included; an empty table gives no part and so no row."""
    n = F.col("n")
    sums = counted.groupBy("part", "fails").agg(
        F.sum(n).alias("documents"),
        F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"),
    )

    def run(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(names), len(COUNTS)), np.int64)
        counts[part["fails"]] = part[COUNTS]
        rows = [(part["part"].iloc[0], *row) for row in audit_orders(counts, names)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])

    return sums.groupBy("part").applyInPandas(run, AUDIT_SCHEMA)


FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_conditions(text: Column) -> dict[str, Column]:
    """Failure conditions of the four filters that look at one text alone: few
    words, repetitive words, many capitals, and symbols of markup or code."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words = F.size(words)
    return {
        "A": n_words < FEWEST_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < n_words * LEAST_DISTINCT_PERCENT,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * MOST_CAPITALS_PERCENT,
        "D": text.rlike(SYMBOLS),
    }


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, how five usual filters interact: the four of ``text_conditions``
    and E, copies of another document. Good and toxic documents are those labelled so."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    conditions = text_conditions(text)
    marked = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        fail_bits(conditions).alias("fails"),
        F.sha2(text, 256).alias("digest"),
    )
    marked = marked.join(labels, "doc_id", "left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}
    )
    counted = without_copies(marked, "digest", "doc_id", 1 << len(conditions), ["part", "fails", "good", "toxic"])
    return audit_filters(counted, [*conditions, "E"])
