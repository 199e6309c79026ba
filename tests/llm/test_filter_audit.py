"""The filter audit against filters that really run one after the other.

All texts are made up for these tests."""

import math
import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from claimlens.llm.filter_audit import audit_filters, fail_bits, path_counts, text_conditions, without_copies


def run_filters(rows, names):
    """(part, order, step) -> counts, by applying every order; rows are (part, failed filters, good, toxic)."""
    out = {}
    for part in {r[0] for r in rows}:
        here, total = [r for r in rows if r[0] == part], dict.fromkeys(names, 0)
        for order in permutations(names):
            left = here
            for step, name in enumerate(order, start=1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                total[name] += len(removed)
                failing = [r for r in here if name in r[1]]
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(r[1] == {name} for r in here),
                    sum(r[2] for r in removed), sum(r[3] for r in removed),
                ]
        for (key, order, step), row in out.items():
            if key == part:
                row.append(total[order[step - 1]])
    return out


def audited(marked, names):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(marked, names).collect()}


def test_audit_equals_running_every_order(spark):
    rnd, names = random.Random(3), "KLMN"
    rows = [
        (rnd.choice(["de", "en", ""]), {n for n in names if rnd.random() < 0.4}, rnd.random() < 0.5, rnd.random() < 0.2)
        for _ in range(300)
    ]
    marked = [(p, sum(1 << names.index(n) for n in failed), good, toxic, 1) for p, failed, good, toxic in rows]
    marked = spark.createDataFrame(marked, "part STRING, fails INT, good BOOLEAN, toxic BOOLEAN, n LONG")
    assert audited(marked, names) == run_filters(rows, names)
    assert audited(marked.limit(0), names) == {}


def test_every_order_is_one_path():
    forward, backward = path_counts(5)
    for size in range(6):
        assert sum(int(f * b) for s, (f, b) in enumerate(zip(forward, backward)) if s.bit_count() == size) == math.factorial(5)


def test_copies_fail_but_the_first_of_them(spark):
    rows = [(3, "x", "en"), (1, "x", "de"), (2, "x", "en"), (None, "x", "en"), (5, "y", "en"), (None, "z", "en"), (None, "z", "en"), (4, "w", "en"), (4, "w", "en")]
    marked = spark.createDataFrame(rows, "doc_id LONG, text STRING, part STRING").withColumn("fails", F.lit(1))
    found = {(r.part, r.fails): r.n for r in without_copies(marked, "text", "doc_id", 2, ["part", "fails"]).collect()}
    # First ones: 1, 5, one row without id and one of the repeated rows.
    assert found == {("de", 1): 1, ("en", 1): 3, ("en", 3): 5}


def test_text_conditions(spark):
    texts = ["", "  ", "a " * 100, " ".join(map(str, range(100))), "ABC def", "É" * 9 + "A", "É" * 10 + "A", "a#", "x\ty\nz\x0bz\x1fz", "Ab " * 70_000, None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i LONG, text STRING")
    for row in frame.select("text", fail_bits(text_conditions(F.coalesce("text", F.lit("")))).alias("fails")).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)),
        ]
        assert [bool(row.fails >> i & 1) for i in range(4)] == expected, text[:20]
