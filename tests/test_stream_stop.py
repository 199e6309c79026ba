"""A stream stopped while it runs resumes from its checkpoint without losing
or repeating rows."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

from claimlens import tables
from claimlens.streaming import facts


def test_landing_survives_a_stop_mid_run(spark, sf001):
    base = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    arrivals, landed, ckpt = str(base / "arrivals"), str(base / "landed"), str(base / "ckpt")
    raw = tables.presc_raw(spark, sf001)
    raw.repartition(6).write.parquet(arrivals)
    # One file per micro-batch and a slow trigger: the query is stopped after
    # its first batch, with files still waiting.
    query = facts.start_landing(facts.fact_line_stream(spark, arrivals, max_files_per_trigger=1), landed, ckpt, available_now=False)
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    partial = spark.read.parquet(landed).count()
    assert 0 < partial < raw.count()
    resumed = facts.start_landing(facts.fact_line_stream(spark, arrivals), landed, ckpt)
    resumed.awaitTermination()
    got = spark.read.parquet(landed).select(*tables.PRESC_COLUMNS)
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0
