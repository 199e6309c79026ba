"""Properties that hold for any input: ranking is monotone in k, results do
not depend on how the input is partitioned, imputation leaves present values
alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens import tables
from claimlens.functions import decimal_or_null
from claimlens.plans import cleaning


def _bag(df):
    """Rows as a sorted list; doubles to 12 significant digits, since sums
    taken in another order may differ in the last bits."""
    rows = [tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda row: [(v is None, str(v)) for v in row])


def test_imputation_leaves_present_values_alone(spark, odd):
    raw = tables.presc_raw(spark, odd).where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull())
    present = raw.where(F.col("total_claim_count").isNotNull())
    numeric = cleaning.clean_prescriptions(raw).select(F.col("trx_cnt").alias("v"))
    text = cleaning.clean_prescriptions(raw, mode=cleaning.TEXT).select(F.col("trx_cnt").alias("v"))
    # Every present raw count appears unchanged (text) or as its reading
    # (numeric), as often as in the input; imputation only adds values.
    assert present.select(F.col("total_claim_count").alias("v")).exceptAll(text).count() == 0
    readable = present.select(decimal_or_null("total_claim_count").alias("v")).where(F.col("v").isNotNull())
    assert readable.exceptAll(numeric).count() == 0
    missing = raw.where(F.col("total_claim_count").isNull()).count()
    assert text.count() - present.count() == missing
