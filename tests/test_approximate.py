"""The approximate queries against exact brute-force answers, within the
error they promise."""

from __future__ import annotations

import math

import pytest

from claimlens import queries


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = queries.clean_prescriptions(spark, data_dir)
    values: dict = {}
    for r in facts.select("presc_state", "trx_cnt").collect():
        if r.trx_cnt is not None:
            values.setdefault(r.presc_state, []).append(r.trx_cnt)
    got = {r.presc_state: r for r in queries.approx_claim_count_quantiles_by_state(spark, data_dir).collect()}
    states = {r.presc_state for r in facts.select("presc_state").distinct().collect()}
    assert set(got) == states
    for state, row in got.items():
        vs = sorted(values.get(state, []))
        n = len(vs)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert v is None
                continue
            assert v in vs
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n
