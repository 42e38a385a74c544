"""Approximate summaries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from shelfstat.plans import profiles as P
from shelfstat.plans.reports import operating_revenue_totals
from shelfstat.plans.tables import loaded
from shelfstat.sources.inputs import Inputs


def test_distinct_ids_within_five_percent(spark, sf001):
    raw = Inputs(spark, sf001)["libraries"]
    est = {r[0]: r[1] for r in P.approx_distinct_library_ids_per_state(raw).collect()}
    exact = {r[0]: r[1] for r in raw.groupBy("state_code").agg(F.count_distinct("library_id")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k


def test_quantiles_within_rank_error(spark, odd_dir):
    t = loaded(spark, odd_dir)
    got = {r.state_code: r for r in P.approx_operating_revenue_quantiles_by_state(t).collect()}
    totals = {}
    for r in operating_revenue_totals(t).join(t.states.select("state_code"), "state_code", "left_semi").collect():
        totals.setdefault(r.state_code, []).append(r.total_operating_revenue)
    assert got.keys() == totals.keys()
    for state, values in totals.items():
        values.sort()
        n = len(values)
        assert got[state].libraries == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[state], col)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n), (state, col)
