"""Significance of market changes against a plain computation."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import NormalDist

from marketlens.plans import jobs


def test_changes_equal_a_plain_test(spark, small_dir):
    rows = jobs.significant_market_changes(spark, small_dir).collect()
    compared = {(r.csid, r.carrier, r.metric): r for r in jobs.market_comparison(spark, small_dir).collect()}
    flags = {(r.csid, r.carrier, r.metric) for r in jobs.market_flags(spark, small_dir).collect() if r.metric}
    rates = {k for k, r in compared.items() if None not in (r.current_rate, r.past_rate) and "speed" not in r.metric}
    assert {(r.csid, r.carrier, r.metric) for r in rows} == rates and len(rows) == len(rates) > 50
    by_set = defaultdict(list)
    for r in rows:
        key = (r.csid, r.carrier, r.metric)
        now, before = (round(float(p) * n / 100) for p, n in ((compared[key].current_rate, r.current_n), (compared[key].past_rate, r.past_n)))
        p = (now + before) / (r.current_n + r.past_n)
        z = (now / r.current_n - before / r.past_n) / math.sqrt(p * (1 - p) * (1 / r.current_n + 1 / r.past_n)) if 0 < p < 1 else 0
        assert math.isclose(r.z, z, abs_tol=1e-9) and r.flagged == (key in flags)
        chance = 2 * NormalDist().cdf(-abs(z))
        assert abs(r.p_value - chance) < 1e-6
        by_set[r.csid].append((chance, r))
    for found in by_set.values():
        ranked, least = sorted(found, key=lambda f: f[0]), 1.0
        for place in range(len(ranked), 0, -1):
            chance, r = ranked[place - 1]
            least = min(least, chance * len(ranked) / place)
            assert abs(r.p_adjusted - least) < 1e-6 and r.significant == (least <= 0.05)
