"""Exact rank percentiles against a brute-force sort, on generated rows."""

from __future__ import annotations

import math
import random

from ovenline.functions.stats import rank_percentiles

PERCENTS = {"p0": 0, "p50": 50, "p90": 90, "p99": 99}


def test_rank_percentiles_match_sorting(spark):
    rng = random.Random(3)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 4), ("d", 997), ("e", 3000)):
        for _ in range(n):
            v = round(rng.choice([rng.uniform(-5, 5), rng.uniform(0, 2), 1.5]), 3)
            rows.append((g, v))
    rows += [("e", None), ("f", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in rank_percentiles(df, ["g"], "v", PERCENTS, bin_width=0.5).collect()}
    assert set(got) == {"a", "b", "c", "d", "e"}
    for g in got:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for name, p in PERCENTS.items():
            assert got[g][name] == vals[math.floor(len(vals) * p / 100)], (g, name)
