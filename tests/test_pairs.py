"""Block-wise pair correlations against numpy on every pair."""

import numpy as np

from navlake.operators.pairs import pairwise_correlation


def test_blockwise_pairs_match_direct_correlation(spark):
    rng = np.random.default_rng(5)
    rows = []
    series = {}
    for member in range(1, 9):
        days = sorted(rng.choice(60, size=45, replace=False).tolist())
        values = rng.normal(size=len(days)).tolist()
        if member == 8:
            values = [1.5] * len(days)  # constant: correlation undefined
        series[member] = dict(zip(days, values))
        rows += [("g", member, d, v) for d, v in zip(days, values)]
    rows += [("h", 100, 1, 1.0), ("h", 101, 1, 2.0)]  # too few common days in another group
    obs = spark.createDataFrame(rows, "group_key string, member long, t long, x double")
    got = {(r.member_a, r.member_b): (r.common, r.correlation)
           for r in pairwise_correlation(obs, min_common=20, block_size=2).collect()}
    expected = {}
    for a in range(1, 9):
        for b in range(a + 1, 9):
            common = sorted(set(series[a]) & set(series[b]))
            if len(common) < 20:
                continue
            xa = np.array([series[a][d] for d in common])
            xb = np.array([series[b][d] for d in common])
            corr = None if np.std(xa) == 0 or np.std(xb) == 0 else float(np.corrcoef(xa, xb)[0, 1])
            expected[(a, b)] = (len(common), corr)
    assert set(got) == set(expected)
    for key, (n, corr) in expected.items():
        assert got[key][0] == n
        assert (got[key][1] is None) if corr is None else abs(got[key][1] - corr) < 1e-9
