"""Pairwise statistics between members of a group, computed block by block.

The result of a pairwise statistic has one row per pair, but building it
should not materialise a row per pair *per observation*, as a self-join on
(group, date) would. Members of each group are hashed into blocks of at
most ``block_size``; every pair of blocks is one task, which receives the
two blocks' observations and computes all of its pairs at once with matrix
products over a (dates x members) matrix. A task's input is bounded by
``2 * block_size`` members' observations, however large the group is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.session import ship_package

PAIR_STATS = T.StructType([
    T.StructField("group_key", T.StringType()),
    T.StructField("member_a", T.LongType()),
    T.StructField("member_b", T.LongType()),
    T.StructField("common", T.LongType()),
    T.StructField("correlation", T.DoubleType()),
])


def _pair_correlations(pdf: pd.DataFrame, min_common: int) -> pd.DataFrame:
    key = pdf["group_key"].iloc[0]
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    wide = pdf.pivot_table(index="t", columns="member", values="x", aggfunc="first")
    members = wide.columns.to_numpy()
    block_of = pdf.drop_duplicates("member").set_index("member")["block"].reindex(members).to_numpy()
    x = wide.to_numpy(dtype=float)
    m = ~np.isnan(x)
    x0 = np.where(m, x, 0.0)
    mf = m.astype(float)
    n = mf.T @ mf
    sx = x0.T @ mf              # sum of a's values over days both have
    sxx = (x0 * x0).T @ mf
    sxy = x0.T @ x0
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = sxy - sx * sx.T / n
        va = sxx - sx * sx / n
        vb = va.T
        scale_a = np.maximum(sxx, 1e-300)
        degenerate = (va <= 1e-12 * scale_a) | (vb <= 1e-12 * scale_a.T)
        corr = np.where(degenerate, np.nan, cov / np.sqrt(va * vb))
    ia, ib = np.triu_indices(len(members), k=1) if bi == bj else np.indices((len(members), len(members))).reshape(2, -1)
    a, b = members[ia], members[ib]
    if bi != bj:
        keep = (block_of[ia] == bi) & (block_of[ib] == bj)
        ia, ib, a, b = ia[keep], ib[keep], a[keep], b[keep]
    common = n[ia, ib]
    keep = common >= min_common
    ia, ib, a, b, common = ia[keep], ib[keep], a[keep], b[keep], common[keep]
    lo, hi = np.minimum(a, b), np.maximum(a, b)
    values = corr[ia, ib]
    return pd.DataFrame({"group_key": key, "member_a": lo.astype("int64"), "member_b": hi.astype("int64"),
                         "common": common.astype("int64"),
                         "correlation": pd.Series(values).where(~np.isnan(values), None)})


def pairwise_correlation(obs: DataFrame, min_common: int = 2, block_size: int = 256) -> DataFrame:
    """Pearson correlation of every pair of members of each group over their common observations.

    ``obs`` has ``group_key`` (string), ``member`` (bigint), ``t`` (the
    observation index, such as a date) and ``x`` (a non-null value). Pairs
    with fewer than ``min_common`` common observations are dropped; the
    correlation is NULL when either member is constant over them.
    """
    ship_package(obs.sparkSession)
    sizes = obs.groupBy("group_key").agg(F.count_distinct("member").alias("members"))
    blocks = sizes.select("group_key", F.greatest(F.lit(1), F.ceil(F.col("members") / block_size))
                          .cast("int").alias("nblocks"))
    tagged = (obs.join(blocks, "group_key")
              .withColumn("block", F.pmod(F.xxhash64("member"), F.col("nblocks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("nblocks") - 1)).alias("other")
    fanned = tagged.select("group_key", "member", "t", "x", "block", other)
    fanned = fanned.select("group_key", "member", "t", "x", "block",
                           F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"))
    # a member of block b is sent to the pairs (min(b, k), max(b, k)); its own
    # pair (b, b) is reached once, from k = b
    return (fanned.groupBy("group_key", "bi", "bj")
            .applyInPandas(lambda pdf: _pair_correlations(pdf, min_common), PAIR_STATS))
