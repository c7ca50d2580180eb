"""Learned groupings: held-out style checks and a brute-force nearest-centre check."""

import numpy as np
from pyspark.sql import functions as F

from navlake.plans import modeling as M
from navlake.sources.tables import read_table


def test_category_prediction_quality_and_case_invariance(spark, data_dir):
    meta = read_table(spark, f"{data_dir}/sf0.01", "scheme_metadata")
    labels = {r.scheme_code: r.label for r in M.category_labels(meta).collect()}
    pred = {r.scheme_code: r.predicted_category for r in M.predict_categories(meta).collect()}
    assert set(pred) == {r.scheme_code for r in meta.select("scheme_code").distinct().collect()}
    assert set(pred.values()) <= set(labels.values())
    hits = sum(pred[c] == label for c, label in labels.items())
    assert hits >= 0.9 * len(labels)
    shouted = meta.withColumn("scheme_name", F.concat(F.lit("  "), F.upper("scheme_name"), F.lit(" ")))
    docs = {r.scheme_code: r.text for r in M.scheme_documents(shouted).collect()}
    assert docs == {r.scheme_code: r.text for r in M.scheme_documents(meta).collect()}


def test_every_scheme_sits_in_its_nearest_cluster(spark, data_dir):
    from navlake.operators.resolve import resolve_nav
    feats = M.return_features(resolve_nav(read_table(spark, f"{data_dir}/sf0.01", "nav_history")))
    out = M.cluster_schemes(feats, k=3).toPandas()
    x = np.stack(out["features"].map(lambda v: v.toArray()).to_numpy())
    centres = np.stack([x[out["cluster"] == c].mean(axis=0) for c in sorted(out["cluster"].unique())])
    ids = sorted(out["cluster"].unique())
    nearest = np.array([ids[i] for i in np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)])
    assert (nearest == out["cluster"].to_numpy()).mean() >= 0.95
    assert out["scheme_code"].is_unique
