"""Learned groupings: category prediction from names, and risk/return clusters.

Both run on Spark ML, so training and scoring are distributed JVM stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit, lookback_cutoff
from navlake.functions.text import squash_spaces
from navlake.operators import series as S
from navlake.operators.resolve import resolve_nav
from navlake.plans import REPORT_DATE
from navlake.session import fresh_folder
from navlake.sources.tables import read_table


def scheme_documents(metadata: DataFrame) -> DataFrame:
    """One text per scheme from its names and fund houses, lower-cased and space-normalised.

    Case and surrounding or repeated white space never change the text.
    """
    rows = metadata.select("scheme_code", F.concat_ws(" | ", _norm("fund_house"), _norm("scheme_name")).alias("t"))
    return (rows.groupBy("scheme_code")
            .agg(F.concat_ws(" || ", F.array_sort(F.collect_set("t"))).alias("text")))


def _norm(c: str):
    return F.lower(squash_spaces(F.coalesce(F.col(c), F.lit(""))))


def category_labels(metadata: DataFrame) -> DataFrame:
    """The label of a scheme: the greatest non-null category among its metadata rows."""
    return (metadata.where(F.col("scheme_category").isNotNull())
            .groupBy("scheme_code").agg(F.max("scheme_category").alias("label")))


def category_model(num_features: int = 1 << 16, smoothing: float = 0.1) -> Pipeline:
    """Words and word pairs of the text, hashed to counts, into multinomial naive Bayes.

    Naive Bayes trains in one aggregation pass over the labelled schemes,
    so training cost grows linearly with them and needs no iterations.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
        StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep"),
        NaiveBayes(featuresCol="features", labelCol="y", smoothing=smoothing, modelType="multinomial"),
    ])


def predict_categories(metadata: DataFrame) -> DataFrame:
    """Train on labelled schemes and predict a category for every scheme in ``metadata``."""
    docs = scheme_documents(metadata)
    labelled = docs.join(category_labels(metadata), "scheme_code")
    model = category_model().fit(labelled)
    indexer = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    scored = to_label.transform(model.transform(docs.withColumn("label", F.lit(None).cast("string"))))
    return scored.select("scheme_code", "predicted_category")


def predict_scheme_category(spark: SparkSession, root: str) -> DataFrame:
    """A predicted category for every scheme, learned from names and fund houses."""
    return predict_categories(read_table(spark, root, "scheme_metadata"))


def return_features(resolved: DataFrame, as_of=REPORT_DATE, days: int = 1095) -> DataFrame:
    """Risk and return features per scheme over the trailing ``days``.

    Mean and annualised volatility of simple daily returns, total return
    and maximum drawdown over the window; schemes with fewer than two
    returns are left out.
    """
    start, end = lookback_cutoff(as_of, days), date_lit(as_of)
    inside = resolved.where((F.col("nav_date") >= start) & (F.col("nav_date") <= end))
    w = S.by_scheme()
    r = inside.select("scheme_code", "nav_date", "nav", F.lag("nav").over(w).alias("prev"))
    ret = F.when(F.col("prev") > 0, F.col("nav") / F.col("prev") - 1)
    stats = r.groupBy("scheme_code").agg(
        F.count(ret).alias("returns"), F.avg(ret).alias("mean_daily_return"),
        (F.stddev_samp(ret) * F.sqrt(F.lit(252.0))).alias("annualized_volatility"),
        F.min_by("nav", "nav_date").alias("first_nav"), F.max_by("nav", "nav_date").alias("last_nav"))
    dd = S.drawdowns(inside).select("scheme_code", F.coalesce("max_drawdown", F.lit(0.0)).alias("max_drawdown"))
    feats = stats.join(dd, "scheme_code").where((F.col("returns") >= 2) & (F.col("first_nav") > 0))
    return feats.select("scheme_code", "mean_daily_return", "annualized_volatility",
                        (F.col("last_nav") / F.col("first_nav") - 1).alias("total_return"), "max_drawdown")


FEATURES = ["mean_daily_return", "annualized_volatility", "total_return", "max_drawdown"]


def cluster_schemes(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means on standardised features; adds ``cluster`` and the distance to its centre."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipe.fit(features)
    return model.transform(features).select("scheme_code", F.col("cluster").cast("int"), *FEATURES, "features")


def scheme_return_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Clusters of schemes with similar risk and return over the last three years.

    The features, one row per scheme, are stored first, as scaling, clustering
    and the result each read them.
    """
    folder = fresh_folder(spark, "return-features")
    return_features(resolve_nav(read_table(spark, root, "nav_history"))).write.parquet(folder)
    return cluster_schemes(spark.read.parquet(folder), k).drop("features")
