"""Learning from the metrics table: a performance-score model and page profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FEATURES = (
    "first_contentful_paint", "largest_contentful_paint", "speed_index", "total_blocking_time", "cumulative_layout_shift",
)
PROFILE_MEASURES = ("performance", "lcp", "tbt", "cls")
PROFILE_NAMES = ("fast", "moderate", "slow", "critical")


def holdout_flag(url: F.Column, percent: int = 20) -> F.Column:
    """Fixed split by page: a URL is held out when its hash falls in the first ``percent``."""
    return F.pmod(F.xxhash64(url), F.lit(100)) < F.lit(percent)


def performance_score_model(metrics: DataFrame, seed: int = 7) -> DataFrame:
    """Predict performance_score from paint, blocking, layout-shift measures and device.

    Gradient-boosted trees are trained on about 80% of pages and evaluated on the rest; every
    row of a page is on one side.  Returns one row per held-out row with the prediction,
    clipped to [0, 1].
    """
    rows = metrics.dropna(subset=["performance_score", *MODEL_FEATURES]).withColumn(
        "is_mobile", (F.col("mode") == "mobile").cast("double")
    ).withColumn("_held", holdout_flag(F.col("target_url")))
    assembler = VectorAssembler(inputCols=[*MODEL_FEATURES, "is_mobile"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="performance_score", maxDepth=5, maxIter=60, stepSize=0.1, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(rows.filter(~F.col("_held")))
    scored = model.transform(rows.filter(F.col("_held")))
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return scored.select("scan_id", "position", "run_iteration", "mode", "performance_score", predicted.alias("predicted"))


def page_profiles(metrics: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Group pages (per scan and device) into performance profiles with k-means.

    Features are the page's mean performance score, largest contentful paint, blocking time
    and layout shift, standardised.  Clusters are named from best to worst mean performance
    ('fast', 'moderate', 'slow', 'critical').
    """
    pages = metrics.dropDuplicates(["scan_id", "target_url", "run_iteration", "mode"]).groupBy("scan_id", "target_url", "mode").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("performance_score").alias("performance"),
        F.avg("largest_contentful_paint").alias("lcp"),
        F.avg("total_blocking_time").alias("tbt"),
        F.avg("cumulative_layout_shift").alias("cls"),
    ).dropna(subset=list(PROFILE_MEASURES))
    assembler = VectorAssembler(inputCols=list(PROFILE_MEASURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(pages)
    clustered = model.transform(pages)
    order = clustered.groupBy("cluster").agg(F.avg("performance").alias("_p"))
    names = F.array(*[F.lit(n) for n in PROFILE_NAMES[:k]])
    from pyspark.sql import Window

    order = order.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_p").desc())))
    order = order.withColumn("profile", F.coalesce(F.element_at(names, F.col("_rank")), F.concat(F.lit("profile_"), F.col("_rank").cast("string"))))
    out = clustered.join(order.select("cluster", "profile"), "cluster", "inner")
    return out.select("scan_id", "target_url", "mode", "runs", "performance", "lcp", "tbt", "cls", F.col("cluster").cast("int"), "profile")
