"""Segment products by volume, profitability, satisfaction and stock."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import count_of, means, summarise, total, totals
from tallyhouse.functions.arithmetic import percentage
from tallyhouse.functions.statistics import has_variance
from tallyhouse.runtime import run_concurrently, materialize

FEATURES = ("log1p(units)", "margin_pct", "nps", "stock")

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def sku_segments(facts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster SKUs with a non-null margin and positive revenue, using standardised features."""
    sku_metrics = summarise(
        facts.filter("margin IS NOT NULL"),
        ["sku_id"],
        units=count_of("units"),
        margin_pct=percentage(total("margin"), total("revenue")),
        **means("nps", "stock"),
        **totals("revenue"),
    )
    skus = materialize(sku_metrics.filter("revenue > 0").drop("revenue"))

    features = [F.expr(feature) for feature in FEATURES]
    feature_stats = skus.agg(
        *(
            F.array(F.avg(value), F.when(has_variance(value), F.stddev_pop(value)))
            for value in features
        )
    ).first()
    scaled_features = [
        F.zeroifnull((value - mean) / stddev)
        for value, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev and math.isfinite(stddev)
    ]
    if not scaled_features:
        return skus.withColumn("segment", F.lit(0))

    features_df = skus.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment")
        for seed in SEEDS
    ]
    models = run_concurrently(
        skus.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
