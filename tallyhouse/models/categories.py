"""Predict missing listing categories with a classifier trained on labelled listings."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.statistics import has_variance
from tallyhouse.models.holdout import IS_HOLDOUT
from tallyhouse.runtime import materialize
from tallyhouse.sources.schemas import SEQUENCE

# These features are roughly normal and independent within a category, as the classifier assumes.
# Stock is correlated with the reorder point, so only their ratio adds information.
FEATURES = {
    "log_cost": "ln(unit_cost)",
    "log_lead_time": "log1p(lead_time_days)",
    "log_reorder_point": "log1p(reorder_point)",
    "log_cover": "log1p(stock / (abs(reorder_point) + 1))",
}


def infer_categories(listings: DataFrame) -> DataFrame:
    """Predict categories for unlabelled clean listings, and for the holdout set for evaluation.

    The classifier is Gaussian naive Bayes, which trains in a single pass.
    """
    row_role = (
        F.when(F.col("category").isin(*rules.UNINFORMATIVE_CATEGORIES), "unlabelled")
        .when(F.expr(IS_HOLDOUT), "holdout")
        .otherwise("train")
    )
    base_columns = [SEQUENCE, "sku_id", "row_role", "category"]
    features_df = materialize(
        listings.withColumn("row_role", row_role).selectExpr(
            *base_columns, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
        )
    )
    train_df = features_df.filter("row_role = 'train'")
    scoring_df = features_df.filter("row_role != 'train'")

    means = train_df.agg(
        *(
            F.when(has_variance(F.col(name)), F.avg(name)).alias(name)
            for name in FEATURES
        )
    ).first()
    feature_means = {
        name: mean for name, mean in means.asDict().items() if mean is not None
    }
    if feature_means:
        predictions = _classify(
            train_df.fillna(feature_means),
            scoring_df.fillna(feature_means),
            feature_means,
        )
    else:
        predictions = _predict_majority_class(train_df, scoring_df)
    return predictions.select(*base_columns, "predicted_category", "confidence")


def _classify(
    train_df: DataFrame, scoring_df: DataFrame, features: dict[str, float]
) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    model = NaiveBayes(modelType="gaussian").fit(
        indexer.transform(assembler.transform(train_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    confidence = F.nanvl(F.array_max(vector_to_array("probability")), F.lit(0.0))
    return label_decoder.transform(
        model.transform(assembler.transform(scoring_df))
    ).withColumn("confidence", confidence)


def _predict_majority_class(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Predict the most frequent category, if any, as a fallback when no feature has variance."""
    category_counts = train_df.groupBy("category").count()
    category, share = category_counts.selectExpr(
        "min_by(category, (-count, category))", "max(count) / sum(count)"
    ).first()
    return scoring_df.withColumns(
        {
            "predicted_category": F.lit(category).cast("string"),
            "confidence": F.lit(share).cast("double"),
        }
    )
