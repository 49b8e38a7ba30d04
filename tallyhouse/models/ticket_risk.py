"""Predict the probability that a sale leads to a support ticket, using historical feedback."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize

# Feature vector size. Hashing handles unseen and free-text categories without a vocabulary.
HASHED_FEATURES = 2**12

# L2 penalty strength in equivalent training rows, so regularization weakens as history grows.
PRIOR_ROWS = 50


@dataclass(frozen=True)
class Caps:
    """Feature caps in days that stop sentinel values such as 777 from dominating the model.

    Delivery times above the cap become null; lateness and stock count age are clipped.
    """

    delivery: int = 60
    lateness: int = 14
    count_age: int = 1825


DEFAULT_CAPS = Caps()


def features(caps: Caps = DEFAULT_CAPS) -> dict[str, str]:
    """Return the SQL expression for each feature. None depends on customer feedback.

    The threshold indicators allow step changes in risk as a delivery gets later.
    """
    is_plausible = f"delivery_days BETWEEN 0 AND {caps.delivery}"
    return {
        "shipping_status": "shipping_status",
        "category": "category",
        "warehouse": "warehouse",
        "delivery_weeks": f"if({is_plausible}, delivery_days / 7, NULL)",
        "weeks_late": f"least(greatest(delivery_gap_days, 0), {caps.lateness}) / 7",
        **{
            f"over_{days}_late": f"double(delivery_gap_days > {days})"
            for days in (0, 3, 7)
        },
        "count_age_years": f"least(greatest(review_age_days, 0), {caps.count_age}) / 365",
        "never_counted": "double(review_age_days IS NULL)",
        "log_price": "ln(greatest(unit_price, 1))",
    }


def ticket_risk(
    facts_df: DataFrame, score_from: date, caps: Caps = DEFAULT_CAPS
) -> DataFrame:
    """Train on sales with feedback before ``score_from`` and score all sales from that date on.

    ``ticket_active`` is the observed outcome, or null without feedback. It is never a feature.
    """
    features_df = materialize(
        facts_df.selectExpr(
            "sale_seq",
            "inventory_seq",
            "if(ticket_share IS NULL, NULL, ticket_active) AS ticket_active",
            f"sale_date >= DATE '{score_from.isoformat()}' AS is_recent",
            *(f"{sql} AS {name}" for name, sql in features(caps).items()),
        ).filter("is_recent OR ticket_active IS NOT NULL")
    )
    hasher = FeatureHasher(
        inputCols=list(features(caps)),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    encoded_df = hasher.transform(features_df).withColumn(
        "label", F.col("ticket_active").cast("double")
    )
    train_df = encoded_df.filter("NOT is_recent")
    recent_df = encoded_df.filter("is_recent")

    train_count, ticket_rate = train_df.selectExpr("count(*)", "avg(label)").first()
    if ticket_rate in (None, 0, 1):
        scored_df = recent_df.withColumn("risk", F.lit(ticket_rate).cast("double"))
    else:
        model = LogisticRegression(regParam=PRIOR_ROWS / train_count, tol=1e-4).fit(
            train_df
        )
        scored_df = model.transform(recent_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored_df.select("sale_seq", "inventory_seq", "ticket_active", "risk")
