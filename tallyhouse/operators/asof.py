"""As-of lookup of the latest event for each key and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_event(
    daily_df: DataFrame,
    events_df: DataFrame,
    key: str,
    date_col: str,
    event_date_col: str,
) -> DataFrame:
    """Add the latest ``event_date_col`` on or before ``date_col`` for each row's key, or null.

    ``daily_df`` should have one row per key and day. The inputs are unioned into one timeline
    instead of joined, so even a hot key has at most two rows per calendar day.
    """
    dates_df = (
        events_df.select(key, event_date_col)
        .dropna()
        .distinct()
        .withColumn(date_col, F.col(event_date_col))
    )
    timeline_df = daily_df.withColumn("_asked", F.lit(True)).unionByName(
        dates_df, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_df = timeline_df.withColumn(
        event_date_col, F.max(event_date_col).over(running_window)
    )
    return latest_df.filter("_asked").drop("_asked")
