"""Ranking operators that add a 1-based row number as ``sort_order``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize

Order = Sequence[Column | str]


def rank_labels(
    summary_df: DataFrame, order_by: Order, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of a small summary table, such as one with a row per warehouse.

    Each window partition is sorted by one task. Use ``rank_all`` if the table grows with the data.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return summary_df.select(row_number.alias("sort_order"), "*")


def top_rows(
    df: DataFrame, order_by: Order, n: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Keep and number the top ``n`` rows of each ``partition_by`` group.

    Spark applies the limit in every task before the shuffle, so no task receives a large group
    in full.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(n)
    return rank_labels(df, order_by, partition_by).filter(f"sort_order <= {n}")


def rank_all(
    df: DataFrame, order_by: Order, accumulate: Sequence[str] = ()
) -> DataFrame:
    """Assign global row numbers without moving all rows to a single partition.

    Rows are range-partitioned, numbered within each partition and offset by the row count of the
    preceding partitions. Each column ``c`` in ``accumulate`` adds ``c_running``, its cumulative sum
    including the current row, and ``c_total``, its sum over all rows.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df).withColumn("_row", F.lit(1))
    sum_cols = ["_row", *accumulate]

    range_window = Window.orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_range",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"{name}_running"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in accumulate
            ),
        )
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_running": F.col(f"{name}_running") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    added_cols = [
        f"{name}_{suffix}" for name in accumulate for suffix in ("running", "total")
    ]
    # Safe to broadcast: the offsets have one row per shuffle partition.
    ranked_df = partitioned_df.join(F.broadcast(offsets_df), "_range").withColumns(
        running_sums
    )
    return ranked_df.selectExpr("_row_running AS sort_order", *df.columns, *added_cols)
