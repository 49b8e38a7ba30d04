"""Maintain daily ghost revenue (from SKUs missing from the product master) per channel."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning import sales
from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import join_on
from tallyhouse.runtime import materialize
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.plumbing import add_to_totals, write_stream_to_store

TABLE = "daily_ghost_revenue"
KEYS = ("sale_date", "channel")


def start(
    sales_stream: DataFrame,
    inventory_df: DataFrame,
    store: Store,
    as_of: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the job against a static product master.

    Each batch is pre-aggregated by SKU, day and channel before the join to avoid skew. Joining the
    stream directly would shuffle all sales of a best-selling SKU to a single task.
    """
    known_skus_df = materialize(
        inventory_df.selectExpr("sku_id", "true AS is_listed").distinct()
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        sku_sales_df = batch_df.groupBy("sku_id", *KEYS).agg(
            *alias_columns(sale_count=F.count("*"), revenue=exact_sum("revenue"))
        )
        deltas_df = join_on(sku_sales_df, known_skus_df, ["sku_id"], "left").selectExpr(
            *KEYS,
            "sale_count",
            "if(is_listed, 0, sale_count) AS ghost_sales",
            "revenue",
            "if(is_listed, 0, revenue) AS ghost_revenue",
        )
        revenue_aggs = {name: exact_sum(name) for name in ("revenue", "ghost_revenue")}
        add_to_totals(draft, TABLE, deltas_df, KEYS, **revenue_aggs)

    valid_df = sales.kept(sales_stream, as_of).withColumn("revenue", sales.revenue())
    return write_stream_to_store(
        valid_df.select("sku_id", *KEYS, "revenue"), store, process_batch, interval
    )


def read(store: Store) -> DataFrame:
    """Return the current daily totals per channel."""
    return store.read(TABLE)
