"""Maintain the list of SKUs whose Online promotions should be frozen due to a negative margin."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.facts import count_of, summarise, totals
from tallyhouse.analytics.profit import IS_ONLINE
from tallyhouse.analytics.sku_facts import costs_by_sku, sales_by_sku, with_costs
from tallyhouse.cleaning import sales
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.frames import content_hash
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.plumbing import (
    append_compacted,
    write_stream_to_store,
    state_on_disk,
)

COSTS = "sku_costs"
TOTALS = "online_sku_totals"
SHIPPING_FILL = "shipping_fill"


def start(
    sales_stream: DataFrame,
    clean_inventory_df: DataFrame,
    shipping_fill: float | None,
    store: Store,
    as_of: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the job with fixed unit costs and a fixed fill value for missing shipping costs.

    Both are persisted on the first run. Restarting with different values raises an error, to keep
    the totals consistent. State holds aggregates for all Online SKUs, so a SKU can leave and
    re-enter the list. Each batch writes only the SKUs that have new sales.
    """
    costs_df = _load_frozen_costs(
        store, costs_by_sku(clean_inventory_df), shipping_fill
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        metrics_df = summarise(
            with_costs(batch_df, costs_df),
            ["sku_id"],
            sale_count=count_of("sales"),
            units=count_of("units"),
            **totals("revenue", "margin"),
            last_sale=F.max("last_sale"),
        )
        append_compacted(draft, TOTALS, metrics_df, _get_latest_records)

    online_df = (
        sales.kept(sales_stream, as_of)
        .filter(f"{IS_ONLINE} AND sku_id IS NOT NULL")
        .withColumn("shipping_cost", F.coalesce("shipping_cost", F.lit(shipping_fill)))
    )
    with state_on_disk(store.spark):
        return write_stream_to_store(
            sales_by_sku(online_df), store, process_batch, interval
        )


def read(store: Store) -> DataFrame:
    """Return the SKUs whose Online margin is currently negative."""
    return _get_latest_records(store.read(TOTALS)).filter("margin < 0")


def _load_frozen_costs(
    store: Store, costs_df: DataFrame, shipping_fill: float | None
) -> DataFrame:
    metadata = {SHIPPING_FILL: shipping_fill, "unit_costs": content_hash(costs_df)}
    snapshot = store.current()
    if COSTS not in snapshot.tables:
        return store.publish({COSTS: costs_df}, **metadata)[COSTS]
    if changed := [
        name for name, value in metadata.items() if snapshot.notes[name] != value
    ]:
        raise ValueError(
            f"{store.root} was started with other {' and '.join(changed)}; use a new folder"
        )
    return snapshot.read(COSTS)


def _get_latest_records(versions: DataFrame) -> DataFrame:
    """Return the latest record per SKU, ordered by the monotonically increasing ``sale_count``."""
    return keep_last(versions, "sku_id", "sale_count")
