"""Refresh the processed store with incremental inventory and sales exports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.functions.labels import month_label
from tallyhouse.operators.frames import content_hash, alias_columns
from tallyhouse.plans import merge, processed
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.schemas import INVENTORY, SALES, SEQUENCE
from tallyhouse.sources.store import Draft, Store

RESTATEMENTS = "restatements"


def refresh_truth(
    store: Store, inventory_updates: DataFrame, sales_updates: DataFrame, as_of: date
) -> DataFrame:
    """Merge an export into the store and return the restatement of monthly metrics.

    A single changed row can shift a median or add a ghost SKU to the master, affecting sales in any
    month. The inventory, sales and truth tables are therefore fully recomputed; only the clean
    feedback is reused.

    Exports are identified by content hash, and each restatement is published with the tables.
    Replaying an export for the store's as-of date is a no-op that returns the same result. A
    different date triggers a recompute, but an export is never merged over a later one.
    """
    snapshot = store.current().require(
        [*processed.OUTPUTS, INVENTORY.table, SALES.table]
    )
    export_hash = f"{content_hash(inventory_updates)}/{content_hash(sales_updates)}"
    export_versions = dict(snapshot.notes.get("restated_in", {}))
    if (
        export_hash not in export_versions
        or snapshot.notes["as_of"] != as_of.isoformat()
    ):
        if export_hash in list(export_versions)[:-1]:
            inventory_updates = inventory_updates.limit(0)
            sales_updates = sales_updates.limit(0)
        with store.draft() as draft:
            new_truth = _apply_updates(draft, inventory_updates, sales_updates, as_of)
            restated = restatement(snapshot.read(processed.TRUTH), new_truth)
            draft.append(
                RESTATEMENTS, restated.withColumn("version", F.lit(draft.version))
            )
            export_versions[export_hash] = draft.version
            draft.notes["restated_in"] = export_versions
    return (
        store.read(RESTATEMENTS)
        .filter(F.col("version") == export_versions[export_hash])
        .drop("version")
    )


def restatement(old_truth: DataFrame, new_truth: DataFrame) -> DataFrame:
    """Compare monthly row counts, ghost sale counts, revenue and margin of two truth tables."""
    aggregations = {
        "rows": F.count("*"),
        "ghosts": F.count_if("is_ghost"),
        "revenue": exact_sum("revenue"),
        "margin": exact_sum("margin"),
    }

    def aggregate_by_month(truth: DataFrame, prefix: str) -> DataFrame:
        grouped = truth.groupBy(
            month_label("sale_date", rules.UNDATED).alias("sale_month")
        )
        return grouped.agg(
            *alias_columns(
                **{f"{prefix}_{name}": expr for name, expr in aggregations.items()}
            )
        )

    comparison = aggregate_by_month(old_truth, "old").join(
        aggregate_by_month(new_truth, "new"), "sale_month", "full"
    )
    columns = [f"{prefix}_{name}" for name in aggregations for prefix in ("old", "new")]
    return comparison.fillna(0).select("sale_month", *columns)


def _apply_updates(
    draft: Draft, inventory_updates: DataFrame, sales_updates: DataFrame, as_of: date
) -> DataFrame:
    """Merge updates into the draft's raw tables, rerun cleaning and return the new truth table."""

    def refresh_inventory() -> None:
        updates = merge.offset_sequence(draft.read(INVENTORY.table), inventory_updates)
        master = merge.write_merged_inventory(draft, updates, as_of)
        processed.write_inventory(draft, master.select(SEQUENCE, *INVENTORY.columns))

    def refresh_sales() -> None:
        updates = merge.offset_sequence(draft.read(SALES.table), sales_updates)
        merged = merge.write_merged_sales(draft, updates)
        processed.write_sales(draft, merged.select(SEQUENCE, *SALES.columns), as_of)

    run_concurrently(draft.store.spark, refresh_inventory, refresh_sales)
    return processed.rebuild_truth(draft, as_of)
