"""Idempotent upserts of incremental exports into the stored raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning import inventory
from tallyhouse.functions.cells import parse_date
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter
from tallyhouse.runtime import materialize
from tallyhouse.sources.schemas import INVENTORY, SALES, SEQUENCE, Source
from tallyhouse.sources.store import Draft, Store
from tallyhouse.sources.tables import nullify_missing, read_table

QUARANTINE = {
    INVENTORY.table: "inventory_without_sku",
    SALES.table: "updates_without_id",
}


def merge_inventory(master: DataFrame, updates: DataFrame, as_of: date) -> DataFrame:
    """Keep the full raw row with the latest stock count on or before ``as_of`` for each SKU.

    A late-arriving older count never overwrites a newer one. Ties prefer the update, then the
    higher sequence number. ``origin`` and ``is_new`` are relative to the master's initial load.
    """
    master = _with_defaults(
        nullify_missing(master, INVENTORY), origin="master", is_new=False
    )
    updates = _with_defaults(
        nullify_missing(updates, INVENTORY), origin="update", is_new=True
    )
    candidates = (
        master.withColumn("is_incoming", F.lit(False))
        .unionByName(updates.withColumn("is_incoming", F.lit(True)))
        .filter("sku_id IS NOT NULL")
        .withColumn("counted", parse_date(F.col("last_review"), day_first=False))
        .withColumn("counted", F.when(F.col("counted") <= as_of, F.col("counted")))
    )
    # Pack the row into a struct so the ordering key is shuffled once per row, not once per column.
    row_struct = F.struct(*master.drop("sku_id", "is_new").columns)
    order_key = f"struct(counted, is_incoming, {SEQUENCE})"
    latest = keep_last(
        candidates.withColumn("cells", row_struct),
        "sku_id",
        order_key,
        is_new="bool_and(is_new)",
    )
    return latest.select("sku_id", "is_new", "cells.*").select(*master.columns)


def load_current_master(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Load the master, merge its updates and clean it with its own outlier bounds and medians."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (INVENTORY.table, "inventory_updates")
    )
    return inventory.clean(materialize(merge_inventory(*tables, as_of)))


def merge_sales(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each transaction ID, replacing all stored rows with that ID.

    ``outcome`` is relative to the initial sales load.
    """
    key = SALES.key
    stored = _with_defaults(nullify_missing(stored, SALES), outcome="unchanged")
    valid_updates = nullify_missing(updates, SALES).filter(f"{key} IS NOT NULL")
    latest = materialize(keep_last(valid_updates, key, SEQUENCE))
    candidates, non_candidates = split_by_bloom_filter(stored, latest, key)
    unmatched = lookup_join(
        candidates, latest.select(key), key, "anti", row_id=SEQUENCE
    )
    unchanged = non_candidates.unionByName(unmatched)
    updated_keys = (
        lookup_join(candidates, latest.select(key), key, row_id=SEQUENCE)
        .filter("outcome != 'inserted'")
        .selectExpr(key, "'updated' AS outcome")
        .distinct()
    )
    upserted = latest.join(updated_keys, key, "left").fillna({"outcome": "inserted"})
    return unchanged.unionByName(upserted).select("outcome", SEQUENCE, *SALES.columns)


def write_merged_inventory(draft: Draft, updates: DataFrame, as_of: date) -> DataFrame:
    """Merge updates into the draft's master, quarantining rows from either input with no SKU."""
    master = draft.read(INVENTORY.table)
    input_rows = master.select(*updates.columns).unionByName(updates)
    return _write_with_quarantine(
        draft, INVENTORY, merge_inventory(master, updates, as_of), input_rows
    )


def write_merged_sales(draft: Draft, updates: DataFrame) -> DataFrame:
    """Merge updates into the draft's raw sales, quarantining updates with no transaction ID."""
    return _write_with_quarantine(
        draft, SALES, merge_sales(draft.read(SALES.table), updates), updates
    )


def upsert_inventory(store: Store, updates: DataFrame, as_of: date) -> DataFrame:
    """Publish the merged master and return it typed and standardised, without repairing values."""
    with store.draft() as draft:
        master = write_merged_inventory(draft, updates, as_of)
    return inventory.standardise(master).select(
        *INVENTORY.columns, "origin", SEQUENCE, "is_new"
    )


def upsert_sales(store: Store, updates: DataFrame) -> DataFrame:
    """Publish the merged raw sales and return them."""
    with store.draft() as draft:
        return write_merged_sales(draft, updates)


def offset_sequence(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Offset incoming sequence numbers past the stored maximum to keep them unique."""
    max_stored = stored.agg(F.max(SEQUENCE)).first()[0]
    min_incoming = incoming.agg(F.min(SEQUENCE)).first()[0]
    if max_stored is None or min_incoming is None or min_incoming > max_stored:
        return incoming
    return incoming.withColumn(
        SEQUENCE, F.col(SEQUENCE) + (max_stored + 1 - min_incoming)
    )


def _with_defaults(df: DataFrame, **defaults: object) -> DataFrame:
    missing_columns = {
        name: F.lit(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_columns)


def _write_with_quarantine(
    draft: Draft, source: Source, merged: DataFrame, input_rows: DataFrame
) -> DataFrame:
    quarantine_table = QUARANTINE[source.table]
    null_key_rows = nullify_missing(input_rows, source).filter(f"{source.key} IS NULL")
    if quarantine_table in draft.tables:
        null_key_rows = null_key_rows.unionByName(draft.read(quarantine_table))
    return draft.write_all(
        {source.table: merged, quarantine_table: null_key_rows.distinct()}
    )[source.table]
