"""Tests for batch job outputs, idempotency and recovery after interruption."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.analytics import summary
from tallyhouse.analytics.filters import SaleFilter
from tallyhouse.plans import (
    dashboard,
    merge,
    processed,
    queries,
    reconcile,
    refresh,
)
from tallyhouse.rules import AS_OF
from tallyhouse.sources.files import MissingTablesError
from tallyhouse.sources.schemas import FEEDBACK, INVENTORY, SALES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Tables, read_raw, read_table
from tests.comparing import assert_same_rows
from tests.made_up import create_raw_df, build_raw_rows, write_data_dir


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def snapshot_tables(store, tables):
    return {table: sorted(map(repr, store.read(table).collect())) for table in tables}


def stop(*_):
    raise KeyboardInterrupt


def test_dashboard_refresh_fails_without_processed_outputs(spark, store, tmp_path):
    with pytest.raises(MissingTablesError) as exc_info:
        dashboard.refresh_dashboard(spark, store.root, {1: SaleFilter()}, str(tmp_path))
    assert exc_info.value.tables == [processed.TRUTH]


def test_load_reports_all_missing_outputs(store):
    with pytest.raises(MissingTablesError) as exc_info:
        processed.load(store)
    assert exc_info.value.tables == list(processed.OUTPUTS)


def test_ghost_sales_are_reconciled_or_flagged_for_review(spark, store, tmp_path):
    inventory_rows = [
        {"sku_id": sku, "unit_cost": "4"} for sku in ("AB1", "AB2", "XYZ")
    ]
    base_sale = {"quantity": "2", "unit_price": "5", "shipping_cost": "0.5"}
    sales_rows = [
        base_sale | {"sku_id": sku}
        for sku in ("AB1", "NEW", " xy", "AB3", "QQQQQ", None)
    ]
    tables = {
        INVENTORY.table: build_raw_rows(INVENTORY, inventory_rows),
        SALES.table: build_raw_rows(SALES, sales_rows),
        "inventory_updates": build_raw_rows(INVENTORY, [{"sku_id": "NEW"}]),
    }
    queries.reconcile_ghost_sales(
        spark, write_data_dir(tmp_path / "data", tables), AS_OF, store.root
    )
    resolved_df = store.read(reconcile.RECONCILED).select(
        "resolution", "resolved_sku", "margin"
    )
    assert sorted(resolved_df.collect()) == [
        ("corrected", "XYZ", 1.5),
        ("listed", "NEW", 1.5),
    ]
    assert sorted(store.read(reconcile.FOR_REVIEW).collect()) == [
        (4, "AB3", "ambiguous", 10),
        (5, "QQQQQ", "unknown", 10),
        (6, None, "no_code", 10),
    ]


def test_late_arriving_stock_count_does_not_overwrite_newer_record(spark, store):
    def create_inventory_df(*rows):
        records = [
            dict(zip(["sku_id", "stock", "last_review"], row, strict=True))
            for row in rows
        ]
        return create_raw_df(spark, INVENTORY, *records)

    store.publish(
        {
            INVENTORY.table: create_inventory_df(
                ("a", "1", "2026-01-05"), ("b", "2", "never")
            )
        }
    )
    first_batch = create_inventory_df(
        ("c", "3", None), ("a", "4", "2026-01-04"), ("b", "5", "2030-01-01")
    )
    second_batch = create_inventory_df(
        ("b", "6", None), ("c", "7", "1/2/2026"), ("N/A", "8", "2026-01-01")
    )
    merge.upsert_inventory(store, first_batch, AS_OF)
    master_df = merge.upsert_inventory(store, second_batch, AS_OF)
    assert_same_rows(
        master_df.select("sku_id", "stock", "origin", "is_new").collect(),
        [
            ("a", 1.0, "master", False),
            ("b", 6.0, "update", False),
            ("c", 7.0, "update", True),
        ],
    )
    assert [
        row.stock for row in store.read(merge.QUARANTINE[INVENTORY.table]).collect()
    ] == ["8"]


def test_upserts_are_idempotent(spark, store, awkward_dir):
    raw = read_raw(spark, awkward_dir)
    store.publish({INVENTORY.table: raw.inventory, SALES.table: raw.sales})
    snapshots = []
    for _ in range(2):
        merge.upsert_inventory(
            store, read_table(spark, awkward_dir, "inventory_updates"), AS_OF
        )
        merge.upsert_sales(store, read_table(spark, awkward_dir, "transaction_updates"))
        snapshots.append(
            snapshot_tables(store, [*merge.QUARANTINE, *merge.QUARANTINE.values()])
        )
    assert snapshots[0] == snapshots[1]
    assert all(snapshots[0].values())


def test_truth_refresh_applies_updates_exactly_once_after_interruption(
    spark, store, monkeypatch
):
    base_sale = {
        "sale_date": "2026-01-05",
        "quantity": "1",
        "unit_price": "10",
        "shipping_cost": "1",
    }
    raw = Tables(
        create_raw_df(spark, INVENTORY, {"sku_id": "a", "unit_cost": "4"}),
        create_raw_df(
            spark,
            SALES,
            base_sale | {"transaction_id": "ghost", "sku_id": "b"},
            base_sale | {"transaction_id": "cancelled", "sku_id": "a"},
        ),
        create_raw_df(spark, FEEDBACK),
    )
    updates = (
        create_raw_df(spark, INVENTORY, {"sku_id": "b", "unit_cost": "6"}),
        create_raw_df(
            spark,
            SALES,
            base_sale | {"transaction_id": "late", "sku_id": "b"},
            base_sale | {"transaction_id": "cancelled", "sku_id": "a", "quantity": "0"},
        ),
    )
    processed.build(raw, store, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(processed, "rebuild_truth", stop)
        refresh.refresh_truth(store, *updates, AS_OF)

    restated_df = refresh.refresh_truth(store, *updates, AS_OF)
    assert_same_rows(
        restated_df.collect(), [("2026-01", 2, 2, 1, 0, 20.0, 20.0, 5.0, 6.0)]
    )
    truth_df = store.read(processed.TRUTH).select(
        "sale_seq", "transaction_id", "is_ghost"
    )
    assert_same_rows(truth_df.collect(), [(1, "ghost", False), (3, "late", False)])
    assert store.read(processed.EXCLUDED_SALES).first().transaction_id == "cancelled"

    snapshot = snapshot_tables(store, processed.OUTPUTS)
    refresh.refresh_truth(store, *updates, AS_OF)
    assert snapshot_tables(store, processed.OUTPUTS) == snapshot


def test_exports_are_deduplicated_by_content_and_as_of_date(spark, store, tmp_path):
    def build_sales(*days):
        return build_raw_rows(
            SALES, [{"transaction_id": day, "sale_date": day} for day in days]
        )

    def run_refresh(updates, as_of=AS_OF):
        tables = {
            SALES.table: build_sales("2026-02-01"),
            "transaction_updates": updates,
        }
        data_dir = write_data_dir(tmp_path / "data", tables)
        restated_df = queries.truth_refresh(spark, data_dir, as_of, store.root)
        return sorted(
            restated_df.select("sale_month", "old_rows", "new_rows").collect()
        )

    first_batch = build_sales("2026-02-02")
    second_batch = build_sales("2026-02-03", "2026-02-04", "2026-03-09")
    assert run_refresh(first_batch) == run_refresh(first_batch) == [("2026-02", 1, 2)]
    assert run_refresh(second_batch) == [("2026-02", 2, 4)]
    assert (
        run_refresh(first_batch) == [("2026-02", 1, 2)] and store.current().version == 3
    )
    assert run_refresh(second_batch, date(2026, 3, 31)) == [
        ("2026-02", 4, 4),
        ("2026-03", 0, 1),
    ]
