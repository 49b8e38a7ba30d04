"""Test that streaming jobs match batch results regardless of batching, order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cleaning import inventory, sales
from tallyhouse.rules import AS_OF
from tallyhouse.sources.schemas import FEEDBACK, INVENTORY, SALES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_raw
from tallyhouse.streaming import (
    city_alerts,
    first_responses,
    freeze_list,
    ghost_revenue,
    plumbing,
    queries,
    validation,
)
from tests import made_up


class StreamingFileSource:
    """Input directories for sales and feedback files, read one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        for source in (SALES, FEEDBACK):
            (folder / source.table).mkdir(parents=True)

    def deliver(self, source, rows):
        self.deliveries += 1
        path = self.folder / source.table / f"{self.deliveries}.parquet"
        made_up.write_table(path, source.table, rows)

    def stream(self, source):
        return plumbing.read_file_stream(
            self.spark, str(self.folder / source.table), source, 1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingFileSource(spark, tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


def run_validation(inbox, store, raw):
    for query in validation.start(inbox.stream(SALES), store.root, AS_OF):
        query.awaitTermination()
    return validation.read(store.spark, store.root)


def run_dedupe(inbox, store, raw):
    first_responses.start(inbox.stream(FEEDBACK), store).awaitTermination()
    return first_responses.read(store)


def run_ghost_revenue(inbox, store, raw):
    listings = inventory.standardise(raw.inventory)
    ghost_revenue.start(inbox.stream(SALES), listings, store, AS_OF).awaitTermination()
    return ghost_revenue.read(store)


def run_freeze_list(inbox, store, raw):
    fill_value = sales.measure(sales.kept(raw.sales, AS_OF))["shipping_cost"].value
    listings = inventory.clean_costs(raw.inventory)
    freeze_list.start(
        inbox.stream(SALES), listings, fill_value, store, AS_OF
    ).awaitTermination()
    return freeze_list.read(store)


def run_city_alerts(inbox, store, raw=None):
    for query in city_alerts.start(
        inbox.stream(SALES), inbox.stream(FEEDBACK), store, AS_OF
    ):
        query.awaitTermination()
    return city_alerts.read(store)


JOBS = {
    "stream_sales_validation": run_validation,
    "stream_feedback_dedupe": run_dedupe,
    "stream_ghost_revenue": run_ghost_revenue,
    "stream_online_freeze_list": run_freeze_list,
    "stream_city_nps_alerts": run_city_alerts,
}


def delete_last_commit(folder: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(folder).glob("**/_checkpoint/**/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_sku_is_removed_from_freeze_list_at_break_even(spark, inbox, store):
    raw = made_up.create_raw_df(spark, INVENTORY, {"sku_id": "a", "unit_cost": "0.2"})
    sale = {"sku_id": "a", "quantity": "1", "channel": "Online"}

    def process_sale(price):
        inbox.deliver(
            SALES, made_up.build_raw_rows(SALES, [sale | {"unit_price": price}])
        )
        job = freeze_list.start(
            inbox.stream(SALES), inventory.standardise(raw), 0.1, store, AS_OF
        )
        job.awaitTermination()
        return freeze_list.read(store).select("sku_id", "margin").collect()

    assert process_sale("0.2") == [("a", -0.1)]
    assert process_sale("0.4") == []


def test_late_arriving_earlier_response_updates_city_alerts(inbox, store):
    sale_rows = [
        {"transaction_id": city, "city": city, "sale_date": "2026-01-05"}
        for city in "AB"
    ]
    later = {"ingest_seq": 9, "feedback_id": "f", "transaction_id": "A", "nps": "-500"}
    earlier = {
        "ingest_seq": 2,
        "feedback_id": "f",
        "transaction_id": "B",
        "ticket_text": "si",
    }

    inbox.deliver(FEEDBACK, made_up.build_raw_rows(FEEDBACK, [later]))
    assert run_city_alerts(inbox, store).collect() == []
    inbox.deliver(SALES, made_up.build_raw_rows(SALES, sale_rows))
    assert run_city_alerts(inbox, store).collect() == [
        ("A", "2026-01", 1, 0, -100.0, True)
    ]
    inbox.deliver(FEEDBACK, made_up.build_raw_rows(FEEDBACK, [earlier]))
    assert run_city_alerts(inbox, store).collect() == [
        ("B", "2026-01", 1, 1, None, False)
    ]


def test_resumed_freeze_list_reuses_original_shipping_fill(spark, tmp_path):
    def write_input(name, source, *rows):
        path = tmp_path / "data" / f"{source.table}.parquet" / f"{name}.parquet"
        made_up.write_table(path, source.table, made_up.build_raw_rows(source, rows))
        return path

    def run_job(output_name, **options):
        data_dir = f"{tmp_path}/data"
        output_dir = f"{tmp_path}/{output_name}"
        result = queries.stream_online_freeze_list(
            spark, data_dir, AS_OF, output_dir, **options
        )
        return result.select("sku_id", "sale_count", "margin").collect()

    sale = {"sku_id": "a", "quantity": "1", "unit_price": "10", "channel": "Online"}
    write_input("master", INVENTORY, {"sku_id": "a", "unit_cost": "10"})
    first_file = write_input("monday", SALES, sale, sale | {"shipping_cost": "1"})
    assert run_job("resumed") == [("a", 2, -2)]

    # These sales move the median shipping cost from 1 to 9.
    write_input("tuesday", SALES, sale, *[sale | {"shipping_cost": "9"}] * 2)
    assert run_job("at once", shipping_fill=1.0) == [("a", 5, -21)]
    first_file.write_text("a resumed job must not read this again")
    assert run_job("resumed") == [("a", 5, -21)]
    with pytest.raises(ValueError, match="other shipping_fill"):
        run_job("resumed", shipping_fill=9.0)
    write_input("recount", INVENTORY, {"sku_id": "b", "unit_cost": "10"})
    with pytest.raises(ValueError, match="other unit_costs"):
        run_job("resumed")


@pytest.mark.parametrize("run", [run_dedupe, run_freeze_list, run_city_alerts])
def test_micro_batch_does_not_read_or_rewrite_earlier_output(
    spark, inbox, store, awkward_dir, run
):
    raw = read_raw(spark, awkward_dir)
    batch_size = 200
    seen_files = set()
    rows_written = []
    for batch in range(3):
        ids = [f"{batch}-{i}" for i in range(batch_size)]
        sale = {"sale_date": "2026-01-05", "channel": "Online"}
        sale_rows = [sale | {"transaction_id": key, "sku_id": key} for key in ids]
        inbox.deliver(SALES, made_up.build_raw_rows(SALES, sale_rows))
        feedback_rows = [{"feedback_id": key, "transaction_id": key} for key in ids]
        inbox.deliver(FEEDBACK, made_up.build_raw_rows(FEEDBACK, feedback_rows))
        run(inbox, store, raw)

        files = set(Path(store.root).rglob("*.parquet")) - seen_files
        counts = {
            f: pq.read_metadata(f).num_rows
            for f in files
            if freeze_list.COSTS not in f.parts
        }
        rows_written.append(sum(counts.values()))
        seen_files |= files
        # Corrupt these files so that a later batch fails if it reads any of them.
        for file in (file for file, count in counts.items() if count > 1):
            file.write_text("corrupted for the test")
    assert rows_written == rows_written[:1] * 3 and rows_written[0] >= batch_size


def test_compaction_merges_only_segments_of_same_size(spark, store, monkeypatch):
    monkeypatch.setattr(plumbing, "PIECES_PER_MERGE", 3)
    for _ in range(14):
        with store.draft() as draft:
            plumbing.append_compacted(draft, "log", spark.range(1), lambda df: df)
    sizes = [spark.read.parquet(path).count() for path in store.current().paths("log")]
    assert sizes == [9, 3, 1, 1]
