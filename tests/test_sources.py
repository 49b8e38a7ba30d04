"""Test table stores, CSV files and till exports. The edge-case text is synthetic."""

import csv
import random
import shutil
from pathlib import Path

import pytest
from hypothesis import settings

from tallyhouse.functions.cells import MISSING_TOKENS
from tallyhouse.operators.frames import create_local_frame
from tallyhouse.plans import ingest
from tallyhouse.sources.files import MissingTablesError
from tallyhouse.sources.schemas import FEEDBACK, SALES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.till_exports import read_lines
from tests.comparing import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_publish_replaces_one_table_and_preserves_others(spark, store):
    store.publish({"a": spark.range(3), "b": spark.range(4)}, day="monday")
    original_paths = store.current().paths("a")
    store.publish({"a": store.read("a").filter("id > 0")})
    assert (store.read("a").count(), store.read("b").count()) == (2, 4)
    assert store.current().notes == {"day": "monday"}
    assert store.superseded() == original_paths


def test_failed_job_rolls_back_and_leaves_no_orphan_files(spark, store):
    store.publish({"a": spark.range(3)})
    with pytest.raises(ZeroDivisionError), store.draft() as draft:
        draft.write("a", spark.range(9))
        raise ZeroDivisionError
    assert (store.read("a").count(), store.superseded()) == (3, [])


def test_uncommitted_files_from_killed_job_are_never_read(spark, store):
    store.publish({"a": spark.range(3)})
    with pytest.raises(KeyboardInterrupt), store.draft() as draft:
        draft.append("a", spark.range(9))
        raise KeyboardInterrupt
    assert store.read("a").count() == 3
    with store.draft() as retry_draft:
        retry_draft.append("a", spark.range(9))
    assert (store.read("a").count(), store.superseded()) == (12, draft.created)


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.draft() as draft:
        draft.write("a", spark.range(9))
        Store(spark, store.root).publish({"a": spark.range(3)})
    assert store.read("a").count() == 3


def test_error_lists_all_missing_tables(spark, store):
    store.publish({"here": spark.range(1), "lost": spark.range(1)})
    shutil.rmtree(store.current().paths("lost")[0])
    with pytest.raises(MissingTablesError, match="lost, never"):
        store.current().require(["here", "lost", "never"])


def test_job_deletes_only_its_own_old_versions(spark, store):
    Store(spark, store.root).publish({"a": spark.range(1)})
    previous_run_paths = store.current().paths("a")
    for size in (2, 3, 4):
        store.publish({"a": spark.range(size)})
        store.discard_own_history(keep_versions=1)
    assert (store.read("a").count(), store.superseded()) == (4, previous_run_paths)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ingest_splits_till_files_into_sales_and_quarantined_lines(
    spark, store, tmp_path: Path
):
    headers = list(SALES.headers)
    long_field = 'say ""hi"", ' * 20_000
    files = {
        "one.csv": [
            "",
            ",".join(headers),
            f't1,"{long_field}"',
            "",
            't2,b"c',
            "," * 10,
        ],
        "two.csv": [",".join(reversed(headers)), "Online, Cali ,N/A"],
        "three.csv": [",".join(headers[:3]), "t3,a,b"],
    }
    (tmp_path / "tills").mkdir()
    for name, lines in files.items():
        (tmp_path / "tills" / name).write_text("\n".join(lines))
    ingest.ingest_lines(read_lines(spark, str(tmp_path / "tills")), store)

    accepted = store.read(ingest.ACCEPTED_SALES)
    assert accepted.columns == ["ingest_seq", "file_name", *SALES.columns]
    assert_same_rows(
        accepted.select(
            "transaction_id", "sku_id", "shipping_status", "city"
        ).collect(),
        [
            ("t1", long_field.replace('""', '"'), None, None),
            (None, None, None, " Cali "),
        ],
    )
    assert_same_rows(
        [
            (Path(row[1]).name, *row[2:])
            for row in store.read(ingest.REJECTED_LINES).collect()
        ],
        [
            ("one.csv", 't2,b"c', "bad_quotes"),
            ("one.csv", "," * 10, "too_many_fields"),
            ("three.csv", "t3,a,b", "bad_header"),
        ],
    )


def test_ingest_appends_new_files_and_replaces_files_with_same_name(spark, store):
    def ingest_file(name, *records):
        lines = [
            (n, name, line)
            for n, line in enumerate([",".join(SALES.headers), *records], 1)
        ]
        schema = "ingest_seq bigint, file_name string, line_text string"
        ingest.ingest_lines(create_local_frame(spark, lines, schema), store)

    ingest_file("monday", "m1", 'm"2')
    ingest_file("tuesday", "t1", 't"2')
    ingest_file("tuesday", "t1", "t2")
    accepted = store.read(ingest.ACCEPTED_SALES).select("ingest_seq", "transaction_id")
    assert sorted(accepted.collect()) == [(2, "m1"), (5, "t1"), (6, "t2")]
    assert [row.line_text for row in store.read(ingest.REJECTED_LINES).collect()] == [
        'm"2'
    ]
