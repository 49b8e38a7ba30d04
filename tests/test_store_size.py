"""Test that stored tables are compact and remain readable by other tools."""

from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.store import Store


def test_sequential_numbers_and_ids_are_encoded_compactly(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id", "format_string('T-%09d', id) AS code"
    )
    store = Store(spark, str(tmp_path))
    store.publish({"sales": df})
    (part_file,) = Path(*store.current().paths("sales")).glob("*.parquet")
    assert part_file.stat().st_size < 50_000
    assert pq.read_table(part_file).to_pylist() == [
        row.asDict() for row in df.collect()
    ]
