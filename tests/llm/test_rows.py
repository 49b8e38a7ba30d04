import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.rows import salted_join_by_load
from tests.llm.texts import table


@pytest.fixture
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 20)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_salted_join_spreads_skewed_key_across_partitions(many_tasks):
    load_by_key = {"crowded": 6000, "middling": 33, "single": 1}
    rows = [
        (key, load, node) for key, load in load_by_key.items() for node in range(load)
    ]
    lookup_rows = [(key, load, key.upper()) for key, load in load_by_key.items()]
    joined_df = salted_join_by_load(
        table(many_tasks, rows, "bucket string, load long, node long"),
        table(many_tasks, lookup_rows, "bucket string, load long, label string"),
        "bucket",
        "node",
    )
    assert sorted(joined_df.collect()) == [(*row, row[0].upper()) for row in rows]
    rows_per_partition = dict(
        joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(rows_per_partition.values()) < len(rows) / 8
