"""Query wrappers for the streaming jobs. Each processes all available input files, then stops.

Rerunning a query with the same ``output_dir`` processes only the files added since the last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning import inventory, sales
from tallyhouse.rules import AS_OF
from tallyhouse.runtime import scratch_folder
from tallyhouse.sources.schemas import FEEDBACK, INVENTORY, SALES, Source
from tallyhouse.sources.store import open_store
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.streaming import (
    city_alerts,
    first_responses,
    freeze_list,
    ghost_revenue,
    validation,
)
from tallyhouse.streaming.plumbing import read_file_stream


def stream_sales_validation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse streamed sales, route them to the kept or excluded table, and return the union."""
    output_path = output_dir or scratch_folder(spark)
    for query in validation.start(
        _read_source_stream(spark, data_dir, SALES), output_path, as_of
    ):
        query.awaitTermination()
    return validation.read(spark, output_path)


def stream_feedback_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed feedback to the first response per id, regardless of arrival order."""
    store = open_store(spark, output_dir)
    first_responses.start(
        _read_source_stream(spark, data_dir, FEEDBACK), store
    ).awaitTermination()
    return first_responses.read(store)


def stream_ghost_revenue(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update and return daily revenue from unlisted SKUs per channel."""
    store = open_store(spark, output_dir)
    inventory_df = inventory.standardise(read_table(spark, data_dir, INVENTORY.table))
    ghost_revenue.start(
        _read_source_stream(spark, data_dir, SALES), inventory_df, store, as_of
    ).awaitTermination()
    return ghost_revenue.read(store)


def stream_online_freeze_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    shipping_fill: float | None = None,
) -> DataFrame:
    """Incrementally update and return the SKUs with a negative Online margin.

    ``shipping_fill`` defaults to the value stored on the first run. On that run, it defaults to the
    median shipping cost of the available sales.
    """
    store = open_store(spark, output_dir)
    metadata = store.current().notes
    if shipping_fill is None and freeze_list.SHIPPING_FILL in metadata:
        shipping_fill = metadata[freeze_list.SHIPPING_FILL]
    elif shipping_fill is None:
        initial_sales_df = sales.kept(read_table(spark, data_dir, SALES.table), as_of)
        shipping_fill = sales.measure(initial_sales_df)["shipping_cost"].value
    inventory_df = inventory.clean_costs(read_table(spark, data_dir, INVENTORY.table))
    sales_stream = _read_source_stream(spark, data_dir, SALES)
    freeze_list.start(
        sales_stream, inventory_df, shipping_fill, store, as_of
    ).awaitTermination()
    return freeze_list.read(store)


def stream_city_nps_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Join streamed sales and feedback and flag each city and month with a negative NPS."""
    store = open_store(spark, output_dir)
    sales_stream = _read_source_stream(spark, data_dir, SALES)
    feedback_stream = _read_source_stream(spark, data_dir, FEEDBACK)
    for query in city_alerts.start(sales_stream, feedback_stream, store, as_of):
        query.awaitTermination()
    return city_alerts.read(store)


def _read_source_stream(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    # Braces make the path a glob, so the file source accepts either a single file or a directory.
    return read_file_stream(spark, table_path(data_dir, f"{{{source.table}}}"), source)
