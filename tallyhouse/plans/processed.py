"""The processed store: three clean tables, three excluded tables and the truth table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning import feedback, inventory, sales, truth
from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.functions.cells import number
from tallyhouse.functions.labels import month_label
from tallyhouse.operators.frames import prepend_literals, alias_columns, union_all
from tallyhouse.runtime import run_concurrently, repartition_to_cores
from tallyhouse.sources.csv_files import read_source_csv
from tallyhouse.sources.schemas import SEQUENCE, SOURCES
from tallyhouse.sources.store import Draft, Snapshot, Store
from tallyhouse.sources.tables import Tables

CLEAN_INVENTORY = "clean_inventory"
COST_EXCEPTIONS = "cost_exceptions"
CLEAN_SALES = "clean_transactions"
EXCLUDED_SALES = "excluded_sales"
CLEAN_FEEDBACK = "clean_feedback"
EXCLUDED_FEEDBACK = "excluded_feedback"
TRUTH = "truth_table"
MONTH = "sale_month"

RAW = tuple(source.table for source in SOURCES)
CLEAN = (CLEAN_INVENTORY, CLEAN_SALES, CLEAN_FEEDBACK)
EXCLUDED = (COST_EXCEPTIONS, EXCLUDED_SALES, EXCLUDED_FEEDBACK)
OUTPUTS = (*CLEAN, *EXCLUDED, TRUTH)


@dataclass(frozen=True)
class Processed:
    """The seven persisted output tables and their as-of date."""

    clean: Tables
    excluded: Tables
    truth: DataFrame
    as_of: date

    def by_name(self) -> dict[str, DataFrame]:
        """Return the outputs keyed by table name."""
        return dict(
            zip(OUTPUTS, [*self.clean, *self.excluded, self.truth], strict=True)
        )


def build_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    file_names: Mapping[str, str] | None = None,
) -> Processed:
    """Build the processed store from the three CSV sources. This is the batch entry point.

    Each source is read from ``<input_dir>/<table>.csv`` unless ``file_names`` overrides its file
    name. Outputs from earlier runs are overwritten unless a source fails validation.
    """
    csv_names = {table: f"{table}.csv" for table in RAW} | dict(file_names or {})
    read_tasks = [
        partial(
            read_source_csv, spark, f"{input_dir}/{csv_names[source.table]}", source
        )
        for source in SOURCES
    ]
    return build(
        Tables(*run_concurrently(spark, *read_tasks)), Store(spark, output_dir), as_of
    )


def build(raw: Tables, store: Store, as_of: date, keep_raw: bool = True) -> Processed:
    """Clean and join the raw tables, and publish all outputs in a single version."""
    with store.draft() as draft:
        return write_outputs(draft, raw, as_of, keep_raw)


def write_outputs(
    draft: Draft, raw: Tables, as_of: date, keep_raw: bool = True
) -> Processed:
    """Overwrite the draft's entire contents with outputs built from the raw tables.

    With ``keep_raw``, the raw tables are persisted first, so the CSV is parsed only once and the
    raw data is available to later audits and refreshes.
    """
    draft.tables, draft.notes = {}, {}
    if keep_raw:
        draft.write_all({source.table: df for source, df in raw.by_source()})
        raw = read_tables(draft, RAW)
    clean, excluded = write_cleaned(draft, raw, as_of)
    return Processed(clean, excluded, rebuild_truth(draft, as_of), as_of)


def load(store: Store) -> Processed:
    """Load the seven output tables, or raise an error listing all missing tables."""
    snapshot = store.current().require(OUTPUTS)
    clean = read_tables(snapshot, CLEAN)
    excluded = read_tables(snapshot, EXCLUDED)
    truth_df, as_of = read_truth(snapshot)
    return Processed(clean, excluded, truth_df.drop(MONTH), as_of)


def control_totals(processed: Processed) -> DataFrame:
    """Return each output's row count, distinct ID count and control total for comparing runs."""
    control_columns = {
        CLEAN_INVENTORY: ("sku_id", F.col("unit_cost")),
        COST_EXCEPTIONS: ("sku_id", F.col("unit_cost")),
        CLEAN_SALES: ("transaction_id", F.col("shipping_cost")),
        EXCLUDED_SALES: ("transaction_id", F.col("shipping_cost")),
        CLEAN_FEEDBACK: ("feedback_id", F.col("nps")),
        EXCLUDED_FEEDBACK: ("feedback_id", number(F.col("nps"))),
        TRUTH: ("transaction_id", F.col("margin")),
    }
    aggregations = alias_columns(
        row_count=F.count("*"),
        distinct_ids=F.count_distinct("id"),
        control_total=exact_sum("amount"),
    )
    return union_all(
        prepend_literals(
            df.select(*control_columns[name]).toDF("id", "amount").agg(*aggregations),
            output_name=name,
        )
        for name, df in processed.by_name().items()
    )


def read_tables(snapshot: Snapshot, table_names: tuple[str, str, str]) -> Tables:
    """Read the ``RAW``, ``CLEAN`` or ``EXCLUDED`` tables from a snapshot."""
    return Tables(*map(snapshot.require(table_names).read, table_names))


def read_truth(snapshot: Snapshot) -> tuple[DataFrame, date]:
    """Return the truth table, with ``sale_month`` for partition pruning, and its as-of date."""
    truth_df = snapshot.require([TRUTH]).read(TRUTH, with_partitions=True)
    return truth_df, date.fromisoformat(snapshot.notes["as_of"])


def write_cleaned(draft: Draft, raw: Tables, as_of: date) -> tuple[Tables, Tables]:
    """Write the three clean and three excluded tables concurrently and return both sets."""
    run_concurrently(
        draft.store.spark,
        lambda: write_inventory(draft, raw.inventory),
        lambda: write_sales(draft, raw.sales, as_of),
        lambda: write_feedback(draft, raw.feedback),
    )
    return read_tables(draft, CLEAN), read_tables(draft, EXCLUDED)


def write_inventory(draft: Draft, raw: DataFrame) -> DataFrame:
    """Write the clean master and a copy of its cost exceptions, and return the clean master."""
    clean_inventory, cost_exceptions = inventory.split(raw)
    draft.write_all(
        {CLEAN_INVENTORY: clean_inventory, COST_EXCEPTIONS: cost_exceptions}
    )
    return draft.read(CLEAN_INVENTORY)


def write_sales(draft: Draft, raw: DataFrame, as_of: date) -> DataFrame:
    """Write the clean and excluded sales, and return the clean sales."""
    run_concurrently(
        raw.sparkSession,
        lambda: draft.write(
            CLEAN_SALES, sales.clean(repartition_to_cores(raw, SEQUENCE), as_of)
        ),
        lambda: draft.write(EXCLUDED_SALES, sales.excluded(raw, as_of)),
    )
    return draft.read(CLEAN_SALES)


def write_feedback(draft: Draft, raw: DataFrame) -> DataFrame:
    """Write the clean feedback and its excluded duplicates, and return the clean feedback."""
    duplicate_ids = feedback.find_duplicate_ids(raw)
    run_concurrently(
        raw.sparkSession,
        lambda: draft.write(
            CLEAN_FEEDBACK,
            feedback.clean(repartition_to_cores(raw, SEQUENCE), duplicate_ids),
        ),
        lambda: draft.write(EXCLUDED_FEEDBACK, feedback.excluded(raw, duplicate_ids)),
    )
    return draft.read(CLEAN_FEEDBACK)


def write_truth(draft: Draft, rows: DataFrame, as_of: date) -> DataFrame:
    """Write the truth table partitioned by month so date-range reads can prune partitions.

    Each task in the final join writes one file per month. Repartitioning by month first would
    produce fewer files, but would shuffle as much data as both joins combined.
    """
    draft.notes["as_of"] = as_of.isoformat()
    rows_with_month = rows.withColumn(MONTH, month_label("sale_date"))
    return draft.write(TRUTH, rows_with_month, partitions=[MONTH])


def rebuild_truth(draft: Draft, as_of: date) -> DataFrame:
    """Rebuild and write the truth table from the draft's clean tables."""
    clean = read_tables(draft, CLEAN)
    truth_df = truth.join_tables(clean, truth.measure_hot_keys(clean))
    return write_truth(draft, truth_df, as_of)
