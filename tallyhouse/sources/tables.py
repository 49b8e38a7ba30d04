"""Readers and helpers for the raw Parquet tables in a data directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.cells import text
from tallyhouse.sources.schemas import (
    FEEDBACK,
    INVENTORY,
    SALES,
    SOURCES,
    TABLE_SCHEMAS,
    Source,
)


class Tables(NamedTuple):
    """Inventory, sales and feedback DataFrames at one pipeline stage: raw, clean or excluded."""

    inventory: DataFrame
    sales: DataFrame
    feedback: DataFrame | None

    def by_source(self) -> list[tuple[Source, DataFrame]]:
        """Pair each source definition with its DataFrame."""
        return list(zip(SOURCES, self, strict=True))


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in a data directory. It may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_raw(spark: SparkSession, data_dir: str, with_feedback: bool = True) -> Tables:
    """Read the raw tables. The feedback table is required only if ``with_feedback`` is true."""
    return Tables(
        read_table(spark, data_dir, INVENTORY.table),
        read_table(spark, data_dir, SALES.table),
        read_table(spark, data_dir, FEEDBACK.table) if with_feedback else None,
    )


def nullify_missing(raw_df: DataFrame, source: Source) -> DataFrame:
    """Replace missing-value tokens with nulls, leaving all other values unchanged."""
    return raw_df.withColumns({name: text(name) for name in source.columns})


def with_raw_text(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Preserve each column's raw value as ``<column>_text`` (null if missing) before parsing."""
    return raw_df.withColumns({f"{name}_text": text(name) for name in columns})
