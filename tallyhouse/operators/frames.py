"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def apply_projections(
    df: DataFrame, projections: Iterable[dict[str, Column]]
) -> DataFrame:
    """Apply projections in order, so that later ones can reuse expensive intermediate columns."""
    return reduce(DataFrame.withColumns, projections, df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prepend_literals(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build an expression that emits one row per record; fields may be columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def content_hash(df: DataFrame) -> str:
    """Return a short fingerprint of the rows, independent of row order and file layout."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(F.count("*"), F.zeroifnull(F.sum(row_hash))).first()
    return f"{row_count}-{int(hash_sum) % 2**64:016x}"


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with a size known to the query planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
