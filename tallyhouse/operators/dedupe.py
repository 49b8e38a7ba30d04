"""Deduplication by key. Map-side partial aggregation prevents hot keys from causing skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter
from tallyhouse.runtime import materialize


def keep_first(df: DataFrame, key: str, order_by: str, **extra_aggs: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, treating null keys as equal.

    ``order_by`` is a SQL expression that must be non-null and unique within each key.
    ``extra_aggs`` adds or replaces columns with SQL aggregates over all rows of the key.
    Streaming DataFrames are supported and keep one state row per key.
    """
    return _deduplicate(df, key, order_by, "min_by", extra_aggs)


def keep_last(df: DataFrame, key: str, order_by: str, **extra_aggs: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. See ``keep_first``."""
    return _deduplicate(df, key, order_by, "max_by", extra_aggs)


def find_duplicate_keys(
    df: DataFrame, key: str, order_by: str, min_order_col: str
) -> DataFrame:
    """Materialize the duplicate keys, with their lowest ``order_by`` in ``min_order_col``."""
    return materialize(
        df.groupBy(key)
        .agg(F.min(order_by).alias(min_order_col), F.expr("count(*) AS copies"))
        .filter("copies > 1")
        .drop("copies")
    )


def find_duplicate_rows(
    df: DataFrame,
    key: str,
    order_by: str,
    min_order_col: str,
    dup_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows ``keep_first`` drops, with the kept row's ``order_by`` in ``min_order_col``.

    Pass the result of ``find_duplicate_keys`` as ``dup_keys_df`` to avoid recomputing it.
    """
    if dup_keys_df is None:
        dup_keys_df = find_duplicate_keys(df, key, order_by, min_order_col)
    candidates_df, _ = split_by_bloom_filter(df, dup_keys_df, key)
    joined_df = lookup_join(
        candidates_df, dup_keys_df, key, row_id=order_by, nulls_match=True
    )
    return joined_df.filter(f"{order_by} > {min_order_col}")


def _deduplicate(
    df: DataFrame, key: str, order_by: str, agg_func: str, extra_aggs: dict[str, str]
) -> DataFrame:
    # One aggregate per column, rather than one over a struct, lets Spark prune unused columns.
    column_exprs = {
        name: f"{agg_func}({name}, {order_by})" for name in df.columns
    } | extra_aggs
    aggregates = [
        F.expr(f"{sql} AS {name}") for name, sql in column_exprs.items() if name != key
    ]
    return df.groupBy(key).agg(*aggregates).selectExpr(*column_exprs)
