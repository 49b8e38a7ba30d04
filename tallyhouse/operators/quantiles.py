"""Exact, linearly interpolated quantiles that never collect a column's values on one node.

Spark's ``percentile`` merges all distinct values of a group in the memory of one task. This module
builds a histogram with a fixed number of buckets instead. Cumulative counts locate the bucket that
holds each target rank, and that bucket's minimum and maximum *bracket* the result. If they are
equal, the bracket has converged. Otherwise only the values inside it are bucketed again.

The initial buckets resolve cents for values below a thousand, so typical prices, day counts and
scores take one scan. Each further scan narrows a bracket by a factor of 65,536.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import lerp
from tallyhouse.functions.memo import built_once
from tallyhouse.operators.frames import create_local_frame
from tallyhouse.operators.joins import broadcast_if_small, join_on
from tallyhouse.runtime import materialize

# Linear near zero, logarithmic further out and clamped beyond nine million: 3.2 million buckets.
_FIRST_BUCKET = "floor(signum({0}) * least(log1p(abs({0})), 16) * 100000)"
_INNER_BUCKET = "floor((value - low) / (high - low) * 65536)"

_BRACKET_TYPES = {
    "total": "bigint",
    "rank": "bigint",
    "below": "bigint",
    "low": "double",
    "high": "double",
}


@dataclass(frozen=True)
class Quantiles:
    """A column's non-null count and its quantiles as exact fractions, if it has any values."""

    count: int = 0
    at: Mapping[float, Fraction] | None = None


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute ungrouped quantiles for each column, sharing scans across columns.

    Only the brackets are collected to the driver: at most two rows per column and probability.
    """
    casts_sql = ", ".join(f"double({column})" for column in columns)
    values_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (position, value)", "1L AS weight"
    )
    values_df = values_df.filter("value IS NOT NULL")
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"position": "int", **_BRACKET_TYPES}.items()
    )

    converged = []
    brackets = _initial_brackets(values_df, ["position"], probabilities).collect()
    while True:
        converged += [row for row in brackets if row.low == row.high]
        pending = [row for row in brackets if row.low < row.high]
        if not pending:
            break
        pending_df = F.broadcast(create_local_frame(df.sparkSession, pending, schema))
        brackets = _narrow_brackets(values_df, ["position"], pending_df).collect()

    result = {}
    for position, column in enumerate(columns):
        rows = [row for row in converged if row.position == position]
        values_by_rank = {row.rank: _to_decimal_fraction(row.low) for row in rows}
        result[column] = (
            _interpolate(rows[0].total, values_by_rank, probabilities)
            if rows
            else Quantiles()
        )
    return result


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each non-null value per group and materialize as ``(*keys, value, weight)``."""
    counts_df = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, F.expr(f"double({column}) AS value"))
        .agg(F.expr("count(*) AS weight"))
    )
    return materialize(counts_df)


def grouped_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles per group from ``value_counts``, for any number and size of groups.

    Returns the keys, ``value_count`` and one column per named probability.
    """
    brackets_df = materialize(
        _initial_brackets(counts_df, keys, list(probabilities.values()))
    )
    while pending_count := brackets_df.filter("low < high").count():
        pending_df = broadcast_if_small(brackets_df.filter("low < high"), pending_count)
        converged_df = brackets_df.filter("low = high")
        brackets_df = materialize(
            converged_df.unionByName(_narrow_brackets(counts_df, keys, pending_df))
        )
    return brackets_df.groupBy(*keys, F.expr("total AS value_count")).agg(
        *(
            _interpolation_expr(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def _to_decimal_fraction(value: float) -> Fraction:
    """Convert a float to a fraction using its decimal repr rather than its binary approximation."""
    return Fraction(repr(value))


def _rank_position_sql(probability: float) -> tuple[str, str, int]:
    """Return ``probability * (total - 1)`` as quotient SQL, remainder SQL and the denominator."""
    numerator, denominator = (
        _to_decimal_fraction(probability).limit_denominator(10**6).as_integer_ratio()
    )
    scaled = f"((total - 1) * {numerator})"
    return f"({scaled} DIV {denominator})", f"({scaled} % {denominator})", denominator


def _aggregate_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Compute each bucket's weight, min and max, plus its group's total and preceding weight."""
    frame_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        values_df.groupBy(*keys, F.expr(f"{bucket_sql} AS bucket"))
        .agg(
            *map(
                F.expr,
                ["sum(weight) AS size", "min(value) AS low", "max(value) AS high"],
            )
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({frame_prefix} AND CURRENT ROW) - size AS earlier",
            f"sum(size) OVER ({frame_prefix} AND UNBOUNDED FOLLOWING) AS group_size",
        )
    )


def _initial_brackets(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Bracket the one or two zero-based ranks that each probability needs, in every group."""
    ranks_sql = ", ".join(
        f"{quotient}, {quotient} + least({remainder}, 1)"
        for quotient, remainder, _ in map(_rank_position_sql, probabilities)
    )
    return (
        _aggregate_buckets(values_df, keys, _FIRST_BUCKET.format("value"))
        .withColumnsRenamed({"group_size": "total", "earlier": "below"})
        .selectExpr("*", f"explode(array_distinct(array({ranks_sql}))) AS rank")
        .filter("rank >= below AND rank < below + size")
        .selectExpr(*keys, *_BRACKET_TYPES)
    )


def _narrow_brackets(
    values_df: DataFrame, keys: Sequence[str], brackets_df: DataFrame
) -> DataFrame:
    """Narrow each bracket to the sub-bucket that contains its target rank."""
    in_range_df = join_on(
        values_df.selectExpr("*", f"{_FIRST_BUCKET.format('value')} AS origin"),
        brackets_df.selectExpr("*", f"{_FIRST_BUCKET.format('low')} AS origin"),
        [*keys, "origin"],
    ).filter("value BETWEEN low AND high")
    return (
        _aggregate_buckets(
            in_range_df, [*keys, "total", "rank", "below"], _INNER_BUCKET
        )
        .withColumn("below", F.expr("below + earlier"))
        .filter("rank >= below AND rank < below + size")
        .selectExpr(*keys, *_BRACKET_TYPES)
    )


def _interpolate(
    count: int, values_by_rank: Mapping[int, Fraction], probabilities: Sequence[float]
) -> Quantiles:
    quantiles = {}
    for probability in probabilities:
        position = _to_decimal_fraction(probability).limit_denominator(10**6) * (
            count - 1
        )
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        quantiles[probability] = lower + (upper - lower) * (position % 1)
    return Quantiles(count, quantiles)


@built_once
def _interpolation_expr(probability: float) -> Column:
    """Build an aggregate that interpolates a quantile from a group's converged brackets."""
    quotient, remainder, denominator = _rank_position_sql(probability)
    lower = F.expr(f"max(low) FILTER (WHERE rank = {quotient})")
    upper = F.expr(f"max(low) FILTER (WHERE rank = {quotient} + least({remainder}, 1))")
    return lerp(lower, upper, F.expr(f"max({remainder}) / {denominator}"))
