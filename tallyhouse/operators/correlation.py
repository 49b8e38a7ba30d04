"""Pairwise Pearson correlations for many columns in a single scan.

With SQL aggregates, 16 columns need well over a thousand buffer updates per row. Matrix products
compute the same moments for a whole batch at once; Spark then merges the per-partition moments.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOMENTS_SCHEMA = (
    "col_x string, col_y string, n double, mean_x double, mean_y double, "
    "xx double, yy double, xy double, min_x double, max_x double, min_y double, max_y double"
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(col_x, col_y, pairs, pearson)`` for each ordered pair of columns.

    Each pair uses the rows where both columns have a value. ``pearson`` is null if either column
    is constant on those rows.
    """
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    # Add an all-null row so that every pair is emitted even if the input has no partitions.
    null_row_df = df.sparkSession.sql(
        f"SELECT {', '.join('double(NULL)' for _ in columns)}"
    )
    moments_df = numeric_df.union(null_row_df).mapInArrow(
        _make_moments_reducer(list(columns)), _MOMENTS_SCHEMA
    )

    pair_window = "OVER (PARTITION BY col_x, col_y)"
    centred_df = moments_df.selectExpr(
        "*",
        f"mean_x - try_divide(sum(n * mean_x) {pair_window}, sum(n) {pair_window}) AS dx",
        f"mean_y - try_divide(sum(n * mean_y) {pair_window}, sum(n) {pair_window}) AS dy",
    )
    pearson_sql = """
        CASE WHEN min(min_x) < max(max_x) AND min(min_y) < max(max_y) THEN if(
            col_x = col_y,
            1,
            try_divide(sum(xy + n * dx * dy), sqrt(sum(xx + n * dx * dx) * sum(yy + n * dy * dy)))
        ) END AS pearson
    """
    return centred_df.groupBy("col_x", "col_y").agg(
        F.expr("bigint(sum(n)) AS pairs"), F.expr(pearson_sql)
    )


def _make_moments_reducer(columns: list[str]) -> Callable[[Iterator], Iterator]:
    """Build a function that reduces a partition's batches to one row of moments per column pair.

    Entry ``[i, j]`` of each matrix describes column ``i`` on the rows where ``j`` is also non-null.
    The functions are nested so that they are serialized by value and executors do not need this
    package installed.
    """
    num_cols = len(columns)

    def compute_batch_moments(values):
        present = ~np.isnan(values)
        mask = present.astype(float)
        centre = np.nansum(values, axis=1) / np.maximum(mask.sum(axis=1), 1)
        centred = np.where(present, values - centre[:, None], 0.0)
        n = mask @ mask.T
        mean = centred @ mask.T / np.maximum(n, 1)
        xx = centred**2 @ mask.T - n * mean**2
        xy = centred @ centred.T - n * mean * mean.T
        paired = [values.compress(row_mask, axis=1) for row_mask in present]
        mins = np.stack(
            [np.fmin.reduce(v, axis=1, initial=np.inf) for v in paired], axis=1
        )
        maxs = np.stack(
            [np.fmax.reduce(v, axis=1, initial=-np.inf) for v in paired], axis=1
        )
        return n, mean + centre[:, None], xx, xy, mins, maxs

    def reduce_partition(batches):
        n, mean, xx, xy, mins, maxs = compute_batch_moments(np.empty((num_cols, 0)))
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            batch_n, batch_mean, batch_xx, batch_xy, batch_mins, batch_maxs = (
                compute_batch_moments(values)
            )
            weight = batch_n / np.maximum(n + batch_n, 1)
            delta = batch_mean - mean
            xx = xx + batch_xx + n * weight * delta**2
            xy = xy + batch_xy + n * weight * delta * delta.T
            n, mean = n + batch_n, mean + weight * delta
            mins = np.minimum(mins, batch_mins)
            maxs = np.maximum(maxs, batch_maxs)
        matrices = {
            "n": n,
            "mean_x": mean,
            "mean_y": mean.T,
            "xx": xx,
            "yy": xx.T,
            "xy": xy,
            "min_x": mins,
            "max_x": maxs,
            "min_y": mins.T,
            "max_y": maxs.T,
        }
        names = {
            "col_x": np.repeat(columns, num_cols),
            "col_y": np.tile(columns, num_cols),
        }
        yield pa.record_batch(
            {**names, **{key: m.ravel() for key, m in matrices.items()}}
        )

    return reduce_partition
