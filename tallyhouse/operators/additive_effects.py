"""Least-squares additive effects of two categorical factors on a numeric column.

The fit only needs the count and sum for each pair of levels, so the input is scanned once.
The first factor may have any cardinality: given the second factor's effects, each of its effects is
a simple mean, so Spark eliminates it from the normal equations. That leaves one equation per level
of the second factor, and this system is solved directly on the driver.

If the solution is not unique, the one that minimizes the squared effects summed over rows is used.
This matters when the levels form multiple connected components with no rows in common.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import (
    prepend_literals,
    alias_columns,
    create_local_frame,
)
from tallyhouse.runtime import materialize

# Maximum cardinality of the second factor; at this size the coefficient matrix takes 32 MiB.
MAX_SECOND_LABELS = 2048


def fit_additive_effects(
    df: DataFrame, factors: tuple[str, str], value_col: str
) -> DataFrame:
    """Fit ``value = overall mean + first effect + second effect``. The input must have no nulls.

    Returns ``(factor, label, row_count, mean, adjusted_mean)``, where ``mean`` is the level's raw
    mean and ``adjusted_mean`` is the overall mean plus the level's effect.
    """
    first_col, second_col = factors
    sum_exprs = alias_columns(n=F.sum("n"), total=F.sum("total"))
    pairs_df = materialize(
        df.groupBy(
            *alias_columns(first=F.col(first_col), second=F.col(second_col))
        ).agg(*alias_columns(n=F.count("*"), total=F.sum(value_col).cast("double")))
    )
    levels = (
        pairs_df.groupBy("second")
        .agg(*sum_exprs)
        .limit(MAX_SECOND_LABELS + 1)
        .toPandas()
    )
    if len(levels) > MAX_SECOND_LABELS:
        raise ValueError(f"{second_col} has more than {MAX_SECOND_LABELS} labels")
    overall_mean = levels["total"].sum() / max(levels["n"].sum(), 1)
    levels["effect"] = _solve_second_effects(
        pairs_df, levels.set_index("second"), overall_mean
    )
    effects_df = create_local_frame(
        df.sparkSession,
        levels.itertuples(index=False),
        "second string, n bigint, total double, effect double",
    )

    first_df = (
        pairs_df.join(F.broadcast(effects_df.select("second", "effect")), "second")
        .groupBy("first")
        .agg(*sum_exprs, F.expr("sum(total - n * effect) / sum(n) AS adjusted_mean"))
    )
    second_df = effects_df.withColumn(
        "adjusted_mean", F.col("effect") + float(overall_mean)
    )
    metrics = ("n AS row_count", "total / n AS mean", "adjusted_mean")
    return prepend_literals(
        first_df.selectExpr("first AS label", *metrics), factor=first_col
    ).union(
        prepend_literals(
            second_df.selectExpr("second AS label", *metrics), factor=second_col
        )
    )


def _solve_second_effects(
    pairs_df: DataFrame, levels: pd.DataFrame, overall_mean: float
) -> np.ndarray:
    """Solve the reduced normal equations after eliminating the first factor."""
    overlaps = (
        pairs_df.groupBy("first")
        .agg(
            F.expr("collect_list(struct(second, n)) AS cells"),
            F.expr("sum(n) AS size"),
            F.expr("sum(total) / sum(n) AS mean"),
        )
        .selectExpr("*", "explode(cells) AS own")
        .selectExpr("size", "mean", "own", "explode(cells) AS other")
        .groupBy(F.expr("own.second AS label"), F.expr("other.second AS partner"))
        .agg(
            F.expr("sum(double(own.n) * other.n / size) AS weight"),
            F.expr("sum(double(own.n) * other.n / size * mean) AS explained"),
        )
        .toPandas()
    )
    row_idx, col_idx = (
        levels.index.get_indexer(overlaps[name]) for name in ("label", "partner")
    )
    n = levels["n"].to_numpy(float)
    total = levels["total"].to_numpy(float)
    normal_matrix = np.diag(n)
    normal_matrix[row_idx, col_idx] -= overlaps["weight"].to_numpy(float)
    residuals = total - np.bincount(
        row_idx, overlaps["explained"].to_numpy(float), len(n)
    )

    # The minimum-norm fit gives each factor half of a component's deviation from the overall mean.
    component = _connected_components(len(n), row_idx, col_idx)
    size, deviation = (
        np.bincount(component, w)[component] for w in (n, total - n * overall_mean)
    )
    normal_matrix += (component[:, None] == component) * np.outer(n / size, n)
    return np.linalg.solve(normal_matrix, residuals + n / size * deviation / 2)


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    component = np.arange(num_nodes)
    while (component[src] != component[dst]).any():
        np.minimum.at(component, src, component[dst])
    return component
