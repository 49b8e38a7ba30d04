"""Data profiling for raw and clean tables: missing values, duplicates and health scores.

A raw value is missing if it is a missing-value token, and a clean value only if it is null. The
sequence column ``ingest_seq`` is excluded from both missing-value counts and row comparisons.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import prepend_literals, union_all
from tallyhouse.sources.schemas import FEEDBACK, SEQUENCE, Source
from tallyhouse.sources.tables import Tables, nullify_missing

AUDIT_STAGES = ("before", "after")
HEALTH_STAGES = ("raw", "clean")


def missing_cells(df: DataFrame) -> DataFrame:
    """Count nulls per column in one scan, as ``(row_count, column_name, missing_cells)`` rows."""
    columns = _data_columns(df)
    null_counts = df.selectExpr(
        "count(*) AS row_count",
        *(f"count(*) - count({name}) AS {name}" for name in columns),
    )
    map_entries = ", ".join(f"'{name}', {name}" for name in columns)
    return null_counts.selectExpr(
        "row_count", f"explode(map({map_entries})) AS (column_name, missing_cells)"
    )


def repeats(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, ``duplicates``, ``repeated_sets`` and ``null_pct``.

    Every row after the first with the same ``key_columns`` is a duplicate. Nulls compare equal.
    """
    columns = _data_columns(df)
    nulls_in_row = " + ".join(f"int({name} IS NULL)" for name in columns)
    counts_by_key = df.groupBy(*key_columns).agg(
        F.expr("count(*) AS _rows"), F.expr(f"sum({nulls_in_row}) AS _nulls")
    )
    return counts_by_key.selectExpr(
        "zeroifnull(sum(_rows)) AS row_count",
        "zeroifnull(sum(_rows - 1)) AS duplicates",
        "count_if(_rows > 1) AS repeated_sets",
        f"zeroifnull(100 * sum(_nulls) / (sum(_rows) * {len(columns)})) AS null_pct",
    )


def column_nulls(raw: Tables, clean: Tables) -> DataFrame:
    """Count missing values per column before and after cleaning."""
    return _missing_by_stage(raw, clean).selectExpr(
        "* EXCEPT (row_count)",
        "bround(100 * missing_cells / greatest(row_count, 1), 2) AS null_pct",
    )


def table_profile(raw: Tables, clean: Tables) -> DataFrame:
    """Return each table's row count, column count and null percentage before and after cleaning."""
    return (
        _missing_by_stage(raw, clean)
        .groupBy("dataset", "stage", "row_count")
        .agg(
            F.expr("int(count(*)) AS column_count"),
            F.expr(
                "100 * sum(missing_cells) / greatest(sum(row_count), 1) AS null_pct"
            ),
        )
    )


def cleaning_audit(raw: Tables, clean: Tables) -> DataFrame:
    """Return table profiles with each stage's health score: 100 minus its mean null percentage."""
    return table_profile(raw, clean).selectExpr(
        "*", "bround(100 - avg(null_pct) OVER (PARTITION BY stage), 2) AS stage_health"
    )


def overall_health(raw: Tables, clean: Tables) -> DataFrame:
    """Return the combined health score of all tables before and after cleaning."""
    return (
        cleaning_audit(raw, clean)
        .selectExpr("stage", "stage_health AS score")
        .distinct()
    )


def duplicate_counts(raw: Tables, clean: Tables) -> DataFrame:
    """Count duplicate ids (basis ``key``) and full rows (basis ``row``) per table and stage."""
    counts = union_all(
        prepend_literals(
            repeats(df, key_columns), dataset=source.dataset, stage=stage, basis=basis
        )
        for source, stage, df in _iter_stage_tables(raw, clean, HEALTH_STAGES)
        for basis, key_columns in {
            "key": [source.key],
            "row": _data_columns(df),
        }.items()
    )
    return counts.drop("row_count", "null_pct")


def dataset_health(raw: Tables, clean: Tables) -> DataFrame:
    """Score each table and stage as 100 minus its null and duplicate percentages.

    Duplicates are detected by id in raw feedback and by full row everywhere else.
    """
    stats_dfs = []
    for source, stage, df in _iter_stage_tables(raw, clean, HEALTH_STAGES):
        key_columns = (
            [source.key] if (source, stage) == (FEEDBACK, "raw") else _data_columns(df)
        )
        stats_dfs.append(
            prepend_literals(
                repeats(df, key_columns), dataset=source.dataset, stage=stage
            )
        )
    score_expr = (
        "greatest(100 - null_pct - 100 * duplicates / greatest(row_count, 1), 0)"
    )
    return union_all(stats_dfs).selectExpr(
        "* EXCEPT (repeated_sets)", f"bround({score_expr}, 2) AS score"
    )


def health_by_stage(raw: Tables, clean: Tables) -> DataFrame:
    """Return only the health scores, in long format for charting."""
    return dataset_health(raw, clean).select("dataset", "stage", "score")


def quality_comparison(raw: Tables, clean: Tables, excluded: Tables) -> DataFrame:
    """Pivot the raw, clean and excluded metrics into one row per table."""
    row_count = F.count("*").alias("row_count")
    excluded_counts = union_all(
        prepend_literals(df.agg(row_count), dataset=source.dataset, stage="excluded")
        for source, df in excluded.by_source()
    )

    def pivot_metric(stage: str, metric_expr: str, suffix: str) -> Column:
        return F.expr(
            f"max({metric_expr}) FILTER (WHERE stage = '{stage}') AS {stage}_{suffix}"
        )

    return (
        dataset_health(raw, clean)
        .unionByName(excluded_counts, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            *(
                pivot_metric(stage, "row_count", "rows")
                for stage in (*HEALTH_STAGES, "excluded")
            ),
            *(
                pivot_metric(stage, "bround(null_pct, 2)", "null_pct")
                for stage in HEALTH_STAGES
            ),
            pivot_metric("raw", "duplicates", "duplicates"),
            *(pivot_metric(stage, "score", "health") for stage in HEALTH_STAGES),
        )
    )


def _data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != SEQUENCE]


def _iter_stage_tables(
    raw: Tables, clean: Tables, stages: tuple[str, str]
) -> Iterator[tuple[Source, str, DataFrame]]:
    for source, df in raw.by_source():
        yield source, stages[0], nullify_missing(df, source)
    for source, df in clean.by_source():
        yield source, stages[1], df


def _missing_by_stage(raw: Tables, clean: Tables) -> DataFrame:
    return union_all(
        prepend_literals(missing_cells(df), dataset=source.dataset, stage=stage)
        for source, stage, df in _iter_stage_tables(raw, clean, AUDIT_STAGES)
    )
