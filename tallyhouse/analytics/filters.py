"""Dashboard filters on date range, category and warehouse, and the available values for each."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import Keys, roll_up_many
from tallyhouse.functions.arithmetic import is_true
from tallyhouse.operators.frames import create_local_frame, union_all, explode_records
from tallyhouse.operators.ranking import rank_labels

FILTERS_PER_MASK = 63

SLICE_COLUMNS = (
    "filter_id",
    "sale_seq",
    "inventory_seq",
    "transaction_id",
    "sku_id",
    "sale_date",
    "category",
    "warehouse",
    "is_ghost",
    "revenue",
    "margin",
    "nps",
    "ticket_active",
    "review_age_days",
)


@dataclass(frozen=True)
class SaleFilter:
    """Sale predicates combined with AND. Incomplete date ranges and empty lists are ignored.

    A date range excludes undated sales, and either list excludes sales of unlisted SKUs.
    """

    date_from: date | None = None
    date_to: date | None = None
    categories: tuple[str | None, ...] = ()
    warehouses: tuple[str | None, ...] = ()

    def condition(self) -> Column:
        """Build a predicate on facts or stored truth that allows partition and file pruning."""
        predicates = []
        if self.date_from and self.date_to:
            first_month = self.date_from.isoformat()[:7]
            last_month = self.date_to.isoformat()[:7]
            predicates.append(F.col("sale_month").between(first_month, last_month))
            predicates.append(F.col("sale_date").between(self.date_from, self.date_to))
        if self.categories:
            predicates.append(F.col("category").isin(*self.categories))
        if self.warehouses:
            predicates.append(F.col("warehouse").isin(*self.warehouses))
        return reduce(operator.and_, predicates) if predicates else F.lit(True)


def load_filters(saved_filters: DataFrame) -> dict[int, SaleFilter]:
    """Collect saved filters to the driver, keyed by id. The table does not grow with sales."""
    return {
        row.filter_id: SaleFilter(
            row.date_from,
            row.date_to,
            tuple(row.categories or ()),
            tuple(row.warehouses or ()),
        )
        for row in saved_filters.collect()
    }


def explode_by_filter(df: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
    """Emit each row once per matching condition, tagged with that condition's ``filter_id``."""
    filter_ids = F.array(
        *(F.when(condition, filter_id) for filter_id, condition in conditions.items())
    )
    tagged = df.withColumn("filter_id", F.explode(filter_ids.cast("array<bigint>")))
    return tagged.filter("filter_id IS NOT NULL")


def roll_up_per_filter(
    facts: DataFrame,
    filters: Mapping[int, SaleFilter],
    grains: Sequence[Keys],
    measures: Sequence[str] | None = None,
    gather_by: Keys = (),
) -> list[DataFrame]:
    """Return one roll-up per grain of the sales matching each filter, keyed by ``filter_id``.

    A sale may match many filters. To avoid duplicating it per filter, each sale gets a bitmask of
    its matches. A single scan aggregates by mask, and only the aggregates are exploded per filter.

    ``gather_by`` lists high-cardinality keys, such as the SKU. Rows are repartitioned by these keys
    before the explode, so aggregating by filter and those keys needs no further shuffle.
    """
    batches = list(batched(filters.items(), FILTERS_PER_MASK)) or [()]
    rollups = [
        _roll_up_by_mask(facts, dict(batch), grains, measures, gather_by)
        for batch in batches
    ]
    return [union_all(grain_rollups) for grain_rollups in zip(*rollups, strict=True)]


def pad_missing_filters(
    rollup: DataFrame, filters: Mapping[int, SaleFilter]
) -> DataFrame:
    """Add a placeholder row per filter so that filters matching no sales still get KPIs."""
    placeholders = create_local_frame(
        rollup.sparkSession, zip(filters), "filter_id bigint"
    )
    return rollup.unionByName(placeholders, allowMissingColumns=True)


def apply_filters(facts: DataFrame, filters: Mapping[int, SaleFilter]) -> DataFrame:
    """Return the sales matching each filter, in a single pass over the facts."""
    conditions = {
        filter_id: sale_filter.condition() for filter_id, sale_filter in filters.items()
    }
    return explode_by_filter(facts, conditions).selectExpr(*SLICE_COLUMNS)


def filter_domains(truth: DataFrame) -> DataFrame:
    """Return the min and max sale dates, and the categories and warehouses that have sales."""
    date_ranges = truth.groupBy("category", "warehouse").agg(
        F.expr("string(min(sale_date)) AS min_date"),
        F.expr("string(max(sale_date)) AS max_date"),
    )
    kinds = ("min_date", "max_date", "category", "warehouse")
    unpivoted = date_ranges.select(
        explode_records({"kind": kind, "choice": F.col(kind)} for kind in kinds)
    )
    choices = (
        unpivoted.filter("choice IS NOT NULL")
        .groupBy(
            "kind",
            F.expr("if(kind IN ('min_date', 'max_date'), NULL, choice) AS label"),
        )
        .agg(F.expr("if(kind = 'max_date', max(choice), min(choice)) AS choice"))
    )
    return rank_labels(choices, ["choice"], ["kind"]).select(
        "kind", "choice", "sort_order"
    )


def _roll_up_by_mask(
    facts: DataFrame,
    filters: Mapping[int, SaleFilter],
    grains: Sequence[Keys],
    measures: Sequence[str] | None,
    gather_by: Keys,
) -> list[DataFrame]:
    conditions = [sale_filter.condition() for sale_filter in filters.values()]
    bits = (
        is_true(condition).cast("bigint") * (1 << bit)
        for bit, condition in enumerate(conditions)
    )
    matched = facts.filter(reduce(operator.or_, conditions, F.lit(False)))
    with_mask = matched.withColumn("mask", sum(bits, F.lit(0)))
    mask_conditions = {
        filter_id: F.expr(f"(mask & {1 << bit}) != 0")
        for bit, filter_id in enumerate(filters)
    }
    rollups = roll_up_many(with_mask, [("mask", *grain) for grain in grains], measures)
    if gather_by:
        # Without an explicit count, AQE would size the partitions for the rows before the explode.
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rollups = [rollup.repartition(num_partitions, *gather_by) for rollup in rollups]
    return [explode_by_filter(rollup, mask_conditions) for rollup in rollups]
