"""Delivery and satisfaction metrics by city, warehouse and *zone* (a city-warehouse pair)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import (
    Keys,
    count_of,
    mean,
    means,
    roll_up,
    summarise,
    partial_agg_names,
    partial_agg_sums,
    ticket_rate,
    non_null_count,
)
from tallyhouse.functions.arithmetic import MICROS, is_true, to_micros, percentage
from tallyhouse.functions.statistics import pearson
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.quantiles import grouped_quantiles, value_counts
from tallyhouse.operators.ranking import rank_all, rank_labels, top_rows
from tallyhouse.runtime import materialize

ZONE = ("city", "warehouse")

# Z-score for a 95% confidence interval, and the minimum sample size for the normal approximation.
CONFIDENCE_Z = 1.96
MIN_RATED_SALES = 30


def city_service(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute mean delivery time and NPS per destination city."""
    return summarise(facts, [*within, "city"], **means("delivery_days", "nps"))


def city_nps(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute mean NPS per city, rounded to two decimal places."""
    return summarise(facts, [*within, "city"], nps=F.bround(mean("nps"), 2))


def zone_service(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute mean delivery time, mean NPS, ticket rate and order count per zone."""
    return summarise(
        facts,
        [*within, *ZONE],
        zone=F.concat_ws(" / ", *ZONE),
        **means("delivery_days", "nps"),
        ticket_rate=ticket_rate(),
        order_count=count_of("orders"),
    )


def critical_zones(facts: DataFrame, within: Keys = (), count: int = 15) -> DataFrame:
    """Return the ``count`` zones with the lowest mean NPS, regardless of sample size."""
    return top_rows(
        zone_service(facts, within), [F.asc_nulls_last("nps"), *ZONE], count, within
    )


def status_volume(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute order count and mean delivery time per shipping status."""
    return summarise(
        facts,
        [*within, "shipping_status"],
        sale_count=count_of("orders"),
        **means("delivery_days"),
    )


def warehouse_scorecard(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute service metrics per warehouse, ranked by ascending mean NPS."""
    warehouses = summarise(
        facts,
        [*within, "warehouse"],
        **means("delivery_days", "nps"),
        ticket_rate=ticket_rate(),
        **means("review_age_days"),
    )
    return rank_labels(warehouses, [F.asc_nulls_last("nps"), "warehouse"], within)


def warehouse_ticket_pct(facts: DataFrame, within: Keys = ()) -> DataFrame:
    """Compute the percentage of sales with an active ticket per warehouse, to two decimals."""
    return summarise(
        facts, [*within, "warehouse"], ticket_pct=F.bround(ticket_rate() * 100, 2)
    )


def city_delivery_corr(facts: DataFrame) -> DataFrame:
    """Rank cities by the absolute correlation between delivery time and NPS, strongest first.

    ``city`` is free text, so its cardinality may far exceed the number of real cities.
    """
    cities = summarise(
        facts,
        ["city"],
        **means("delivery_days", "nps"),
        pairs=F.regr_count("nps", "delivery_days"),
        pearson=pearson(F.col("delivery_days"), F.col("nps")),
    )
    abs_corr_desc = F.round(F.abs("pearson"), 9).desc_nulls_last()
    ranked = rank_all(cities, [abs_corr_desc, "city"])
    return ranked.withColumn("sort_order", F.col("sort_order").cast("int"))


def delivery_sla(facts: DataFrame) -> DataFrame:
    """Compute each zone's late-delivery rate and delay in days against the promised lead time."""
    gap_counts = value_counts(
        facts.filter("warehouse IS NOT NULL"), ZONE, "delivery_gap_days"
    )
    measured_count = F.sum("weight")
    late_count = F.expr("sum(if(value > 0, weight, 0))")
    delay_stats = gap_counts.groupBy(*ZONE).agg(
        *alias_columns(
            measured=measured_count,
            late_count=late_count,
            late_pct=percentage(late_count, measured_count),
            mean_gap=F.sum(to_micros("value") * F.col("weight"))
            / (measured_count * MICROS),
        )
    )
    gap_quantiles = grouped_quantiles(
        gap_counts, ZONE, {"median_gap": 0.5, "p90_gap": 0.9}
    )
    return delay_stats.join(gap_quantiles.drop("value_count"), list(ZONE))


def zone_nps_confidence(facts: DataFrame) -> DataFrame:
    """Compute NPS confidence intervals per zone and flag those entirely below the overall mean."""
    rated_sales = facts.filter("warehouse IS NOT NULL AND nps IS NOT NULL")
    zones = materialize(
        rated_sales.groupBy(*ZONE).agg(
            *alias_columns(
                rated_sales=non_null_count("nps"),
                nps=mean("nps"),
                std_error=F.stddev_samp("nps") / F.sqrt(non_null_count("nps")),
            ),
            *partial_agg_sums(rated_sales, of=["nps"]),
        )
    )
    overall_nps = zones.agg(mean("nps")).scalar()
    margin_of_error = F.col("std_error") * CONFIDENCE_Z
    lower = F.col("nps") - margin_of_error
    upper = F.col("nps") + margin_of_error
    is_below_overall = is_true(
        (F.col("rated_sales") >= MIN_RATED_SALES) & (upper < overall_nps)
    )
    return zones.drop(*partial_agg_names(zones)).withColumns(
        {"lower_bound": lower, "upper_bound": upper, "clearly_worse": is_below_overall}
    )


def rolling_warehouse_service(facts: DataFrame, days: int = 28) -> DataFrame:
    """Compute trailing late-delivery rate, NPS and ticket rate per warehouse and sale date.

    The window runs over daily partial aggregates, so its size depends on the number of days
    rather than on sales volume.
    """
    keys = ["warehouse", "sale_date"]
    dated_sales = facts.filter("warehouse IS NOT NULL AND sale_date IS NOT NULL")
    daily = roll_up(
        dated_sales, keys, of=["sales", "late", "tickets", "delivery_gap_days", "nps"]
    )
    window_spec = f"PARTITION BY warehouse ORDER BY unix_date(sale_date) RANGE {days - 1} PRECEDING"
    rolling_sums = daily.selectExpr(
        *keys,
        *(
            f"sum({name}) OVER ({window_spec}) AS {name}"
            for name in partial_agg_names(daily)
        ),
    )
    return summarise(
        rolling_sums,
        keys,
        sale_count=count_of("sales"),
        late_pct=percentage(count_of("late"), non_null_count("delivery_gap_days")),
        nps=mean("nps"),
        ticket_rate=ticket_rate(),
    )
