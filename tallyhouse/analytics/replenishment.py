"""Plan orders and identify idle stock from each product's stock, recent demand and lead time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import MICROS, clamp, to_micros
from tallyhouse.operators.frames import alias_columns

DEMAND_DAYS = 90


def replenishment_plan(
    master: DataFrame,
    valid_sales: DataFrame,
    as_of: date,
    lookback_days: int = DEMAND_DAYS,
) -> DataFrame:
    """Compute the stock status and order quantity for every product, including unsold ones.

    ``master`` must be cleaned and have one row per SKU. Demand is the units sold in the
    ``lookback_days`` ending on ``as_of``. The status is ``runs_out`` if stock does not cover
    lead-time demand, ``reorder`` if stock is at or below the reorder point, and ``idle`` if there
    is stock but no demand. Orders are sized to restore stock to the reorder point on arrival.
    """
    recent_sales = valid_sales.filter(
        F.col("sale_date").between(as_of - timedelta(lookback_days - 1), as_of)
    )
    demand = recent_sales.groupBy("sku_id").agg(F.sum("quantity").alias("units"))
    units = F.zeroifnull("units")
    stock = F.col("stock")

    # Scale amounts to integers so that comparisons and rounding up are exact.
    scale = lookback_days * MICROS
    scaled_lead_demand = units * to_micros("lead_time_days")
    scaled_stock = lookback_days * to_micros(stock)
    will_stock_out = scaled_stock < scaled_lead_demand
    needs_reorder = stock <= F.col("reorder_point")
    shortfall = clamp(
        F.zeroifnull("reorder_point") * scale + scaled_lead_demand - scaled_stock,
        lower=0,
    )
    status = (
        F.when(will_stock_out, "runs_out")
        .when(needs_reorder, "reorder")
        .when((stock > 0) & (units == 0), "idle")
        .otherwise("ok")
    )
    return master.join(demand, "sku_id", "left").select(
        "sku_id",
        "warehouse",
        "stock",
        *alias_columns(
            units=units,
            cover_days=F.try_divide(lookback_days * stock, units),
            lead_demand=scaled_lead_demand / scale,
            status=status,
            order_units=F.when(
                will_stock_out | needs_reorder, F.ceil(shortfall / scale)
            ).otherwise(0),
        ),
    )
