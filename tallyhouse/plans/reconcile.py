"""Reconcile ghost sales (unmatched SKUs) with the current catalogue to backfill their margins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning import sales, truth
from tallyhouse.operators.joins import join_on, lookup_join
from tallyhouse.operators.near_match import nearest_codes
from tallyhouse.runtime import materialize
from tallyhouse.sources.schemas import SEQUENCE
from tallyhouse.sources.store import Store

RECONCILED = "reconciled_sales"
FOR_REVIEW = "sales_for_review"


def reconcile_ghost_sales(
    clean_sales: DataFrame, previous_master: DataFrame, master: DataFrame, store: Store
) -> DataFrame:
    """Resolve sales whose SKU is not in ``previous_master`` against the clean, current ``master``.

    A sale is ``listed`` if its SKU is now in the master, or ``corrected`` if it has a unique best
    fuzzy match, allowing for case, padding and one typo. These sales get the matched product's cost
    and a margin. The rest (``no_code``, ``ambiguous`` or ``unknown``) are published for review.
    Returns the union of both persisted tables.
    """
    sold_skus, known_skus = (
        df.select("sku_id").distinct() for df in (clean_sales, previous_master)
    )
    resolutions = _resolve_ghost_codes(
        materialize(join_on(sold_skus, known_skus, ["sku_id"], "anti")), master
    )
    ghost_sales = lookup_join(
        clean_sales, resolutions, "sku_id", row_id=SEQUENCE, nulls_match=True
    )
    classified = materialize(
        ghost_sales.select(
            F.col(SEQUENCE).alias("sale_seq"),
            *resolutions.columns,
            sales.revenue().alias("revenue"),
            truth.margin().alias("margin"),
        )
    )
    is_resolved = F.col("resolved_sku").isNotNull()
    unresolved = classified.filter(~is_resolved).select(
        "sale_seq", "sku_id", "resolution", "revenue"
    )
    stored = store.publish(
        {RECONCILED: classified.filter(is_resolved), FOR_REVIEW: unresolved}
    )
    return stored[RECONCILED].unionByName(stored[FOR_REVIEW], allowMissingColumns=True)


def _resolve_ghost_codes(ghost_skus: DataFrame, master: DataFrame) -> DataFrame:
    """Return the resolution status and matched product, if any, for each distinct ghost SKU."""
    known_skus = master.selectExpr("sku_id", "true AS is_listed")
    fuzzy_matches = nearest_codes(
        ghost_skus.filter("sku_id IS NOT NULL"), known_skus, "sku_id"
    )
    resolution_expr = """
        CASE WHEN sku_id IS NULL THEN 'no_code' WHEN is_listed THEN 'listed'
             WHEN candidate_count = 1 THEN 'corrected' WHEN candidate_count > 1 THEN 'ambiguous'
             ELSE 'unknown' END
    """
    resolved_sku_expr = (
        "CASE resolution WHEN 'listed' THEN sku_id WHEN 'corrected' THEN match END"
    )
    resolved = materialize(
        ghost_skus.join(known_skus, "sku_id", "left")
        .join(fuzzy_matches, "sku_id", "left")
        .withColumn("resolution", F.expr(resolution_expr))
        .selectExpr("sku_id", "resolution", f"{resolved_sku_expr} AS resolved_sku")
    )
    products = master.selectExpr(
        "sku_id AS resolved_sku", "category", "warehouse", "unit_cost"
    )
    return materialize(
        lookup_join(resolved, products, "resolved_sku", "left", row_id="sku_id")
    )
