"""Audit of cleaning decisions, with the affected raw record count and rationale for each."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.cleaning import inventory, sales
from tallyhouse.functions.arithmetic import is_true
from tallyhouse.functions.cells import text
from tallyhouse.functions.statistics import sample_skewness
from tallyhouse.operators.frames import alias_columns, union_all, explode_records
from tallyhouse.operators.repair import measure_fences
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.schemas import FEEDBACK, INVENTORY, SALES
from tallyhouse.sources.tables import Tables

# User-facing audit labels for decisions, methods and distribution shapes.
FLAG = "Marcar como excluidos"
REMOVE = "Eliminar"
REMOVE_DUPLICATES = "Eliminar duplicados"
FILL = "Imputar faltantes"
FILL_OR_REPLACE = "Imputar faltantes o fuera de rango"
BY_FENCES = "IQR y costo <= 0"
BY_VALIDITY = "Reglas de validez"
BY_FIRST = "Conservar primera ocurrencia"
BY_MEDIAN = "Mediana"
BY_LABEL = "Categoria Desconocido"
ASYMMETRIC = "asimetrica"
SYMMETRIC = "aproximadamente simetrica"

TREATMENTS = {
    INVENTORY.dataset: "Suspect costs are copied out for checking; every listing stays.",
    SALES.dataset: "Future and non-positive sales are removed; odd delivery times only counted.",
    FEEDBACK.dataset: "Only the earliest response with each id stays.",
}


def skew_diagnosis(raw: Tables) -> DataFrame:
    """Compute skewness of raw stock, unit cost and shipping cost to justify median imputation."""

    def compute_skewness(df: DataFrame, *columns: str) -> DataFrame:
        return df.agg(
            explode_records(
                {
                    "column_name": name,
                    "value_count": F.count(name),
                    "skewness": sample_skewness(F.col(name)),
                }
                for name in columns
            )
        )

    skewness_df = compute_skewness(
        inventory.standardise(raw.inventory), "stock", "unit_cost"
    ).union(compute_skewness(sales.typed(raw.sales), "shipping_cost"))
    shape = F.when(_is_asymmetric(F.col("skewness")), ASYMMETRIC).otherwise(SYMMETRIC)
    return skewness_df.withColumns({"shape": shape, "advice": F.lit(BY_MEDIAN)})


def exclusion_counts(raw: Tables, as_of: date) -> DataFrame:
    """Count the violations of each cleaning rule and the rows actually removed."""
    sales_df = sales.validated(raw.sales, as_of)
    inventory_issues, delivery_fences = run_concurrently(
        sales_df.sparkSession,
        lambda: _count_inventory_issues(raw.inventory),
        lambda: measure_fences(sales_df, "delivery_days"),
    )
    violation_counts = {
        INVENTORY.dataset: inventory_issues.selectExpr(
            "suspect_costs AS outliers_costos"
        ),
        SALES.dataset: sales_df.agg(
            *alias_columns(
                fechas_futuras=F.count_if("is_future"),
                cantidades_no_positivas=F.count_if("bad_quantity"),
                outliers_entrega=F.count_if(
                    delivery_fences.is_outlier("delivery_days")
                ),
                rows_removed=F.count_if(F.expr(sales.IS_EXCLUDED)),
            )
        ),
        FEEDBACK.dataset: _count_feedback_issues(raw.feedback).selectExpr(
            "repeats AS duplicates_removed", "repeats AS rows_removed"
        ),
    }
    return union_all(
        counts.select(
            F.lit(dataset).alias("dataset"),
            explode_records(
                {"rule": rule, "records": F.col(rule)} for rule in counts.columns
            ),
            F.lit(TREATMENTS[dataset]).alias("reason"),
        )
        for dataset, counts in violation_counts.items()
    )


def cleaning_ledger(raw: Tables, as_of: date) -> DataFrame:
    """Return the eight cleaning decisions. A record is counted once for each issue it has."""
    inventory_entries = [
        _build_entry(
            1,
            "inventory: unit_cost",
            FLAG,
            "suspect_costs",
            BY_FENCES,
            "A cost that is not positive or far from all others needs checking at its source.",
        ),
        _build_median_entry(
            4, "inventory: stock, lead_time_days", "no_stock + no_lead_time", "stock"
        ),
        _build_median_entry(5, "inventory: unit_cost", "no_cost", "unit_cost"),
    ]
    sales_entries = [
        _build_entry(
            2,
            "sales: quantity, sale_date",
            REMOVE,
            "bad_quantities + future_dates",
            BY_VALIDITY,
            "A sale of no units, or on a day still to come, would misstate revenue and margin.",
        ),
        _build_median_entry(
            6, "sales: shipping_cost", "no_shipping_cost", "shipping_cost"
        ),
        _build_entry(
            8,
            "sales: shipping_status",
            FILL,
            "no_status",
            BY_LABEL,
            "Calling the status unknown keeps the sale without claiming that it was delivered.",
        ),
    ]
    feedback_entries = [
        _build_entry(
            3,
            "feedback: feedback_id",
            REMOVE_DUPLICATES,
            "repeats",
            BY_FIRST,
            "A response that was sent twice must not weigh twice in scores and ticket rates.",
        ),
        _build_entry(
            7,
            "feedback: product_rating, age",
            FILL_OR_REPLACE,
            "no_rating_or_age",
            BY_MEDIAN,
            "The median of the valid answers is itself on the scale and keeps the response usable.",
        ),
    ]
    return union_all(
        [
            _count_inventory_issues(raw.inventory).select(
                explode_records(inventory_entries)
            ),
            _count_sales_issues(raw.sales, as_of).select(
                explode_records(sales_entries)
            ),
            _count_feedback_issues(raw.feedback).select(
                explode_records(feedback_entries)
            ),
        ]
    )


def decision_totals(ledger: DataFrame) -> DataFrame:
    """Sum the ledger's record counts by decision type."""
    return ledger.groupBy("decision").agg(F.sum("records").alias("records"))


def _is_asymmetric(skewness: Column) -> Column:
    return is_true(F.abs(skewness) >= rules.ASYMMETRIC_SKEWNESS)


def _build_entry(
    entry_id: int,
    field: str,
    decision: str,
    count_expr: str,
    method: str,
    justification: Column | str,
) -> dict[str, object]:
    return {
        "entry": entry_id,
        "field": field,
        "decision": decision,
        "records": F.expr(count_expr),
        "method": method,
        "skewness": F.expr("double(NULL)"),
        "justification": justification,
    }


def _build_median_entry(
    entry_id: int, field: str, count_expr: str, column: str
) -> dict[str, object]:
    skewness = F.col(f"{column}_skewness")
    justification = (
        F.when(
            skewness.isNull(),
            "Too few values to judge their shape; the median is safe.",
        )
        .when(
            _is_asymmetric(skewness),
            F.format_string(
                "With a skewness of %.2f, the tail would drag a mean.", skewness
            ),
        )
        .otherwise(
            F.format_string(
                "With a skewness of %.2f, the median is close to the mean.", skewness
            )
        )
    )
    return {
        **_build_entry(entry_id, field, FILL, count_expr, BY_MEDIAN, justification),
        "skewness": skewness,
    }


def _count_inventory_issues(raw_df: DataFrame) -> DataFrame:
    missing_flags = {
        "no_stock": text("stock").isNull(),
        "no_lead_time": text("lead_time_days").isNull(),
    }
    inventory_df = inventory.standardise(raw_df.withColumns(missing_flags))
    fences = measure_fences(inventory_df, "unit_cost")
    return inventory_df.agg(
        *alias_columns(
            **{name: F.count_if(name) for name in missing_flags},
            no_cost=F.count_if(F.col("unit_cost").isNull()),
            suspect_costs=F.count_if(inventory.is_cost_exception(fences)),
            stock_skewness=sample_skewness(F.col("stock")),
            unit_cost_skewness=sample_skewness(F.col("unit_cost")),
        )
    )


def _count_sales_issues(raw_df: DataFrame, as_of: date) -> DataFrame:
    missing_flags = {
        "no_shipping_cost": text("shipping_cost").isNull(),
        "no_status": text("shipping_status").isNull(),
    }
    return sales.validated(raw_df.withColumns(missing_flags), as_of).agg(
        *alias_columns(
            **{name: F.count_if(name) for name in missing_flags},
            bad_quantities=F.count_if("bad_quantity"),
            future_dates=F.count_if("is_future"),
            shipping_cost_skewness=sample_skewness(F.col("shipping_cost")),
        )
    )


def _count_feedback_issues(raw_df: DataFrame) -> DataFrame:
    missing_count = F.count_if(text("product_rating").isNull()) + F.count_if(
        text("age").isNull()
    )
    counts_by_id = raw_df.groupBy(text(FEEDBACK.key)).agg(
        *alias_columns(responses=F.count("*"), gaps=missing_count)
    )
    return counts_by_id.selectExpr(
        "zeroifnull(sum(responses - 1)) AS repeats",
        "zeroifnull(sum(gaps)) AS no_rating_or_age",
    )
