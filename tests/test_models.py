"""Test the models against brute-force results and held-out outcomes."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import load_facts
from tallyhouse.cleaning import inventory, sales
from tallyhouse.cleaning.truth import ColumnGroup
from tallyhouse.models import (
    categories,
    complaints,
    delivery,
    forecast,
    ghost_cost,
    queries,
    ticket_risk,
)
from tallyhouse.operators.frames import create_local_frame
from tallyhouse.operators.repair import Fences
from tallyhouse.rules import AS_OF
from tallyhouse.runtime import materialize
from tallyhouse.sources.tables import read_raw
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def small_facts(spark, small_dir):
    return materialize(load_facts(spark, small_dir, AS_OF, ColumnGroup.ALL))


def get_deliveries_without_outliers(data_dir):
    facts = run_reference_sql(data_dir, "sale_facts")
    outliers = run_reference_sql(data_dir, "iqr_outliers").query(
        "column_name == 'delivery_days'"
    )
    return facts[~facts.sale_seq.isin(outliers.ingest_seq)]


def compute_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize(
    "query",
    [
        queries.category_inference,
        queries.complaint_themes,
        queries.delivery_effect_split,
        queries.demand_forecast,
        queries.ghost_margin_estimate,
        queries.sku_segments,
        queries.ticket_risk_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "stock", ["0.1D", "3 * unit_price - shipping_cost + 1", "double(NULL)"]
)
def test_regression_is_null_without_unique_solution(small_facts, stock):
    fit = delivery.nps_regression(
        small_facts.withColumn("stock", F.expr(stock)), Fences()
    )
    assert fit.select("coefficient", "r_squared").collect() == [(None, None)] * 6


def test_regression_r_squared_is_null_for_constant_target(small_facts):
    fit = delivery.nps_regression(
        small_facts.withColumn("nps", F.lit(0.1)), Fences()
    ).collect()
    assert [row.coefficient for row in fit] == pytest.approx([0.1, 0, 0, 0, 0, 0])
    assert {row.r_squared for row in fit} == {None}


def test_ticket_risk_does_not_leak_labels_from_scored_sales(small_facts):
    flipped_label = F.expr("ticket_active != (sale_date >= DATE '2025-10-01')")
    baseline_rows, flipped_rows = (
        ticket_risk.ticket_risk(facts, date(2025, 10, 1))
        .drop("ticket_active")
        .collect()
        for facts in (
            small_facts,
            small_facts.withColumn("ticket_active", flipped_label),
        )
    )
    assert_same_rows(baseline_rows, flipped_rows)


def test_ticket_risk_without_history_or_without_tickets(small_facts):
    def get_distinct_risks(facts, cutoff_date):
        return {
            row.risk for row in ticket_risk.ticket_risk(facts, cutoff_date).collect()
        }

    assert get_distinct_risks(small_facts, date(1990, 1, 1)) == {None}
    assert get_distinct_risks(
        small_facts.withColumn("ticket_active", F.lit(False)), date(2025, 10, 1)
    ) == {0}


def test_held_out_costs_are_excluded_from_training(spark, small_dir, monkeypatch):
    # Disable outlier detection because its bounds depend on all costs, including held-out ones.
    monkeypatch.setattr(ghost_cost, "measure_fences", lambda *_: Fences())
    raw = read_raw(spark, small_dir)
    sales_df = sales.clean(raw.sales, AS_OF)
    listings_df = inventory.standardise(raw.inventory)
    perturbed_df = listings_df.withColumn(
        "unit_cost", F.expr("unit_cost * if(ingest_seq % 5 = 0, 9, 1)")
    )
    baseline_rows, perturbed_rows = (
        ghost_cost.ghost_margin_estimate(sales_df, df)
        .select("sku_id", "estimated_cost")
        .collect()
        for df in (listings_df, perturbed_df)
    )
    assert_same_rows(baseline_rows, perturbed_rows)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([("A", 5.0), ("B", 5.0), ("B", 5.0)], "B"),
        ([("A", 5.0), ("A", 6.0)], "A"),
        ([("A", 1.0), ("A", 1.2), ("B", 900.0)], "B"),
    ],
)
def test_infer_categories_with_minimal_training_data(spark, training, expected):
    rows = [(ingest_seq, *row) for ingest_seq, row in enumerate(training, 1)] + [
        (5, "Held", 900.0)
    ]
    listings_df = create_local_frame(
        spark, rows, "ingest_seq bigint, category string, unit_cost double"
    )
    listings_df = listings_df.selectExpr(
        "*",
        "'k' AS sku_id",
        "1D AS stock",
        "double(NULL) AS lead_time_days",
        "3 AS reorder_point",
    )
    (row,) = categories.infer_categories(listings_df).collect()
    assert row.predicted_category == expected
    assert row.confidence is None if expected is None else 0 < row.confidence <= 1


def test_forecast_ignores_sales_after_cutoff(small_facts):
    baseline_rows, truncated_rows = (
        forecast.demand_forecast(facts, date(2025, 12, 1))
        .drop("actual_units")
        .collect()
        for facts in (small_facts, small_facts.where("sale_date < '2025-12-01'"))
    )
    assert_same_rows(baseline_rows, truncated_rows)


def test_forecast_ignores_sale_with_mistyped_year():
    start_month = 2026 * 12
    history = {start_month - lag: 3000 - 20 * lag for lag in range(1, 25)}
    baseline = forecast.forecast_totals(history, [start_month])
    assert forecast.forecast_totals(
        history | {1925 * 12: 1}, [start_month]
    ) == pytest.approx(baseline)


def test_forecast_is_robust_to_single_outlier_month():
    start_month = 2026 * 12
    history = {start_month - lag: 3000 - 20 * lag for lag in range(1, 25)}
    baseline = forecast.forecast_totals(history, [start_month])
    with_outlier = forecast.forecast_totals(
        history | {start_month - 2: 40_000}, [start_month]
    )
    assert with_outlier == pytest.approx(baseline, rel=0.05)


def extract_themes(spark, comments, **options):
    """Extract complaint themes from synthetic ``(transaction_id, nps, text, count)`` tuples."""
    rows = [row[:3] for row in comments for _ in range(row[3])]
    feedback_df = create_local_frame(
        spark,
        [(ingest_seq, *row) for ingest_seq, row in enumerate(rows)],
        "ingest_seq bigint, transaction_id string, nps double, comment_text string",
    )
    sales_rows = [
        ("laptop", "Laptops"),
        ("laptop", "Laptops"),
        ("tablet", "Tablets"),
        ("unknown", None),
    ]
    truth_df = create_local_frame(
        spark, sales_rows, "transaction_id string, category string"
    )
    return complaints.complaint_themes(feedback_df, truth_df, **options).collect()


def test_complaints_are_classified_by_theme_ignoring_filler_words(spark):
    comments = [
        ("laptop", -50.0, "Saludos. Muy CARO, precio abusivo", 30),
        ("laptop", -10.0, "saludos, " * 3000 + "pantalla dañada", 10),
        ("tablet", -80.0, "Saludos; la entrega tardó semanas", 20),
        ("tablet", -20.0, "adiós, olor extraño", 20),
        ("unknown", -90.0, "saludos, precio abusivo", 5),
        ("laptop", 70.0, "Saludos, excelente compra, adiós", 80),
        ("tablet", None, "precio abusivo", 50),
        ("tablet", -5.0, None, 50),
    ]
    assert_same_rows(
        extract_themes(spark, comments),
        [
            ("Laptops", "price", 30, 75.0, -50.0, "abusivo, caro, precio"),
            ("Laptops", "quality", 10, 25.0, -10.0, "danada, pantalla"),
            ("Tablets", "delivery", 20, 50.0, -80.0, "entrega, semanas, tardo"),
            ("Tablets", "other", 20, 50.0, -20.0, "extrano, olor, adios"),
        ],
    )


@pytest.mark.parametrize("times", [1, 500])
def test_complaints_are_counted_when_positive_comments_share_terms(spark, times):
    negative_texts = ["no funciona", "no llegó", "mal precio", "..."]
    positive_texts = ["funciona bien", "llegó pronto", "buen precio"]
    comments = [("tablet", -40.0, text, times) for text in negative_texts]
    comments += [("tablet", 40.0, text, times) for text in positive_texts]
    terms = {
        "quality": "funciona",
        "delivery": "llego",
        "price": "precio",
        "other": None,
    }
    assert_same_rows(
        extract_themes(spark, comments),
        [
            ("Tablets", theme, times, 25.0, -40.0, words)
            for theme, words in terms.items()
        ],
    )


def test_custom_stems_match_regardless_of_case_and_unicode_form(spark):
    stem_rows = [("legal", "GARANTI\N{COMBINING ACUTE ACCENT}A")]
    stem_rows += [("repair", "garant"), ("repair", "c++")]
    stems = complaints.load_stems(
        create_local_frame(spark, stem_rows, "theme string, stem string")
    )
    comments = [("tablet", -1.0, "Sin garantía", 1), ("tablet", -1.0, "caro", 1)]
    actual = extract_themes(spark, comments, stems=stems)
    assert {row.theme: row.share_pct for row in actual} == {
        "legal": 50,
        "repair": 50,
        "other": 50,
    }


def test_every_category_has_price_quality_and_delivery_complaints(spark, medium_dir):
    themes_pdf = queries.complaint_themes(spark, medium_dir).toPandas()
    assert (themes_pdf.nps < 0).all() and themes_pdf.share_pct.between(0, 100).all()
    for _, themes in themes_pdf.groupby("category").theme:
        assert {"price", "quality", "delivery"} <= set(themes)
