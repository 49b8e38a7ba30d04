"""Test every analysis against hand-computed results for seven sales. All data is synthetic."""

from datetime import date
from math import sqrt

import pytest

from tallyhouse.analytics import (
    catalog,
    loyalty,
    overview,
    profit,
    replenishment,
    service,
    stock_counts,
    summary,
)
from tallyhouse.analytics.facts import sale_facts
from tallyhouse.analytics.filters import SaleFilter
from tallyhouse.operators.frames import create_local_frame
from tallyhouse.plans import processed
from tallyhouse.sources.schemas import SOURCES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Tables
from tests.comparing import assert_same_rows

AS_OF = date(2026, 3, 1)

# The stock counts are 10, 30 and 20 days old.
INVENTORY = """\
A,Laptops,100,10,5,2,NORTE,2026-02-19
B,Tablets,20,20,25,4,SUR,2026-01-30
C,Monitores,0,30,0,4,NORTE,2026-02-09
D,Laptops,10,20,5,1,SUR,2026-02-09
"""
# Revenue: 40, 8, 20, 45, 25, 50, 12. Margin: 18, -3, 6, -20, 4, -12. Days late: -1, 1, 3, 0, 4, 2.
SALES = """\
s1,A,2026-01-05,2,20,2,1,Entregado,Cali,Online
s2,A,2026-01-20,1,8,1,3,Entregado,Cali,Online
s3,A,2026-02-10,1,20,4,5,Perdido,Cali,Tienda
s4,B,2026-01-05,3,15,5,4,Entregado,Bogotá,Online
s5,B,2026-02-10,1,25,1,8,Perdido,Bogotá,Tienda
s6,C,2026-02-10,2,25,2,6,Entregado,Bogotá,Tienda
s7,Z,2026-02-11,1,12,1,7,Entregado,Cali,Online
"""
FEEDBACK = """\
f1,s1,4,5,,,no,30,20
f2,s2,2,3,,,si,30,-20
f3,s3,3,1,,,no,30,-60
f4,s4,5,4,,,si,30,10
f5,s5,4,2,,,si,30,50
f6,s6,1,3,,,no,30,90
"""

ZONES = [
    ("Cali", "NORTE", "Cali / NORTE", 3.0, -20.0, 1 / 3, 3),
    ("Bogotá", "SUR", "Bogotá / SUR", 6.0, 30.0, 1.0, 2),
    ("Bogotá", "NORTE", "Bogotá / NORTE", 6.0, 90.0, 0.0, 1),
]
EXPECTED_BY_SKU = {
    profit.sku_margin: [
        ("A", 21.0, 68.0),
        ("B", -16.0, 70.0),
        ("C", -12.0, 50.0),
        ("Z", 0.0, 12.0),
    ],
    profit.worst_sku_detail: [(1, "B", -16.0, 70.0, 4), (2, "C", -12.0, 50.0, 2)],
    profit.loss_concentration: [
        (1, "B", -16.0, -16.0, 400 / 7),
        (2, "C", -12.0, -28.0, 100.0),
    ],
    catalog.ghost_revenue: [
        (False, "SKU catalogado", 188.0, 6),
        (True, "SKU sin catálogo", 12.0, 1),
    ],
    catalog.ghost_share: [(1, 12.0, 6.0)],
}
EXPECTED = EXPECTED_BY_SKU | {
    overview.monthly_trend: [("2026-01", 93.0, -5.0), ("2026-02", 107.0, -2.0)],
    profit.channel_profit: [("Online", 105.0, -5.0), ("Tienda", 95.0, -2.0)],
    profit.loss_exposure: [
        (False, "Online", 2, -23.0),
        (False, "Tienda", 1, -12.0),
        (True, None, 3, -35.0),
    ],
    profit.discount_losses: [
        ("A", "Online", 20.0, 2, 1, 12.0, -3.0, 1),
        ("B", "Online", 20.0, 1, 1, 15.0, -20.0, 0),
    ],
    service.city_service: [("Cali", 4.0, -20.0), ("Bogotá", 6.0, 50.0)],
    service.city_nps: [("Cali", -20.0), ("Bogotá", 50.0)],
    service.zone_service: ZONES,
    service.critical_zones: [(rank, *zone) for rank, zone in enumerate(ZONES, 1)],
    service.status_volume: [("Entregado", 5, 4.2), ("Perdido", 2, 6.5)],
    service.warehouse_scorecard: [
        (1, "NORTE", 3.75, 7.5, 0.25, 12.5),
        (2, "SUR", 6.0, 30.0, 1.0, 30.0),
    ],
    service.warehouse_ticket_pct: [("NORTE", 25.0), ("SUR", 100.0)],
    service.city_delivery_corr: [
        (1, "Cali", 4.0, -20.0, 3, -1.0),
        (2, "Bogotá", 6.0, 50.0, 3, 0.5),
    ],
    service.delivery_sla: [
        ("Cali", "NORTE", 3, 2, 200 / 3, 1.0, 1.0, 2.6),
        ("Bogotá", "SUR", 2, 1, 50.0, 2.0, 2.0, 3.6),
        ("Bogotá", "NORTE", 1, 1, 100.0, 2.0, 2.0, 2.0),
    ],
    service.zone_nps_confidence: [
        ("Cali", "NORTE", 3, -20.0, 40 / sqrt(3), -65.264261104, 25.264261104, False),
        ("Bogotá", "SUR", 2, 30.0, 20.0, -9.2, 69.2, False),
        ("Bogotá", "NORTE", 1, 90.0, None, None, None, False),
    ],
    service.rolling_warehouse_service: [
        ("NORTE", date(2026, 1, 5), 1, 0.0, 20.0, 0.0),
        ("NORTE", date(2026, 1, 20), 2, 50.0, 0.0, 0.5),
        ("NORTE", date(2026, 2, 10), 3, 100.0, 10 / 3, 1 / 3),
        ("SUR", date(2026, 1, 5), 1, 0.0, 10.0, 1.0),
        ("SUR", date(2026, 2, 10), 1, 100.0, 50.0, 1.0),
    ],
    loyalty.category_loyalty: [
        (1, "Laptops", 100.0, -20.0, 1 / 3, 21.0),
        (2, "Tablets", 20.0, 30.0, 1.0, -16.0),
        (3, "Monitores", 0.0, 90.0, 0.0, -12.0),
    ],
    loyalty.category_ratings: [
        ("Laptops", 3.0, 3.0),
        ("Tablets", 4.5, 3.0),
        ("Monitores", 1.0, 3.0),
    ],
    loyalty.stock_threshold: [(20.0, 3)],
    loyalty.overstocked_unloved: [
        ("Laptops", 100.0, -20.0, 3.0, 1 / 3, 20.0, True, True),
        ("Tablets", 20.0, 30.0, 4.5, 1.0, 20.0, False, False),
        ("Monitores", 0.0, 90.0, 1.0, 0.0, 20.0, False, False),
    ],
    stock_counts.warehouse_risk: [
        ("NORTE", 75.0, 7.5, 0.25, 12.5),
        ("SUR", 20.0, 30.0, 1.0, 30.0),
    ],
    stock_counts.stale_warehouses: [
        (1, "SUR", 30.0, 100.0, 30.0),
        (2, "NORTE", 12.5, 25.0, 7.5),
    ],
    stock_counts.review_ticket_corr: [(15 / sqrt(725), 6)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    tables = (
        create_local_frame(
            spark,
            [
                (seq, *line.split(","))
                for seq, line in enumerate(csv_text.splitlines(), 1)
            ],
            source.schema,
        )
        for source, csv_text in zip(SOURCES, (INVENTORY, SALES, FEEDBACK), strict=True)
    )
    return processed.build(
        Tables(*tables), Store(spark, tmp_path_factory.mktemp("shop")), AS_OF
    )


@pytest.fixture(scope="module")
def facts(shop):
    return sale_facts(shop.truth, AS_OF)


@pytest.mark.parametrize("analysis", EXPECTED)
def test_analysis(facts, analysis):
    assert_same_rows(analysis(facts).collect(), EXPECTED[analysis])


def test_correlation_matrix(shop):
    actual = {
        row[:2]: row[2:] for row in overview.correlation_matrix(shop.truth).collect()
    }
    assert actual["quantity", "delivery_days"] == (
        7,
        pytest.approx(-31 / sqrt(26 * 244)),
    )


def test_kpi_cube(facts):
    cells = overview.kpi_cube(facts).filter(
        "all_categories AND (all_months AND all_warehouses"
        " OR sale_month = '2026-02' AND warehouse = 'NORTE')"
    )
    assert_same_rows(
        cells.collect(),
        [
            (True, True, True, None, None, None, 7, 1, 3, 200.0, -7.0, 6, 15.0),
            (
                False,
                True,
                False,
                "2026-02",
                None,
                "NORTE",
                2,
                0,
                0,
                70.0,
                -6.0,
                2,
                15.0,
            ),
        ],
    )


def test_sku_alerts(shop, facts):
    assert_same_rows(
        loyalty.sku_alerts(facts, shop.clean.inventory).collect(),
        [
            (1, "A", "Laptops", 100.0, 3, -20.0, 1 / 3, True, True, False),
            (2, "B", "Tablets", 20.0, 2, 30.0, 1.0, False, False, True),
            (3, "C", "Monitores", 0.0, 1, 90.0, 0.0, False, False, False),
            (4, "D", "Laptops", 10.0, 0, None, None, False, False, False),
        ],
    )


def test_replenishment_plan(shop):
    assert_same_rows(
        replenishment.replenishment_plan(
            shop.clean.inventory, shop.clean.sales, AS_OF
        ).collect(),
        [
            ("A", "NORTE", 100.0, 4, 2250.0, 8 / 90, "ok", 0),
            ("B", "SUR", 20.0, 4, 450.0, 16 / 90, "reorder", 6),
            ("C", "NORTE", 0.0, 2, 0.0, 8 / 90, "runs_out", 1),
            ("D", "SUR", 10.0, 0, None, 0.0, "idle", 0),
        ],
    )


def test_summaries_for_month_filter_and_filter_with_no_matches(facts):
    filters = {
        1: SaleFilter(date(2026, 1, 1), date(2026, 1, 31)),
        2: SaleFilter(warehouses=("X",)),
    }
    actual = summary.build_summary_document(
        summary.summary_entries_per_filter(facts, filters), ["filter_id"]
    )
    january = (
        {"B": -20.0, "A": 15.0},
        {"Bogotá": 10.0, "Cali": 0.0},
        {"NORTE": 50.0, "SUR": 100.0},
    )
    assert_same_rows(
        actual.collect(),
        [
            (1, 93.0, -5.0, -500 / 93, 0, 0.0, 10 / 3, 200 / 3, *january),
            (2, 0.0, 0.0, None, 0, 0.0, None, None, {}, {}, {}),
        ],
    )


def test_nps_scores_summing_to_zero_are_not_flagged_as_low(shop):
    nps_sql = (
        "CASE sale_seq WHEN 1 THEN 49 / 3 WHEN 2 THEN 4 / 3 ELSE -53 / 3 END AS nps"
    )
    facts = sale_facts(
        shop.truth.filter("sku_id = 'A'").selectExpr("* EXCEPT (nps)", nps_sql), AS_OF
    )
    assert not loyalty.overstocked_unloved(facts).first().low_nps
    assert loyalty.sku_alerts(facts, shop.clean.inventory).filter("low_nps").isEmpty()
