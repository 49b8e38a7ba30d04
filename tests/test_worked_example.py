"""End-to-end tests on a synthetic retail dataset small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.analytics import overview, profit
from tallyhouse.analytics.facts import sale_facts
from tallyhouse.operators.frames import create_local_frame
from tallyhouse.plans import audit, processed
from tallyhouse.quality import drift, lineage, profile, raw_cells, thresholds
from tallyhouse.sources.schemas import SOURCES
from tallyhouse.sources.store import Store
from tests.comparing import assert_same_rows

AS_OF = date(2026, 3, 1)

INVENTORY = """\
A,smart-phone,10,10,5,Inmediato,norte,2026-02-19
B,LAPTOP,-20,20,5,25-30 días,Sur,2026-01-30
C,???,,30,5,5,Norte,2026-02-09
D,home_audio,30,40,5,,sur,never
E,tablet,50,9000,5,10 días,anexo_2,2026-02-28
"""
SALES = """\
t1,A,03/01/2026,2,50,4,3,entregado,BOG,Online
t2,B,15/01/2026,3,10,,30,,med,Online
t3,Z,01/02/2026,1,200,6,5,en camino,pedido_web,App
t4,E,01/03/2026,4,0,10,999,Perdido,Cali,App
t5,C,unknown,1,70,20,7,Devuelto,Bogotá,Físico
t6,A,02/03/2026,-5,50,500,4,,BOG,Online
t7,A,10/02/2026,0,50,500,6,Entregado,MED,App
"""
FEEDBACK = """\
f1,t1,5,4,Excelente,SI,Sí,30,150
f2,t1,99,2,---,,No,195,-20
f1,t2,1,1,Lento,NO,1,40,-90
f3,t2,2,3,,NO,1,50,
f4,t6,4,5,Lento,Maybe,0,20,40
"""


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build the processed store from CSV files with the source system's headers."""
    data_dir = tmp_path_factory.mktemp("example")
    for source, rows in zip(SOURCES, (INVENTORY, SALES, FEEDBACK), strict=True):
        (data_dir / f"{source.table}.csv").write_text(
            ",".join(source.headers) + "\n" + rows, "utf-8"
        )
    processed.build_from_csv(spark, str(data_dir), str(data_dir / "store"), AS_OF)
    return Store(spark, str(data_dir / "store"))


@pytest.fixture(scope="module")
def facts(store):
    return sale_facts(store.read(processed.TRUTH), AS_OF)


@pytest.fixture(scope="module")
def raw(store):
    return processed.read_tables(store.current(), processed.RAW)


def test_inventory_is_cleaned_without_dropping_rows(store):
    columns = [
        "sku_id",
        "category",
        "stock",
        "unit_cost",
        "lead_time_days",
        "warehouse",
    ]
    assert_same_rows(
        store.read(processed.CLEAN_INVENTORY).select(columns).collect(),
        [
            ("A", "Smartphones", 10.0, 10.0, 0.0, "NORTE"),
            ("B", "Laptops", 0.0, 20.0, 27.5, "SUR"),
            ("C", "Sin categoría", 20.0, 30.0, 5.0, "NORTE"),
            ("D", "Home_Audio", 30.0, 40.0, 7.5, "SUR"),
            ("E", "Tablets", 50.0, 25.0, 10.0, "ANEXO_2"),
        ],
    )


def test_excluded_rows_preserve_original_values(store):
    costs, sales, responses = processed.load(store).excluded
    assert_same_rows(costs.select("sku_id", "unit_cost").collect(), [("E", 9000.0)])
    assert_same_rows(
        sales.select("transaction_id", "city", "is_future", "bad_quantity").collect(),
        [("t6", "BOG", True, True), ("t7", "MED", False, True)],
    )
    assert_same_rows(
        responses.select("ingest_seq", "kept_seq", "nps").collect(), [(3, 1, "-90")]
    )


def test_sale_facts_from_truth_table(facts):
    columns = [
        "transaction_id",
        "city",
        "is_ghost",
        "revenue",
        "margin",
        "delivery_gap_days",
    ]
    assert_same_rows(
        facts.select(*columns, "nps", "ticket_share", "ticket_active").collect(),
        [
            ("t1", "Bogotá", False, 100.0, 76.0, 3.0, 40.0, 0.5, False),
            ("t2", "Medellín", False, 30.0, -38.0, 2.5, 40.0, 1.0, True),
            ("t3", "Pedido_Web", True, 200.0, None, None, None, None, False),
            ("t4", "Cali", False, 0.0, -110.0, 989.0, None, None, False),
            ("t5", "Bogotá", False, 70.0, 20.0, 2.0, None, None, False),
        ],
    )


def test_executive_kpis(facts):
    expected = [(400.0, -52.0, -13.0, 1, 200.0, 40.0, 20.0)]
    assert_same_rows(overview.executive_kpis(facts).collect(), expected)


def test_sku_profit_rankings(facts):
    def get_ranked_skus(analysis):
        return "".join(
            row.sku_id for row in analysis(facts).orderBy("sort_order").collect()
        )

    assert get_ranked_skus(profit.loss_making_skus) == "EB"
    assert get_ranked_skus(profit.online_loss_skus) == "B"
    assert get_ranked_skus(profit.lowest_margin_skus) == "EBZCA"


def test_audit_counts_sale_with_two_violations_twice_only_in_decision_totals(
    spark, store, tmp_path
):
    tables = audit.write_audit(store, Store(spark, str(tmp_path)))
    sales_rules = tables["exclusion_counts"].filter("dataset = 'Transacciones'")
    assert sales_rules.filter("rule = 'rows_removed'").first().records == 2
    assert dict(tables["decision_totals"].collect())["Eliminar"] == 3
    assert_same_rows(
        [row[:4] for row in tables["quality_comparison"].collect()],
        [("Inventario", 5, 5, 1), ("Transacciones", 7, 5, 2), ("Feedback", 5, 4, 1)],
    )


def test_health_scores(store, raw):
    stored = processed.load(store)
    overall = profile.overall_health(raw, stored.clean)
    assert dict(overall.collect()) == {"before": 94.68, "after": 96.83}
    expected = [
        ("Inventario", 5, 5, 1, 5.0, 2.5, 0, 95.0, 97.5),
        ("Transacciones", 7, 5, 2, 4.29, 2.0, 0, 95.71, 98.0),
        ("Feedback", 5, 4, 1, 6.67, 5.0, 1, 73.33, 95.0),
    ]
    actual = profile.quality_comparison(raw, stored.clean, stored.excluded)
    assert_same_rows(actual.collect(), expected)
    assert_same_rows(
        profile.health_by_stage(raw, stored.clean).collect(),
        [
            (row[0], *score)
            for row in expected
            for score in (("raw", row[7]), ("clean", row[8]))
        ],
    )


def test_build_with_audit_writes_outputs_and_audit_in_one_version(spark, raw, tmp_path):
    store = Store(spark, str(tmp_path))
    actual = {
        row[:3]: row.amount
        for row in audit.build_with_audit(raw, store, AS_OF).collect()
    }
    expected = {
        ("before", "Transacciones", "row_count"): 7,
        ("excluded", "Transacciones", "rows_removed"): 2,
        ("after", "Transacciones", "row_count"): 5,
        ("after", "Feedback", "column_count"): 10,
        ("nulls_before", "Transacciones", "shipping_status"): 28.57,
        ("nulls_after", "Inventario", "last_review"): 20,
        ("health", "all", "before"): 94.68,
        ("outputs", "truth_table", "control_total"): -52,
    }
    assert len(actual) == 96 and expected.items() <= actual.items()
    assert store.current().require([*processed.OUTPUTS, audit.AUDIT]).version == 1


def test_repair_log(raw):
    assert_same_rows(
        lineage.repair_log(raw, AS_OF).collect(),
        [
            ("unit_cost", 5, "outlier", "9000", 25.0),
            ("stock", 2, "clamped", "-20", 0.0),
            ("stock", 3, "missing", None, 20.0),
            ("lead_time_days", 4, "missing", None, 7.5),
            ("shipping_cost", 2, "missing", None, 8.0),
            ("product_rating", 2, "out_of_range", "99", 4.0),
            ("age", 2, "out_of_range", "195", 30.0),
            ("nps", 1, "clamped", "150", 100.0),
            ("nps", 4, "missing", None, 40.0),
        ],
    )


def test_cleaning_impact(raw):
    assert_same_rows(
        lineage.cleaning_impact(raw, AS_OF).collect(),
        [
            ("recorded", False, 2, 0, 170.0, 96.0, 96.0),
            ("recorded", True, 1, 1, 30.0, -38.0, 0.0),
            ("replaced", False, 1, 1, 0.0, -110.0, -36010.0),
            ("ghost", False, 1, 0, 200.0, 0.0, 0.0),
        ],
    )


def test_revenue_reconciliation(raw):
    assert_same_rows(
        lineage.revenue_reconciliation(raw, AS_OF).collect(),
        [
            ("2026-01", 2, 130.0, 0, 0.0, 0, 0.0, 2, 130.0, 0.0),
            ("2026-02", 2, 200.0, 1, 0.0, 0, 0.0, 1, 200.0, 200.0),
            ("2026-03", 2, -250.0, 1, -250.0, 0, 0.0, 1, 0.0, 0.0),
            ("undated", 1, 70.0, 0, 0.0, 0, 0.0, 1, 70.0, 0.0),
        ],
    )


def test_quality_trend(raw):
    assert_same_rows(
        raw_cells.quality_trend(raw.sales, AS_OF).collect(),
        [
            ("2026-01", "Online", 2, 0, 0, 0, 10.0, None),
            ("2026-02", "App", 2, 0, 1, 0, 0.0, None),
            ("2026-03", "App", 1, 0, 0, 0, 0.0, 0.0),
            ("2026-03", "Online", 1, 1, 1, 0, 10.0, None),
            ("undated", "Físico", 1, 0, 0, 0, 0.0, None),
        ],
    )


def test_export_drift(raw):
    # Use the first two inventory and sales rows as the baseline and the rest as the new export.
    splits = [
        table.filter(f"ingest_seq {cond}")
        for table in raw[:2]
        for cond in ("< 3", "> 2")
    ]
    actual = {row[0]: row[1:] for row in drift.export_drift(*splits).collect()}
    assert actual["stock"] == (2, 2, 1.0, 2)
    assert actual["delivery_days"] == (2, 5, 0.5, 1)
    assert actual["warehouse"] == (2, 3, pytest.approx(1 / 3), 1)
    assert actual["shipping_status"] == (1, 4, 0.75, 3)


def test_costs_are_trimmed_until_no_outliers_remain(spark):
    costs = [("Laptops", cost) for cost in (10.0, 11.0, 12.0, 13.0, 20.0, 100.0)]
    inventory = create_local_frame(spark, costs, "category string, unit_cost double")
    trimmed = thresholds.iterative_cost_trim(inventory)
    assert_same_rows(trimmed.collect(), [("Laptops", 2, 4, 2, 8.5, 14.5, 11.5)])
