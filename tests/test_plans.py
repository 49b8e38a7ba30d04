"""Test the query plan properties that jobs need in order to scale, regardless of input size."""

import re
import shutil
from datetime import date
from threading import Lock
from types import SimpleNamespace

import pytest

from tallyhouse import runtime
from tallyhouse.analytics import facts as facts_module
from tallyhouse.analytics import overview, queries
from tallyhouse.analytics.facts import sale_facts
from tallyhouse.analytics.filters import SaleFilter
from tallyhouse.cleaning import feedback
from tallyhouse.cleaning.truth import join_tables, build_truth
from tallyhouse.operators.joins import measure_skew
from tallyhouse.plans import dashboard, processed
from tallyhouse.plans.queries import truth_table
from tallyhouse.rules import AS_OF
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_raw


@pytest.fixture
def plan(capsys):
    capture_lock = Lock()

    def explain(df, mode="formatted") -> str:
        with capture_lock:
            df.explain(mode)
            return capsys.readouterr().out

    return explain


def get_scanned_columns(plan_text: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.fixture
def stored_plans(monkeypatch, plan):
    """Capture the query plan of each DataFrame that a module materializes."""

    def capture_plans(module) -> list[str]:
        plans = []

        def materialize(df):
            plans.append(plan(df))
            return runtime.materialize(df)

        monkeypatch.setattr(module, "materialize", materialize)
        return plans

    return capture_plans


@pytest.fixture(scope="module")
def stored_facts(spark, small_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("truth")))
    truth_table(spark, small_dir, output_dir=store.root)
    return sale_facts(*processed.read_truth(store.current()))


def test_build_truth_scans_each_table_once_and_stays_in_jvm(
    spark, small_dir, plan, stored_plans
):
    dedupe_plans = stored_plans(feedback)
    join_plan = plan(build_truth(read_raw(spark, small_dir), AS_OF))
    (dedupe_plan,) = dedupe_plans
    plan_text = join_plan + dedupe_plan
    assert len(get_scanned_columns(plan_text)) == 3
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window|comment_text", plan_text
    )
    assert "partial_min_by" in dedupe_plan and "min_by" not in join_plan


def test_dashboard_scans_once_for_dimensions_and_once_for_skus(
    stored_facts, plan, stored_plans
):
    rollup_plans = stored_plans(facts_module)
    panels = dashboard.panels(
        stored_facts, {1: SaleFilter(), 2: SaleFilter(categories=("Nan",))}
    )
    assert not get_scanned_columns(plan(panels))
    scans = get_scanned_columns("".join(rollup_plans))
    assert sorted("sku_id" in columns for columns in scans) == [False, True]


@pytest.mark.parametrize("query", [queries.correlation_matrix, queries.loss_causes])
def test_widest_codegen_stages_stay_below_jit_method_size_limit(
    spark, small_dir, plan, query
):
    result = query(spark, small_dir)
    result.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(result, "codegen"))
    assert max(map(int, method_sizes)) < 8000


def test_top_n_per_warehouse_is_limited_before_shuffle(spark, small_dir, plan):
    plan_text = plan(queries.stock_count_schedule(spark, small_dir))
    assert re.search(r"row_number\(\), 50, Partial", plan_text)


def test_filter_on_truth_table_prunes_partitions_and_is_pushed_down(stored_facts, plan):
    sale_filter = SaleFilter(
        date(2025, 1, 1), date(2025, 1, 31), ("Laptops", "Tablets")
    )
    plan_text = plan(
        overview.monthly_trend(stored_facts.filter(sale_filter.condition()))
    )
    assert re.search(
        r"PartitionFilters: .*sale_month#\d+ >= 2025-01.*<= 2025-01", plan_text
    )
    assert get_scanned_columns(plan_text) == [
        {"sale_date", "category", "revenue", "margin"}
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sale_date.*In\(category", plan_text
    )


def test_checkpoints_and_scratch_space_use_shared_folder(spark):
    shared_dir = runtime.shared_folder(spark)
    assert runtime.scratch_folder(spark).startswith(shared_dir)
    assert runtime.materialize(spark.range(5)).count() == 5
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_materialize_and_clean_shuffle_restores_session_config(spark):
    original_setting = spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING)
    materialized = runtime.materialize_and_clean_shuffle(
        spark.range(50).repartition(3, "id")
    )
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING) == original_setting
    assert materialized.count() == materialized.distinct().count() == 50


def test_library_is_shipped_once_via_shared_folder(spark):
    for _ in range(2):
        runtime.ship_library(spark)
    (library_path,) = spark.sparkContext.listFiles
    assert runtime.shared_folder(spark).removeprefix("file:") in library_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_actions_preserve_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "finance")
    try:
        actual = runtime.run_concurrently(
            spark, lambda: sc.getLocalProperty("team"), lambda: 2
        )
    finally:
        sc.setLocalProperty("team", None)
    assert actual == ["finance", 2]
