"""Test the generic operators against brute-force results on small datasets."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.additive_effects import fit_additive_effects
from tallyhouse.operators.asof import with_latest_event
from tallyhouse.operators.correlation import pairwise_correlations
from tallyhouse.operators.dedupe import keep_first, keep_last, find_duplicate_rows
from tallyhouse.operators.frames import create_local_frame
from tallyhouse.operators.near_match import nearest_codes
from tallyhouse.operators.quantiles import (
    column_quantiles,
    grouped_quantiles,
    value_counts,
)
from tallyhouse.operators.ranking import rank_all, top_rows
from tallyhouse.operators.repair import measure_fences
from tests.comparing import assert_same_rows

PROBABILITIES = [0, 0.25, 0.5, 0.9, 1]


@pytest.fixture(scope="module")
def samples():
    """Return columns that need a single scan and columns whose values cluster in one bucket."""
    rng = np.random.default_rng(5)
    return {
        "cents": rng.integers(-5000, 5000, 600) / 100,
        "crowded": 1e9 + rng.random(600),
        "nested": 1e8 + np.concatenate([rng.random(590) * 1e-4, 10.0 ** np.arange(10)]),
        "tiny": rng.normal(0, 1e-12, 600),
        "wide": rng.choice([-1, 1], 600) * 10.0 ** rng.uniform(-100, 100, 600),
        "mostly_one": np.where(rng.random(600) < 0.7, 3.5, rng.random(600)),
    }


def test_column_quantiles_are_exact(spark, samples):
    df = spark.createDataFrame(pd.DataFrame(samples)).withColumn("absent", F.lit(None))
    actual = column_quantiles(df.repartition(5), df.columns, PROBABILITIES)
    assert (actual["absent"].count, actual["absent"].at) == (0, None)
    for name, values in samples.items():
        assert actual[name].count == len(values)
        expected = pytest.approx(
            list(np.quantile(values, PROBABILITIES)), rel=1e-12, abs=0
        )
        assert [float(actual[name].at[p]) for p in PROBABILITIES] == expected
        assert (float(actual[name].at[0]), float(actual[name].at[1])) == (
            min(values),
            max(values),
        )


def test_grouped_quantiles_are_exact(spark, samples):
    groups = {**samples, None: [1.0, 2.0, 3.0, 10.0], "single": [4.0]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_frame(spark, [*rows, ("absent", None)], "name string, x double")
    probabilities = {f"p{index}": p for index, p in enumerate(PROBABILITIES)}
    actual = grouped_quantiles(
        value_counts(df, ["name"], "x"), ["name"], probabilities
    ).collect()
    assert {row.name for row in actual} == set(groups)
    for name, count, *quantiles in actual:
        assert count == len(groups[name])
        expected = list(np.quantile(groups[name], PROBABILITIES))
        assert quantiles == pytest.approx(expected, rel=1e-12, abs=0)


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    # In binary floating point, 0.1 - 1.5 * (0.3 - 0.1) is above -0.2.
    values = [-0.21, -0.2, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6, 0.61, None]
    df = create_local_frame(spark, [(value,) for value in values], "x double")
    outliers = df.where(measure_fences(df, "x").is_outlier("x"))
    assert_same_rows(outliers.collect(), [(-0.21,), (0.61,)])


@pytest.fixture(scope="module")
def skewed_sides(spark):
    """Return join inputs with unmatched keys and keys skewed on the left, right or both sides."""
    left = (
        ["left"] * 300 + ["right"] * 2 + [None] * 60 + ["alone"] * 80 + list("abcdef")
    )
    right = ["left"] * 2 + ["right"] * 200 + [None] * 40 + list("defgh")
    return (
        create_local_frame(spark, enumerate(left), "left_id bigint, key string"),
        create_local_frame(spark, enumerate(right), "right_id bigint, key string"),
    )


@pytest.mark.parametrize("split_right", [False, True])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_balanced_join_matches_plain_join(skewed_sides, how, nulls_match, split_right):
    left, right = skewed_sides
    skew_kwargs = {
        "left_crowding": joins.measure_skew(left, "key", "left_id", min_rows=10)
    }
    if split_right:
        skew_kwargs["right_crowding"] = joins.measure_fan_out(right, "key", "right_id")
    assert all(skew.pieces for skew in skew_kwargs.values())

    actual = joins.balanced_join(
        left, right, "key", how, nulls_match=nulls_match, **skew_kwargs
    )
    condition = left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key
    assert_same_rows(
        actual.collect(), left.join(right, condition, how).drop(right.key).collect()
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 1], ids=["few keys", "many keys"])
def test_every_high_fan_out_key_is_salted(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    left = spark.range(240).selectExpr("id AS left_id", "id % 120 AS key")
    right = spark.range(100 * (joins.MAX_FAN_OUT + 1)).selectExpr(
        "id", "id % 100 AS key"
    )
    fan_out = joins.measure_fan_out(right, "key", "id")
    assert dict(fan_out.pieces.collect()) == dict.fromkeys(range(100), 2)
    actual = joins.balanced_join(left, right, "key", "left", right_crowding=fan_out)
    assert_same_rows(
        actual.collect(), left.join(right, "key", "left")[actual.columns].collect()
    )


def test_inaccurate_skew_stats_do_not_change_join_result(skewed_sides):
    left, right = skewed_sides
    salt_counts = dict.fromkeys(
        (row[0] for row in left.select(F.xxhash64("key")).collect()), 16
    )
    actual = joins.balanced_join(
        left,
        right,
        "key",
        "left",
        left_crowding=joins.KeySkew("left_id", salt_counts),
        right_crowding=joins.KeySkew("right_id", salt_counts),
    )
    expected = left.join(right, left.key == right.key, "left").drop(right.key)
    assert_same_rows(actual.collect(), expected.collect())


def test_balanced_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(900_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    right = spark.range(900_000).selectExpr("id AS key").hint("merge")
    skew = joins.measure_skew(left, "key", "id")
    joined = joins.balanced_join(left, right, "key", left_crowding=skew)
    counts = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert sum(count for _, count in counts) == 300_000
    assert max(count for _, count in counts) < 150_000


@pytest.mark.parametrize(
    "broadcast_rows", [100, 1], ids=["small lookup", "large lookup"]
)
def test_lookup_join_matches_plain_join_at_any_size(
    skewed_sides, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = skewed_sides[0]
    lookup = skewed_sides[1].groupBy("key").count()
    actual = joins.lookup_join(df, lookup, "key", "left", row_id="left_id")
    expected = df.join(lookup, "key", "left").select(actual.columns)
    assert_same_rows(actual.collect(), expected.collect())


def test_only_small_lookups_are_broadcast(spark):
    small = spark.range(10)
    large = spark.range(joins.BROADCAST_ROWS + 1)
    assert joins.broadcast_if_small(small) is not small
    assert joins.broadcast_if_small(large) is large
    wide = small.selectExpr(f"repeat('x', {joins.BROADCAST_BYTES // 10} + int(id))")
    assert [joins.fits_broadcast(df) for df in (small, large, wide)] == [
        True,
        False,
        False,
    ]


def test_deduplication_keeps_one_full_row_per_key_regardless_of_order(spark):
    rows = [(5, "a", "x"), (2, "a", None), (9, "a", "y")]
    rows += [(7, None, "z"), (3, None, "w"), (4, "b", "v")]
    df = create_local_frame(
        spark, rows, "seq bigint, key string, note string"
    ).repartition(4)
    assert_same_rows(
        keep_first(df, "key", "seq").collect(), [rows[1], rows[4], rows[5]]
    )
    assert_same_rows(keep_last(df, "key", "seq").collect(), [rows[2], rows[3], rows[5]])
    assert_same_rows(
        find_duplicate_rows(df, "key", "seq", "kept").select("seq", "kept").collect(),
        [(5, 2), (9, 2), (7, 3)],
    )


def test_rank_all_computes_ranks_and_running_totals_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id", "pmod(xxhash64(id), 50) AS size")
    actual = (
        rank_all(df, [F.desc("size"), "id"], ["size"])
        .toPandas()
        .sort_values("sort_order")
    )
    expected = df.toPandas().sort_values(["size", "id"], ascending=[False, True])
    assert actual["id"].tolist() == expected["id"].tolist()
    assert actual["sort_order"].tolist() == list(range(1, len(expected) + 1))
    assert actual["size_running"].tolist() == expected["size"].cumsum().tolist()
    assert set(actual["size_total"]) == {expected["size"].sum()}


def test_top_rows_overall_and_per_group(spark):
    df = spark.range(20).selectExpr("id", "id % 2 AS side")
    assert_same_rows(
        top_rows(df, [F.desc("id")], 2).collect(), [(1, 19, 1), (2, 18, 0)]
    )
    assert_same_rows(
        top_rows(df, ["id"], 1, ["side"]).collect(), [(1, 0, 0), (1, 1, 1)]
    )


def test_asof_join_returns_latest_event_on_or_before_date(spark):
    rng = random.Random(2)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(12)]
    key_dates = list(itertools.product("abc", days))
    events = [
        (rng.choice(["a", "b", None]), rng.choice([*days, None])) for _ in range(20)
    ]
    actual = with_latest_event(
        create_local_frame(spark, key_dates, "key string, day date"),
        create_local_frame(spark, events, "key string, seen date"),
        "key",
        "day",
        "seen",
    )
    expected = [
        (
            key,
            day,
            max((d for k, d in events if k == key and d and d <= day), default=None),
        )
        for key, day in key_dates
    ]
    assert_same_rows(actual.collect(), expected)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(4)
    codes = sorted(
        {"".join(rng.choices("AAaBñ📦 ", k=rng.randint(0, 6))) for _ in range(500)}
    )
    rng.shuffle(codes)
    long_code = "XY" * 32
    unknown = [*codes[:150], long_code, long_code[:-2], long_code[1:] + "ZZ", "Q" * 200]
    known = [
        *codes[150:],
        long_code[:-1],
        long_code + "Z",
        "Z" + long_code[1:],
        "Q" * 199,
        "Q" * 201,
    ]

    expected = []
    for code in unknown:
        distances = {
            k: edit_distance(code.strip().upper(), k.strip().upper()) for k in known
        }
        if (min_distance := min(distances.values())) <= 1:
            closest = [k for k in known if distances[k] == min_distance]
            expected.append((code, min(closest), min_distance, len(closest)))

    dfs = [
        create_local_frame(spark, zip(side), "code string") for side in (unknown, known)
    ]
    assert {row[2] for row in expected} == {0, 1}
    assert_same_rows(nearest_codes(*dfs, "code").collect(), expected)


def test_very_long_codes_match_in_linear_time(spark):
    long_code = "".join(random.Random(1).choices("ABC", k=100_000))
    sides = [long_code[:70_000] + long_code[70_001:]], [long_code, long_code[::-1]]
    dfs = [create_local_frame(spark, zip(side), "code string") for side in sides]
    assert nearest_codes(*dfs, "code").collect() == [(sides[0][0], long_code, 1, 1)]


def test_correlations_match_pandas_across_batches_and_partitions(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=45_000)
    pdf = pd.DataFrame(
        {
            "plain": base,
            "far_from_zero": 1e6 + base + rng.normal(size=len(base)),
            "sparse": np.where(base > 1, -(base**2), np.nan),
            "constant_where_sparse_is": np.where(base > 1, 0.1, base),
            "constant": 0.1,
            "absent": np.nan,
        }
    )
    correlations = pdf.corr().astype(object).where(lambda r: r.notna(), None)
    expected = [
        (x, y, int((pdf[x].notna() & pdf[y].notna()).sum()), correlations.at[x, y])
        for x, y in itertools.product(pdf, repeat=2)
    ]
    df = spark.createDataFrame(pdf).repartition(2)
    assert_same_rows(pairwise_correlations(df, list(pdf)).collect(), expected)


def test_additive_effects_match_minimum_norm_least_squares(spark):
    rng = random.Random(7)
    # Cover a connected set of levels, a disconnected pair, and a label shared by both factors.
    pairs = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "x"), ("x:1", "a")]
    rows = [
        (*pair, rng.randint(1, 30)) for pair in pairs for _ in range(rng.randint(1, 9))
    ]
    pdf = pd.DataFrame(rows, columns=["one", "two", "days"])

    design = pd.get_dummies(pdf[["one", "two"]], prefix_sep="|").astype(float)
    scale = np.sqrt(design.sum())
    grand_mean = pdf["days"].mean()
    effects = np.linalg.pinv(design / scale) @ (pdf["days"] - grand_mean) / scale
    expected = [
        (
            *name.split("|"),
            int(mask.sum()),
            pdf["days"][mask > 0].mean(),
            grand_mean + effects[name],
        )
        for name, mask in design.items()
    ]
    actual = fit_additive_effects(spark.createDataFrame(pdf), ("one", "two"), "days")
    assert_same_rows(actual.collect(), expected)
