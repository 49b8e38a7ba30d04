"""Unit tests for column expressions. The malformed values are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import arithmetic, cells, labels, statistics
from tallyhouse.operators.frames import create_local_frame


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``expected`` to its value."""

    def assert_mapping(expression, expected, data_type="string"):
        df = create_local_frame(
            spark, [(value,) for value in expected], f"cell {data_type}"
        ).repartition(2)
        assert dict(df.select("cell", expression(F.col("cell"))).collect()) == expected

    return assert_mapping


def aggregate(spark, expression, rows, schema="x double"):
    return (
        create_local_frame(spark, rows, schema)
        .repartition(3)
        .agg(expression)
        .first()[0]
    )


def test_missing_tokens_match_exactly(check):
    non_missing = ["???", " ", " NA", "Nan", "none", "---"]
    check(
        cells.unless_missing,
        dict.fromkeys(cells.MISSING_TOKENS) | {value: value for value in non_missing},
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    padded = f"{cells.WHITE_SPACE}a \tb{cells.WHITE_SPACE}"
    check(cells.strip, {padded: "a \tb", " ": "", zero_width: zero_width, None: None})


def test_number_parses_valid_values_and_nulls_invalid_ones(check):
    valid = {
        "5": 5,
        "-2.5": -2.5,
        "+.5": 0.5,
        "7.": 7,
        "\xa012\t": 12,
        "1.2E3": 1200,
        "3\n": 3,
    }
    invalid = [
        "12,5",
        "$9",
        "7d",
        "1f",
        "0x10",
        "NaN",
        "inf",
        "1e999",
        ".",
        "1e",
        "٣",
        "\x001",
    ]
    check(cells.number, valid | dict.fromkeys(invalid))


def test_whole_number_rejects_fractions_and_int32_overflow(check):
    valid = {
        "5": 5,
        " 5.0 ": 5,
        "1e2": 100,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    valid |= {"-0.0e-400": 0, "2.147483647000000e9": 2**31 - 1, "500e-2": 5}
    invalid = [
        "5.5",
        "2147483648",
        "-2147483649",
        "1e999",
        "dos",
        "1e-400",
        f"1.{'0' * 20}1",
    ]
    check(cells.whole_number, valid | dict.fromkeys(invalid))


def test_is_zero_or_less_matches_only_valid_non_positive_integers(check):
    non_positive = dict.fromkeys(["0", "-0.0", "\xa0-3 ", "-2e1", "00"], True)
    others = dict.fromkeys(
        ["1", "99", "+4", "007", "-0.5", "-9999999999", "-", None], False
    )
    check(cells.is_zero_or_less, non_positive | others)


def test_parse_date_respects_day_first(check):
    april, march = date(2025, 4, 3), date(2025, 3, 4)
    invalid = dict.fromkeys(
        ["31/02/2025", "2025-4-3", "3/4/25", "2025", "2025-04-03 10:00"]
    )
    day_first = {
        "03/04/2025": april,
        " 3/4/2025\t": april,
        "2025-04-03": april,
        "4/13/2025": None,
    }
    month_first = {
        "03/04/2025": march,
        " 3/4/2025 ": march,
        "2025-04-03": april,
        "13/4/2025": None,
    }
    check(lambda col: cells.parse_date(col, day_first=True), day_first | invalid)
    check(lambda col: cells.parse_date(col, day_first=False), month_first | invalid)


def test_is_after_matches_only_valid_later_dates(check):
    later = dict.fromkeys(["02/03/2026", "1/1/2027 ", "2026-03-02"], True)
    others = dict.fromkeys(
        ["01/03/2026", "31/12/2025", "31/02/2030", "soon", None], False
    )
    check(
        lambda col: cells.is_after(col, date(2026, 3, 1), day_first=True),
        later | others,
    )


def test_labels_are_trimmed_and_title_cased(check):
    raw_labels = [
        "audio_hogar",
        "IMPRESIÓN 3d",
        " paso d'arenal\t",
        "Cali",
        "SAN  telmo ",
        "wi-fi",
    ]
    raw_labels += ["", "medelli\N{COMBINING ACUTE ACCENT}n"]
    check(
        labels.canonical_label, {label: label.strip().title() for label in raw_labels}
    )


def test_alias_resolution_does_not_normalize_accents(check):
    def normalize_city(col):
        return labels.resolve_alias(
            labels.canonical_label(col), {"bog": "Bogotá"}, "Nan"
        )

    check(
        normalize_city,
        {"\tBOG": "Bogotá", "Bog": "Bogotá", "bogota": "Bogota", None: "Nan"},
    )


def test_clamp_and_null_if_out_of_range_preserve_nulls(check):
    check(
        lambda x: arithmetic.clamp(x, -1, 1),
        {-5: -1, 0.5: 0.5, 5: 1, None: None},
        "double",
    )
    check(
        lambda x: arithmetic.null_if_out_of_range(x, 1, 5),
        {0: None, 1: 1, 5: 5, None: None},
        "double",
    )


def test_sums_are_exact_in_any_order(spark):
    rng = random.Random(3)
    amounts = [Decimal(rng.randint(-(10**7), 10**7)) / 100 for _ in range(2000)]
    rows = [(float(amount),) for amount in amounts]
    assert aggregate(spark, arithmetic.exact_sum("x"), rows) == float(sum(amounts))
    assert (
        aggregate(spark, arithmetic.exact_sum("x"), [*rows, (float(-sum(amounts)),)])
        == 0
    )


@pytest.mark.parametrize("amount", [1e-12, 0.123456789, 1e200])
def test_sums_preserve_precision_at_extreme_magnitudes(spark, amount):
    actual = aggregate(spark, arithmetic.exact_sum("x"), [(amount,)] * 3)
    assert actual == pytest.approx(3 * amount, rel=1e-14, abs=0)


def test_all_null_input_has_zero_sum_and_null_mean(spark):
    sum_and_mean = F.array(arithmetic.exact_sum("x"), arithmetic.exact_mean("x"))
    assert aggregate(spark, sum_and_mean, [(None,)]) == [0, None]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1, 2), (2, 1), (3, 5), (9, None), (None, 7)], 0.720577),
        ([(0.1, i) for i in range(30)] + [(7, None)], None),
        ([(1, 2)], None),
    ],
)
def test_pearson_uses_complete_pairs_and_is_null_for_a_constant(spark, rows, expected):
    actual = aggregate(
        spark, statistics.pearson(F.col("x"), F.col("y")), rows, "x double, y double"
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("values", "expected"), [([1, 2, 3, 10], 1.763633), ([0.1] * 30, 0), ([1, 2], None)]
)
def test_sample_skewness(spark, values, expected):
    actual = aggregate(
        spark, statistics.sample_skewness(F.col("x")), [(x,) for x in values]
    )
    assert actual == pytest.approx(expected, abs=1e-6)
