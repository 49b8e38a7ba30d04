"""Clean customer feedback: keep the first response per id and repair rating, age and NPS."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.arithmetic import (
    clamp,
    exact_mean,
    is_true,
    null_if_out_of_range,
)
from tallyhouse.functions.cells import number, text, whole_number
from tallyhouse.functions.labels import case_variants
from tallyhouse.functions.memo import built_once
from tallyhouse.operators.dedupe import (
    keep_first,
    find_duplicate_rows,
    find_duplicate_keys,
)
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.repair import Median, impute_medians, measure_medians
from tallyhouse.runtime import materialize
from tallyhouse.sources.schemas import FEEDBACK, SEQUENCE
from tallyhouse.sources.tables import nullify_missing

PARSED_COLUMNS = ("product_rating", "logistics_rating", "age", "nps")
FILLED_COLUMNS = ("product_rating", "age", "nps")
SCORE_COLUMNS = (
    "transaction_id",
    "product_rating",
    "logistics_rating",
    "nps",
    "has_ticket",
)


def has_ticket() -> Column:
    """Return whether ``ticket_text`` is an affirmative answer; padded values do not match."""
    return is_true(F.col("ticket_text").isin(*case_variants(rules.TICKET_ANSWERS)))


@built_once
def _column_parsers() -> dict[str, Column]:
    return {
        "feedback_id": text("feedback_id"),
        "transaction_id": text("transaction_id"),
        "product_rating": number(F.col("product_rating")),
        "logistics_rating": whole_number(F.col("logistics_rating")),
        "comment_text": text("comment_text"),
        "recommends": text("recommends"),
        "ticket_text": text("ticket_text"),
        "age": number(F.col("age")),
        "nps": number(F.col("nps")),
        "has_ticket": has_ticket(),
    }


@built_once
def _range_rules() -> dict[str, Column]:
    return {
        "product_rating": null_if_out_of_range(
            F.col("product_rating"), *rules.RATING_RANGE
        ),
        "age": null_if_out_of_range(F.col("age"), *rules.AGE_RANGE),
        "nps": clamp(F.col("nps"), *rules.NPS_RANGE),
    }


@built_once
def _means_per_sale() -> list[Column]:
    return alias_columns(
        nps=exact_mean("nps"),
        product_rating=exact_mean("product_rating"),
        logistics_rating=F.avg("logistics_rating"),
        ticket_share=F.avg(F.col("has_ticket").cast("int")),
    )


def typed(raw: DataFrame) -> DataFrame:
    """Parse the numeric columns and derive ``has_ticket``; text is not standardised."""
    return raw.withColumns(_column_parsers())


def apply_limits(responses: DataFrame) -> DataFrame:
    """Set out-of-range ratings and ages to null, and clamp NPS to its valid range."""
    return responses.withColumns(_range_rules())


def first_responses(raw: DataFrame) -> DataFrame:
    """Keep the first response per id and apply the range rules, without imputing nulls.

    The ``repeats`` column holds the number of duplicates dropped.
    """
    return apply_limits(
        keep_first(typed(raw), FEEDBACK.key, SEQUENCE, repeats="count(*) - 1")
    )


def measure(responses: DataFrame) -> dict[str, Median]:
    """Compute the medians of the valid ratings, ages and NPS in deduplicated responses."""
    return measure_medians(responses, FILLED_COLUMNS)


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Compute the duplicate ids, each with the sequence number of its first response."""
    return find_duplicate_keys(
        nullify_missing(raw, FEEDBACK), FEEDBACK.key, SEQUENCE, "kept_seq"
    )


def clean(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Deduplicate by id, keeping the first response, and impute missing and invalid values.

    For a large table, pass the result of ``find_duplicate_ids`` as ``repeated`` so that responses
    with a unique id skip the shuffle.
    """
    candidates, unique = (
        (raw, raw.limit(0))
        if repeated is None
        else _split_by_duplicate_id(raw, repeated)
    )
    deduplicated = first_responses(candidates).drop("repeats")
    responses = materialize(deduplicated.unionByName(apply_limits(typed(unique))))
    return impute_medians(responses, measure(responses))


def clean_scores(raw: DataFrame) -> DataFrame:
    """Like ``clean``, but return only the columns that ``aggregate_per_sale`` needs."""
    responses = materialize(first_responses(raw).select(*SCORE_COLUMNS))
    return impute_medians(
        responses, measure_medians(responses, ["product_rating", "nps"])
    )


def excluded(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Return the dropped duplicates, unparsed, with the sequence number of the retained row."""
    responses = nullify_missing(raw, FEEDBACK)
    duplicates = find_duplicate_rows(
        responses, FEEDBACK.key, SEQUENCE, "kept_seq", repeated
    )
    return duplicates.selectExpr(SEQUENCE, "kept_seq", *FEEDBACK.columns)


def aggregate_per_sale(responses: DataFrame) -> DataFrame:
    """Average cleaned responses per sale to prevent fan-out when joining them to sales."""
    keyed_responses = responses.filter("transaction_id IS NOT NULL")
    return keyed_responses.groupBy("transaction_id").agg(*_means_per_sale())


def _split_by_duplicate_id(
    raw: DataFrame, repeated: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split responses into duplicate candidates and unique rows; missing ids count as one key."""
    return split_by_bloom_filter(
        raw.withColumn(FEEDBACK.key, text(FEEDBACK.key)), repeated, FEEDBACK.key
    )
