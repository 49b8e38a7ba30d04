"""Join the feedback and sales streams and flag each city and month with a negative NPS.

A response may arrive before its sale. It may also be superseded by a late-arriving response with
the same id and a lower sequence number, which can even reference a different sale. The job runs in
three stages, with intermediate results staged as files:

1. Each micro-batch is reduced to sale counts per transaction id and one candidate per feedback id.
2. A stateful aggregation tracks the first response per feedback id. A new first response adds its
   metrics to its transaction id, and the superseded response's metrics are retracted.
3. A stream-stream join multiplies sale counts by these signed deltas, and the results are summed.

No stage rereads earlier batches, and a hot key adds only one row per batch regardless of volume.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning import feedback, sales
from tallyhouse.functions.arithmetic import MICROS, to_micros, sum_or_zero
from tallyhouse.functions.labels import month_label
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.schemas import SEQUENCE
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.plumbing import (
    add_to_totals,
    write_stream_to_store,
    stage_reduced_stream,
    state_on_disk,
)

TOTALS = "city_month_totals"
ALERTS = "city_alerts"

KEYS = ("city", "sale_month")
_RESPONSE_COLUMNS = (SEQUENCE, "transaction_id", "nps", "has_ticket")
_METRIC_COLUMNS = ("pairs", "tickets", "scores", "score_micros")


def start(
    sales_stream: DataFrame,
    feedback_stream: DataFrame,
    store: Store,
    as_of: date,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the job's queries. Without an ``interval``, each waits for its upstream queries."""
    sales_df = (
        sales.kept(sales_stream, as_of)
        .filter("sale_date IS NOT NULL AND transaction_id IS NOT NULL")
        .select("transaction_id", "city", month_label("sale_date").alias("sale_month"))
    )
    responses_df = feedback.apply_limits(feedback.typed(feedback_stream))
    responses_df = responses_df.select("feedback_id", *_RESPONSE_COLUMNS)

    with state_on_disk(store.spark):
        count_query, counts_df = stage_reduced_stream(
            sales_df, _count_sales, f"{store.root}/_sales", interval
        )
        dedupe_query, candidates_df = stage_reduced_stream(
            responses_df, _deduplicate_responses, f"{store.root}/_contenders", interval
        )
        changes = _build_changelog(candidates_df)
        changelog_query, deltas_df = stage_reduced_stream(
            changes, _aggregate_by_sale, f"{store.root}/_answers", interval
        )
        joined_df = counts_df.join(deltas_df, "transaction_id").selectExpr(
            *KEYS, *(f"count * {name} AS {name}" for name in _METRIC_COLUMNS)
        )
        alerts_query = write_stream_to_store(
            joined_df, store, _update_alerts, interval, output_mode="append"
        )
    return [count_query, dedupe_query, changelog_query, alerts_query]


def read(store: Store) -> DataFrame:
    """Return metrics and the alert flag for each city and month with a matched response."""
    return store.read(ALERTS)


def _count_sales(sold: DataFrame) -> DataFrame:
    return sold.groupBy("transaction_id", *KEYS).count()


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return keep_first(responses, "feedback_id", SEQUENCE)


def _build_changelog(candidates_df: DataFrame) -> DataFrame:
    """Emit each id's new first response with sign 1 and retract the superseded one with sign -1.

    In a stream, ``current_timestamp()`` is the micro-batch timestamp and is stable across replays.
    """
    history_df = (
        candidates_df.withColumn("batch", F.current_timestamp())
        .groupBy("feedback_id")
        .agg(F.collect_list(F.struct(*_RESPONSE_COLUMNS, "batch")).alias("seen"))
    )
    return (
        history_df.selectExpr(
            "array_min(seen) AS first",
            "array_min(filter(seen, response -> response.batch != current_timestamp())) AS former",
        )
        .filter(f"first.{SEQUENCE} IS DISTINCT FROM former.{SEQUENCE}")
        .selectExpr("stack(2, 1, first, -1, former) AS (sign, response)")
        .select("sign", "response.*")
        .filter("transaction_id IS NOT NULL")
    )


def _aggregate_by_sale(changes: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return changes.groupBy("transaction_id").agg(
        *alias_columns(
            pairs=F.sum(sign),
            tickets=F.sum(sign * F.col("has_ticket").cast("int")),
            scores=F.sum(sign * F.isnotnull("nps").cast("int")),
            score_micros=sum_or_zero(sign * to_micros("nps")),
        )
    )


def _update_alerts(gained: DataFrame, draft: Draft) -> None:
    totals_df = add_to_totals(draft, TOTALS, gained, KEYS)
    alerts_df = totals_df.filter("pairs > 0").selectExpr(
        *KEYS,
        "pairs",
        "tickets",
        f"try_divide(score_micros, scores * {MICROS}D) AS nps",
        "scores > 0 AND score_micros < 0 AS alert",
    )
    draft.write(ALERTS, alerts_df)
