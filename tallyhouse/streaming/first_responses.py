"""Deduplicate feedback, keeping the first response per id even if it arrives out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning import feedback
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.sources.schemas import FEEDBACK, SEQUENCE
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.plumbing import (
    append_compacted,
    write_stream_to_store,
    state_on_disk,
)

TABLE = "first_responses"
COLUMNS = (FEEDBACK.key, SEQUENCE, "transaction_id", "nps", "has_ticket", "repeats")


def start(
    feedback_stream: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start the job. State is one small row per id, and each batch writes only updated ids."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        append_compacted(draft, TABLE, batch_df, _get_latest_records)

    responses_df = feedback.first_responses(feedback_stream).select(*COLUMNS)
    with state_on_disk(store.spark):
        return write_stream_to_store(responses_df, store, process_batch, interval)


def read(store: Store) -> DataFrame:
    """Return the first response for each feedback id processed so far."""
    snapshot = store.current()
    df = snapshot.read(TABLE)
    return df if len(snapshot.paths(TABLE)) == 1 else _get_latest_records(df)


def _get_latest_records(versions: DataFrame) -> DataFrame:
    """Return the latest record per id, ordered by the monotonically increasing ``repeats``."""
    return keep_last(versions, FEEDBACK.key, "repeats")
