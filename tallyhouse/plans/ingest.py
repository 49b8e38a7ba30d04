"""Ingest point-of-sale files: load valid lines as raw sales and quarantine invalid lines."""

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.merge import offset_sequence
from tallyhouse.runtime import materialize
from tallyhouse.sources.schemas import SALES, SEQUENCE
from tallyhouse.sources.store import Draft, Store
from tallyhouse.sources.till_exports import ACCEPTED, parse_lines

ACCEPTED_SALES = "till_transactions"
REJECTED_LINES = "rejected_lines"


def ingest_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Append accepted records to the raw sales and quarantine rejected lines with a reason.

    Rows from earlier files are preserved, and a re-ingested file overwrites only its own rows.
    Returns every record line persisted by this run, with its status.
    """
    with store.draft() as draft:
        if ACCEPTED_SALES in draft.tables:
            lines = offset_sequence(_drop_reingested_rows(draft, lines), lines)
        parsed = parse_lines(lines)
        accepted = parsed.filter(f"line_status = '{ACCEPTED}'").drop(
            "line_status", "line_text"
        )
        rejected = parsed.filter(f"line_status != '{ACCEPTED}'").selectExpr(
            SEQUENCE, "file_name", "line_text", "line_status AS reason"
        )
        accepted = draft.append(ACCEPTED_SALES, accepted)
        rejected = draft.append(REJECTED_LINES, rejected)
    all_records = accepted.unionByName(rejected, allowMissingColumns=True)
    status_expr = f"coalesce(reason, '{ACCEPTED}') AS line_status"
    return all_records.selectExpr(SEQUENCE, "file_name", status_expr, *SALES.columns)


def _drop_reingested_rows(draft: Draft, lines: DataFrame) -> DataFrame:
    """Delete re-ingested files' rows from the draft and return the remaining sequence numbers."""
    incoming_files = materialize(lines.select("file_name").distinct())
    for table in (ACCEPTED_SALES, REJECTED_LINES):
        stored = draft.read(table)
        if (
            not stored.select("file_name")
            .distinct()
            .join(incoming_files, "file_name")
            .isEmpty()
        ):
            draft.write(
                table,
                lookup_join(
                    stored, incoming_files, "file_name", "anti", row_id=SEQUENCE
                ),
            )
    return union_all(
        draft.read(table).select(SEQUENCE) for table in (ACCEPTED_SALES, REJECTED_LINES)
    )
