"""Data quality audit of a processed store: issues found and cleaning actions applied."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import union_all
from tallyhouse.plans import processed
from tallyhouse.quality import ledger, profile
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Tables

AUDIT = "audit"


def build_with_audit(raw: Tables, store: Store, as_of: date) -> DataFrame:
    """Build the processed store and publish this run's audit in the same version.

    Returns the audit table, with one value per ``section``, ``subject`` and ``measure``.
    """
    with store.draft() as draft:
        outputs = processed.write_outputs(draft, raw, as_of)
        raw = processed.read_tables(draft, processed.RAW)
        profiles, null_rates, exclusions, totals = draft.write_all(
            {
                "cleaning_audit": profile.cleaning_audit(raw, outputs.clean),
                "column_nulls": profile.column_nulls(raw, outputs.clean),
                "exclusion_counts": ledger.exclusion_counts(raw, as_of),
                "control_totals": processed.control_totals(outputs).drop(
                    "distinct_ids"
                ),
            }
        ).values()
        sections = [
            _unpivot_measures(
                profiles, "stage", "dataset", "row_count", "column_count", "null_pct"
            ),
            null_rates.selectExpr(
                "'nulls_' || stage", "dataset", "column_name", "null_pct", "NULL"
            ),
            exclusions.selectExpr("'excluded'", "dataset", "rule", "records", "reason"),
            profiles.selectExpr(
                "'health'", "'all'", "stage", "stage_health", "NULL"
            ).distinct(),
            _unpivot_measures(
                totals, "'outputs'", "output_name", "row_count", "control_total"
            ),
        ]
        columns = ("section", "subject", "measure", "amount", "reason")
        return draft.write(AUDIT, union_all(df.toDF(*columns) for df in sections))


def write_audit(store: Store, output_store: Store) -> dict[str, DataFrame]:
    """Compare the persisted raw, clean and excluded tables and publish the audit tables."""
    stored = processed.load(store)
    clean = stored.clean
    excluded = stored.excluded
    as_of = stored.as_of
    raw = processed.read_tables(store.current(), processed.RAW)
    with output_store.draft() as draft:
        draft.notes["as_of"] = as_of.isoformat()
        tables = draft.write_all(
            {
                "quality_comparison": profile.quality_comparison(raw, clean, excluded),
                "cleaning_audit": profile.cleaning_audit(raw, clean),
                "column_nulls": profile.column_nulls(raw, clean),
                "exclusion_counts": ledger.exclusion_counts(raw, as_of),
                "cleaning_ledger": ledger.cleaning_ledger(raw, as_of),
            }
        )
        totals = ledger.decision_totals(tables["cleaning_ledger"])
        return tables | draft.write_all({"decision_totals": totals})


def _unpivot_measures(
    df: DataFrame, section_expr: str, subject_expr: str, *measures: str
) -> DataFrame:
    map_entries = ", ".join(f"'{name}', double({name})" for name in measures)
    return df.selectExpr(
        section_expr, subject_expr, f"explode(map({map_entries}))", "NULL"
    )
