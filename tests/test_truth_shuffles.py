"""Test that jobs write the truth table without a shuffle after the final join."""

import pytest

from tallyhouse.plans import processed, queries
from tallyhouse.sources.store import Draft

JOBS = [
    queries.truth_table,
    queries.dashboard_refresh,
    queries.filter_summaries,
    queries.findings_report,
]


@pytest.mark.parametrize("job", JOBS)
def test_joined_rows_are_not_shuffled_again(spark, small_dir, monkeypatch, capsys, job):
    def explain_and_stop(draft, table, df, partitions):
        assert (table, partitions) == (processed.TRUTH, [processed.MONTH])
        df.explain()
        raise InterruptedError

    monkeypatch.setattr(Draft, "write", explain_and_stop)
    with pytest.raises(InterruptedError):
        job(spark, small_dir)
    post_join_plan, _ = capsys.readouterr().out.split("Join", 1)
    assert "Exchange" not in post_join_plan
