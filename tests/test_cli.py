"""End-to-end CLI tests, from CSV sources to published results."""

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.schemas import SALES
from tallyhouse.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        assert main(command.split()) == 0
        return capsys.readouterr().out

    return run_command


def test_ingest_reports_malformed_quotes(run, tmp_path):
    (tmp_path / "till.csv").write_text(",".join(SALES.headers) + '\nt1\nt"2')
    assert "bad_quotes" in run(
        f"ingest --input {tmp_path}/till.csv --output {tmp_path}/out"
    )


def test_missing_store_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["audit", "--store", str(tmp_path), "--output", str(tmp_path)]) == 1
    assert "truth_table" in capsys.readouterr().err
