import os
from pathlib import Path

import pytest

from tallyhouse.operators import joins
from tallyhouse.session import local_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate models and estimates."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create an edge-case dataset with dirty values, duplicate keys, ties and break-even sales."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a dataset in which every table except ``saved_filters`` is empty."""
    tables = {"saved_filters": made_up.FILTERS}
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def large_lookups(monkeypatch) -> None:
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a module's function, recording the row count of its first argument on each call."""

    def spy_on(module, name: str) -> list[int]:
        row_counts, original = [], getattr(module, name)

        def wrapper(df, *args, **kwargs):
            row_counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on
