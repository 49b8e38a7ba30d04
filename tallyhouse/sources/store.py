"""A versioned table store with atomic multi-table commits.

An in-place overwrite loses the table if the job fails midway, and cannot read the table it
replaces. Jobs therefore write to new directories and commit by creating a single versioned manifest
that lists them::

    <root>/<table>/v000002-<random>/part-*.parquet
    <root>/_manifests/000002.json

Readers use the latest manifest, so they never see partial or duplicate output. A store supports one
writer at a time. Files from earlier runs are never deleted; ``Store.superseded`` lists them so that
a retention policy can be applied.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.runtime import run_concurrently, scratch_folder
from tallyhouse.sources.files import Files, MissingTablesError

MANIFESTS = "_manifests"

# Parquet v2 delta-encodes ascending sequence numbers and ids.
WRITE_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.writer.version": "v2"},
    "json": {"ignoreNullFields": False},
}

log = logging.getLogger(__name__)


@dataclass
class Snapshot:
    """One version of a store: its tables and metadata (``notes``), such as the as-of date."""

    store: "Store"
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        """Return a table's data directories."""
        folders = self.tables[table]["folders"] if table in self.tables else []
        return [f"{self.store.root}/{folder}" for folder in folders]

    def all_paths(self) -> set[str]:
        """Return the data directories of all tables."""
        return {path for table in self.tables for path in self.paths(table)}

    def require(self, tables: Iterable[str]) -> "Snapshot":
        """Validate that the tables exist, reporting all missing tables in a single error."""
        missing = [
            table
            for table in tables
            if table not in self.tables
            or not all(map(self.store.files.exists, self.paths(table)))
        ]
        if missing:
            raise MissingTablesError(self.store.root, missing)
        return self

    def read(self, table: str, with_partitions: bool = False) -> DataFrame:
        """Read a table using its stored schema, optionally including partition columns."""
        if table not in self.tables:
            raise MissingTablesError(self.store.root, [table])
        return self._load(table, self.paths(table), with_partitions)

    def _load(
        self, table: str, paths: list[str], with_partitions: bool = False
    ) -> DataFrame:
        entry = self.tables[table]
        df = self.store.spark.read.load(
            paths, entry["format"], StructType.fromJson(entry["schema"])
        )
        return df if with_partitions else df.drop(*entry.get("partitions", []))


@dataclass
class Draft(Snapshot):
    """An uncommitted store version that starts from the current tables and reads its own writes."""

    created: list[str] = field(default_factory=list)

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partitions: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table in ``parquet`` or ``json`` format and return the written rows.

        ``partitions`` names columns that are used only to partition the output directory.
        """
        return self._add(table, df, [], file_format, partitions)

    def write_all(self, table_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the written rows by table name."""
        writes = [partial(self.write, *item) for item in table_dfs.items()]
        return dict(
            zip(table_dfs, run_concurrently(self.store.spark, *writes), strict=True)
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table as a new segment and return the written rows."""
        return self._add(table, df, self.tables.get(table, {}).get("folders", []))

    def merge_last(
        self, table: str, num_segments: int, reduce: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact a table's latest ``num_segments`` segments into one by applying ``reduce``."""
        compacted_df = reduce(self._load(table, self.paths(table)[-num_segments:]))
        self._add(table, compacted_df, self.tables[table]["folders"][:-num_segments])

    def _add(
        self,
        table: str,
        df: DataFrame,
        retained_folders: list[str],
        file_format: str = "parquet",
        partitions: Sequence[str] = (),
    ) -> DataFrame:
        folder = f"{table}/v{self.version:06d}-{uuid.uuid4().hex[:16]}"
        path = f"{self.store.root}/{folder}"
        self.created.append(path)
        log.info("Writing %s", path)
        options = WRITE_OPTIONS.get(file_format, {})
        df.write.save(path, file_format, partitionBy=list(partitions), **options)
        self.tables[table] = {
            "format": file_format,
            "folders": [*retained_folders, folder],
            "schema": df.schema.jsonValue(),
            "partitions": list(partitions),
        }
        return self._load(table, [path])


class Store:
    """A versioned collection of published tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = Files(spark)
        self._published: list[Draft] = []
        self._created: set[str] = set()

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been published."""
        names = self.files.names_in(f"{self.root}/{MANIFESTS}")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if not versions:
            return Snapshot(self)
        manifest = json.loads(self.files.read_text(self._manifest_path(max(versions))))
        return Snapshot(self, max(versions), manifest["tables"], manifest["notes"])

    def read(self, table: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.current().require([table]).read(table)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Stage writes and commit them atomically if the block exits without an error."""
        base = self.current()
        draft = Draft(self, base.version + 1, base.tables, base.notes)
        try:
            yield draft
        except Exception:
            for path in draft.created:
                self.files.remove(path)
            raise
        manifest = json.dumps({"tables": draft.tables, "notes": draft.notes}, indent=1)
        self.files.create_text(self._manifest_path(draft.version), manifest)
        log.info("Published version %d of %s", draft.version, self.root)
        self._published.append(draft)
        self._created.update(draft.created)

    def publish(
        self, table_dfs: Mapping[str, DataFrame], **notes: Any
    ) -> dict[str, DataFrame]:
        """Atomically overwrite the given tables and return the written rows by table name."""
        with self.draft() as draft:
            draft.notes.update(notes)
            return draft.write_all(table_dfs)

    def superseded(self) -> list[str]:
        """List directories from earlier or interrupted runs unused by the current snapshot."""
        current = self.current()
        candidate_paths = {
            f"{self.root}/{table}/{name}"
            for table in current.tables
            for name in self.files.names_in(f"{self.root}/{table}")
            if name < f"v{current.version + 1:06d}"
        }
        return sorted(candidate_paths - current.all_paths())

    def discard_own_history(self, keep_versions: int) -> None:
        """Delete files this instance wrote, unless its last ``keep_versions`` versions use them."""
        expired, self._published = (
            self._published[:-keep_versions],
            self._published[-keep_versions:],
        )
        for snapshot in expired:
            self.files.remove(self._manifest_path(snapshot.version))
        unused = self._created.difference(
            *(snapshot.all_paths() for snapshot in self._published)
        )
        for path in unused:
            self.files.remove(path)
        self._created -= unused

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS}/{version:06d}.json"


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at ``root``, defaulting to a new one in the cluster's shared scratch space."""
    return Store(spark, root or scratch_folder(spark))
