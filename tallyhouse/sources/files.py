"""Utilities for accessing small files through Spark's Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class MissingTablesError(FileNotFoundError):
    """Raised when required tables have not been published or their files are missing."""

    def __init__(self, root: str, tables: list[str]):
        super().__init__(
            f"Missing from {root}: {', '.join(tables)}. Run the job that writes them."
        )
        self.tables = tables


class Files:
    """Hadoop FileSystem wrapper that supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """List a directory's sorted entry names, or a file's own name; empty if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> None:
        """Atomically create a UTF-8 text file. See ``create``."""
        self.create(path, content.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a file. The path must not already exist."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_pending-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, source_path = self._locate(path)
        target_path = self._path(new_path)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"Cannot rename {path} to {new_path}")

    def remove(self, path: str) -> None:
        """Recursively delete a path. Callers must only pass paths they created in the same run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
