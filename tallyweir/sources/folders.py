"""Folders on the cluster's shared file system.

Every write targets a new path. Only `ScratchSpace` deletes data, and only the tables that it
wrote itself.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyweir.session import is_local_mode, settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A materialized table is never recomputed, so its shuffle files can be removed without waiting for
# garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """A folder on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._locate(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def move(self, name: str, destination: str) -> None:
        """Rename the entry `name` to the path `destination`, which must not already exist."""
        target = self._locate(destination)
        if self._files.exists(target):
            raise FileExistsError(destination)
        if not self._files.rename(self._locate(f"{self.path}/{name}"), target):
            raise OSError(f"could not move {self.path}/{name} to {destination}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file in the folder."""
        stream = self._files.open(self._locate(f"{self.path}/{name}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(f"{self.path}/{temp_name}"), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")


@cache
def _create_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tallyweir-")).as_uri()


def _resolve_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return root or _create_local_root()


def resolve_work_folder(
    spark: SparkSession, purpose: str, path: str | None = None
) -> Folder:
    """Return the folder at `path`, defaulting to a new one under the checkpoint directory."""
    return Folder(
        spark, path or f"{_resolve_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    with settings(folder.spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to shared storage and reading them back.

    The result survives executor loss. Unlike `checkpoint`, this also gives the optimizer the actual
    table size rather than an estimate that grows with every join in a loop.
    """
    return _write_and_read(rows, resolve_work_folder(rows.sparkSession, purpose))


class ScratchSpace:
    """Context manager that materializes temporary tables and deletes them on exit."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._tables: list[tuple[DataFrame, Folder]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*(table for table, _ in self._tables))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new folder and read them back."""
        folder = resolve_work_folder(rows.sparkSession, self._purpose)
        table = _write_and_read(rows, folder)
        self._tables.append((table, folder))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by `keep` before the context exits. Other tables are ignored."""
        ids_to_delete = set(map(id, tables))
        for table, folder in self._tables:
            if id(table) in ids_to_delete:
                folder._files.delete(folder._location, True)
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in ids_to_delete
        ]
