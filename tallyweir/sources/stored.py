"""Parquet tables with atomic commits that need no table format on the classpath.

Each write creates a new Parquet directory under the table's `parts/`. The highest-numbered file
under `commits/` lists the active parts. The same file stores the job's progress metadata, so data
and progress are committed atomically. A job that fails mid-write leaves at most an orphaned part
that no commit references. A table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyweir.sources.folders import Folder

# Parts up to this size are cheap enough to rewrite with every upsert.
SMALL_PART_BYTES = 1 << 30


class Part(NamedTuple):
    """One Parquet directory of a table. The meaning of `label` depends on the table type."""

    name: str
    size: int
    provisional: bool = False
    label: str = ""


class StoredTable:
    """Base table that manages parts and the commit log."""

    def __init__(self, folder: Folder, schema: str):
        self.schema = StructType.fromDDL(schema)
        self.parts: list[Part] = []
        self.progress: dict[str, Any] = {}
        self._spark = folder.spark
        self._data = folder / "parts"
        self._commits = folder / "commits"
        self._version = 0
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        if commit_files:
            self._adopt(self._commits.read_json(commit_files[-1]))

    def read(self) -> DataFrame:
        """Read the snapshot at the last commit this instance wrote or loaded."""
        return self._scan(self.parts)

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the entire table with `df`."""
        self._commit([self._write(df)], progress)

    def stale_paths(self) -> list[str]:
        """Return the paths of inactive parts. Expire them only with no active readers or writer."""
        active = {part.name for part in self.parts}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in active
        ]

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        paths = [f"{self._data.path}/{part.name}" for part in parts]
        if not paths:
            null_exprs = [f"NULL AS `{name}`" for name in self.schema.names]
            return self._conform(self._spark.range(0).selectExpr(*null_exprs).limit(0))
        return self._spark.read.schema(self.schema).parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def _new_name(self) -> str:
        return f"{self._version + 1:010d}-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, provisional: bool = False) -> Part:
        name = self._new_name()
        folder = self._data / name
        self._conform(df).write.parquet(folder.path)
        return Part(name, folder.size(), provisional)

    def _commit(self, parts: Sequence[Part], progress: dict[str, Any]) -> None:
        commit = {
            "version": self._version + 1,
            "parts": [part._asdict() for part in parts],
            "progress": self.progress | progress,
        }
        self._commits.publish_json(f"{commit['version']:010d}.json", commit)
        self._adopt(commit)

    def _adopt(self, commit: dict[str, Any]) -> None:
        self._version = commit["version"]
        self.parts = [Part(**part) for part in commit["parts"]]
        self.progress = commit["progress"]


class AppendTable(StoredTable):
    """An append-only table, except for provisional rows that each append replaces."""

    def append(
        self, df: DataFrame, provisional: DataFrame | None = None, **progress: Any
    ) -> None:
        """Append `df` permanently and replace the existing provisional rows with `provisional`."""
        parts = [part for part in self.parts if not part.provisional] + [
            self._write(df)
        ]
        if provisional is not None:
            parts.append(self._write(provisional, provisional=True))
        self._commit(parts, progress)

    def read_provisional(self) -> DataFrame:
        """Read the rows that the next append will replace."""
        return self._scan([part for part in self.parts if part.provisional])

    def compact(self) -> None:
        """Compact all non-provisional parts into one to speed up reads."""
        finalized_df = self._scan([part for part in self.parts if not part.provisional])
        provisional_parts = [part for part in self.parts if part.provisional]
        self._commit([self._write(finalized_df), *provisional_parts], {})


class ExpiringTable(StoredTable):
    """A table with time-based retention. Parts are dropped once fully expired, never rewritten."""

    def append(
        self, df: DataFrame, max_time: datetime, cutoff: datetime, **progress: Any
    ) -> None:
        """Append `df` (no row later than `max_time`) and drop parts that end before `cutoff`."""
        retained = [
            part for part in self.parts if datetime.fromisoformat(part.label) >= cutoff
        ]
        self._commit(
            [*retained, self._write(df)._replace(label=max_time.isoformat())], progress
        )


class DatePartitionedTable(StoredTable):
    """A table partitioned by the non-null `date_column`, with one part per date."""

    def __init__(self, folder: Folder, schema: str, date_column: str):
        super().__init__(folder, schema)
        self._dated_by = date_column

    def read_date(self, day: date) -> DataFrame:
        """Read a single date partition without opening any other files."""
        return self._scan(
            [part for part in self.parts if part.label == day.isoformat()]
        )

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(self._write_dates(df), progress)

    def upsert(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], **progress: Any
    ) -> None:
        """Merge `df` into the matching date partitions, leaving other partitions untouched."""
        dates_df = df.select(self._dated_by).distinct().select(self._label())
        touched = {label for (label,) in dates_df.collect()}
        existing_df = self._scan([part for part in self.parts if part.label in touched])
        written = self._write_dates(combine(self._conform(df).unionByName(existing_df)))
        self._commit(
            [part for part in self.parts if part.label not in touched] + written,
            progress,
        )

    def _label(self) -> Column:
        return col(self._dated_by).cast("string")

    def _write_dates(self, df: DataFrame) -> list[Part]:
        prefix = self._new_name()
        staging = self._data / f".{prefix}"
        labelled_df = self._conform(df).withColumn("_date", self._label())
        labelled_df.hint("rebalance", "_date").write.partitionBy("_date").parquet(
            staging.path
        )
        parts = []
        for entry in staging.names():
            if entry.startswith("_date="):
                label = entry.removeprefix("_date=")
                folder = self._data / f"{prefix}-{label}"
                staging.move(entry, folder.path)
                parts.append(Part(f"{prefix}-{label}", folder.size(), label=label))
        return parts


class KeyedTable(StoredTable):
    """A table with one row per key.

    `combine` reduces rows to one per key, for example by keeping the latest or by summing. It
    must be associative and commutative, so that row order and batching do not affect the result.

    An upsert merges new rows with existing ones. To limit write amplification, a part larger than
    `small_part_bytes` is not rewritten until the newer parts add up to its size; until then the
    parts are merged on read. Both the number of rewrites per row and the number of parts
    therefore grow logarithmically with table size.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        small_part_bytes: int = SMALL_PART_BYTES,
    ):
        super().__init__(folder, schema)
        self._combine = combine
        self._small_part_bytes = small_part_bytes

    def read(self) -> DataFrame:
        """Read one row per key, as of the last commit this instance wrote or loaded."""
        df = super().read()
        return self._conform(self._combine(df)) if len(self.parts) > 1 else df

    def upsert(self, df: DataFrame, **progress: Any) -> None:
        """Merge `df`, which may contain multiple rows per key, into the table."""
        keep_count = self._parts_to_keep()
        merged_df = self._conform(df).unionByName(self._scan(self.parts[keep_count:]))
        self._commit(
            [*self.parts[:keep_count], self._write(self._combine(merged_df))], progress
        )

    def compact(self) -> None:
        """Merge all parts into one so that reads need no shuffle."""
        if len(self.parts) > 1:
            self.replace(self.read())

    def _parts_to_keep(self) -> int:
        for index, part in enumerate(self.parts):
            newer_bytes = sum(newer.size for newer in self.parts[index + 1 :])
            if part.size <= max(self._small_part_bytes, newer_bytes):
                return index
        return len(self.parts)
