"""Parquet tables with append, overwrite or upsert semantics. None of them deletes files."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.types import StructType, TimestampType

from billwarden.functions.times import (
    to_utc_date,
    to_utc_midnight,
    truncate_to_utc_month,
)
from billwarden.sources.storage import escape_glob, glob_paths
from billwarden.sources.versions import (
    list_all_versions,
    list_committed_versions,
    publish,
    publish_if_absent,
)

# Each subfolder is named after a write and contains the compacted rows of all earlier writes.
_COMPACTION_MARKER = "compacted-before"


class AppendTable(Protocol):
    """Interface for append-only tables, implemented by ``ParquetTable`` and ``SqlTable``."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def append(self, df: DataFrame) -> None:
        """Append rows."""

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new keys, so that a rerun completes a partial append."""


@dataclass(frozen=True)
class _ParquetFolder:
    spark: SparkSession
    path: str
    schema: str

    def _load(self, *folders: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*map(escape_glob, folders))
        # limit(0) lets the optimizer prune downstream operations on an empty table.
        return df if folders else df.limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*StructType.fromDDL(self.schema).names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conform(df).write

    def _write_part(self, name: str, df: DataFrame) -> str:
        return publish_if_absent(
            self.spark, f"{self.path}/{name}", self._writer(df).parquet
        )

    def _parts(self) -> dict[str, str]:
        """Return the committed folder of each part, keyed and ordered by part name."""
        folders = list_committed_versions(self.spark, self.path, within="*")
        return {folder.split("/")[-2]: folder for folder in folders}


class _CompactableTable(_ParquetFolder, ABC):
    """Base class for tables that add one folder per write and support compaction."""

    def read(self) -> DataFrame:
        """Read all rows. The result is empty before the first write."""
        return self._load(*self._current().values())

    def compact(self) -> list[str]:
        """Atomically compact earlier writes into one folder of well-sized files.

        Returns the superseded folders, which new readers skip and the table's owner may delete.
        The latest write is left in place, since the next one is numbered after it or replays it.
        """
        folders = self._current()
        if len(folders) < 3:
            return []
        latest_write, _ = folders.popitem()
        compacted_df = self._load(*folders.values()).hint("rebalance")
        self._write_part(f"{_COMPACTION_MARKER}/{latest_write}", compacted_df)
        return list(folders.values())

    @abstractmethod
    def _writes(self) -> dict[str, str]:
        """Return the folder of each write, keyed by names that sort chronologically."""

    def _current(self) -> dict[str, str]:
        """Return the folders of the latest compaction and any writes it does not include."""
        compactions = list_committed_versions(
            self.spark, self.path, within=f"{_COMPACTION_MARKER}/*"
        )
        if not compactions:
            return self._writes()
        cutoff = compactions[-1].split("/")[-2]
        uncompacted = {
            name: folder for name, folder in self._writes().items() if name >= cutoff
        }
        return {_COMPACTION_MARKER: compactions[-1], **uncompacted}


class ParquetTable(_CompactableTable):
    """An append-only table. Each append is committed atomically to its own folder.

    Appending to one shared folder would let a job commit files left behind by a killed job.
    """

    def append(self, df: DataFrame) -> None:
        """Append rows."""
        publish(self.spark, self.path, self._writer(df).parquet)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not already in the table."""
        self.append(
            exclude_existing_keys(df, self.read(), keys) if self._appends() else df
        )

    def _appends(self) -> list[str]:
        return list_committed_versions(self.spark, self.path)

    def _writes(self) -> dict[str, str]:
        return {posixpath.basename(folder): folder for folder in self._appends()}


class ProgressTable(ParquetTable):
    """An append-only table that commits per task, so rows persist even if the job is interrupted.

    It records side effects that should not be repeated, such as sent emails or paid OCR calls.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df)
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        )

    def _appends(self) -> list[str]:
        return list_all_versions(self.spark, self.path)


class VersionedTable(_ParquetFolder):
    """A table overwritten in full. Readers see the previous version until the new one commits."""

    def read(self) -> DataFrame:
        """Read the latest committed version, or an empty DataFrame if there is none."""
        return self._load(*list_committed_versions(self.spark, self.path)[-1:])

    def start_with(self, df: DataFrame) -> None:
        """Write the initial version if none exists."""
        publish_if_absent(self.spark, self.path, self._writer(df).parquet)

    def publish(self, df: DataFrame) -> None:
        """Publish a new version. ``df`` may be derived from the current one."""
        publish(self.spark, self.path, self._writer(df).parquet)


@dataclass(frozen=True)
class MonthlyTable(_ParquetFolder):
    """A table partitioned by the UTC month of its ``time`` column, with per-partition overwrite."""

    time: str

    def read(self, month: date | None = None) -> DataFrame:
        """Read the latest version of every partition, or only of the one containing ``month``."""
        committed_versions = set(list_committed_versions(self.spark, self.path))
        partition_glob = f"month={month.replace(day=1) if month else '*'}"
        latest_partitions = {
            posixpath.basename(folder): folder
            for folder in glob_paths(self.spark, self.path, f"*/{partition_glob}")
            if posixpath.dirname(folder) in committed_versions
        }
        return self._load(*latest_partitions.values())

    def replace_months(self, df: DataFrame) -> None:
        """Atomically overwrite the months present in ``df``. Null timestamps form one partition."""
        monthly_df = self._conform(df).withColumn(
            "month", truncate_to_utc_month(self.time)
        )
        monthly_df = monthly_df.hint("rebalance", "month")
        publish(self.spark, self.path, monthly_df.write.partitionBy("month").parquet)


class BatchTable(_CompactableTable):
    """An idempotent append-only streaming sink. A batch replayed on restart is written once."""

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        return self._load(self._write_part(f"{batch_id:010d}", df))

    def _writes(self) -> dict[str, str]:
        return self._parts()


@dataclass(frozen=True)
class UpsertTable(_ParquetFolder):
    """A merge-on-read streaming sink for upserts.

    ``merge`` reduces any mix of existing and new rows to the table's current state. A batch writes
    only its own merged rows as a delta, so its cost is independent of table size. Every
    ``fold_every``-th batch writes a full snapshot instead, which bounds the number of parts merged
    on read.
    """

    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 20

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self.merge(self._unmerged())

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has committed parts."""
        if not self._parts():
            self._write_part(f"{0:010d}-whole", df)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed."""
        part_number = f"{batch_id + 1:010d}"
        if list_committed_versions(self.spark, self.path, within=f"{part_number}-*"):
            return
        if (batch_id + 1) % self.fold_every:
            self._write_part(f"{part_number}-changes", self.merge(df))
        else:
            combined_df = self._unmerged().unionByName(self._conform(df))
            self._write_part(f"{part_number}-whole", self.merge(combined_df))

    def _unmerged(self) -> DataFrame:
        parts = self._parts()
        latest_snapshot = max(
            (name for name in parts if name.endswith("-whole")), default=""
        )
        return self._load(
            *(folder for name, folder in parts.items() if name >= latest_snapshot)
        )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``existing_df``, using an anti join.

    For timestamp keys, ``existing_df`` is filtered to the date range of ``df``, so the cost of a
    daily run does not grow with the table's history.
    """
    for key in keys:
        if isinstance(df.schema[key].dataType, TimestampType):
            min_date, max_date = map(
                lit, df.agg(F.min(to_utc_date(key)), F.max(to_utc_date(key))).first()
            )
            in_range = col(key).between(
                to_utc_midnight(min_date), to_utc_midnight(date_add(max_date, 1))
            )
            existing_df = existing_df.where(in_range)
    return df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")
