"""Atomic rewrites of date partitions in a Parquet directory, safe under concurrent appends.

A rewrite never modifies existing files. It writes new files to a hidden directory, then publishes
a small numbered commit record listing the files they replace. The rewrite is therefore atomic,
and concurrently appended files are unaffected because the record does not list them.

Plain Parquet readers and streams do not see rewrites. They keep reading the originally appended
files, so compaction never causes a live view to double-count rows.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.folders import Folder, publish_files, read_files, stage_files

_REWRITTEN = "_rewrites/files"
_RECORDS = "_rewrites/records"


def partition_date(folder_name: str) -> date | None:
    """The date that a folder such as `date=2024-01-30` holds."""
    value = folder_name.removeprefix("date=")
    return None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value)


@dataclass(frozen=True)
class DatePartitionedFiles:
    """A Parquet directory partitioned by `date`."""

    spark: SparkSession
    location: str
    schema: StructType

    def is_rewritten(self) -> bool:
        """Return whether any rewrite has been committed."""
        return self.folder().exists(_record_file(1))

    def read(self) -> DataFrame:
        """Read the current rows, applying any committed rewrites."""
        if self.is_rewritten():
            return self.snapshot().read()
        return read_files(self.spark, self.location, self.schema)

    def schema_source(self) -> str:
        """Return a directory to infer the schema from, even if superseded files were deleted."""
        has_rewritten_files = any(record["adds"] for record in self._records())
        return f"{self.location}/{_REWRITTEN}" if has_rewritten_files else self.location

    def snapshot(
        self, date_filter: Callable[[date | None], bool] = lambda _: True
    ) -> "Snapshot":
        """Snapshot the current files for dates matching `date_filter`, listing only those dates."""
        folder, records = self.folder(), self._records()
        partitions = [
            name for name in folder.partitions() if date_filter(partition_date(name))
        ]
        files = {
            f"{name}/{file}" for name in partitions for file in folder.data_files(name)
        }
        files.update(
            file
            for record in records
            for file in record["adds"]
            if date_filter(_file_partition_date(file))
        )
        files.difference_update(*(record["replaces"] for record in records))
        return Snapshot(self, len(records), sorted(files))

    def handovers(self) -> list[str]:
        """Return the staging directories where rewrites wrote rows destined for other tables."""
        return [record["handover"] for record in self._records() if record["handover"]]

    def superseded_files(self) -> list[str]:
        """Return the paths of replaced files, which `read` no longer uses."""
        return [
            f"{self.location}/{file}"
            for record in self._records()
            for file in record["replaces"]
        ]

    def folder(self) -> Folder:
        """Return a handle to the root directory."""
        return Folder(self.spark, self.location)

    def _records(self) -> list[dict]:
        folder, records = self.folder(), []
        while folder.exists(name := _record_file(len(records) + 1)):
            records.append(json.loads(folder.read_text(name)))
        return records


@dataclass(frozen=True)
class Snapshot:
    """A subset of the files in `source`, as of the commit number given by `rewrites`."""

    source: DatePartitionedFiles
    rewrites: int
    files: list[str]

    def read(self) -> DataFrame:
        """Read the files in this snapshot."""
        spark = self.source.spark
        location = self.source.location
        schema = self.source.schema
        paths_by_base: dict[str, list[str]] = {}
        for path in (f"{location}/{file}" for file in self.files):
            paths_by_base.setdefault(path.rsplit("/", 2)[0], []).append(path)
        dfs = [
            spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in paths_by_base.items()
        ]
        rows = reduce(
            DataFrame.unionByName, dfs or [spark.createDataFrame([], schema).limit(0)]
        )
        return rows.selectExpr(*schema.fieldNames())

    def dates_with(self, condition: Column) -> "Snapshot":
        """Filter the snapshot to date partitions with at least one row matching `condition`."""
        matching_dates = (
            self.read().filter(condition).select("date").distinct().collect()
        )
        return self._on_dates({day for (day,) in matching_dates})

    def dates_with_appends(self) -> "Snapshot":
        """Filter the snapshot to date partitions appended to since their last rewrite."""
        return self._on_dates(
            {
                _file_partition_date(f)
                for f in self.files
                if not f.startswith(_REWRITTEN)
            }
        )

    def prepare_replacement(
        self, rows: DataFrame, handover: str | None = None
    ) -> Callable[[], None]:
        """Write `rows` and return a callback that commits them in place of this snapshot's files.

        The commit fails if another rewrite committed first. `handover` is a staging directory of
        rows moving out of the table, recorded so a retry can finish publishing them after a failure.
        """
        spark = self.source.spark
        location = self.source.location
        staged = stage_files(rows, location, ["date"])
        added_files = publish_files(spark, staged, f"{location}/{_REWRITTEN}")
        record = {
            "replaces": self.files,
            "adds": [f"{_REWRITTEN}/{file}" for file in added_files],
            "handover": handover,
        }
        record_path = _record_file(self.rewrites + 1)
        return partial(
            self.source.folder().publish_text, record_path, json.dumps(record)
        )

    def _on_dates(self, dates: Collection[date | None]) -> "Snapshot":
        return replace(
            self,
            files=[file for file in self.files if _file_partition_date(file) in dates],
        )


def _file_partition_date(file: str) -> date | None:
    return partition_date(file.split("/")[-2])


def _record_file(version: int) -> str:
    return f"{_RECORDS}/{version:09d}.json"
