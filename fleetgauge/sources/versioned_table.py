"""Versioned result and state tables that support atomic full or per-period overwrites.

Overwriting Parquet in place exposes partial writes to readers and loses data if the job fails.
Instead, each write goes to a new folder and is committed by a small, numbered version file whose
manifest maps periods to folders. Readers use the latest version, so they see either the old table
or the new one. Concurrent writers are not supported. The manifest is split into pages, so a commit
reads and writes only the affected pages, regardless of how much history the table holds.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.schema import LONG, STRING, extend_schema
from fleetgauge.sources.folders import Folder

_PERIODS_PER_PAGE = 2048


@dataclass(frozen=True)
class _Version:
    number: int = 0
    batch_id: int | None = None
    schema: dict | None = None
    file_by_page: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table. A period is an integer key, such as hours since the epoch."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._folder.exists(_version_file(1))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        last_batch_id = self._current().batch_id
        return last_batch_id is not None and last_batch_id >= batch_id

    def periods(self) -> set[int]:
        """Return the periods in the current version."""
        return set(self._folders(self._current()))

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to `periods`."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(
                f"Nothing has been written to {self._folder.location}"
            )
        schema = StructType.fromJson(version.schema)
        manifest = self._folders(version, periods)
        if periods is not None:
            manifest = {
                period: manifest[period] for period in periods if period in manifest
            }
        if not manifest:
            return self.spark.createDataFrame([], schema).limit(0)
        storage_schema = extend_schema(schema, _period=LONG, _folder=STRING)
        paths = map(self._path, sorted(set(manifest.values())))
        # A folder may also contain stale rows for periods that a later commit has overwritten.
        active_pairs = ", ".join(
            f"'{period}/{folder}'" for period, folder in manifest.items()
        )
        return (
            self.spark.read.schema(storage_schema)
            .parquet(*paths)
            .filter(f"_period BETWEEN {min(manifest)} AND {max(manifest)}")
            .filter(f"concat(_period, '/', _folder) IN ({active_pairs})")
            .drop("_period", "_folder")
        )

    def replace(self, df: DataFrame, period: Column | None = None) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself.

        `period` computes each row's period. Pass it if periods will later be replaced individually.
        """
        current = self._current()
        folder = self._write(df, F.lit(0) if period is None else period)
        periods = [0]
        if period is not None:
            written_df = self.spark.read.schema("_period long").parquet(
                self._path(folder)
            )
            periods = [period_id for (period_id,) in written_df.distinct().collect()]
        self._commit(_Version(current.number), df, dict.fromkeys(periods, folder), None)

    def replace_periods(
        self,
        df: DataFrame,
        period: Column,
        periods: Collection[int],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite `periods` with the matching rows of `df`, leaving other periods unchanged.

        `period` computes each row's period. A listed period with no rows in `df` becomes empty.
        """
        current = self._current()
        self._commit(
            current, df, dict.fromkeys(periods, self._write(df, period)), batch_id
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for retention cleanup.

        In-progress writes are listed too, so only delete folders older than a safe minimum age.
        """
        unused = set(self._folder.children("data")) - set(
            self._folders(self._current()).values()
        )
        return [self._path(folder) for folder in sorted(unused)]

    def _path(self, folder: str) -> str:
        return f"{self._folder.location}/data/{folder}"

    def _write(self, df: DataFrame, period: Column) -> str:
        folder = uuid.uuid4().hex
        tagged_df = df.withColumns(
            {"_period": period.cast("long"), "_folder": F.lit(folder)}
        )
        tagged_df.sortWithinPartitions("_period").write.parquet(self._path(folder))
        return folder

    def _folders(
        self, version: _Version, periods: Iterable[int] | None = None
    ) -> dict[int, str]:
        """Load the period-to-folder manifest, or only the pages of it that cover `periods`."""
        page_keys = (
            version.file_by_page if periods is None else set(map(_page_key, periods))
        )
        files = (
            file for page, file in version.file_by_page.items() if page in page_keys
        )
        return dict(
            entry
            for file in files
            for entry in json.loads(self._folder.read_text(file))
        )

    def _commit(
        self,
        base: _Version,
        df: DataFrame,
        updates: dict[int, str],
        batch_id: int | None,
    ) -> None:
        entries = sorted((self._folders(base, updates) | updates).items())
        file_by_page = dict(base.file_by_page)
        for page, page_entries in groupby(entries, lambda entry: _page_key(entry[0])):
            file_by_page[page] = f"pages/{uuid.uuid4().hex}.json"
            self._folder.publish_text(
                file_by_page[page], json.dumps(list(page_entries))
            )
        version = _Version(
            base.number + 1, batch_id, df.schema.jsonValue(), file_by_page
        )
        self._folder.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )

    def _current(self) -> _Version:
        """Load the latest version.

        Version numbers are contiguous, so an exponential search avoids listing every version file.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_number == 0:
            return _Version()
        return _Version(
            **json.loads(self._folder.read_text(_version_file(latest_number)))
        )


def _page_key(period: int) -> str:
    return str(period // _PERIODS_PER_PAGE)


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"
