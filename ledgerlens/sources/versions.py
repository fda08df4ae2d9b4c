"""A versioned, merge-on-read table stored as base and delta Parquet folders."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import regexp_extract, row_number
from pyspark.sql.types import StructType

from ledgerlens.errors import MissingInputError
from ledgerlens.sources.buckets import read_bucketed, write_bucketed
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.paths import StoragePath

_MAX_PARTS = 12
_PART_NAME = re.compile(r"versions=(\d+)-(\d+)")
_LAYOUT = "_layout"


class _Part(NamedTuple):
    """A folder of changes for versions ``first`` to ``last``; a full snapshot if ``first`` is 0."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"versions={self.first}-{self.last}"


class VersionedTable:
    """A versioned table that upserts rows by ``key``, or appends them if no key is set.

    A version is committed once Spark writes its success marker, and is never written twice.
    Readers therefore see no partial writes, and retries after a failure are idempotent.

    At twelve folders, the newest are compacted, extending to each older folder that is no larger
    than those already selected combined. A large base is thus rewritten only when the deltas reach
    its size. The current and previous versions are readable. Folders that neither needs are
    deleted if this instance wrote them; ``obsolete_folders`` lists those left by earlier runs.

    ``sorted_by`` range-partitions and sorts rows by a column, so filters on it can skip data.
    ``condense`` is applied during compaction, for example to merge partial aggregates.
    """

    def __init__(
        self,
        folder: OutputFolder,
        key: str | None = None,
        sorted_by: str | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.folder = folder
        self.key = key
        self._sorted_by = sorted_by
        self._condense = condense
        self._written: set[_Part] = set()
        # Cache the schema to avoid a schema inference job on each subsequent read.
        self._schema: StructType | None = None

    def use_buckets(self, n_buckets: int) -> None:
        """Bucket the base snapshot by the key, so that applying deltas never shuffles it.

        Must be called before the first write. The layout cannot be changed afterwards.
        """
        if self.latest_version() is None and not self._storage(_LAYOUT).exists():
            self._storage(f"{_LAYOUT}/buckets={n_buckets}").make_folder()

    def replace(self, version: int, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        written_df = self._write(_Part(0, version), df)
        self._retire()
        return written_df

    def add(self, version: int, df: DataFrame) -> DataFrame:
        """Upsert or append ``df`` and return the written rows."""
        written_df = self._write(_Part(version, version), df)
        parts = self._parts(before=version + 1)
        if len(parts) >= _MAX_PARTS:
            sizes = [self._storage(part.name).size() for part in parts]
            n_to_compact = _MAX_PARTS // 2 + 1
            while n_to_compact < len(parts) and sizes[-n_to_compact - 1] <= sum(
                sizes[-n_to_compact:]
            ):
                n_to_compact += 1
            compacted_df = self._condense(self._combine(parts[-n_to_compact:]))
            self._write(_Part(parts[-n_to_compact].first, version), compacted_df)
        self._retire()
        return written_df

    def latest_version(self, before: int | None = None) -> int | None:
        parts = self._parts(before)
        return parts[-1].last if parts else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just ``before`` the latest or a later version."""
        if not (parts := self._parts(before)):
            raise MissingInputError(
                f"Nothing has been written to {self.folder.location}"
            )
        return self._combine(parts)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders from earlier runs that the owner can safely delete."""
        return [self.folder.path(part.name) for part in self._obsolete()]

    def _combine(self, parts: list[_Part]) -> DataFrame:
        base = self._read(parts[0])
        if len(parts) == 1:
            return base
        paths = [self.folder.path(part.name) for part in parts[1:]]
        deltas = latest = self.folder.spark.read.schema(base.schema).parquet(*paths)
        if self.key and len(paths) > 1:
            version = regexp_extract("_metadata.file_path", r"-(\d+)/[^/]*$", 1).cast(
                "long"
            )
            version_window = Window.partitionBy(self.key).orderBy(version.desc())
            ranked = deltas.withColumn("_age", row_number().over(version_window))
            latest = ranked.filter("_age = 1").drop("_age")
        return latest.unionByName(
            base.join(deltas, self.key, "left_anti") if self.key else base
        )

    def _write(self, part: _Part, df: DataFrame) -> DataFrame:
        self._schema = df.schema
        if not self.folder.has(part.name):
            self.folder.set_aside(part.name)
            path = self.folder.path(part.name)
            if n_buckets := self._n_buckets(part):
                write_bucketed(df, path, self.key, n_buckets)
            else:
                (df.orderBy(self._sorted_by) if self._sorted_by else df).write.parquet(
                    path
                )
            self._written.add(part)
        return self._read(part)

    def _read(self, part: _Part) -> DataFrame:
        spark = self.folder.spark
        path = self.folder.path(part.name)
        if n_buckets := self._n_buckets(part):
            return read_bucketed(spark, path, self.key, n_buckets)
        self._schema = self._schema or spark.read.parquet(path).schema
        return spark.read.schema(self._schema).parquet(path)

    def _n_buckets(self, part: _Part) -> int:
        names = (
            self._storage(_LAYOUT).child_names() if self.key and part.first == 0 else []
        )
        return int(names[0].removeprefix("buckets=")) if names else 0

    def _stored(self) -> list[_Part]:
        """List all stored parts, newest first, breaking ties by widest version range."""
        matches = map(_PART_NAME.fullmatch, self._storage("").child_names())
        parts = [_Part(*map(int, match.groups())) for match in matches if match]
        return sorted(parts, key=lambda part: (-part.last, part.first))

    def _parts(self, before: int | None) -> list[_Part]:
        """Return the minimal list of committed parts that make up the table, oldest first."""
        selected: list[_Part] = []
        for part in self._stored():
            if (before is None or part.last < before) and self.folder.has(part.name):
                selected, before = [part, *selected], part.first
        return selected

    def _obsolete(self) -> list[_Part]:
        latest = self.latest_version() or 0
        retained = self._parts(before=latest)
        return [
            part
            for part in self._stored()
            if part.last < latest and part not in retained
        ]

    def _retire(self) -> None:
        for part in (
            self._written.intersection(self._obsolete())
            if len(self._written) > 1
            else ()
        ):
            part_path = self._storage(part.name)
            part_path.file_system.delete(part_path.path, True)
            self._written.remove(part)

    def _storage(self, name: str) -> StoragePath:
        return StoragePath(self.folder.spark, self.folder.path(name))
