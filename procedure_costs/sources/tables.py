"""Versioned outputs with atomic commits, stored in plain directories.

Spark's `overwrite` mode deletes the old files before it writes the new ones, and cannot
write to a directory it is reading. So every write goes to a new version directory and is
committed by a small marker file, written last:

    zip_stats_df/v00000001/part-*.parquet
    zip_stats_df/v00000001/_published.json
    zip_stats_df/v00000002/part-*.parquet      interrupted write: no marker, never read

No data is renamed or deleted, so concurrent readers are unaffected. Each output supports
one writer at a time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procedure_costs import filesystem
from procedure_costs.distributed.joins import balanced_join, split_by_bloom_filter

# Optional tombstone column for upserts: a true value deletes the row's key from the table.
DELETED = "_deleted"

# Exceeding this many pending appends or upserts triggers compaction, which keeps reads cheap.
MAX_PENDING_CHANGES = 16

# The whole table is rewritten only once its pending deltas reach this fraction of the base size in bytes.
COMPACTION_THRESHOLD = 0.25

_COMMIT_MARKER = "_published.json"
_VERSION_PATTERN = "v" + "[0-9]" * 8


@dataclass
class VersionedOutput:
    """An output directory with one numbered subdirectory per version."""

    spark: SparkSession
    path: str
    # The last version this instance committed, cached so a long-running writer avoids directory listings.
    _own: int | None = field(default=None, init=False, repr=False, compare=False)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        marker_paths = filesystem.find_descending(
            self.spark, self.path, f"{_VERSION_PATTERN}/{_COMMIT_MARKER}"
        )
        return sorted(
            int(marker_path.split("/")[-2][1:]) for marker_path in marker_paths
        )

    def exists(self) -> bool:
        return self._current() is not None

    def version(self) -> int:
        """Return the latest committed version."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return current

    def folder(self, version: int | None = None) -> str:
        """Return the directory of `version`, which defaults to the current version."""
        return f"{self.path}/v{version or self.version():08d}"

    def notes(self) -> dict:
        """Return the current version's commit metadata, or an empty dict if there is none."""
        return self._marker().get("notes", {}) if self.exists() else {}

    def superseded_folders(self) -> list[str]:
        """Return the directories the current version does not depend on, for a retention job to delete."""
        current = self.version()
        active_versions = _resolve_version_chain(self._marker(current), current)
        return [
            self.folder(version)
            for version in self.versions()
            if version not in active_versions
        ]

    def publish(
        self, write_fn: Callable[[str], object], marker: dict | None = None
    ) -> str:
        """Call `write_fn` with a new version directory, commit that version and return its path."""
        version = next(self._started(), 0) + 1
        folder = self.folder(version)
        write_fn(folder)
        filesystem.write_marker(
            self.spark, f"{folder}/{_COMMIT_MARKER}", json.dumps(marker or {})
        )
        self._own = version
        return folder

    def note(self, notes: dict) -> None:
        """Commit a metadata-only version containing `notes`."""
        self.publish(lambda folder: None, {"notes": notes})

    def _started(self) -> Iterator[int]:
        """Iterate over committed and uncommitted versions, newest first, at least down to the current one."""
        if self._own and not filesystem.exists(self.spark, self.folder(self._own + 1)):
            return iter([self._own])
        return (
            int(folder[-8:])
            for folder in filesystem.find_descending(
                self.spark, self.path, _VERSION_PATTERN
            )
        )

    def _is_published(self, version: int) -> bool:
        return filesystem.exists(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")

    def _current(self) -> int | None:
        return next(filter(self._is_published, self._started()), None)

    def _marker(self, version: int | None = None) -> dict:
        return json.loads(
            filesystem.read_marker(
                self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}"
            )
        )


class Table(VersionedOutput):
    """A merge-on-read Parquet table: a base snapshot plus append or upsert deltas.

    Every write can include `notes`, metadata committed atomically with the rows. Jobs store
    their progress there, so it stays consistent with the data after a failure.
    """

    def replace(
        self, rows: DataFrame, notes: dict | None = None, sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame over the written files.

        With `sorted_by`, files are range-partitioned by those columns, which enables data skipping.
        """
        output_df = rows.orderBy(*sorted_by) if sorted_by else rows
        return self._scan(
            rows.schema, self._write(output_df, notes, sorted_by=list(sorted_by))
        )

    def sorted_by(self) -> list[str]:
        """Return the sort columns of the base snapshot."""
        return self._marker(self._marker().get("base")).get("sorted_by", [])

    def create(self, rows: DataFrame) -> DataFrame:
        """Like `replace`, but fail if the table exists."""
        if self.exists():
            raise FileExistsError(f"The table {self.path} exists already")
        return self.replace(rows)

    def adopt(self, location: str, schema: StructType) -> None:
        """Register existing Parquet files as the base snapshot without copying; missing columns read as null."""
        source_path = filesystem.qualify_path(self.spark, location)
        self.publish(
            lambda folder: None, {"schema": schema.jsonValue(), "location": source_path}
        )

    def append(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Append `rows`, creating the table if it does not exist."""
        self._add(rows, None, notes)

    def upsert(
        self, changes: DataFrame, key: Sequence[str], notes: dict | None = None
    ) -> None:
        """Replace all existing rows for each non-null key in `changes`, writing only the delta."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        self._add(changes, list(key), notes)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the current version."""
        version = version or self.version()
        marker = self._marker(version)
        base, *pending = _resolve_version_chain(marker, version)
        if not pending:
            return self._scan(
                StructType.fromJson(marker["schema"]),
                marker.get("location") or self.folder(version),
            )
        rows = self.read(base)
        changes = self._merged(marker, pending)
        if not marker["key"]:
            return rows.unionByName(changes)
        changed_keys = self._stacked(marker, pending).select(marker["key"])
        candidates_df, unmatched_df = split_by_bloom_filter(
            rows, changed_keys, marker["key"]
        )
        # Neither side is salted or aggregated, so AQE can split skewed partitions and predicate pushdown still works.
        unchanged_df = candidates_df.join(
            changed_keys, marker["key"], "left_anti"
        ).unionByName(unmatched_df)
        return unchanged_df.unionByName(_drop_deleted_rows(changes)).select(
            rows.columns
        )

    def upserts_between(self, start_version: int, end_version: int) -> DataFrame | None:
        """Return rows upserted in (start_version, end_version]; None if other writes occurred or history is missing."""
        version, upsert_versions = end_version, []
        while version > start_version and self._is_published(version):
            marker = self._marker(version)
            if not marker.get("compacts"):
                if not marker.get("key"):
                    return None
                upsert_versions.append(version)
            version = marker["previous"]
        if version != start_version or not self._is_published(start_version):
            return None
        return (
            self._stacked(self._marker(upsert_versions[0]), upsert_versions)
            if upsert_versions
            else self.read(end_version).limit(0)
        )

    def _add(self, rows: DataFrame, key: list[str] | None, notes: dict | None) -> None:
        """Commit `rows` as a delta on the current version: an upsert if `key` is given, otherwise an append."""
        previous = self._current()
        if previous is None:
            self._write(_drop_deleted_rows(rows) if key else rows, notes)
            return
        marker = self._marker(previous)
        mismatched_columns = (
            set(StructType.fromJson(marker["schema"]).names) ^ set(rows.columns)
        ) - {DELETED}
        if mismatched_columns:
            raise ValueError(
                f"{self.path} and the new rows differ in the columns {', '.join(sorted(mismatched_columns))}"
            )
        base, *pending = _resolve_version_chain(marker, previous)
        if pending and marker["key"] != key:
            raise ValueError(
                f"{self.path} takes either appends or upserts by one key, not a mix"
            )
        self._write(rows, notes, previous=previous, base=base, pending=pending, key=key)
        if len(pending) >= MAX_PENDING_CHANGES:
            self._compact()

    def _compact(self) -> None:
        """Compact the newest deltas, or merge all deltas into the base once they reach the size threshold.

        A delta is merged only with newer ones whose combined size is at least its own, so each row
        is rewritten a logarithmic number of times over the table's lifetime.
        """
        version = self.version()
        marker = self._marker(version)
        base, *pending = _resolve_version_chain(marker, version)
        sizes = [
            filesystem.get_size_bytes(self.spark, self.folder(delta_version))
            for delta_version in pending
        ]
        base_size = filesystem.get_size_bytes(
            self.spark, self._marker(base).get("location") or self.folder(base)
        )
        marker_fields = {"previous": version, "compacts": True}
        if sum(sizes) >= COMPACTION_THRESHOLD * base_size:
            rows, sort_cols = self.read(), self.sorted_by()
            self._write(
                rows.orderBy(*sort_cols) if sort_cols else rows,
                marker["notes"],
                sorted_by=sort_cols,
                **marker_fields,
            )
            return
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged_df = self._merged(marker, pending[start:]).hint("rebalance")
        self._write(
            merged_df,
            marker["notes"],
            base=base,
            pending=pending[:start],
            key=marker["key"],
            **marker_fields,
        )

    def _stacked(self, marker: dict, versions: list[int]) -> DataFrame:
        return self._scan(
            StructType.fromJson(marker["schema"]), *map(self.folder, versions)
        )

    def _merged(self, marker: dict, versions: list[int]) -> DataFrame:
        """Merge the deltas in `versions` (oldest first) into one equivalent delta."""
        key = marker["key"]
        if not key or len(versions) == 1:
            return self._stacked(marker, versions)
        deltas = (
            self._stacked(marker, [version]).withColumn("_step", F.lit(version))
            for version in versions
        )
        union_df = reduce(DataFrame.unionByName, deltas)
        latest_versions = union_df.groupBy(key).agg(F.max("_step").alias("_step"))
        return balanced_join(
            union_df, latest_versions, [*key, "_step"], "left_semi"
        ).drop("_step")

    def _write(
        self, rows: DataFrame, notes: dict | None, **marker_fields: object
    ) -> str:
        return self.publish(
            rows.write.parquet,
            {"schema": rows.schema.jsonValue(), "notes": notes or {}, **marker_fields},
        )

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class Warehouse:
    """The root location for job outputs, with one directory per output."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def files(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/{name}")


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(DELETED)).drop(DELETED)


def _resolve_version_chain(marker: dict, version: int) -> list[int]:
    """Return the versions needed to read `version`: the base snapshot followed by its deltas."""
    return (
        [marker["base"], *marker["pending"], version] if "base" in marker else [version]
    )
