"""Parquet tables with atomic commits, for jobs that must recover from a failure at any point."""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import TEXT, conform_to_schema, build_schema
from tillhouse.sources import files
from tillhouse.sources.literal import empty

SMALL_FILE_BYTES = 64 * 2**20

# The number of commits between compactions by :meth:`VersionedTable.tidy`.
TIDY_EVERY = 16

FILE_COL = "_file"


class VersionedTable:
    """A table made up of the Parquet directories and files listed in its latest version manifest.

    A commit writes its rows to a new directory and then publishes the next manifest. Until then
    readers see the previous snapshot, so a job can read the table it is writing to. The manifest
    also stores the job's own ``state``, such as a high-water mark, so data and progress are
    committed atomically. Only one writer at a time is supported, and files are never deleted: see
    :meth:`unused_paths`. Compaction keeps files sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._order = [partition_by, *order] if partition_by else list(order)
        self._data = f"{folder}/data"
        self._versions = f"{folder}/versions"
        self._version: dict[str, Any] = {"number": 0, "folders": [], "state": {}}

    @property
    def changes(self) -> int:
        """The number of commits so far, which is also the current version number."""
        return self._newest()["number"]

    @property
    def state(self) -> dict[str, Any]:
        """The committed job state, with the latest value for each key."""
        return self._newest()["state"]

    def read(
        self, partitions: Collection[str] | None = None, after_change: int = 0
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        Optionally read only the given ``partitions``, or the files written after version ``after_change``.
        """
        paths = [
            path for path in self._parts() if _parse_change_version(path) > after_change
        ]
        return self.read_files(
            [
                path
                for path in paths
                if partitions is None or _parse_partition_value(path) in partitions
            ]
        )

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given files, with ``paths`` relative to the table's data directory."""
        return self._scan(paths).drop(FILE_COL)

    def files_holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Return the files containing the rows selected by ``filter_fn``, which must preserve ``FILE_COL``."""
        depth = 3 if self.partition_by else 2
        paths = (
            filter_fn(self._scan(self._parts())).select(FILE_COL).distinct().collect()
            if self._parts()
            else []
        )
        return {unquote("/".join(path.split("/")[-depth:])) for (path,) in paths}

    def file_sizes(self) -> dict[str, dict[str, int]]:
        """Return the size in bytes of each active file, grouped by partition."""
        active_paths = set(self._parts())
        sizes = defaultdict(dict)
        for folder in {_parse_folder(path) for path in active_paths}:
            listing = self._files_in(folder).items()
            sizes[_parse_partition_value(folder)] |= {
                path: size for path, size in listing if {folder, path} & active_paths
            }
        return dict(sizes)

    def append(self, df: DataFrame, **state: Any) -> None:
        """Append ``df``, matching columns by name."""
        self._change(self._parts(), df, state)

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, **state: Any
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        retained = (
            []
            if partitions is None
            else [
                path
                for path in self._parts()
                if _parse_partition_value(path) not in partitions
            ]
        )
        self._change(retained, df, state)

    def replace_files(
        self, df: DataFrame, paths: Collection[str], **state: Any
    ) -> None:
        """Replace the given files with ``df``, leaving all other files untouched."""
        self._change(self._parts_without(paths), df, state)

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact files until each partition has at most one below ``small_bytes``. Larger files are untouched.

        Merged rows compress better, so a pass may still produce small files, but it always reduces their number.
        """
        while small_files := self._small_files(small_bytes):
            file_counts = {
                value: max(1, sum(sizes.values()) // (2 * small_bytes))
                for value, sizes in small_files.items()
            }
            partition_col = F.col(self.partition_by) if self.partition_by else F.lit("")
            num_buckets = F.create_map(
                *(F.lit(item) for entry in file_counts.items() for item in entry)
            )[partition_col]
            paths = set().union(*small_files.values())
            df = self._scan(paths).repartition(
                partition_col, F.pmod(F.xxhash64(FILE_COL), num_buckets)
            )
            sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
            self._change(self._parts_without(paths), sorted_df, {}, tidies=True)

    def tidy(self, read_merged: Callable[[], DataFrame] | None = None) -> None:
        """Periodically compact the table, or overwrite it with ``read_merged()`` if given. Call after each commit."""
        if self.changes - self._version.get("tidied", 0) <= TIDY_EVERY:
            return
        if read_merged:
            self._change([], read_merged(), {}, tidies=True)
        else:
            self.compact()

    def unused_paths(self) -> list[str]:
        """List unreferenced paths from old versions and failed commits, for a retention job to delete between runs."""
        active_paths = set(self._parts())
        partial_dirs = {_parse_folder(path) for path in active_paths} - active_paths
        folders = (
            folder
            for commit_dir in files.list_names(self.spark, self._data)
            for folder in self._folders_of(commit_dir)
        )
        all_paths = (
            path
            for folder in folders
            for path in (self._files_in(folder) if folder in partial_dirs else [folder])
        )
        return [
            f"{self._data}/{path}" for path in all_paths if path not in active_paths
        ]

    def _small_files(self, small_bytes: int) -> dict[str, dict[str, int]]:
        """Return :meth:`file_sizes` for small files only, in partitions that have more than one."""
        all_sizes = self.file_sizes().items()
        small_files = {
            value: {path: size for path, size in sizes.items() if size < small_bytes}
            for value, sizes in all_sizes
        }
        return {value: sizes for value, sizes in small_files.items() if len(sizes) > 1}

    def _change(
        self,
        kept: list[str],
        df: DataFrame,
        state: dict[str, Any],
        tidies: bool = False,
    ) -> None:
        version = self.changes + 1
        commit_dir = f"change=v{version}-{uuid.uuid4().hex}"
        conform_to_schema(df, self.schema).write.parquet(
            f"{self._data}/{commit_dir}", partitionBy=self.partition_by
        )
        manifest = {
            "number": version,
            "folders": kept + self._folders_of(commit_dir),
            "state": self._version["state"] | state,
            "tidied": version - 1 if tidies else self._version.get("tidied", 0),
        }
        files.publish_text(
            self.spark, self._versions, _version_file(version), json.dumps(manifest)
        )
        self._version = manifest

    def _scan(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return empty(self.spark, build_schema(*self.schema, **{FILE_COL: TEXT}))
        reader = self.spark.read.schema(self.schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{path}" for path in parts))
        return df.select(
            *self.schema.names, F.col("_metadata.file_path").alias(FILE_COL)
        )

    def _parts(self) -> list[str]:
        return self._newest()["folders"]

    def _parts_without(self, removed_files: Collection[str]) -> list[str]:
        """Return the active paths minus ``removed_files``, expanding affected directories to their remaining files."""
        partial_dirs = {_parse_folder(path) for path in removed_files}
        paths = (
            path
            for entry in self._parts()
            for path in (self._files_in(entry) if entry in partial_dirs else [entry])
        )
        return [path for path in paths if path not in removed_files]

    def _files_in(self, folder: str) -> dict[str, int]:
        sizes = files.list_sizes(self.spark, f"{self._data}/{folder}")
        return {f"{folder}/{name}": size for name, size in sizes.items()}

    def _folders_of(self, commit_dir: str) -> list[str]:
        if self.partition_by is None:
            return [commit_dir]
        return [
            f"{commit_dir}/{name}"
            for name in files.list_names(self.spark, f"{self._data}/{commit_dir}")
        ]

    def _newest(self) -> dict[str, Any]:
        """Return the latest manifest. Streams create thousands, so list them only if another writer added one."""
        if files.exists(
            self.spark, f"{self._versions}/{_version_file(self._version['number'] + 1)}"
        ):
            latest_file = files.list_names(self.spark, self._versions)[-1]
            self._version = json.loads(
                files.read_text(self.spark, f"{self._versions}/{latest_file}")
            )
        return self._version


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _parse_change_version(part: str) -> int:
    return int(part.removeprefix("change=v").partition("-")[0])


def _parse_folder(part: str) -> str:
    """Return the path itself for a directory, or its parent for a file. Only directory names contain ``=``."""
    parent, _, name = part.rpartition("/")
    return part if "=" in name else parent


def _parse_partition_value(part: str) -> str:
    """Return the partition value of a path, or an empty string for an unpartitioned table."""
    return unquote(_parse_folder(part).partition("/")[2].partition("=")[2])
