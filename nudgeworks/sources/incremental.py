"""Incremental Parquet tables with atomic, idempotent batch commits.

Each batch is written to a new folder and then recorded in a small manifest. Readers use the latest
manifest, so they never see a partial batch, and write cost scales with batch size rather than
table size. Folders are immutable, so reads are safe while a job is writing.
"""

import time
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nudgeworks.errors import JobError, MissingInputError
from nudgeworks.operators.joins import (
    skew_left_join,
    null_safe_semi_join,
    prefiltered_semi_join,
)
from nudgeworks.session import materialize
from nudgeworks.storage import OwnedFile, OwnedFolder, StoragePath

# The latest commit that wrote a row with the same key, considering only the row's own folder.
_AFFECTED_COLUMN = "_touched"
_COMPACTED_MARKER = "upto"


class _Manifest(NamedTuple):
    batch: int = -1
    commits: int = 0
    # The table's active folders, oldest first, and the folder written by the latest batch.
    folders: Sequence[str] = ()
    latest: str | None = None
    schema: dict[str, Any] | None = None
    note: dict[str, Any] | None = None


class AppendOnlyTable:
    """An append-only table with tiered compaction.

    Every `merge_every` folders in a tier are compacted into one folder in the next, which keeps
    both the folder count and write amplification logarithmic. `merge` may reduce the rows being
    compacted to a smaller, equivalent set.

    `lookups` lists the lookup keys. A compacted folder is clustered by the last commit of each
    value of the first key, and has a key-to-file index. Looking up a batch's keys therefore reads
    only the few uncompacted folders and the matching files instead of scanning the full table.

    Data superseded by compaction is deleted after `keep_seconds`, if this instance wrote it.
    """

    merge_every = 4
    keep_seconds = 3600

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        lookups: Sequence[Sequence[str]] = (),
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._commits = self._root / "_commits"
        self._merge = merge
        self._lookups = [list(keys) for keys in lookups]
        self._published: _Manifest | None = None
        self._written: dict[str, OwnedFile | OwnedFolder] = {}
        self._replaced_at: dict[str, float] = {}

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        return self._manifest().batch

    @property
    def note(self) -> dict[str, Any]:
        """The most recently recorded commit metadata."""
        return self._manifest().note or {}

    def exists(self) -> bool:
        return self._manifest().commits > 0

    def has(self, batch_id: int) -> bool:
        """Return whether `batch_id` is already committed. Only the latest batch can be retried."""
        last_id = self.last_batch
        if batch_id < last_id:
            raise JobError(
                f"{self._root} is at batch {last_id}, so batch {batch_id} is from another job"
            )
        return batch_id == last_id

    def commit(
        self, df: DataFrame, batch_id: int, metadata: dict[str, Any] | None = None
    ) -> None:
        """Append a batch, unless a previous attempt already committed it."""
        if not self.has(batch_id):
            self._add(df, batch_id, metadata)

    def amend(self, df: DataFrame, metadata: dict[str, Any]) -> None:
        """Append rows between batches. `metadata` must let a retry detect this commit."""
        self._add(df, self.last_batch, metadata)

    def rows(self) -> DataFrame:
        """Return all committed rows."""
        manifest = self._committed()
        return self._scan(manifest.folders, StructType.fromJson(manifest.schema))

    def latest_rows(self) -> DataFrame:
        """Return the rows of the latest batch."""
        manifest = self._committed()
        return self._scan([manifest.latest], StructType.fromJson(manifest.schema))

    def near(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all rows from the files that may contain a key in `lookup_df`."""
        return self._near(self._committed().folders, lookup_df, keys)

    def having(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key occurs in `lookup_df`, using null-safe equality."""
        return null_safe_semi_join(self.near(lookup_df, keys), lookup_df, keys)

    def touched(self, keys: Sequence[str]) -> DataFrame:
        """Return rows from all batches whose key occurs in the latest batch."""
        manifest = self._committed()
        latest = self.latest_rows()
        if manifest.commits == 1:
            return self.rows()
        *older_folders, last_folder = manifest.folders
        # Compaction has merged the latest batch with earlier ones.
        if last_folder != manifest.latest:
            return self.having(latest, keys)
        return latest.union(
            prefiltered_semi_join(self._near(older_folders, latest, keys), latest, keys)
        )

    def unused(self) -> list[str]:
        """List unreferenced paths, which the table's owner can delete while no job is running."""
        in_use = {self._commits.name, *self._names_in_use(self._manifest())}
        folders = self._root, self._commits
        return [
            f"{folder}/{n}"
            for folder in folders
            for n in folder.names()
            if n not in in_use
        ]

    def _near(
        self, folders: Sequence[str], lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        schema = StructType.fromJson(self._committed().schema)
        compacted = [name for name in folders if name.startswith(_COMPACTED_MARKER)]
        if not compacted or list(keys) not in self._lookups:
            return self._scan(folders, schema)
        index = self._scan(
            [f"{name}/_index/keys" for name in compacted], "key long, file string"
        )
        hits = index.join(
            lookup_df.select(self._key(keys).alias("key")).distinct(), "key", "semi"
        )
        files = [file for (file,) in hits.select("file").distinct().collect()]
        uncompacted = [name for name in folders if name not in compacted]
        return self._scan(uncompacted + files, schema)

    def _add(
        self, df: DataFrame, batch_id: int, metadata: dict[str, Any] | None
    ) -> None:
        previous_manifest = self._manifest()
        commit_count = previous_manifest.commits + 1
        compaction_interval = self.merge_every
        versioned_df = df.withColumn(_AFFECTED_COLUMN, F.lit(commit_count))
        batch_folder = self._write(versioned_df, f"batch-{batch_id}")
        folders = [*previous_manifest.folders, batch_folder]
        while commit_count % compaction_interval == 0:
            tier_df = self._scan(folders[-self.merge_every :], versioned_df.schema)
            folders[-self.merge_every :] = [
                self._write_merged(tier_df, f"{_COMPACTED_MARKER}-{batch_id}")
            ]
            compaction_interval *= self.merge_every
        schema = df.schema.jsonValue()
        metadata = metadata or previous_manifest.note
        manifest = _Manifest(
            batch_id, commit_count, folders, batch_folder, schema, metadata
        )
        manifest_file = OwnedFile(
            self._commits / _manifest_name(commit_count), manifest._asdict()
        )
        # Retain a writer's first manifest after taking over, so a previous writer can detect
        # that its cached manifest is stale.
        if self._published:
            self._written[manifest_file.name] = manifest_file
        self._published = manifest
        self._expire(manifest)

    def _expire(self, manifest: _Manifest) -> None:
        now = time.monotonic()
        for name in self._written.keys() - self._names_in_use(manifest):
            if now - self._replaced_at.setdefault(name, now) >= self.keep_seconds:
                self._written.pop(name).remove()
                del self._replaced_at[name]

    @staticmethod
    def _names_in_use(manifest: _Manifest) -> set[str]:
        return {*manifest.folders, manifest.latest, _manifest_name(manifest.commits)}

    def _manifest(self) -> _Manifest:
        cached = self._published
        if cached and not (self._commits / _manifest_name(cached.commits + 1)).exists():
            return cached
        self._published = None
        latest_file = self._commits.last_match("*.json")
        return _Manifest(**latest_file.read_json()) if latest_file else _Manifest()

    def _committed(self) -> _Manifest:
        manifest = self._manifest()
        if not manifest.commits:
            raise MissingInputError(f"No batch has been stored at {self._root} yet")
        return manifest

    def _write(self, df: DataFrame, prefix: str) -> str:
        folder = OwnedFolder(self._root, prefix)
        self._written[folder.name] = folder
        df.write.parquet(str(folder), mode="append")
        return folder.name

    def _write_merged(self, versioned_df: DataFrame, prefix: str) -> str:
        df = self._merge(versioned_df.drop(_AFFECTED_COLUMN))
        if not self._lookups:
            return self._write(df, prefix)
        key_hash = self._key(self._lookups[0]).alias("_key")
        aggregations = F.max(_AFFECTED_COLUMN).alias(_AFFECTED_COLUMN), F.count(
            "*"
        ).alias("_n")
        key_stats = versioned_df.groupBy(key_hash).agg(*aggregations)
        df = skew_left_join(
            df.select("*", key_hash), key_stats, ["_key"], "_n", df.columns
        )
        # The trailing row hash acts as a salt, letting a hot key span several files.
        range_columns = _AFFECTED_COLUMN, "_key", F.xxhash64(*df.columns)
        folder = self._write(df.repartitionByRange(*range_columns).drop("_key"), prefix)
        index_keys = F.explode(F.array(*map(self._key, self._lookups))).alias("key")
        file_path = F.concat(F.lit(f"{folder}/"), "_metadata.file_name").alias("file")
        index = (
            self._scan([folder], versioned_df.schema)
            .select(index_keys, file_path)
            .distinct()
        )
        index.write.parquet(f"{self._root}/{folder}/_index/keys")
        return folder

    def _key(self, keys: Sequence[str]) -> Column:
        return F.xxhash64(F.lit(",".join(keys)), *keys)

    def _scan(self, paths: Sequence[str], schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._root}/{p}" for p in paths)
        )


class UpsertTable(AppendOnlyTable):
    """A table with one row per key, where later batches supersede earlier versions of a row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        lookups: Sequence[Sequence[str]] = (),
    ):
        super().__init__(spark, path, self._newest, lookups)
        self._keys = keys

    def commit(
        self, df: DataFrame, batch_id: int, metadata: dict[str, Any] | None = None
    ) -> None:
        """Upsert a batch, unless a previous attempt already committed it."""
        super().commit(
            df.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id, metadata
        )

    def current(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to the keys in `lookup_df`."""
        keys = self._keys
        versions = (
            self.rows()
            if lookup_df is None
            else self.having(materialize(lookup_df.select(*keys)), keys)
        )
        if self._manifest().commits > 1:
            versions = self._newest(versions)
        return versions.drop("_batch")

    def updated_near(self, updates: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Merge `updates` with the stored rows from files that may contain a key in `lookup_df`.

        The result has the columns of `updates` plus an `is_update` flag, and is deduplicated by
        key in a single shuffle. Only rows from `updates` and rows with a key in `lookup_df` are
        guaranteed to be current.
        """
        stored = self.near(lookup_df, self._keys).select(*updates.columns, "_batch")
        next_batch_id = F.lit(self.last_batch + 1).cast("long")
        latest = self._newest(updates.withColumn("_batch", next_batch_id).union(stored))
        return latest.withColumn("is_update", F.col("_batch") == next_batch_id).drop(
            "_batch"
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        # A key has at most one version per folder.
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
        )
        return versions.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _manifest_name(commit_count: int) -> str:
    return f"{commit_count - 1:012d}.json"
