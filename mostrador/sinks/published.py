"""Parquet tables with atomic commits.

A load writes its files to a new folder and then commits a small manifest that lists the table's
current folders. Readers use the latest manifest, so a failed or in-progress load is invisible,
and no step needs to rename or delete data, which object stores cannot do atomically.

    <target>/<table>/data/load=<id>/[<column>=<value>/]*.parquet
    <target>/<table>/loads/<version>.json
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mostrador.operators.selection import last_per_key
from mostrador.session import scratch_folder
from mostrador.storage import NewFolder, Storage

log = logging.getLogger(__name__)

VERSIONS_DIR = "_versions"

# Load folders created by this run and not yet removed, keyed by path.
_created_folders: dict[str, NewFolder] = {}


@dataclass(frozen=True)
class LoadManifest:
    """Metadata for a committed load: the `own_folder` it wrote and all the table's `folders`.

    `marks` hold job state stored with the table, such as a source high-water mark. They are
    committed atomically with the rows and carry over to later loads until overwritten.
    """

    table: str
    version: int
    run_id: str | None
    rows_loaded: int
    counts: dict[str, int]
    finished_at: str
    own_folder: str
    folders: list[str]
    schema: dict
    marks: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None
    key: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)

    def batches(self) -> list[str]:
        """Return the load folders that the table still references, oldest first."""
        return list(dict.fromkeys(map(_batch_folder, self.folders)))


class PublishedTable:
    """A table under `target` that supports a single writer and concurrent readers.

    Without a `target`, the table is written to a new folder in the cluster's shared folder. A
    write with the same `run_id` as the latest load is skipped, which makes job restarts and
    batch replays idempotent.

    If the table has a `key`, appends are merge-on-read upserts: readers see only the latest
    version of each key, ordered by the `newest_by` columns. An upsert writes only its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None,
        name: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.partition_by = partition_by
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.folder = f"{resolve_target(spark, target)}/{name}"
        self._storage = Storage(spark, self.folder)
        self._version_seen = 0

    @classmethod
    def as_published(
        cls, spark: SparkSession, target: str, name: str
    ) -> "PublishedTable":
        """Open an existing table with the partitioning, key and ordering from its manifest."""
        manifest = cls(spark, target, name)._required()
        return cls(
            spark, target, name, manifest.partition_by, manifest.key, manifest.newest_by
        )

    def current(self) -> LoadManifest | None:
        """Return the latest manifest, or None if the table was never published.

        Versions are consecutive, so an exponential search finds it without listing files.
        """
        step = 1
        while step:
            if self._storage.exists(self._record(self._version_seen + step)):
                self._version_seen, step = self._version_seen + step, 2 * step
            else:
                step //= 2
        if not self._version_seen:
            return None
        return LoadManifest(
            **json.loads(self._storage.read_text(self._record(self._version_seen)))
        )

    def marks(self) -> dict[str, Any]:
        manifest = self.current()
        return manifest.marks if manifest else {}

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partition values."""
        manifest = self._required()
        predicate = None if partitions is None else self._holds_one_of(partitions)
        return _latest_per_key(
            self._read(manifest, filter(predicate, manifest.folders)), manifest
        )

    def read_counted(self) -> tuple[DataFrame, int | None]:
        """Return the current rows and their count (None unless known from the latest manifest)."""
        manifest, df = self._required(), self.read()
        is_full_load = not manifest.key and set(manifest.batches()) <= {
            manifest.own_folder
        }
        is_still_latest = self.current() == manifest
        return df, manifest.rows_loaded if is_full_load and is_still_latest else None

    def read_stored(self) -> DataFrame:
        """Read all rows in the table's files, including superseded versions of each key."""
        manifest = self._required()
        return self._read(manifest, manifest.folders)

    def read_last_load(self) -> DataFrame:
        """Read only the rows written by the latest load."""
        latest = self._required()
        return self._read(
            latest, (f for f in latest.folders if f.startswith(latest.own_folder))
        )

    def replace(
        self, rows: DataFrame, run_id: str | None = None, marks: Mapping | None = None
    ) -> LoadManifest:
        """Overwrite the table with `rows`."""
        return self._load(rows, lambda folder: False, run_id, marks)

    def append(
        self, rows: DataFrame, run_id: str | None = None, marks: Mapping | None = None
    ) -> LoadManifest:
        """Append `rows` to the table."""
        return self._load(rows, lambda folder: True, run_id, marks)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection,
        counts: Mapping[str, int] | None = None,
        marks: Mapping | None = None,
    ) -> LoadManifest:
        """Overwrite the given partitions with `rows`, leaving other partitions untouched.

        `counts` are extra metrics to record in the manifest, such as the number of rows inserted.
        """
        is_replaced = self._holds_one_of(partitions)
        return self._load(
            rows, lambda folder: not is_replaced(folder), None, marks, counts
        )

    def compact(self, newest_batches: int | None = None) -> LoadManifest:
        """Merge all batches, or the last `newest_batches`, into one and drop superseded versions.

        Readers see the same rows throughout. The manifest records row and file counts before and
        after, and keeps the last `run_id`, so a batch replayed afterwards is still skipped.
        """
        previous = self._required()
        to_compact = previous.batches()[-(newest_batches or 0) :]
        if "files_after" in previous.counts and len(to_compact) <= 1:
            return previous
        retained = [f for f in previous.folders if _batch_folder(f) not in to_compact]
        stored_df = self._read(previous, sorted(set(previous.folders) - set(retained)))
        # Sum during the write stage, where Spark counts each task once even if it is retried.
        observation = Observation()
        metric = F.sum(VERSIONS_DIR).alias("versions")
        df = (
            self._compacted(stored_df, previous)
            .observe(observation, metric)
            .drop(VERSIONS_DIR)
        )
        own_folder, written, row_count = self._write(df)
        counts = {
            "rows_before": observation.get["versions"] or 0,
            "rows_after": row_count,
            "files_before": len(stored_df.inputFiles()),
            "files_after": len(self._read(previous, written).inputFiles()),
        }
        metadata = {
            "run_id": previous.run_id,
            "counts": counts,
            "marks": previous.marks,
        }
        return self._commit(
            previous, df, own_folder, retained + written, row_count, **metadata
        )

    def paths(self) -> list[str]:
        """Return the paths of the table's data folders, for readers other than Spark."""
        manifest = self.current()
        return (
            [f"{self.folder}/data/{folder}" for folder in manifest.folders]
            if manifest
            else []
        )

    def unused_paths(self) -> list[str]:
        """Return the paths of unreferenced load folders: superseded, failed or in progress."""
        manifest = self.current()
        referenced = set(manifest.batches() if manifest else ())
        folders = self._storage.subfolders(f"{self.folder}/data")
        return [
            f"{self.folder}/data/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def remove_unused(self, candidate_paths: Collection[str]) -> None:
        """Delete only those `candidate_paths` that are unused and were created by this run.

        Readers still using an earlier table version will find these files missing.
        """
        for path in set(self.unused_paths()).intersection(candidate_paths):
            if folder := _created_folders.pop(path, None):
                folder.remove()

    def _record(self, version: int) -> str:
        return f"{self.folder}/loads/{version:010d}.json"

    def _required(self) -> LoadManifest:
        manifest = self.current()
        if manifest is None:
            raise FileNotFoundError(f"nothing is published at {self.folder}")
        return manifest

    def _read(self, manifest: LoadManifest, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/data"
        )
        df = reader.parquet(*(f"{self.folder}/data/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _compacted(self, stored_df: DataFrame, manifest: LoadManifest) -> DataFrame:
        """Return current rows, rebalanced into few files, with version counts in `VERSIONS_DIR`."""
        if not manifest.key:
            df = stored_df.withColumn(VERSIONS_DIR, F.lit(1))
            return df.hint("rebalance", *filter(None, [self.partition_by]))
        df = _latest_per_key(stored_df, manifest, **{VERSIONS_DIR: F.count("*")})
        # Grouping by key already distributes rows evenly, and Spark coalesces small partitions.
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _holds_one_of(self, partitions: Collection) -> Callable[[str], bool]:
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        return lambda folder: folder.rpartition("/")[2] in partition_names

    def _load(
        self,
        rows: DataFrame,
        should_retain: Callable[[str], bool],
        run_id: str | None,
        marks: Mapping | None,
        counts: Mapping[str, int] | None = None,
    ) -> LoadManifest:
        previous = self.current()
        if previous and run_id and previous.run_id == run_id:
            log.info("%s: already loaded by %s", self.name, run_id)
            return previous
        own_folder, written, row_count = self._write(rows)
        folders = [
            *filter(should_retain, previous.folders if previous else []),
            *written,
        ]
        marks = {**(previous.marks if previous else {}), **(marks or {})}
        metadata = {"run_id": run_id, "counts": dict(counts or {}), "marks": marks}
        return self._commit(previous, rows, own_folder, folders, row_count, **metadata)

    def _write(self, rows: DataFrame) -> tuple[str, list[str], int]:
        """Write a new load folder and return its name, its data folders and the row count."""
        prefix = f"load={datetime.now(UTC):%Y%m%dT%H%M%S}"
        folder = NewFolder(self.spark, f"{self.folder}/data", prefix)
        _created_folders[folder.path] = folder
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            folder.path, mode="append", partitionBy=self.partition_by
        )
        row_count = observation.get["rows"]
        if self.partition_by is None:
            return folder.name, [folder.name], row_count
        partitions = self._storage.subfolders(folder.path)
        return (
            folder.name,
            [f"{folder.name}/{partition}" for partition in partitions],
            row_count,
        )

    def _commit(
        self,
        previous: LoadManifest | None,
        rows: DataFrame,
        own_folder: str,
        folders: list[str],
        row_count: int,
        **metadata: Any,
    ) -> LoadManifest:
        manifest = LoadManifest(
            table=self.name,
            version=previous.version + 1 if previous else 1,
            rows_loaded=row_count,
            finished_at=datetime.now(UTC).isoformat(),
            own_folder=own_folder,
            folders=folders,
            schema=rows.schema.jsonValue(),
            partition_by=self.partition_by,
            key=self.key,
            newest_by=self.newest_by,
            **metadata,
        )
        # Raises if another writer committed this version first, leaving that writer's load intact.
        self._storage.create_text(
            self._record(manifest.version), json.dumps(asdict(manifest))
        )
        log.info(
            "%s: loaded %d rows at %s",
            self.name,
            manifest.rows_loaded,
            manifest.finished_at,
        )
        return manifest


def _batch_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _latest_per_key(
    rows: DataFrame, manifest: LoadManifest, **aggs: Column
) -> DataFrame:
    if not manifest.key:
        return rows
    exprs = [expr.alias(name) for name, expr in aggs.items()]
    return last_per_key(rows, manifest.key, manifest.newest_by, *exprs).select(
        *rows.columns, *aggs
    )


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return the output folder: `target` if given, otherwise a new one in the shared folder."""
    return str(target).rstrip("/") if target else scratch_folder(spark, "published")


def publish(rows: DataFrame, target: str | None, name: str) -> DataFrame:
    """Overwrite a published table with `rows` and return a DataFrame that reads from it."""
    table = PublishedTable(rows.sparkSession, target, name)
    table.replace(rows)
    return table.read()


def compact_table(
    spark: SparkSession, target: str, name: str, remove_unused: bool = True
) -> DataFrame:
    """Compact a published table's batches into fewer files and drop superseded row versions.

    Returns row and file counts before and after. Compaction is atomic and idempotent. With
    `remove_unused`, unreferenced folders are deleted if this run created them; `unused_folders`
    counts those that remain.
    """
    table = PublishedTable.as_published(spark, target, name)
    metrics = table.compact().counts
    if remove_unused:
        table.remove_unused(table.unused_paths())
    metrics = {**metrics, "unused_folders": len(table.unused_paths())}
    columns = [
        F.lit(value).cast("bigint").alias(metric) for metric, value in metrics.items()
    ]
    return spark.range(1, numPartitions=1).select(F.lit(name).alias("table"), *columns)


def load_history(
    spark: SparkSession, target: str, tables: Sequence[str] = ()
) -> DataFrame:
    """List loads with row counts and finish times for `tables`, or all tables under `target`."""
    schema = (
        "`table` string, version bigint, run_id string, rows_loaded bigint, "
        "counts map<string, bigint>, finished_at timestamp"
    )
    storage = Storage(spark, target)
    manifest_folders = (
        f"{target}/{name}/loads" for name in tables or storage.subfolders(target)
    )
    return spark.read.schema(schema).json(
        list(filter(storage.exists, manifest_folders))
    )
