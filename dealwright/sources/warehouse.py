"""Result tables stored as Parquet folders, with atomic multi-table commits.

Every write goes to a new folder. A small numbered JSON manifest under ``_commits`` then lists the
folders that make up each table, and readers use the latest manifest. An interrupted job therefore
leaves the previous snapshot intact, and nothing is ever overwritten or deleted. Each location
supports only one writer at a time.

Keyed tables are partitioned into hash buckets, so that a batch reads and compacts only the buckets
that contain its keys.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealwright.functions.expressions import alias_columns
from dealwright.primitives.buckets import Buckets
from dealwright.primitives.concurrency import run_in_parallel
from dealwright.primitives.frames import (
    fits_broadcast,
    join_null_safe,
    create_empty_df,
    repartition_by_keys,
    semi_join_null_safe,
    anti_join_null_safe,
)
from dealwright.sources.files import Folder
from dealwright.sources.scratch import HIGH_COMPRESSION_CODEC, new_scratch_path

# Compaction threshold: this many folders in one bucket or append tier are merged into one.
FOLDERS_PER_MERGE = 32

# The session config key for the bucket count, which is fixed when a table is first written.
BUCKETS_SETTING = "spark.dealwright.tableBuckets"

# If the config is unset, a table with a large initial size gets more buckets than the default.
# The count is capped because each commit lists the folders of every bucket.
DEFAULT_BUCKETS = 32
MAX_DEFAULT_BUCKETS = 4096
BYTES_PER_BUCKET = 2**28


@dataclass(frozen=True)
class Replace:
    """Replace the whole table with ``rows``, bucketed for lookups by ``key`` if one is given.

    For a keyed table, ``expected_bytes`` determines the bucket count. An unkeyed table may be
    written in the bucket ``layout`` of a downstream join.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    expected_bytes: int = 0
    layout: Buckets | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table, bucketed for lookups by ``key`` if one is given."""

    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, replacing all stored rows that have the same key.

    ``removed`` names an extra boolean column that flags tombstones. Only the given rows are
    written; they are merged with the existing rows on read.
    """

    rows: DataFrame
    key: Sequence[str]
    removed: str | None = None


Change = Replace | Append | Upsert

# Changes by table name. A change that is expensive to prepare may be passed as a callable.
Changes = Mapping[str, Change | Callable[[], Change]]
CommitMarkers = Mapping[str, str | int]


@dataclass(frozen=True)
class StoredTable:
    """Storage metadata for a table: its base folders and the upsert folders merged on read.

    In a table with a ``key``, each folder belongs to exactly one of its ``buckets``.
    """

    schema: dict
    folders: Sequence[str] = ()
    appends: int = 0
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()
    buckets: int = 0

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket ID."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))

    def only(self, buckets: Collection[int]) -> "StoredTable":
        """Return a copy pruned to the given buckets."""
        return replace(
            self,
            folders=[
                folder for folder in self.folders if _parse_bucket_id(folder) in buckets
            ],
            upserts=[
                folder for folder in self.upserts if _parse_bucket_id(folder) in buckets
            ],
        )

    def piled_up(self) -> set[int]:
        """Return the buckets that have reached the compaction threshold."""
        counts = Counter(
            map(_parse_bucket_id, [*self.folders, *self.upserts] if self.key else [])
        )
        return {
            bucket for bucket, count in counts.items() if count >= FOLDERS_PER_MERGE
        }


@dataclass(frozen=True)
class Commit:
    """A snapshot of all tables, with markers that record which input has been processed."""

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    marks: CommitMarkers = field(default_factory=dict)
    owner: str | None = None


class Warehouse:
    """The result tables under ``root``, as of this instance's creation or its latest commit.

    Without a root, tables go to scratch storage and last until the application exits. A job that
    resumes from commit markers sets ``owner`` to claim exclusive write access to the location.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, owner: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark)
        self.owner = owner
        self._log = Folder(spark, f"{self.root}/_commits")
        self.current = self._latest_commit()
        if owner:
            self._check_owner()

    def __contains__(self, name: str) -> bool:
        return name in self.current.tables

    def read(self, name: str, commit: Commit | None = None) -> DataFrame:
        """Read the published table, or its version in a staged ``commit``."""
        return self._read(self._table(name, commit or self.current), self._scan)

    def look_up(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, which must have the table's key columns.

        Only the buckets for those keys are scanned, and they are filtered before any shuffle.
        """

        def scan_matches(folders: Sequence[str], schema: StructType) -> DataFrame:
            return semi_join_null_safe(self._scan(folders, schema), keys_df)

        table = self._table(name, self.current)
        (bucket_ids,) = keys_df.select(F.collect_set(table.bucket())).first()
        return self._read(table.only(set(bucket_ids)), scan_matches, is_filtered=True)

    def locations(self, name: str, commit: Commit | None = None) -> list[str]:
        """Return the Parquet paths of a published or staged table, for external tools to read."""
        table = self._table(name, commit or self.current)
        if table.upserts:
            raise ValueError(f"{name} has upserts; compact it first")
        return [f"{self.root}/{folder}" for folder in table.folders]

    def superseded(self) -> list[str]:
        """List the folders that no table references. They may be deleted while no job writes."""
        unused = []
        for name, table in sorted(self.current.tables.items()):
            used = {folder.split("/")[1] for folder in (*table.folders, *table.upserts)}
            existing = Folder(self.spark, f"{self.root}/{name}").subfolders()
            unused += [
                f"{self.root}/{name}/{folder}"
                for folder in existing
                if folder not in used
            ]
        return unused

    def stage(self, changes: Changes, markers: CommitMarkers | None = None) -> Commit:
        """Prepare and write the changes in parallel, without making them visible to readers."""
        self._check_owner()

        def write_table(name: str) -> StoredTable:
            change = changes[name]
            return self._write(name, change() if callable(change) else change)

        writes = {name: partial(write_table, name) for name in changes}
        return Commit(
            self.current.number + 1,
            {**self.current.tables, **run_in_parallel(self.spark, writes)},
            {**self.current.marks, **(markers or {})},
            self.owner,
        )

    def publish(self, commit: Commit) -> None:
        """Atomically make a staged commit visible to readers."""
        self._log.create_text(
            _format_commit_file_name(commit.number), json.dumps(asdict(commit))
        )
        self.current = commit

    def commit(self, changes: Changes, markers: CommitMarkers | None = None) -> None:
        """Stage and publish the changes, then compact any buckets that have too many folders."""
        self.publish(self.stage(changes, markers))
        for name in changes:
            if buckets_to_compact := self.current.tables[name].piled_up():
                self.compact(name, buckets_to_compact)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table with ``rows`` and read it back."""
        self.commit({name: Replace(rows)})
        return self.read(name)

    def compact(self, name: str, buckets: Collection[int] | None = None) -> None:
        """Rewrite a table or the given buckets into one folder per bucket, applying any upserts."""
        table = self._table(name, self.current)
        if table.key:
            all_buckets = set(range(table.buckets))
            to_compact = all_buckets if buckets is None else set(buckets)
            merged = self._new_folders(
                name, table, self._read(table.only(to_compact), self._scan)
            )
            unchanged = table.only(all_buckets - to_compact)
            table = replace(unchanged, folders=[*unchanged.folders, *merged])
        else:
            table = self._write(name, Replace(self.read(name)))
        tables = {**self.current.tables, name: table}
        self.publish(
            replace(self.current, number=self.current.number + 1, tables=tables)
        )

    def _check_owner(self) -> None:
        if self.current.number and self.current.owner != self.owner:
            owner = self.current.owner or "another job"
            raise PermissionError(
                f"{self.root} belongs to {owner}; choose another output folder"
            )

    @staticmethod
    def _read(
        table: StoredTable,
        scan: Callable[[Sequence[str], StructType], DataFrame],
        is_filtered: bool = False,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.upserts:
            return scan(table.folders, schema)
        upsert_schema = (
            StructType(list(schema)).add("_commit", "long").add("_removed", "boolean")
        )
        upserts_df = latest_df = scan(table.upserts, upsert_schema)
        if len(table.upserts) > 1:
            commit_rank = F.rank().over(
                Window.partitionBy(*table.key).orderBy(F.desc("_commit"))
            )
            latest_df = upserts_df.withColumn("_age", commit_rank).filter("_age = 1")
        active_df = latest_df.filter("NOT _removed").select(*schema.names)
        if not table.folders:
            return active_df
        base_df = scan(table.folders, schema)
        changed_keys_df = upserts_df.select(*table.key)
        if is_filtered or fits_broadcast(upserts_df):
            return join_null_safe(base_df, changed_keys_df, table.key, "anti").union(
                active_df
            )
        return anti_join_null_safe(base_df, changed_keys_df, many=True).union(active_df)

    def _write(self, name: str, change: Change) -> StoredTable:
        delete_col = change.removed if isinstance(change, Upsert) else None
        schema = StructType(
            [column for column in change.rows.schema if column.name != delete_col]
        )
        buckets = self._buckets_for(
            change.expected_bytes if isinstance(change, Replace) else 0
        )
        table = StoredTable(
            schema.toNullable().jsonValue(), key=list(change.key), buckets=buckets
        )
        if name in self and not isinstance(change, Replace):
            table = self.current.tables[name]
            if (
                StructType.fromJson(table.schema).simpleString()
                != schema.simpleString()
            ):
                raise ValueError(
                    f"The new rows of {name} do not have its columns and types"
                )
            if list(table.key) != list(change.key):
                raise ValueError(f"The new rows of {name} do not have its key")
        if isinstance(change, Upsert):
            meta_cols = alias_columns(
                _commit=f"{self.current.number + 1}L", _removed=delete_col or "false"
            )
            written = self._new_folders(
                name, table, change.rows.select(*schema.names, *meta_cols)
            )
            return replace(table, upserts=[*table.upserts, *written])
        rows, retained = change.rows, table.folders
        if not table.key:
            rows, retained = self._with_due_folders(table, rows)
        layout = change.layout if isinstance(change, Replace) else None
        written = self._new_folders(name, table, rows, layout)
        return replace(table, folders=[*retained, *written], appends=table.appends + 1)

    def _buckets_for(self, size: int) -> int:
        default_count = min(
            max(size // BYTES_PER_BUCKET, DEFAULT_BUCKETS), MAX_DEFAULT_BUCKETS
        )
        return int(self.spark.conf.get(BUCKETS_SETTING, str(default_count)))

    def _new_folders(
        self,
        name: str,
        table: StoredTable,
        rows: DataFrame,
        layout: Buckets | None = None,
    ) -> list[str]:
        """Write ``rows`` in the table's layout and return the new folders."""
        folder = f"{name}/{self.current.number + 1:010d}-{uuid4().hex}"
        path = f"{self.root}/{folder}"
        if not table.key:
            if layout:
                layout.write(rows, path)
            else:
                rows.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
            return [folder]
        bucketed_df = _rebalance_by_bucket(rows.withColumn("_bucket", table.bucket()))
        bucketed_df.sortWithinPartitions("_bucket", *table.key).write.parquet(
            path, partitionBy="_bucket", compression=HIGH_COMPRESSION_CODEC
        )
        return [
            f"{folder}/{bucket}" for bucket in Folder(self.spark, path).subfolders()
        ]

    def _with_due_folders(
        self, table: StoredTable, rows: DataFrame
    ) -> tuple[DataFrame, Sequence[str]]:
        """Return ``rows`` unioned with the folders due for compaction, and the retained folders.

        Compaction is tiered: a full tier merges into one folder of the next tier, so an unbounded
        stream keeps the folder count low and rewrites each row only a few times.
        """
        count, retained = table.appends + 1, table.folders
        while count % FOLDERS_PER_MERGE == 0:
            retained, to_merge = (
                retained[: 1 - FOLDERS_PER_MERGE],
                retained[1 - FOLDERS_PER_MERGE :],
            )
            rows = rows.union(self._scan(to_merge, StructType.fromJson(table.schema)))
            count //= FOLDERS_PER_MERGE
        return rows, retained

    def _table(self, name: str, commit: Commit) -> StoredTable:
        if name not in commit.tables:
            raise LookupError(f"No table {name!r} has been stored in {self.root}")
        return commit.tables[name]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest_commit(self) -> Commit:
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = 0, 1
        while step:
            if self._log.exists(_format_commit_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return Commit()
        manifest = json.loads(self._log.read_text(_format_commit_file_name(number)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Commit(number, tables, manifest["marks"], manifest.get("owner"))


def _rebalance_by_bucket(rows: DataFrame) -> DataFrame:
    """Repartition by bucket, letting adaptive query execution (AQE) split large buckets.

    Uses a plain repartition for small inputs, which AQE would coalesce into one task that writes
    all files sequentially, and when AQE is disabled, as it is in stateful streams.
    """
    is_adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    if is_adaptive and not fits_broadcast(rows):
        return rows.hint("rebalance", "_bucket")
    return repartition_by_keys(rows, "_bucket")


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _format_commit_file_name(number: int) -> str:
    return f"{number:010d}.json"
