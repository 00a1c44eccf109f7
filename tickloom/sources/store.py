"""Parquet result tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory of numbered commits. Each commit is a regular Spark write to a new subdirectory, followed by a
marker file containing its schema. Readers see only commits with a marker, and a commit may supersede a range of
earlier ones. Nothing is overwritten, so reruns are always safe. A table supports one writer at a time.

Compaction is size-tiered: once there are too many commits, the newest are compacted into one. An older commit is
included only if it is not much larger than their combined size, so a large table is rewritten only after a comparable
volume of changes.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.filesystem import StoragePath
from tickloom.operators.keyed import join_null_safe, latest_per_key
from tickloom.operators.lookup import Lookup
from tickloom.operators.sizing import get_task_count
from tickloom.operators.skew import HeavyKeys
from tickloom.settings import STORE_BUCKETS

BUCKET = "key_bucket"

_COMMIT_MARKER = "_schema.json"
_COMPACTION_SIZE_RATIO = 2

# Filters by key: must keep either all versions of a key or none of them.
_KeyFilter = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """Commit metadata. ``first`` is the earliest commit number this one covers, or 0 for a full snapshot."""

    number: int
    first: int
    batch_no: int | None
    folder: str


def hash_bucket_expr(spark: SparkSession, key: str) -> str:
    """Return a ``bucket`` SQL expression for a :class:`KeyedTable` that is mostly filtered by values of ``key``."""
    return f"pmod(xxhash64({key}), {STORE_BUCKETS.get(spark)})"


class _CommitLogTable:
    """Base class for both table types: lists, writes, compacts and reads commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self._written: dict[int, str] = {}

    def exists(self) -> bool:
        return bool(self._commits())

    def batches(self) -> set[int]:
        """Return the recently committed batch numbers. The latest batch is always included."""
        return {commit.batch_no for commit in self._commits()} - {None}

    def folders(self) -> list[str]:
        """Return the Parquet directories of the live commits. Other subdirectories may be expired."""
        return [commit.folder for commit in self._live_commits()]

    def compact(self) -> None:
        """Rewrite the whole table as one commit."""
        self._fold(self._live_commits(), 0)

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in StoragePath(
            self.spark, f"{self.path}/*/{_COMMIT_MARKER}"
        ).matches():
            commit_dir = marker.removesuffix(f"/{_COMMIT_MARKER}")
            commit_no, scope, _attempt, *batch_suffix = commit_dir.rsplit("/", 1)[
                1
            ].split("-", 3)
            first_no = {"whole": 0, "part": commit_no}.get(
                scope, scope.removeprefix("from")
            )
            commits.append(
                _Commit(
                    int(commit_no),
                    int(first_no),
                    int(batch_suffix[0]) if batch_suffix else None,
                    commit_dir,
                )
            )
        return commits

    def _live_commits(self) -> list[_Commit]:
        live = []
        for commit in reversed(self._commits()):
            if not live or commit.number < live[-1].first:
                live.append(commit)
        if not live:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return live[::-1]

    def _next_number(self, batch_no: int | None = None) -> int | None:
        """Return the next commit number, or None if this batch is already committed."""
        commits = self._commits()
        if batch_no is not None and any(
            commit.batch_no == batch_no for commit in commits
        ):
            return None
        return commits[-1].number + 1 if commits else 1

    def _folder_columns(self, first_no: int) -> list[str]:
        return self.partition_by

    def _write(
        self, df: DataFrame, commit_no: int, first_no: int, batch_no: int | None = None
    ) -> None:
        scope = {0: "whole", commit_no: "part"}.get(first_no, f"from{first_no}")
        commit_dir = f"{self.path}/{commit_no:010d}-{scope}-{uuid.uuid4().hex[:8]}"
        if batch_no is not None:
            commit_dir += f"-{batch_no}"
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        df.write.parquet(
            commit_dir, partitionBy=self._folder_columns(first_no), compression=codec
        )
        StoragePath(self.spark, f"{commit_dir}/{_COMMIT_MARKER}").create(
            df.schema.json()
        )
        self._written[commit_no] = commit_dir

    def _fold_if_many(self) -> None:
        live = self._live_commits()
        if len(live) > self.compact_after:
            sizes = [StoragePath(self.spark, commit.folder).size() for commit in live]
            start = self.compact_after // 2
            while start and sizes[start - 1] <= _COMPACTION_SIZE_RATIO * sum(
                sizes[start:]
            ):
                start -= 1
            self._fold(live, start)

    def _fold(self, live: list[_Commit], start: int) -> None:
        """Compact the commits from ``start`` onward into one, keeping the last batch number as a stream may replay it.

        Commits superseded before this compaction are deleted now, if this instance wrote them. Readers therefore have
        a grace period of one compaction cycle, and directories written by other runs are never touched.
        """
        first_no = live[start].first if start else 0
        self._write(
            self._folded(live[start:], first_no),
            live[-1].number + 1,
            first_no,
            live[-1].batch_no,
        )
        for commit_no in (
            self._written.keys()
            - {commit.number for commit in live}
            - {live[-1].number + 1}
        ):
            StoragePath(self.spark, self._written.pop(commit_no)).remove()

    def _folded(self, commits: Sequence[_Commit], first_no: int) -> DataFrame:
        return self._scan(commits)

    def _schema(self, commit: _Commit) -> StructType:
        return StructType.fromJson(
            json.loads(
                StoragePath(self.spark, f"{commit.folder}/{_COMMIT_MARKER}").read_text()
            )
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = self._schema(commits[-1])
        # Spark's partition discovery supports only one root path per scan.
        partitioned = [
            [commit.folder] for commit in commits if self._folder_columns(commit.first)
        ]
        unpartitioned = [
            commit.folder
            for commit in commits
            if not self._folder_columns(commit.first)
        ]
        scans = (
            self.spark.read.schema(schema).parquet(*paths)
            for paths in [*partitioned, unpartitioned]
            if paths
        )
        return reduce(DataFrame.unionByName, scans).select(*schema.names)


class StoredTable(_CommitLogTable):
    """A table that supports full overwrites and appends."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self._write(df, self._next_number(), 0)
        return self.read()

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append ``df``, unless ``batch_no`` is already in :meth:`batches`."""
        if commit_no := self._next_number(batch_no):
            self._write(df, commit_no, commit_no, batch_no)
            self._fold_if_many()

    def read(self) -> DataFrame:
        return self._scan(self._live_commits())


class ValidatedTable:
    """A table of accepted and quarantined rows, split on a ``status`` column that is ``'ok'`` or a rejection reason.

    Both are written in one pass and one commit, to the partitions ``section=accepted`` and
    ``section=quarantine``, so together they always account for every input row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by=["section"])

    def exists(self) -> bool:
        return self._table.exists()

    def replace(self, df: DataFrame) -> None:
        self._table.replace(self._in_sections(df))

    def append(self, df: DataFrame) -> None:
        self._table.append(self._in_sections(df))

    def read(self) -> DataFrame:
        return self._table.read().drop("section")

    def accepted(self) -> DataFrame:
        return (
            self._table.read()
            .filter(F.col("section") == "accepted")
            .drop("section", "status")
        )

    def quarantine(self) -> DataFrame:
        return (
            self._table.read().filter(F.col("section") == "quarantine").drop("section")
        )

    def counts(self) -> DataFrame:
        return self.read().groupBy("status").agg(F.count("*").alias("row_count"))

    @staticmethod
    def _in_sections(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "section",
            F.when(F.col("status") == "ok", "accepted").otherwise("quarantine"),
        )


class KeyedTable(_CommitLogTable):
    """A merge-on-read table with one row per key.

    For each key, the version with the highest ``precedence`` values wins, with ties going to the latest merge. A merge
    writes only its own rows as a delta commit, so its cost scales with the batch rather than the table.

    ``bucket`` is an integer SQL expression derived from the keys, with at most a few thousand distinct values. The base
    snapshot is partitioned by it, so key lookups benefit from partition pruning. It is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_after: int = 16,
        bucket: str | None = None,
    ):
        super().__init__(spark, path, [BUCKET] if bucket else [], compact_after)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self._first_bucket = bucket

    def create(self, df: DataFrame, latest_by: Sequence[str] = ()) -> None:
        """Create the table from ``df``, which must have one row per key unless ``latest_by`` is given.

        With ``latest_by``, keys are deduplicated by the highest values of those columns, which are not stored.
        """
        if self.exists():
            raise FileExistsError(f"a table has already been written to {self.path}")
        versions = self._versions(df, 1)
        self._write(
            (
                self._latest_laid_out(versions, latest_by)
                if latest_by
                else self._laid_out(versions, 0)
            ),
            1,
            0,
        )

    def merge(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert and delete rows, unless ``batch_no`` is already in :meth:`batches`.

        Deletes are stored as tombstone versions, so a late-arriving row of lower precedence cannot undo them.
        """
        if commit_no := self._next_number(batch_no):
            versions = self._versions(df, commit_no, delete_where)
            first_no = commit_no
            if commit_no == 1 and self.partition_by:
                versions, first_no = self._latest(versions), 0
            self._write(
                self._laid_out(versions, first_no), commit_no, first_no, batch_no
            )
            self._fold_if_many()

    def replace_part(
        self,
        read_subset: Callable[[], DataFrame],
        new_df: DataFrame,
        batch_no: int | None = None,
    ) -> None:
        """Replace the rows of this table returned by ``read_subset`` with ``new_df``, whose keys must not be null.

        Only inserted, updated and deleted rows are merged. ``read_subset`` is not called if the table does not exist.
        """
        if not self.exists():
            self.merge(new_df, batch_no)
            return
        value_cols = [name for name in new_df.columns if name not in self.keys]
        old = read_subset().select(*self.keys, F.struct(*value_cols).alias("_old"))
        new = new_df.select(*self.keys, F.struct(*value_cols).alias("_new"))
        changes = old.join(new, self.keys, "full").filter(
            ~F.col("_old").eqNullSafe(F.col("_new"))
        )
        changes = changes.select(
            *self.keys, "_new.*", F.isnull("_new").alias("_deleted")
        )
        self.merge(
            changes.select(*new_df.columns, "_deleted"), batch_no, F.col("_deleted")
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows. ``where`` is a predicate on the keys and ``BUCKET``, pushed down to the scans."""
        return self._current_rows(
            self._live_commits(), lambda df: df if where is None else df.filter(where)
        )

    def read_matching(self, key_lookup: Lookup) -> DataFrame:
        """Return the rows whose full or partial key is in ``key_lookup``. A partial key must determine the bucket.

        All other rows are filtered out before the deltas are merged, so the merge does not shuffle them.
        """
        commits, bucket_filter = self._live_commits(), F.lit(True)
        if self.partition_by:
            bucket_filter = self._in_buckets_of(key_lookup.table.select(self._bucket()))
        return self._current_rows(
            commits, lambda df: key_lookup.join(df.filter(bucket_filter), "left_semi")
        )

    def _bucket(self) -> Column:
        commits = self._commits()
        sql = (
            self._schema(commits[-1])[BUCKET].metadata["sql"]
            if commits
            else self._first_bucket
        )
        return F.expr(sql).cast("int").alias(BUCKET, metadata={"sql": sql})

    @staticmethod
    def _in_buckets_of(df: DataFrame) -> Column:
        return F.col(BUCKET).isin(df.agg(F.collect_set(BUCKET)).first()[0])

    @staticmethod
    def _versions(
        df: DataFrame, commit_no: int, delete_where: Column | None = None
    ) -> DataFrame:
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        return df.withColumns({"_deleted": is_deleted, "_commit": F.lit(commit_no)})

    def _folder_columns(self, first_no: int) -> list[str]:
        """Return the partition columns.

        Delta commits are unpartitioned to avoid small files. They are sorted, so statistics still allow data skipping.
        """
        return [] if first_no else self.partition_by

    def _laid_out(self, versions: DataFrame, first_no: int) -> DataFrame:
        """Sort by bucket and key within files. Rebalancing splits a large bucket across multiple files."""
        if not self.partition_by:
            return versions
        versions = versions.drop(BUCKET).select("*", self._bucket())
        return (
            versions if first_no else versions.hint("rebalance", BUCKET)
        ).sortWithinPartitions(BUCKET, *self.keys)

    def _latest_laid_out(self, versions: DataFrame, order: Sequence[str]) -> DataFrame:
        """Deduplicate and cluster rows by key with one shuffle and one sort. Skewed keys are deduplicated first."""
        num_tasks = get_task_count(self.spark, versions.count())
        cluster_cols = [*self.partition_by, *self.keys]
        if skewed := HeavyKeys.find(versions, self.keys):
            versions = skewed.without(versions).unionByName(
                latest_per_key(skewed.only(versions), self.keys, order)
            )
        if self.partition_by:
            versions = versions.select("*", self._bucket())
        latest = latest_per_key(
            versions.repartitionByRange(num_tasks, *cluster_cols), cluster_cols, order
        )
        return latest.drop(*order).sortWithinPartitions(*cluster_cols)

    def _folded(self, commits: Sequence[_Commit], first_no: int) -> DataFrame:
        versions = self._current_versions(commits, lambda df: df)
        if not first_no and not self.precedence:
            versions = versions.filter(~F.col("_deleted"))
        return self._laid_out(versions.sortWithinPartitions(*self.keys), first_no)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, [*self.precedence, "_commit"])

    def _current_rows(
        self, commits: Sequence[_Commit], key_filter: _KeyFilter
    ) -> DataFrame:
        return (
            self._current_versions(commits, key_filter)
            .filter(~F.col("_deleted"))
            .drop("_deleted", "_commit", BUCKET)
        )

    def _current_versions(
        self, commits: Sequence[_Commit], key_filter: _KeyFilter
    ) -> DataFrame:
        """Return each key's current version. Base rows are read once and shuffled only if their bucket has changes."""
        if commits[0].first:
            return self._latest(key_filter(self._scan(commits)))
        base = key_filter(self._scan(commits[:1]))
        if len(commits) == 1:
            return base
        changes = key_filter(self._scan(commits[1:]))
        in_changed_bucket = (
            self._in_buckets_of(changes) if self.partition_by else F.lit(True)
        )
        return base.filter(~in_changed_bucket).unionByName(
            self._merged(base.filter(in_changed_bucket), changes)
        )

    def _merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        if not self.precedence:
            unchanged = join_null_safe(
                base, changes.select(*self.keys).distinct(), self.keys, "left_anti"
            )
            return unchanged.unionByName(self._latest(changes))
        return self._latest(base.unionByName(changes))
