"""Parquet result tables with atomic, idempotent writes that are safe to retry after a crash.

Every write goes to a new directory under `data/`, and is committed only once an empty marker file
under `commits/` references it. Readers therefore never see a partial write, nothing is
overwritten, and a write retried under the same commit name is skipped. A table supports a single
writer at a time; a concurrent writer is rejected.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddwood.operators.ranking import get_latest_per_key
from oddwood.sources.folders import Folder

MAX_BUCKET_BYTES = 2**28

_ADDITION = "add"
_SNAPSHOT = "snapshot"
_COMPACTION = "compaction"
_BUCKET_COLUMN = "_bucket"
# Compaction adds this prefix to the name of a bucket whose base it has rewritten.
_NEW_BASE_PREFIX = "base-"
# A base is rewritten only once its deltas reach this fraction of its size.
_COMPACTION_RATIO = 0.25


class _Commit(NamedTuple):
    number: str
    kind: str
    name: str
    data: str


@dataclass
class _Bucket:
    """Sizes in bytes, keyed by path, of a bucket's base (at most one) and subsequent deltas."""

    base: dict[str, int] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [*self.base, *self.changes]

    @property
    def needs_new_base(self) -> bool:
        return sum(self.changes.values()) >= _COMPACTION_RATIO * sum(self.base.values())


class TransactionalTable:
    """A table with the given DDL schema, modified through named, atomic commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._log = Folder(spark, f"{path}/commits")
        self._seen: list[_Commit] = []

    def append(self, rows: DataFrame, name: str) -> None:
        """Append `rows`, unless a commit with this name already exists."""
        self._commit(rows, _ADDITION, name)

    def replace(self, rows: DataFrame, name: str) -> None:
        """Replace the table contents with `rows`, unless a commit with this name already exists."""
        self._commit(rows, _SNAPSHOT, name)

    def read(self) -> DataFrame:
        """Return the current contents; later commits do not affect the returned DataFrame."""
        return self._scan(map(self._data_path, self._live_commits()))

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def _commits(self) -> list[_Commit]:
        """Return the commit log. Streaming makes it long, so only new markers are fetched."""
        while markers := self._log.names(
            f"{self._next_number()}.*" if self._seen else "*"
        ):
            self._seen += [_Commit(*marker.split(".")) for marker in markers]
        return self._seen

    def _next_number(self) -> str:
        return f"{int(self._seen[-1].number) + 1 if self._seen else 0:010d}"

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _data_path(self, commit: _Commit) -> str:
        return f"{self._path}/data/{commit.data}"

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _writer(self, rows: DataFrame, kind: str) -> DataFrameWriter:
        return rows.write

    def _commit(self, rows: DataFrame, kind: str, name: str) -> None:
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a commit name holds only letters, digits, _ and -, not {name!r}"
            )
        if any(commit.name == name for commit in self._commits()):
            return
        commit = _Commit(self._next_number(), kind, name, uuid.uuid4().hex)
        self._writer(rows, kind).parquet(self._data_path(commit))
        marker = ".".join(commit)
        marker_glob = f"{commit.number}.*"
        if not self._log.names(marker_glob):
            self._log.add_marker(marker)
        if self._log.names(marker_glob) != [marker]:
            raise RuntimeError(
                f"another writer has made commit {commit.number} of {self._path}"
            )


class KeyedTable(TransactionalTable):
    """A merge-on-read table that keeps the highest-version row per key, with nulls ranked lowest.

    An upsert writes only the changed rows, and reads resolve the latest row per key. Rows are
    hash-bucketed on `bucket_by` (the full key by default), so key lookups scan only the matching
    buckets. A bucket consists of a base and its deltas. Buckets with at least `compact_after`
    writes are compacted in one job, which rewrites a base only if its deltas reach
    `_COMPACTION_RATIO` of its size.

    When the average bucket size exceeds `MAX_BUCKET_BYTES`, a snapshot quadruples the bucket count.
    Upserts may arrive in any order and contain duplicate keys, but rows passed to `replace`
    must already be deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        compact_after: int = 24,
        first_buckets: int = 8,
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._version = list(version)
        self._compact_after = compact_after
        self._first_buckets = first_buckets
        self._bucket_by = list(bucket_by or key)
        self._sizes: dict[_Commit, dict[str, int]] = {}

    def upsert(self, rows: DataFrame, name: str | None = None) -> None:
        """Upsert `rows`. Passing a commit name lets a retry skip an already committed write."""
        self.append(rows, name or uuid.uuid4().hex)
        if self._buckets_needed() > self._num_buckets():
            self.compact()
        paths_to_compact = []
        for bucket in self._buckets().values():
            paths = bucket.paths if bucket.needs_new_base else list(bucket.changes)
            if len(bucket.paths) >= self._compact_after and len(paths) > 1:
                paths_to_compact += paths
        if paths_to_compact:
            self._commit(
                self._latest(self._scan(paths_to_compact)),
                _COMPACTION,
                uuid.uuid4().hex,
            )

    def compact(self) -> None:
        """Write all current rows as a snapshot, which can then be read without a shuffle."""
        self.replace(self.read(), uuid.uuid4().hex)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or only those whose `bucket_by` values occur in `matching`."""
        buckets = self._buckets()
        if matching is not None:
            bucket_names = (
                matching.select(self._bucket(self._num_buckets())).distinct().collect()
            )
            df = self._scan(
                path for (name,) in bucket_names for path in buckets[name].paths
            )
            matched_df = df.join(matching, matching.columns, "left_semi").select(
                *df.columns
            )
            return self._latest(matched_df.repartition(*self._key))

        base_paths = [path for bucket in buckets.values() for path in bucket.base]
        delta_paths = [path for bucket in buckets.values() for path in bucket.changes]
        base_df = self._scan(base_paths)
        delta_df = self._scan(delta_paths)
        if not delta_paths:
            return base_df
        if not base_paths:
            return self._latest(delta_df)

        # While the deltas are small, Spark broadcasts their keys and avoids shuffling the base.
        delta_keys = delta_df.select(*self._key).distinct()
        join_condition = [
            base_df[name].eqNullSafe(delta_keys[name]) for name in self._key
        ]
        candidates_df = base_df.join(delta_keys, join_condition, "left_semi").union(
            delta_df
        )
        return base_df.join(delta_keys, join_condition, "left_anti").union(
            self._latest(candidates_df)
        )

    def _num_buckets(self) -> int:
        counts = (int(bucket.rpartition("-")[2]) for bucket in self._buckets())
        return next(counts, self._first_buckets)

    def _buckets_needed(self) -> int:
        count = self._num_buckets()
        total_bytes = sum(
            sum((b.base | b.changes).values()) for b in self._buckets().values()
        )
        while total_bytes > count * MAX_BUCKET_BYTES:
            count *= 4
        return count

    def _bucket(self, count: int) -> Column:
        """Return an expression for a row's bucket name, such as '3-of-8'."""
        bucket_cols = (
            F.col(name).cast(self._schema[name].dataType) for name in self._bucket_by
        )
        bucket_id = F.pmod(F.xxhash64(*bucket_cols), F.lit(count))
        return F.concat(bucket_id.cast("string"), F.lit(f"-of-{count}"))

    def _writer(self, rows: DataFrame, kind: str) -> DataFrameWriter:
        count = self._buckets_needed() if kind == _SNAPSHOT else self._num_buckets()
        partition = self._bucket(count)
        if kind == _COMPACTION:
            buckets_to_rewrite = [
                name
                for name, bucket in self._buckets().items()
                if bucket.needs_new_base
            ]
            partition = F.when(
                partition.isin(buckets_to_rewrite),
                F.concat(F.lit(_NEW_BASE_PREFIX), partition),
            ).otherwise(partition)
        return (
            rows.withColumn(_BUCKET_COLUMN, partition)
            .hint("rebalance", _BUCKET_COLUMN)
            .write.partitionBy(_BUCKET_COLUMN)
        )

    def _buckets(self) -> dict[str, _Bucket]:
        """Return buckets by name. Compaction either rewrites a base or merges its deltas."""
        buckets = defaultdict(_Bucket)
        for commit in self._live_commits():
            data_path = self._data_path(commit)
            if commit not in self._sizes:
                self._sizes[commit] = Folder(self._spark, data_path).sizes(
                    f"{_BUCKET_COLUMN}=*"
                )
            for entry, size in self._sizes[commit].items():
                partition = entry.removeprefix(f"{_BUCKET_COLUMN}=")
                size_by_path = {f"{data_path}/{entry}": size}
                if commit.kind == _SNAPSHOT or partition.startswith(_NEW_BASE_PREFIX):
                    buckets[partition.removeprefix(_NEW_BASE_PREFIX)] = _Bucket(
                        base=size_by_path
                    )
                elif commit.kind == _COMPACTION:
                    buckets[partition].changes = size_by_path
                else:
                    buckets[partition].changes |= size_by_path
        return buckets

    def _latest(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self._key, self._version)
