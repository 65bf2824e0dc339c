"""Parquet tables with exactly-once writes of numbered batches, for incremental and streaming jobs.

Writing an already committed batch number is a no-op. A job that maintains several tables reads
each of them `through` the previous batch, so a batch retried after an interruption computes the
same changes and performs only the missing writes.

A table with `cluster_by` stores its rows sorted by those columns. Filtering on them with
`build_covering_predicate` makes read cost scale with the matching rows rather than the table size.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions.expressions import (
    aggregate,
    join_null_safe,
    literal,
    is_in,
    over_clause,
    union_all,
)
from ledgermatch.schema import to_ddl
from ledgermatch.sources import files
from ledgermatch.sources.clustering import write_clustered
from ledgermatch.sources.versions import DELTA, FULL, VersionedFolder


class AppendTable:
    """An append-only table with one folder per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.types = types
        self.cluster_by = cluster_by
        self.versions = VersionedFolder(spark, path)

    def append(self, batch_number: int, df: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        if not self.versions.find(batch_number):
            with self.versions.publish(batch_number, DELTA) as folder:
                write_clustered(df.selectExpr(*self.types), folder, self.cluster_by)
        return files.read_parquet(
            self.spark, self.types, self.versions.find(batch_number).folder
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including `through`."""
        folders = [version.folder for version in self.versions.in_force(through)]
        return files.read_parquet(self.spark, self.types, *folders)


class KeyedTable:
    """A merge-on-read table with one row per key and null-safe key comparison.

    Each batch writes only its changed rows, so write cost scales with the batch, not the table.
    To keep reads fast, the table is compacted into a full snapshot once there are `max_deltas`
    deltas and their total size reaches `REWRITE_SHARE` of the base snapshot.
    """

    REWRITE_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        keys: Sequence[str],
        max_deltas: int = 24,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.types = types
        self.keys = keys
        self.max_deltas = max_deltas
        self.cluster_by = cluster_by
        self.versions = VersionedFolder(spark, path)
        self._delta_types = {**types, "is_removed": "boolean", "version": "bigint"}
        self._values = ", ".join(name for name in types if name not in keys)

    def read(self, through: int | None = None, where: str = "true") -> DataFrame:
        """Read the current rows, or the rows as of batch `through`.

        `where` is applied before merging, so it must evaluate the same for all versions of a key.
        """
        folders = [version.folder for version in self.versions.in_force(through)]
        base_df = files.read_parquet(self.spark, self.types, *folders[:1]).filter(where)
        if len(folders) < 2:
            return base_df
        return self._apply(base_df, self._newest_changes(folders[1:], where))

    def read_part(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        through: int | None = None,
        where: str = "true",
        known: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Return the rows of `read` selected by `filter_fn`, including any columns it adds.

        Only selected rows are merged, so `filter_fn` must also treat all versions of a key alike.
        Rows the caller already has can be passed in `known` and are treated as selected. Each
        needs a `version` column holding the number of the batch that wrote it.
        """
        versions = self.versions.in_force(through)
        if len(versions) < 2:
            return union_all(filter_fn(self.read(through, where)), *known).drop(
                "version"
            )
        base, *deltas = versions
        versioned_df = union_all(
            files.read_parquet(self.spark, self.types, base.folder).selectExpr(
                "*", "false AS is_removed", f"{literal(base.number)} AS version"
            ),
            files.read_parquet(
                self.spark, self._delta_types, *(delta.folder for delta in deltas)
            ),
        )
        return (
            union_all(filter_fn(versioned_df.filter(where)), *known)
            .selectExpr("*", f"max(version) {over_clause(self.keys)} AS newest_version")
            .filter("version = newest_version AND is_removed IS NOT TRUE")
            .drop("version", "newest_version", "is_removed")
        )

    def written_by(self, batch_number: int) -> DataFrame:
        """Return the rows upserted by a batch, or all rows if it wrote a full snapshot."""
        version = self.versions.find(batch_number)
        if version.kind == FULL:
            return files.read_parquet(self.spark, self.types, version.folder)
        delta_df = files.read_parquet(self.spark, self._delta_types, version.folder)
        return delta_df.filter("NOT is_removed").selectExpr(*self.types)

    def merge(
        self,
        batch_number: int,
        df: DataFrame,
        remove_where: str = "false",
        in_order: bool = False,
    ) -> None:
        """Upsert one row per key, deleting the keys of rows that match `remove_where`.

        Set `in_order` if `df` is read from files already sorted by `cluster_by`.
        """
        if self.versions.find(batch_number):
            return
        delta_df = df.selectExpr(
            *self.types,
            f"({remove_where}) IS TRUE AS is_removed",
            f"{literal(batch_number)} AS version",
        )
        folders = [version.folder for version in self.versions.in_force()]
        if not folders:
            kind = FULL
            output_df = delta_df.filter("NOT is_removed").selectExpr(*self.types)
        elif len(folders) > self.max_deltas and self._is_worth_rewriting(folders):
            kind = FULL
            output_df = self._apply(self.read(), delta_df)
            in_order = False
        else:
            kind, output_df = DELTA, delta_df
        with self.versions.publish(batch_number, kind) as folder:
            write_clustered(output_df, folder, self.cluster_by, in_order)

    def replace(self, batch_number: int, snapshot_df: DataFrame) -> None:
        """Replace the table contents with `snapshot_df`, writing only the rows that differ."""
        combined_df = union_all(
            self.read().selectExpr(*self.keys, f"struct({self._values}) AS stored"),
            snapshot_df.selectExpr(*self.keys, f"struct({self._values}) AS wanted"),
        )
        changes_df = (
            aggregate(
                combined_df, self.keys, "max(stored) AS stored", "max(wanted) AS wanted"
            )
            .filter("NOT stored <=> wanted")
            .selectExpr(*self.keys, "wanted.*", "wanted IS NULL AS is_unwanted")
        )
        self.merge(batch_number, changes_df, remove_where="is_unwanted")

    def _is_worth_rewriting(self, folders: Sequence[str]) -> bool:
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, folder) for folder in folders
        )
        return sum(delta_sizes) >= self.REWRITE_SHARE * base_size

    def _newest_changes(self, folders: Sequence[str], where: str) -> DataFrame:
        deltas_df = files.read_parquet(self.spark, self._delta_types, *folders).filter(
            where
        )
        if len(folders) == 1:
            return deltas_df
        latest_expr = f"max_by(struct({self._values}, is_removed), version) AS newest"
        return aggregate(deltas_df, self.keys, latest_expr).selectExpr(
            *self.keys, "newest.*"
        )

    def _apply(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            base_df, delta_df.selectExpr(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.union(
            delta_df.filter("NOT is_removed").selectExpr(*self.types)
        )


class DatedTable:
    """A date-partitioned table whose partitions can be overwritten independently.

    Each date is stored in `<column>=<date>/revision=<id>`. A small index maps each date to its
    active revision, so a restatement of multiple dates takes effect atomically.
    """

    MIN_FILE_ROWS = 5_000

    _INDEX_TYPES = {"revisions": "map<string, string>"}

    def __init__(
        self, spark: SparkSession, path: str, types: Mapping[str, str], column: str
    ):
        self.spark = spark
        self.path = path
        self.types = types
        self.column = column
        self.indexes = VersionedFolder(spark, f"{path}/index")
        # Cache the index: it is immutable once published, and both reads and overwrites need it.
        self._index_in = lru_cache(maxsize=1)(self._read_index)

    def _revisions(self) -> dict[str, str]:
        latest = self.indexes.latest()
        return dict(self._index_in(latest.folder)) if latest else {}

    def _read_index(self, folder: str) -> dict[str, str]:
        index_df = files.read_report(
            self.spark, f"{folder}/dates.json", self._INDEX_TYPES
        )
        return index_df.first().revisions

    def read(self) -> DataFrame:
        """Read the current rows. Filters on the date column benefit from partition pruning."""
        folders = [
            f"{self.path}/{self.column}={day}/revision={revision}"
            for day, revision in self._revisions().items()
        ]
        if not folders:
            return files.read_parquet(self.spark, self.types)
        reader = self.spark.read.schema(to_ddl({**self.types, "revision": "string"}))
        return (
            reader.option("basePath", self.path)
            .parquet(*folders)
            .selectExpr(*self.types)
        )

    def replace_dates(
        self,
        df: DataFrame,
        filled: Sequence[date],
        emptied: Sequence[date] = (),
        sizes: DataFrame | None = None,
    ) -> None:
        """Overwrite the `filled` partitions and drop the `emptied` ones, leaving the rest intact.

        `sizes` is an optional precomputed result of `measure` for the rows of the `filled` dates.
        """
        revision = uuid.uuid4().hex[:12]
        revisions = self._revisions()
        if filled:
            revised_df = df.filter(is_in(self.column, filled)).selectExpr(
                *self.types, f"{literal(revision)} AS revision"
            )
            if self._is_scattered(self.measure(revised_df) if sizes is None else sizes):
                revised_df = revised_df.hint("rebalance", self.column)
            writer = files.parquet_writer(revised_df).partitionBy(
                self.column, "revision"
            )
            writer.parquet(self.path, mode="append")
        revisions.update({day.isoformat(): revision for day in filled})
        for day in emptied:
            revisions.pop(day.isoformat(), None)
        with self.indexes.publish() as folder:
            files.write_report(
                self.spark, f"{folder}/dates.json", {"revisions": revisions}
            )

    def measure(self, df: DataFrame) -> DataFrame:
        """Count each date's `total_rows` and the `scattered_rows` that would go to small files."""
        with_task_df = df.selectExpr(self.column, "spark_partition_id() AS task")
        return aggregate(
            aggregate(with_task_df, [self.column, "task"], "count(*) AS file_rows"),
            [self.column],
            "sum(file_rows) AS total_rows",
            f"sum(if(file_rows < {self.MIN_FILE_ROWS}, file_rows, 0)) AS scattered_rows",
        )

    def _is_scattered(self, sizes: DataFrame) -> bool:
        """Return whether most rows would go to files below `MIN_FILE_ROWS` without a rebalance."""
        stats = sizes.collect()
        return 2 * sum(row.scattered_rows for row in stats) > sum(
            row.total_rows for row in stats
        )
