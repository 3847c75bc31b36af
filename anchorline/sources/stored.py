"""Result tables stored as plain Parquet folders, overwritten either in full or by range partition."""

import hashlib
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from anchorline.concurrency import run_in_parallel
from anchorline.sources import slabs
from anchorline.sources.names import register_file_view
from anchorline.sources.schemas import Schema, to_ddl
from anchorline.sources.scratch import (
    materialize,
    get_checkpoint_dir,
    short_lived_scratch,
)
from anchorline.sources.slabs import (
    FIRST_RANGE_PARTITION,
    RangePartitionFile,
    group_by_range_partition,
)
from anchorline.sources.table_folder import TableSnapshot, TableFolder
from anchorline.sources.tables import conform_to_schema, create_small_df

# An append compacts any range partition that has accumulated this many small files.
MAX_FILES = 8

# Idempotency key: a write's name or a streaming batch id. A batch id counts as applied once a higher one is.
Tag = str | int


@dataclass
class StoredTable:
    """A single-writer table with idempotent replace, append and upsert.

    After each write, the folder contains only the current rows, as does the catalog view ``name`` if one is set.
    Readers need no special library or extra step. A change whose tag was already applied is skipped, so replays are
    safe.

    Use :meth:`upsert` for tables with a ``key`` and :meth:`append` for those without. Keys need not be unique; rows
    that share a key are replaced together. ``place`` is an integer SQL expression determined by the key. The table is
    range-partitioned on it, and a change reads and overwrites only the affected partitions.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    place: str | None = None
    name: str | None = None

    def __post_init__(self):
        self._folder = TableFolder(self.spark, self.path, depth=len(self.partition_by))

    @property
    def version(self) -> str | None:
        """The current snapshot id, which changes on every write, or None if there is no valid snapshot."""
        return self._folder.contents().version

    def has_applied(self, tag: Tag) -> bool:
        """Return whether an append or upsert with this tag has been applied since the last :meth:`replace`.

        The tags of the replace itself also count, but only until the table next changes.
        """
        snapshot = self._folder.contents()
        return (
            tag <= snapshot.last_batch
            if isinstance(tag, int)
            else tag in (*snapshot.origin, *snapshot.changes)
        )

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is valid until the next write to the table."""
        if self.version is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if there is no valid snapshot."""
        return self._scan(self._files_in(self._slabs()))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the range partitions that ``rows`` map to."""
        return self._scan(
            self._files_in(
                slabs.find_partitions_for_rows(rows, self.place, list(self._slabs()))
            )
        )

    def read_within(self, ranges: Iterable[range]) -> DataFrame:
        """Read only the range partitions that overlap the given ranges of ``place``."""
        return self._scan(
            self._files_in(
                slabs.find_overlapping_partitions(ranges, list(self._slabs()))
            )
        )

    def replace(self, rows: DataFrame, *tags: str) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return the stored result."""
        self._write(rows, [], [FIRST_RANGE_PARTITION], TableSnapshot(origin=tags))
        return self.read_or_empty()

    def append(self, rows: DataFrame, tag: Tag) -> None:
        """Append ``rows`` unless ``tag`` has already been applied."""
        if self.key:
            raise ValueError("a table with a key changes by upsert")
        if self.needs(tag):
            small_files = group_by_range_partition(
                file
                for file in self._files_in(self._slabs())
                if file.size < slabs.SLAB_BYTES // MAX_FILES
            )
            partitions_to_compact = {
                partition
                for partition, files in small_files.items()
                if len(files) >= MAX_FILES
            }
            self._overwrite(
                partitions_to_compact,
                conform_to_schema(rows, self.schema).union(
                    self._scan(self._files_in(partitions_to_compact))
                ),
                tag,
            )

    def upsert(
        self, rows: DataFrame, tag: Tag, touched: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, and delete existing rows whose key is in ``touched`` but not in ``rows``."""
        if not self.key:
            raise ValueError("a table without a key changes by append")
        if self.version is None:
            self._overwrite((), rows, tag)
        elif self.needs(tag):
            with short_lived_scratch(self.spark):
                rows, key_columns = materialize(
                    conform_to_schema(rows, self.schema), "upserted", self.spark
                ), list(self.key)
                keys_df = (
                    rows.select(key_columns)
                    if touched is None
                    else rows.select(key_columns).union(touched.select(key_columns))
                )
                affected_partitions = slabs.find_partitions_for_rows(
                    keys_df, self.place, list(self._slabs())
                )
                unchanged_df = self._scan(self._files_in(affected_partitions)).join(
                    keys_df, key_columns, "left_anti"
                )
                self._overwrite(
                    affected_partitions, unchanged_df.unionByName(rows), tag
                )

    def needs(self, tag: Tag) -> bool:
        """Return whether ``tag`` still needs to be applied.

        If it was already applied, call :meth:`publish` in case the writer was interrupted before publishing.
        """
        if is_applied := self.has_applied(tag):
            self.publish()
        return not is_applied

    def publish(self) -> None:
        """Expose the latest commit to readers, first in the catalog and then in the folder. Runs after every write."""
        if self.name:
            register_file_view(
                self._folder,
                self.name,
                self.schema,
                [file.name for file in self._folder.contents().files],
            )
        self._folder.clear_out()

    def invalidate(self) -> None:
        """Mark the snapshot as stale so that nothing builds on it. Plain Parquet readers can still read its files."""
        if self.version is not None:
            self._folder.record(TableSnapshot(files=self._folder.contents().files))

    def _overwrite(
        self, affected_partitions: Collection[int], rows: DataFrame, tag: Tag
    ) -> None:
        snapshot = self._folder.contents()._replace(origin=())
        all_partitions = self._slabs()
        tag_fields = (
            {"last_batch": tag}
            if isinstance(tag, int)
            else {"changes": [*snapshot.changes, tag]}
        )
        rows = rows.hint("rebalance") if len(all_partitions) == 1 else rows
        self._write(
            rows,
            self._files_in(all_partitions.keys() - affected_partitions),
            list(all_partitions),
            snapshot._replace(**tag_fields),
        )

    def _write(
        self,
        rows: DataFrame,
        retained_files: list[RangePartitionFile],
        lower_bounds: list[int],
        snapshot: TableSnapshot,
    ) -> None:
        with self._folder.staging() as staging_dir:
            files = retained_files + self._stage(
                conform_to_schema(rows, self.schema), lower_bounds, f"{staging_dir}/new"
            )
            if split_points := self._split_points(files):
                oversized_df = self._scan(
                    [file for file in files if file.slab in split_points]
                )
                split_files = self._stage(
                    oversized_df,
                    sorted(set(lower_bounds).union(*split_points.values())),
                    f"{staging_dir}/split",
                )
                files = [
                    file for file in files if file.slab not in split_points
                ] + split_files
            # An empty table still needs one file so that readers can infer its schema.
            files = files or self._stage(
                self._scan([]), [FIRST_RANGE_PARTITION], f"{staging_dir}/empty"
            )
            self._folder.commit(
                snapshot._replace(version=uuid.uuid4().hex, files=files)
            )
        self.publish()

    def _stage(
        self, rows: DataFrame, lower_bounds: Sequence[int], staging_dir: str
    ) -> list[RangePartitionFile]:
        if len(lower_bounds) == 1:
            rows.write.partitionBy(*self.partition_by).parquet(
                f"{self.path}/{staging_dir}/_slab={lower_bounds[0]}"
            )
        else:
            rows = rows.withColumn(
                "_slab", expr(slabs.range_partition_expr(self.place, lower_bounds))
            ).hint("rebalance", "_slab")
            rows.write.partitionBy("_slab", *self.partition_by).parquet(
                f"{self.path}/{staging_dir}"
            )
        return self._folder.staged(staging_dir)

    def _split_points(self, files: Sequence[RangePartitionFile]) -> dict[int, set[int]]:
        """Compute the points that split each oversized range partition into parts of about half the size limit."""
        files_by_partition = group_by_range_partition(files) if self.place else {}
        size_in_half_limits = {
            partition: 2 * sum(file.size for file in group) // slabs.SLAB_BYTES
            for partition, group in files_by_partition.items()
        }
        oversized = [
            partition
            for partition in files_by_partition
            if size_in_half_limits[partition] >= 2
        ]

        def get_split_points(partition: int) -> set[int]:
            return slabs.compute_split_points(
                self._scan(files_by_partition[partition]),
                self.place,
                size_in_half_limits[partition] + 1,
            )

        return {
            partition: points
            for partition, points in zip(
                oversized, run_in_parallel(self.spark, get_split_points, oversized)
            )
            if points
        }

    def _slabs(self) -> dict[int, list[RangePartitionFile]]:
        snapshot = self._folder.contents()
        return group_by_range_partition(snapshot.files if snapshot.version else ())

    def _files_in(self, partitions: Collection[int]) -> list[RangePartitionFile]:
        return [
            file
            for partition, files in self._slabs().items()
            if partition in partitions
            for file in files
        ]

    def _scan(self, files: Sequence[RangePartitionFile]) -> DataFrame:
        if not files:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema))
        reader = reader.option("basePath", self.path) if self.partition_by else reader
        return reader.parquet(
            *(f"{self.path}/{file.name}" for file in files)
        ).selectExpr(*self.schema)


def resolve_target_folder(
    spark: SparkSession, target: str | None, job_name: str, source: str
) -> str:
    """Return a job's output folder: ``target`` if set, else one per job and source under the checkpoint directory."""
    folder_name = f"{job_name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    return target or f"{get_checkpoint_dir(spark)}/anchorline-results/{folder_name}"
