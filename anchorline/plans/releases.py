"""Publish numbered, immutable releases of the study's four tables as of a data freeze.

Analyses must stay reproducible after the source data changes, so each release is written to its own folder and is never
modified or moved. Its tables are registered in the catalog as ``<table>_r<number>``, and each unversioned ``<table>``
points to the latest release. Readers need only those names or paths, and the storage need not support atomic renames.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from anchorline.catalog import job
from anchorline.functions.aggregates import as_columns, distinct_count, total
from anchorline.functions.values import flag, sum_of
from anchorline.operators.events import union_by_name
from anchorline.plans.stages import STAGES, StoredStudy, get_study_tables
from anchorline.plans.study import Study
from anchorline.sources.files import Folder
from anchorline.sources.names import (
    check_name_conflicts,
    ensure_namespace,
    register_external_table,
)
from anchorline.sources.stored import resolve_target_folder
from anchorline.sources.tables import SourceFolder, create_small_df

# Cutoff times for the first two data freezes. The last release has no cutoff and includes every row.
FREEZES = (datetime(2023, 1, 1), datetime(2024, 1, 1), None)

_RELEASE_MANIFEST = "_release.json"


class ReleaseError(ValueError):
    """Raised when a release is out of sequence or already exists with a different definition."""


class ReleaseStore:
    """Manage the releases stored under ``target`` and their catalog entries in ``namespace``."""

    def __init__(self, spark: SparkSession, target: str, namespace: str | None = None):
        self.spark = spark
        self.target = target
        self.namespace = ensure_namespace(spark, namespace, target)

    def finished(self) -> list[int]:
        """Return the sorted numbers of the releases whose four tables are complete."""
        manifest_paths = Folder(self.spark, self.target).glob(
            f"release-*/{_RELEASE_MANIFEST}"
        )
        return sorted(
            int(path.removeprefix("release-").partition("/")[0])
            for path in manifest_paths
        )

    def name(self, table: str, release_num: int | None = None) -> str:
        """Return a table's catalog name for the given release, or by default the name that tracks the latest one."""
        return (
            f"{self.namespace}.{table}"
            if release_num is None
            else f"{self.namespace}.{table}_r{release_num}"
        )

    def publish(
        self,
        release_num: int,
        source: str,
        freeze: datetime | None = None,
        study: Study = Study(),
    ) -> None:
        """Build the study from rows recorded before ``freeze`` and publish it as release ``release_num`` (1-based).

        An interrupted release resumes at its first incomplete table. A completed release is never rewritten, even if
        the sources have changed; only its catalog entries are re-registered.
        """
        completed = self.finished()
        folder = self._folder(release_num)
        if not 1 <= release_num <= len(completed) + 1:
            raise ReleaseError(
                f"release {release_num} cannot follow release {len(completed)}"
            )
        check_name_conflicts(
            self.spark,
            [
                self.name(table, release)
                for table in STAGES
                for release in (release_num, None)
            ],
        )
        stored_study = StoredStudy(
            self.spark,
            SourceFolder(self.spark, source, recorded_before=freeze),
            folder.path,
            study,
        )
        manifest = {
            "freeze": freeze and freeze.isoformat(),
            "study": repr(stored_study.study),
        }
        if release_num not in completed:
            stored_study.rebuild()
            folder.create(_RELEASE_MANIFEST, json.dumps(manifest).encode())
        elif (
            existing_manifest := json.loads(folder.read(_RELEASE_MANIFEST))
        ) != manifest:
            raise ReleaseError(
                f"release {release_num} was published as {existing_manifest}"
            )
        self._point(release_num, at=release_num)
        self._point(None, at=max([release_num, *completed]))

    def describe(self, release_nums: Sequence[int]) -> DataFrame:
        """Return row, admission and null counts per release and table, with rows added and removed by that release.

        Tables are read through the catalog, as a consumer would read them. Row comparisons exclude floating-point
        columns, whose last digits depend on summation order.
        """
        aggregates = {
            "row_count": total("copies"),
            "admission_count": distinct_count("hadm_id").where("copies > 0"),
            "null_count": total("nulls"),
            "added_rows": total("greatest(copies - copies_before, 0)"),
            "removed_rows": total("greatest(copies_before - copies, 0)"),
        }
        key_schema = {"release_num": "int", "table_name": "string"}
        stats_df = (
            union_by_name(self._copies(table, release_nums) for table in STAGES)
            .groupBy(*key_schema)
            .agg(*as_columns(aggregates))
        )
        keys_df = create_small_df(
            self.spark,
            [
                dict(zip(key_schema, (n, table)))
                for n in release_nums
                for table in STAGES
            ],
            key_schema,
        )
        return keys_df.join(stats_df, list(key_schema), "left").fillna(0)

    def _copies(self, table: str, release_nums: Sequence[int]) -> DataFrame:
        """Count the occurrences of each distinct row in each release and in the previous release."""

        def read_release_rows(release_num: int) -> DataFrame:
            df = self.spark.table(self.name(table, release_num))
            compare_columns = ", ".join(
                column for column, dtype in df.dtypes if dtype != "double"
            )
            null_count_expr = sum_of(
                [flag(f"{column} IS NULL") for column in df.columns]
            )
            projected_df = df.selectExpr(
                "hadm_id",
                f"struct({compare_columns}) AS exact",
                f"{null_count_expr} AS missing",
            )
            stack_expr = (
                f"stack(2, {release_num}, 1, 0, missing, {release_num + 1}, 0, 1, 0)"
            )
            return projected_df.selectExpr(
                "hadm_id",
                "exact",
                f"{stack_expr} AS (release_num, copies, copies_before, nulls)",
            )

        releases_to_read = sorted(
            {
                *release_nums,
                *(release_num - 1 for release_num in release_nums if release_num > 1),
            }
        )
        sums = as_columns(
            {name: total(name) for name in ("copies", "copies_before", "nulls")}
        )
        grouped_df = (
            union_by_name(map(read_release_rows, releases_to_read))
            .groupBy("release_num", "hadm_id", "exact")
            .agg(*sums)
        )
        return grouped_df.drop("exact").withColumn("table_name", lit(table))

    def _folder(self, release_num: int) -> Folder:
        return Folder(self.spark, f"{self.target}/release-{release_num}")

    def _point(self, release_num: int | None, at: int) -> None:
        for name, table in get_study_tables(self.spark, self._folder(at).path).items():
            register_external_table(
                Folder(self.spark, table.path),
                self.name(name, release_num),
                table.schema,
            )


@job
def study_releases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    freezes: Sequence[datetime | None] = FREEZES,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a numbered release for each data freeze, and return table statistics and change counts per release."""
    store = ReleaseStore(
        spark, resolve_target_folder(spark, target, "study_releases", source), namespace
    )
    for release_num, freeze in enumerate(freezes, 1):
        store.publish(release_num, source, freeze)
    return store.describe(range(1, len(freezes) + 1))
