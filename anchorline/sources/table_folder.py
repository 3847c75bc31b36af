"""A commit protocol that replaces a table's files without directory renames, which are not atomic on object stores.

New files are written to a hidden staging directory and moved into place one at a time. The write is committed once a
snapshot in the commit log lists them, after which unlisted files are removed. The ``_SUCCESS`` marker is absent while
this is in progress. If a write is interrupted, the next writer completes it or rolls it back.

Superseded files are deleted if this process wrote them. Files from other runs are moved to ``_retired``.
"""

import contextlib
import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from anchorline.concurrency import run_in_parallel
from anchorline.sources.files import Folder
from anchorline.sources.slabs import RangePartitionFile

# Run id that identifies the files written by this process, which are the only ones it may delete.
_RUN = uuid.uuid4().hex[:12]
_SUCCESS_MARKER = "_SUCCESS"


class TableSnapshot(NamedTuple):
    """A table's data files and the tags of the writes that produced them. A snapshot with no ``version`` is stale."""

    version: str | None = None
    origin: Sequence[str] = ()
    changes: Sequence[str] = ()
    last_batch: int = -1
    files: Sequence[RangePartitionFile] = ()


class TableFolder(Folder):
    """The folder of a stored table, with data files nested under ``depth`` levels of partition directories."""

    def __init__(self, spark: SparkSession, path: str, depth: int = 0):
        super().__init__(spark, path)
        self._partitions = "*=*/" * depth

    def contents(self) -> TableSnapshot:
        """Read the latest snapshot from the commit log."""
        log_files = self.glob("_log/*.json")
        log_entry = json.loads(self.read(log_files[-1])) if log_files else {"files": []}
        if "files" not in log_entry:
            raise FileExistsError(
                f"{self.path} holds a table from before slabs, so choose a new target"
            )
        return TableSnapshot(
            **log_entry
            | {"files": [RangePartitionFile(*file) for file in log_entry["files"]]}
        )

    def record(self, snapshot: TableSnapshot) -> None:
        """Write ``snapshot`` as the latest entry in the commit log."""
        log_files = self.glob("_log/*.json")
        sequence_number = (
            int(log_files[-1].removeprefix("_log/").partition("-")[0]) + 1
            if log_files
            else 1
        )
        self.create(
            f"_log/{sequence_number:010d}-{_RUN}.json",
            json.dumps(snapshot._asdict()).encode(),
        )
        for name in log_files:
            if _RUN in name:
                self.delete(name)

    @contextlib.contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new hidden staging directory. Raise if the table folder contains unrelated files."""
        if self.glob("[!_.]*") and not self.glob("_log/*.json"):
            raise FileExistsError(
                f"{self.path} holds files that are not a stored table"
            )
        staging_dir = f"_staged-{_RUN}-{uuid.uuid4().hex[:12]}"
        try:
            yield staging_dir
        finally:
            self.delete(staging_dir)

    def staged(self, staging_dir: str) -> list[RangePartitionFile]:
        """List the data files in ``staging_dir``, which must be partitioned by ``_slab``."""
        file_sizes = self.sizes(f"{staging_dir}/_slab=*/{self._partitions}*.parquet")
        partition_by_file = {
            name: name.removeprefix(f"{staging_dir}/_slab=").partition("/")[0]
            for name in file_sizes
        }
        return [
            RangePartitionFile(int(partition_by_file[name]), name, size)
            for name, size in file_sizes.items()
        ]

    def commit(self, snapshot: TableSnapshot) -> None:
        """Move the staged files of ``snapshot`` into place, then log the snapshot with their final names."""
        if not self.glob("_log/*.json"):
            self.record(TableSnapshot())
        if self.glob(_SUCCESS_MARKER):
            self._withdraw(
                _SUCCESS_MARKER, is_own=self.read(_SUCCESS_MARKER) == _RUN.encode()
            )
        staged_files = [
            file for file in snapshot.files if file.name.startswith("_staged-")
        ]
        moved_files = run_in_parallel(self.spark, self._move_in, staged_files)
        self.record(
            snapshot._replace(
                files=sorted({*snapshot.files, *moved_files} - {*staged_files})
            )
        )

    def clear_out(self) -> None:
        """Remove data files that the latest snapshot doesn't reference, then write the ``_SUCCESS`` marker."""
        if not self.glob(_SUCCESS_MARKER):
            unreferenced_files = {*self.glob(f"{self._partitions}slab-*.parquet")} - {
                file.name for file in self.contents().files
            }
            run_in_parallel(
                self.spark,
                lambda name: self._withdraw(name, is_own=_RUN in name),
                unreferenced_files,
            )
            self.create(_SUCCESS_MARKER, _RUN.encode())

    def _move_in(self, file: RangePartitionFile) -> RangePartitionFile:
        partition_dirs = file.name.partition("/_slab=")[2].split("/")[1:-1]
        final_name = "/".join(
            [*partition_dirs, f"slab-{_RUN}-{uuid.uuid4().hex[:12]}.parquet"]
        )
        self.rename(file.name, final_name)
        return file._replace(name=final_name)

    def _withdraw(self, name: str, is_own: bool) -> None:
        if is_own:
            self.delete(name)
        else:
            self.rename(
                name, f"_retired/{uuid.uuid4().hex[:12]}-{name.rpartition('/')[2]}"
            )
