"""Tests for stored tables and materialized intermediate results."""

import contextlib
import itertools
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.errors import PySparkException

from anchorline.sources import slabs
from anchorline.sources.files import Folder
from anchorline.sources.names import check_name_conflicts, ensure_namespace
from anchorline.sources.scratch import materialize, get_checkpoint_dir
from anchorline.sources.stored import MAX_FILES, StoredTable
from anchorline.sources.tables import SourceError, create_small_df
from tests.comparison import assert_rows_equal

SCHEMA = {"k": "int", "v": "string"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(
        spark, [dict(zip(SCHEMA, pair)) for pair in pairs], SCHEMA
    )


@pytest.fixture
def keyed(spark, tmp_path):
    name = f"{ensure_namespace(spark, None, str(tmp_path))}.keyed"
    return StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, key=["k"], place="k", name=name
    )


def assert_every_reader_sees(table, expected):
    duckdb_rows = duckdb.sql(f"FROM '{table.path}/*.parquet'").fetchall()
    for actual in (
        table.read(),
        table.spark.read.parquet(table.path),
        table.spark.table(table.name),
        duckdb_rows,
    ):
        assert_rows_equal(actual, expected)


def test_replace_removes_all_existing_rows(keyed, rows):
    keyed.replace(rows((1, "a"), (2, "b")))
    keyed.upsert(rows((3, "c")), "batch")
    keyed.replace(rows())
    assert_rows_equal(keyed.read(), [])
    assert not keyed.has_applied("batch")


def test_upsert_replaces_all_rows_per_key_and_deletes_affected_keys(keyed, rows):
    keyed.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    keyed.upsert(rows((1, "x"), (4, "y"), (4, "y")), "first", touched=rows((1,), (2,)))
    assert_every_reader_sees(keyed, [(1, "x"), (3, "d"), (4, "y"), (4, "y")])
    keyed.upsert(rows((2, "back")), "second", touched=rows((4,)))
    assert_every_reader_sees(keyed, [(1, "x"), (2, "back"), (3, "d")])
    keyed.upsert(rows(), "third", touched=rows((1,), (2,), (3,)))
    assert_every_reader_sees(keyed, [])


def test_upsert_skips_replayed_batches_regardless_of_age(keyed, rows):
    for tag, value in [
        ("2024/01/02 09:00", "a"),
        (0, "b"),
        (1_000_000, "c"),
        ("2024/01/02 09:00", "a"),
        (0, "b"),
    ]:
        keyed.upsert(rows((1, value)), tag)
    assert_every_reader_sees(keyed, [(1, "c")])
    assert [path.name for path in Path(keyed.path).parent.iterdir()] == ["table"]


def test_upsert_invalidates_the_tag_set_by_replace(keyed, rows):
    keyed.replace(rows((1, "a")), "inputs")
    keyed.upsert(rows((1, "b")), "batch")
    assert keyed.has_applied("batch") and not keyed.has_applied("inputs")


@pytest.mark.parametrize("step", ["rename", "create", "delete"])
@pytest.mark.parametrize("calls", [0, 1, 2])
def test_catalog_table_stays_consistent_when_upsert_is_interrupted(
    keyed, rows, monkeypatch, step, calls
):
    keyed.replace(rows((1, "a"), (2, "b")))
    original = getattr(Folder, step)
    call_counter = itertools.count()

    def interrupt_after_calls(*args):
        if next(call_counter) >= calls:
            raise InterruptedError
        original(*args)

    def upsert_with_suffix():
        keyed.upsert(
            keyed.read().where("k = 1").selectExpr("k", "v || 'x' AS v"), "batch"
        )

    with monkeypatch.context() as patch, contextlib.suppress(InterruptedError):
        patch.setattr(Folder, step, interrupt_after_calls)
        upsert_with_suffix()
    assert sorted(keyed.spark.table(keyed.name).collect()) in (
        [(1, "a"), (2, "b")],
        [(1, "ax"), (2, "b")],
    )
    if Path(keyed.path, "_SUCCESS").exists():
        assert_rows_equal(keyed.spark.read.parquet(keyed.path), keyed.read())
    upsert_with_suffix()
    assert_every_reader_sees(keyed, [(1, "ax"), (2, "b")])


def test_append_is_idempotent_per_batch_tag(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.append(rows((1, "a")), "batch0")
    table.append(rows((9, "z")), "batch0")
    table.append(rows((1, "a")), "batch1")
    assert_rows_equal(table.read(), [(1, "a"), (1, "a")])


def test_full_partitions_split_and_unaffected_ones_are_not_rewritten(
    spark, keyed, rows, monkeypatch
):
    monkeypatch.setattr(slabs, "SLAB_BYTES", 20_000)
    # Keys are unordered and skewed: a third of the rows share one key.
    source_df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 7, hash(id)) AS k", "md5(STRING(id)) AS v", "id"
    )
    for batch in range(3):
        keyed.upsert(source_df.where(f"pmod(k, 3) = {batch}"), batch)
    update_df = source_df.where("id = 1").selectExpr("k", "'new' AS v")
    assert keyed.read_near(update_df).count() < 600
    assert (
        keyed.read_near(rows((7,))).count()
        == keyed.read_within([range(7, 8)]).count()
        == 2000
    )

    files_before = set(keyed.read().inputFiles())
    affected_files = set(keyed.read_near(update_df).inputFiles())
    keyed.upsert(update_df, "one")
    assert (
        len(files_before) > 8
        and files_before - set(keyed.read().inputFiles()) == affected_files
    )
    assert_every_reader_sees(
        keyed, source_df.where("id <> 1").drop("id").union(update_df)
    )
    keyed.upsert(rows(), "clear", touched=source_df)
    assert_every_reader_sees(keyed, [])


def test_appended_files_are_compacted_above_max_files(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, place="k")
    for batch in range(MAX_FILES + 1):
        table.append(rows((batch, "a")), batch)
    assert_rows_equal(
        spark.read.parquet(table.path), [(batch, "a") for batch in range(MAX_FILES + 1)]
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_conflicting_catalog_name_is_rejected(spark, keyed):
    spark.sql(f"CREATE VIEW {keyed.name} AS SELECT 1 AS k")
    with pytest.raises(SourceError, match="no earlier publication"):
        check_name_conflicts(spark, [keyed.name])


def test_files_from_another_run_are_hidden_but_not_deleted(
    spark, keyed, rows, monkeypatch
):
    keyed.replace(rows((1, "a")))
    monkeypatch.setattr("anchorline.sources.table_folder._RUN", "another")
    keyed.replace(rows((2, "b")))
    parent = Path(keyed.path).parent
    assert len(list(parent.rglob("*.parquet"))) == 2
    assert_rows_equal(
        spark.read.option("recursiveFileLookup", "true").parquet(str(parent)),
        [(2, "b")],
    )


def test_replace_rejects_a_directory_with_unmanaged_files(keyed, rows):
    rows((1, "a")).write.parquet(keyed.path)
    with pytest.raises(FileExistsError):
        keyed.replace(rows((2, "b")))


def test_failed_write_leaves_table_unchanged_and_can_be_retried(keyed, rows):
    keyed.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        keyed.upsert(rows((1, "b")).selectExpr("k", "raise_error(v) AS v"), "batch")
    assert_rows_equal(keyed.read(), [(1, "a")])
    keyed.upsert(rows((1, "b")), "batch")
    assert_rows_equal(keyed.read(), [(1, "b")])


def test_invalidated_table_fails_to_read_but_stays_queryable_in_the_catalog(
    keyed, rows
):
    keyed.replace(rows((1, "a")), "inputs")
    keyed.invalidate()
    assert not keyed.has_applied("inputs")
    with pytest.raises(FileNotFoundError):
        keyed.read()
    assert_rows_equal(keyed.spark.table(keyed.name), [(1, "a")])
    assert_rows_equal(keyed.replace(rows((2, "b"))), keyed.read())


def test_materialize_writes_to_the_checkpoint_dir(spark, rows):
    assert all(
        get_checkpoint_dir(spark) in file
        for file in materialize(rows((1, "a")), "test").inputFiles()
    )


def create_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert (
        get_checkpoint_dir(create_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert Path(get_checkpoint_dir(create_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_session("yarn", None))
