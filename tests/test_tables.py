"""Tests for table storage and atomic writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from curvematch import TableError
from curvematch.schemas import BIGINT, DOUBLE, schema
from curvematch.sources import tables
from curvematch.sources.tables import (
    IDS_PER_STRIPE,
    TransactionId,
    Table,
    partition_by_id,
)
from tests.frames import make_df
from tests.support import assert_rows, count_action_tasks

SCHEMA = schema(id=BIGINT, y=DOUBLE)
LARGE_ID = 3 * IDS_PER_STRIPE


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "not" / "yet" / "there"), SCHEMA, partition_by_id("id")
    )
    table.replace(make_df(spark, [(1, 1), (2, 2), (LARGE_ID, 3), (None, 4)], SCHEMA))
    return table


def test_create_makes_empty_table_with_schema(spark, tmp_path):
    with pytest.raises(TableError, match="no table"):
        Table(spark, str(tmp_path)).read()
    Table(spark, str(tmp_path), SCHEMA).create()
    stored_df = Table(spark, str(tmp_path)).read()
    assert stored_df.schema == SCHEMA and stored_df.isEmpty()


def test_create_preserves_existing_rows(table):
    assert table.create().read().count() == 4


def test_replace_resolves_columns_by_name_and_preserves_types_and_snapshots(
    spark, table
):
    snapshot_df = table.read()
    table.replace(make_df(spark, [(7, 8)], "y int, id int"))
    assert table.read().schema == SCHEMA
    assert_rows(table.read(), [(8, 7.0)])
    assert snapshot_df.count() == 4


def test_replace_rejects_unknown_column(spark, table):
    with pytest.raises(TableError, match="no columns named note"):
        table.replace(make_df(spark, [(1, "a")], "id int, note string"))
    assert table.read().count() == 4


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('broken on purpose'), 0D) AS y"
    )
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["id"])):
        with pytest.raises(PySparkException, match="broken on purpose"):
            write(failing_df)
    assert_rows(table.read(), [(1, 1), (2, 2), (LARGE_ID, 3), (None, 4)])


def test_upsert_updates_inserts_deletes_and_rewrites_only_affected_partitions(
    spark, table
):
    folders_before = set(table.folders())
    table.upsert(
        make_df(spark, [(1, 9), (3, 9)], SCHEMA), ["id"], scope=spark.range(1, 4)
    )
    assert_rows(table.read(), [(1, 9), (3, 9), (LARGE_ID, 3), (None, 4)])
    assert len(folders_before & set(table.folders())) == 1
    table.upsert(
        make_df(spark, [], SCHEMA), ["id"], scope=spark.range(LARGE_ID, LARGE_ID + 1)
    )
    assert_rows(table.read(), [(1, 9), (3, 9), (None, 4)])


def test_append_with_transaction_id_is_idempotent(spark, table):
    for batch_id in (0, 0, 1, 1, 0):
        table.append(
            make_df(spark, [(5, batch_id)], SCHEMA), TransactionId("feed", batch_id)
        )
    assert_rows(table.read().where("id = 5"), [(5, 0), (5, 1)])


def test_merge_fails_on_concurrent_write(spark, table):
    def write_during_merge(stored_df):
        table.replace(make_df(spark, [(9, 9)], SCHEMA))
        return stored_df

    with pytest.raises(TableError, match="another writer"):
        table.merge(spark.range(2), write_during_merge)
    assert_rows(table.read(), [(9, 9)])


def test_upsert_matches_null_keys(spark, table):
    table.upsert(make_df(spark, [(None, 9)], SCHEMA), ["id"])
    assert_rows(table.read().where("id IS NULL"), [(None, 9)])


def test_unrelated_files_in_commit_log_are_ignored(spark, table):
    for name in ("notes.txt", "0000000099.json.bak", "2.json"):
        Path(table.location, "commits", name).write_text("not a commit")
    table.append(make_df(spark, [(5, 5)], SCHEMA))
    assert table.version() == 2 and table.read().count() == 5


def test_partition_count_is_persisted(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA, partition_by_id("id", n_partitions=2)).replace(
        make_df(spark, [(1, 1), (LARGE_ID, 3)], SCHEMA)
    )
    assert_rows(
        Table(spark, str(tmp_path), layout=partition_by_id("id")).read_near(
            spark.range(LARGE_ID, LARGE_ID + 1)
        ),
        [(LARGE_ID, 3)],
    )


def test_retire_deletes_only_superseded_folders_written_by_this_process(
    spark, table, caplog
):
    folders_before = set(table.folders())
    other_process_folder = Path(table.location, "data", "of-another-process")
    other_process_folder.mkdir()
    table.upsert(make_df(spark, [(LARGE_ID, 9)], SCHEMA), ["id"])
    assert (
        table.retire() == [str(other_process_folder)]
        and str(other_process_folder) in caplog.text
    )
    assert (
        {folder for folder in folders_before if Path(folder).exists()}
        == folders_before & set(table.folders())
        != folders_before
    )
    assert other_process_folder.exists() and table.read().count() == 4


@pytest.mark.parametrize("layout", [None, "id"])
def test_counts_are_observed_on_write_and_require_scan_only_after_merge(
    spark, tmp_path, layout
):
    count_exprs = [expr("count(*) AS n_rows"), expr("count(y) AS n_values")]
    table = Table(
        spark, str(tmp_path), SCHEMA, layout and partition_by_id(layout), count_exprs
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(Table, "read")
        table.replace(spark.range(9).repartition(2).where("id < 0"))
        assert table.counts() == {"n_rows": 0, "n_values": 0}
        table.replace(make_df(spark, [(1, 1), (LARGE_ID, None)], SCHEMA))
        table.append(make_df(spark, [(2, 2)], SCHEMA))
        table.append(make_df(spark, [], SCHEMA))
        assert Table(spark, str(tmp_path)).counts() == {"n_rows": 3, "n_values": 2}
    table.upsert(make_df(spark, [(LARGE_ID, 5)], SCHEMA), ["id"])
    assert table.counts() == {"n_rows": 3, "n_values": 3}


def test_restore_reverts_to_earlier_version(spark, table):
    table.replace(make_df(spark, [(9, 9)], SCHEMA))
    table.restore(1)
    assert table.read().count() == 4
    table.restore(0)
    assert table.read().isEmpty()


def test_upsert_looks_up_only_keys_in_existing_partitions(spark, table, monkeypatch):
    captured_dfs = []
    original_conform = tables._conform
    monkeypatch.setattr(
        tables,
        "_conform",
        lambda df, columns: captured_dfs.append(df) or original_conform(df, columns),
    )
    new_rows = [(9 * LARGE_ID + offset, 0) for offset in range(5)]
    table.upsert(make_df(spark, [(1, 9), (None, 9), *new_rows], SCHEMA), ["id"])
    assert_rows(captured_dfs[0].select("id"), [(1,), (None,)])
    assert_rows(table.read(), [(1, 9), (2, 2), (LARGE_ID, 3), (None, 9), *new_rows])


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table):
    assert {Path(file).suffixes[-2] for file in table.read().inputFiles()} == {".zstd"}
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    Table(session, table.location).replace(session.range(3))
    assert {Path(file).suffixes[-2] for file in table.read().inputFiles()} == {
        ".snappy"
    }


def test_write_skips_repartition_when_gather_is_disabled(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), SCHEMA, partition_by_id("id")._replace(gather=False)
    )
    table.replace(spark.range(0, 6, numPartitions=3))
    assert len(table.folders()) == 1 and len(table.read().inputFiles()) == 3
    table.upsert(make_df(spark, [(5, 9)], SCHEMA), ["id"])
    assert_rows(table.read(), [*((row_id, None) for row_id in range(5)), (5, 9)])


def test_opening_table_does_not_launch_one_task_per_partition(spark, table):
    table.replace(spark.range(0, 70 * IDS_PER_STRIPE, IDS_PER_STRIPE))
    assert len(table.folders()) == table.read().count() == 70
    assert (
        count_action_tasks(spark, table.read) <= spark.sparkContext.defaultParallelism
    )
