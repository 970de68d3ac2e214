"""Tests that querying, registering, exporting and archiving a stored analysis work without corrupting it."""

import os
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql.functions import col, when

from curvematch import (
    AnalysisInputs,
    AnalysisStore,
    StatementError,
    TableError,
    analyse_tables,
    archive_idle_runs,
    export_analysis,
    relabel,
)
from curvematch.cli import main
from curvematch.files import Location
from curvematch.plans import exports
from curvematch.plans.analysis import NUMBERED_TABLES, STORED_SCHEMAS, run_analysis
from curvematch.sources import tables
from curvematch.sources.statements import require_read_only
from curvematch.streaming.labelling import labels_table
from tests.awkward import RUNS, START
from tests.support import assert_rows, collect_rows

ROW = "(1, 1, 0D, 0D, 0D, 'y1')"

WRITE_STATEMENTS = [
    f"INSERT INTO test_results VALUES {ROW}",
    f"/* SELECT */ insert overwrite test_results VALUES {ROW};",
    f"INSERT INTO IDENTIFIER('test_' || 'results') VALUES {ROW}",
    "WITH few AS (SELECT * FROM test_results LIMIT 1) INSERT OVERWRITE test_results SELECT * FROM few",
    "FROM test_results INSERT INTO test_results SELECT * INSERT INTO model SELECT *",
    "FROM model INSERT INTO IDENTIFIER('mod' || 'el') SELECT *",
    "INSERT OVERWRITE DIRECTORY '{output}/model' USING parquet SELECT 1",
    "INSERT OVERWRITE parquet.`{output}/model` SELECT 1",
    "DELETE FROM test_results WHERE id = 1",
    "UPDATE test_results SET y = 0",
    "MERGE INTO model m USING fit_runs r ON m.run_id = r.run_id WHEN MATCHED THEN DELETE",
    "TRUNCATE TABLE test_results",
    "DROP TABLE test_results",
    "ALTER TABLE test_results RENAME TO other",
    "CREATE TABLE other USING parquet LOCATION '{output}/model' AS SELECT 1",
    "EXECUTE IMMEDIATE 'DROP VIEW model'",
    "BEGIN DELETE FROM model; END",
    "SELECT * FROM model WHERE run_id IN (SELECT TRANSFORM(id) USING 'cat' AS (id) FROM test_results)",
    "WITH piped AS (SELECT TRANSFORM(id) USING 'cat' FROM test_results) SELECT * FROM piped",
    "EXPLAIN DELETE FROM model",
    "CACHE TABLE model",
    "SET spark.sql.ansi.enabled = false",
]

READ_STATEMENTS = [
    "SELECT 'DROP TABLE model' AS `insert` -- DELETE FROM model",
    "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT * FROM n;",
    "SELECT count(*) FROM IDENTIFIER('mod' || 'el') WHERE run_id IN (SELECT run_id FROM fit_runs)",
    "FROM model |> WHERE sse > 0 |> AGGREGATE count(*)",
    "TABLE run_activity",
    "VALUES (1)",
    "DESCRIBE QUERY SELECT * FROM load_log",
    "DESCRIBE IDENTIFIER('mod' || 'el')",
    "SHOW COLUMNS IN model",
    "SHOW VIEWS",
]


def create_analysis_store(spark, awkward_folder, path):
    analyse_tables(spark, awkward_folder, str(path))
    return AnalysisStore(spark, str(path))


@pytest.fixture(scope="module")
def shared(spark, awkward_folder, tmp_path_factory):
    """Return a module-scoped analysis store that tests must not modify."""
    return create_analysis_store(
        spark, awkward_folder, tmp_path_factory.mktemp("analysis")
    )


@pytest.fixture
def store(spark, awkward_folder, tmp_path):
    return create_analysis_store(spark, awkward_folder, tmp_path / "analysis")


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("statement", WRITE_STATEMENTS)
def test_sql_rejects_write_statements_without_modifying_files(shared, statement):
    before = snapshot_files(shared.output)
    with pytest.raises(StatementError, match="only statements that read"):
        shared.sql(statement.format(output=shared.output))
    assert snapshot_files(shared.output) == before


@pytest.mark.parametrize("statement", READ_STATEMENTS)
def test_sql_allows_read_statements(shared, statement):
    assert shared.sql(statement).first() is not None


@pytest.mark.parametrize("text", ["SELECT 1; DELETE FROM model", "SELEC 1", ""])
def test_multiple_invalid_or_empty_statements_raise_parse_error(spark, text):
    with pytest.raises(ParseException):
        require_read_only(spark, text)


@pytest.mark.parametrize(
    "function", ["reflect", "TRY_REFLECT", "java_method", "IDENTIFIER('ref' || 'lect')"]
)
def test_sql_blocks_java_reflection_without_affecting_caller_session(
    spark, shared, function
):
    format_query = (
        "SELECT {}('java.lang.System', '{}Property', 'curvematch.test', '{}')".format
    )
    with pytest.raises(AnalysisException, match="UNRESOLVED_ROUTINE|ROUTINE_NOT_FOUND"):
        shared.sql(format_query(function, "set", "changed")).collect()
    assert_rows(spark.sql(format_query(function, "get", "unchanged")), [("unchanged",)])


def test_parameter_binding_prevents_sql_injection(shared):
    # Synthetic injection payloads that try to close a string literal and start another statement.
    for payload in ["'; DROP TABLE model; --", "\\'); DELETE FROM model", ":run {run}"]:
        result_df = shared.sql(
            "SELECT :text, run_id FROM fit_runs WHERE run_id = :run",
            text=payload,
            run=2,
        )
        assert_rows(result_df, [(payload, 2)])
    assert_rows(
        shared.sql("SELECT count(*) FROM IDENTIFIER(:name)", name="fit_runs"),
        [(len(RUNS),)],
    )
    for statement in (
        "INSERT INTO IDENTIFIER(:name) TABLE model",
        "EXECUTE IMMEDIATE :name",
    ):
        with pytest.raises(StatementError):
            shared.sql(statement, name="model")


def test_cli_sql_binds_parameters_and_writes_full_result(spark, shared, tmp_path):
    command = [
        "sql",
        shared.output,
        "SELECT id, :note AS note FROM test_results WHERE id > :last",
    ]
    options = [
        "--param",
        "last=3",
        "--param",
        "note=a=b",
        "--to",
        str(tmp_path / "answer"),
    ]
    assert [main(command + options) for _ in range(2)] == [0, 1]
    expected = [(row_id, "a=b") for row_id in range(4, shared.report().n_points + 1)]
    assert_rows(collect_rows(pq.read_table(tmp_path / "answer")), expected)


def test_sql_joins_caller_dataframe_without_side_effects(spark, shared):
    run_ids_df = spark.range(2, 4).toDF("run_id").cache()
    df = shared.sql(
        "SELECT run_id FROM fit_runs JOIN wanted USING (run_id) WHERE run_id > :n",
        wanted=run_ids_df,
        n=2,
    )
    assert_rows(df, [(3,)])
    assert (
        run_ids_df.storageLevel.useMemory
        and spark.sql("SHOW VIEWS IN global_temp LIKE 'lent*|wanted'").isEmpty()
    )
    with pytest.raises(TableError, match="name of a stored table"):
        shared.sql("TABLE model", Model=run_ids_df.unpersist())


def test_previous_release_is_queryable_alongside_current_until_retired(
    shared, store, tmp_path
):
    n_matched = store.report().n_matched
    with pytest.raises(TableError, match="has no release"):
        store.earlier()
    relabel(store, 0.1)
    counts = [
        f"(SELECT count(delta_y) FROM {prefix}test_results) AS {prefix}n"
        for prefix in ("", "old_", "twin_")
    ]
    query = f"SELECT {', '.join(counts)}"
    options = [
        "--back",
        "old=1",
        "--beside",
        f"twin={shared.output}",
        "--to",
        str(tmp_path / "answer"),
    ]
    assert (
        main(["sql", store.output, query, *options]) == 0
        and store.report().n_matched < n_matched
    )
    assert collect_rows(pq.read_table(tmp_path / "answer")) == [
        (store.report().n_matched, n_matched, n_matched)
    ]
    with pytest.raises(StatementError):
        store.sql("INSERT INTO old_model TABLE model", old=store.earlier())
    store.retire()
    with pytest.raises(TableError, match="have been retired"):
        store.earlier()


def test_cli_watch_points_labels_each_point_exactly_once(
    spark, awkward_folder, shared, tmp_path
):
    landing, labels, checkpoint = (
        str(tmp_path / name) for name in ("landing", "labels", "progress")
    )
    AnalysisInputs.read(spark, awkward_folder).test_points.write.parquet(landing)
    assert [
        main(["watch-points", shared.output, landing, labels, checkpoint])
        for _ in range(2)
    ] == [0, 0]
    assert_rows(
        labels_table(spark, labels).read().drop("point_id"),
        shared.read("test_results").drop("id"),
    )


def test_views_registered_in_caller_session_are_read_only(spark, shared):
    session = spark.newSession()
    before = snapshot_files(shared.output)
    AnalysisStore(session, shared.output).register_views()
    for statement in WRITE_STATEMENTS[:2]:
        with pytest.raises(AnalysisException):
            session.sql(statement)
    assert snapshot_files(shared.output) == before


def test_report_uses_write_metrics_without_scanning_tables(spark, shared, monkeypatch):
    counts = [shared.read(name).count() for name in NUMBERED_TABLES]
    n_matched = shared.read("test_results").where("ideal_func_no IS NOT NULL").count()
    monkeypatch.delattr(tables.Table, "_scan")
    assert AnalysisStore(spark.newSession(), shared.output).report() == (
        *counts,
        n_matched,
        counts[-1] - n_matched,
    )


def test_catalog_tables_are_permanent_have_statistics_and_refresh_on_publish(
    spark, store
):
    session = spark.newSession()
    other_session = spark.newSession()
    AnalysisStore(session, store.output).register_tables("followed")
    table_types = {
        t.name: (t.isTemporary, t.tableType)
        for t in other_session.catalog.listTables("followed")
    }
    assert table_types == dict.fromkeys(NUMBERED_TABLES, (False, "EXTERNAL"))
    for name in NUMBERED_TABLES:
        assert other_session.table(f"followed.{name}").schema == STORED_SCHEMAS[name]
        assert_rows(session.table(f"followed.{name}"), store.read(name))

    training_files = session.table("followed.training_data").inputFiles()
    store.table("test_results").replace(store.read("test_results").where("id <= 7"))
    store.publish()
    assert (
        store.retire() == []
        and len(list(Path(store.output).glob("named/test_results/data/*"))) == 1
    )
    assert_rows(session.table("followed.test_results"), store.read("test_results"))
    assert session.table("followed.training_data").inputFiles() == training_files
    metadata = {
        row[0]: row[1]
        for row in session.sql("DESCRIBE EXTENDED followed.test_results").collect()
    }
    assert metadata["Statistics"].endswith(" 7 rows")
    assert (
        dict(session.sql("DESCRIBE EXTENDED followed.test_results id").collect())["max"]
        == "7"
    )

    before = snapshot_files(store.output)
    store.register_tables("followed")
    assert snapshot_files(store.output) == before
    session.sql(f"INSERT OVERWRITE followed.test_results VALUES {ROW}")
    assert store.read("test_results").count() == 7


def test_reregistering_restores_modified_tables_in_all_databases(spark, store):
    for database in ("first_team", "second_team"):
        store.register_tables(database)
    unmodified_files = spark.table("first_team.ideal_functions").inputFiles()
    spark.sql(f"INSERT OVERWRITE first_team.test_results VALUES {ROW}")
    spark.sql("INSERT INTO first_team.training_data (id) VALUES (-1)")
    store.register_tables("first_team")
    assert (
        store.retire() == []
        and spark.table("first_team.ideal_functions").inputFiles() == unmodified_files
    )
    for database in ("first_team", "second_team"):
        for name in NUMBERED_TABLES:
            assert_rows(spark.table(f"{database}.{name}"), store.read(name))


def test_register_tables_rejects_name_conflict_with_unrelated_table(spark, shared):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.test_results")
    with pytest.raises(TableError, match="already has a table"):
        shared.register_tables("taken")
    assert spark.table(
        "taken.test_results"
    ).count() == 3 and not spark.catalog.tableExists("taken.training_data")


def assert_exported(store, location):
    for name in store.exported:
        files = [str(path) for path in (location / name).glob("*.parquet")]
        assert_rows(collect_rows(pq.read_table(files)), store.read(name))


def test_reexport_replaces_changed_tables_and_preserves_other_files(
    spark, store, tmp_path
):
    location = tmp_path / "plain export"
    (location / "test_results").mkdir(parents=True)
    (location / "test_results" / "notes.txt").write_text("made up for the test")
    export_analysis(store, str(location))
    first_export = snapshot_files(location)
    relabel(store, factor=0.1)
    store_snapshot = snapshot_files(store.output)
    export_analysis(AnalysisStore(spark.newSession(), store.output), f"{location}/")
    assert_exported(store, location)
    second_export = snapshot_files(location)
    assert {
        path.parent.name for path in first_export.keys() ^ second_export.keys()
    } == {"test_results"}
    assert (
        location / "test_results" / "notes.txt" in second_export
        and snapshot_files(store.output) == store_snapshot
    )
    export_analysis(store, str(location))
    assert snapshot_files(location) == second_export and sorted(
        os.listdir(location)
    ) == sorted(store.exported)


def test_failed_export_preserves_previous_export(shared, store, tmp_path):
    location = tmp_path / "export"
    read = AnalysisStore.read
    rename_to = Location.rename_to
    export_analysis(shared, str(location))
    before = snapshot_files(location)

    def read_with_failure(analysis, name):
        return read(analysis, name).where(
            "assert_true(rand() < 0.9, 'on purpose') IS NULL"
        )

    def rename_except_last_table(file, target):
        return "/test_results/" not in target.qualified() and rename_to(file, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="on purpose"
    ):
        patch.setattr(AnalysisStore, "read", read_with_failure)
        export_analysis(store, str(location))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        TableError, match="cannot write"
    ):
        patch.setattr(Location, "rename_to", rename_except_last_table)
        export_analysis(store, str(location))
    assert snapshot_files(location) == before


def test_export_requires_caller_to_discard_files_from_another_process(
    shared, store, tmp_path, monkeypatch
):
    location = tmp_path / "export"
    export_analysis(shared, str(location))
    before = snapshot_files(location)
    monkeypatch.setattr(exports, "_own_files", set())
    export_analysis(shared, str(location))
    with pytest.raises(TableError, match="another process"):
        export_analysis(store, str(location))
    assert snapshot_files(location) == before
    with pytest.raises(TableError, match="still there"):
        export_analysis(store, str(location), discard=print)
    export_analysis(
        store, str(location), discard=lambda path: os.remove(urlparse(path).path)
    )
    assert_exported(store, location)


def test_retire_in_new_process_reports_undeleted_directories(
    store, monkeypatch, caplog
):
    stale_dirs = store.table("test_results").folders()
    monkeypatch.delitem(
        tables._own_writes_by_table, store.table("test_results").location
    )
    relabel(store, factor=1.0)
    assert (
        store.retire() == stale_dirs
        and Path(stale_dirs[0]).exists()
        and stale_dirs[0] in caplog.text
    )


def test_archive_uses_run_activity_from_published_analysis(
    spark, awkward_folder, store, tmp_path
):
    cutoff = START + timedelta(days=99)
    inputs = AnalysisInputs.read(spark, awkward_folder)
    received_at = when(col("run_id") == 2, cutoff).otherwise(col("received_at"))
    run_analysis(
        inputs._replace(
            test_points=inputs.test_points.withColumn("received_at", received_at)
        ),
        store,
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AnalysisStore, "retire", lambda _: 1 / 0)
        archive_idle_runs(spark, store.output, str(tmp_path / "archive"), cutoff)
    assert (
        archive_idle_runs(spark, store.output, str(tmp_path / "archive"), cutoff) == []
    )
    assert_rows(store.read("fit_runs").select("run_id"), [(2,)])
    assert (
        AnalysisStore(spark, str(tmp_path / "archive")).read("fit_runs").count()
        == len(RUNS) - 1
    )
    assert len(list(Path(store.output).glob("test_results/data/*"))) == 1


@pytest.mark.parametrize(
    "spelling", ["{}", "file://{}/", "{}/elsewhere/..", "{}/test_results"]
)
def test_archive_and_export_reject_destination_inside_source(spark, shared, spelling):
    before = snapshot_files(shared.output)
    location = spelling.format(shared.output)
    with pytest.raises(TableError, match="its own tables"):
        archive_idle_runs(spark, shared.output, location, START + timedelta(days=99))
    with pytest.raises(TableError, match="its own tables"):
        export_analysis(shared, location)
    assert snapshot_files(shared.output) == before
