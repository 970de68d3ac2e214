"""Command-line interface to run an analysis, label points with its model, and query the stored results."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from curvematch.errors import (
    ConfigurationError,
    DataLoadError,
    StatementError,
    TableError,
)
from curvematch.functions.numeric import TOLERANCE_FACTOR
from curvematch.operators.assignment import assign_points
from curvematch.operators.reports import label_counts
from curvematch.plans.analysis import (
    AnalysisInputs,
    AnalysisStore,
    analyse_tables,
    relabel,
)
from curvematch.plans.archiving import archive_idle_runs
from curvematch.plans.csv_analysis import analyse_csv_folders, analyse_files
from curvematch.plans.exports import export_analysis
from curvematch.plans.loads import add_load
from curvematch.plans.publishing import PAGES_TABLE, read_run_report, publish_analysis
from curvematch.plans.submissions import SubmissionStore, analyse_submissions
from curvematch.runtime import build_session
from curvematch.schemas import TEST_POINTS
from curvematch.sources.catalog import CatalogTableSet
from curvematch.sources.inputs import read_input, read_inputs
from curvematch.sources.releases import TableSet
from curvematch.sources.tables import overwrite_table
from curvematch.streaming.batches import StreamConfig, read_parquet_stream
from curvematch.streaming.labelling import assign_stream, labels_table
from curvematch.streaming.submissions import SubmissionTables, stream_upload_folder

_OUTPUT_HELP = "where the analysis keeps its tables"
_FACTOR_HELP = (
    "a point may lie this many times a series' largest deviation from its curve"
)

# Parsed values of a repeatable name=value option.
_KeyValuePairs = list[tuple[str, Any]]


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except (
        DataLoadError,
        TableError,
        StatementError,
        ConfigurationError,
        AnalysisException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _analyse_files(
    spark: SparkSession, train: str, ideal: str, test: str, output: str
) -> None:
    """Analyse three CSV files: series, candidates and points."""
    _print_metrics(analyse_files(spark, train, ideal, test, output)._asdict())


def _analyse_tables(
    spark: SparkSession, folder: str, output: str, job_id: str | None, factor: float
) -> None:
    """Analyse all runs in a folder of Parquet tables."""
    _print_metrics(analyse_tables(spark, folder, output, job_id, factor)._asdict())


def _analyse_folders(
    spark: SparkSession, folder: str, train: str, ideal: str, test: str, output: str
) -> None:
    """Analyse multiple runs from three folders of CSV files."""
    labelled_df = analyse_csv_folders(
        read_input(spark, folder, "fit_runs"), train, ideal, test, output
    )
    _print_metrics(labelled_df.agg(*label_counts()).first().asDict())


def _analyse_uploads(spark: SparkSession, source: str, output: str) -> None:
    """Analyse every submission in the uploaded CSV files."""
    analyse_submissions(spark, source, output)
    _print_metrics(SubmissionStore(spark, output).counts("test_results"))


def _load_batch(spark: SparkSession, output: str, folder: str, number: int) -> None:
    """Load a batch of training rows and points into a stored analysis, creating the analysis if needed."""
    analysis = AnalysisStore(spark, output)
    add_load(
        AnalysisInputs(*read_inputs(spark, folder, *AnalysisInputs._fields)),
        analysis,
        number,
    )
    _print_metrics(analysis.report()._asdict())


def _relabel(spark: SparkSession, output: str, factor: float) -> None:
    """Label the points of a stored analysis again with another tolerance factor, which it then keeps."""
    analysis = AnalysisStore(spark, output)
    relabel(analysis, factor)
    _print_metrics(analysis.report()._asdict())


def _export_tables(spark: SparkSession, output: str, location: str) -> None:
    """Export the tables of a stored analysis as plain Parquet folders."""
    export_analysis(_open_analysis(spark, output), location)


def _register_tables(spark: SparkSession, output: str, database: str) -> None:
    """Register the tables of a stored analysis in the configured Spark catalog."""
    tables = _open_analysis(spark, output)
    if not isinstance(tables, CatalogTableSet):
        raise TableError(
            f"the tables at {output} change with every batch of a stream; export them instead"
        )
    tables.register_tables(database)


def _archive_idle_runs(
    spark: SparkSession, output: str, archive: str, cutoff: datetime
) -> None:
    """Archive idle runs and list the superseded folders that are then safe to delete."""
    for folder in archive_idle_runs(
        spark, output, archive, cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
    ):
        print(folder)


def _list_superseded_folders(spark: SparkSession, output: str) -> None:
    """List superseded folders, which are safe to delete while no job is writing to the analysis."""
    for folder in _open_analysis(spark, output).retire():
        print(folder)


def _label_points(spark: SparkSession, output: str, folder: str, labels: str) -> None:
    """Label new points with the model of a stored analysis."""
    labelled_df = assign_points(
        read_input(spark, folder, "test_points"), AnalysisStore(spark, output).model()
    )
    _print_metrics(
        overwrite_table(labelled_df, labels).agg(*label_counts()).first().asDict()
    )


def _stream_points(
    spark: SparkSession,
    output: str,
    landing: str,
    labels: str,
    checkpoint: str,
    every: str,
) -> None:
    """Label each point in a Parquet file stream exactly once, using the model of a stored analysis."""
    points_df = read_parquet_stream(spark, landing, TEST_POINTS)
    model = AnalysisStore(spark, output).model()
    assign_stream(
        points_df, model, labels_table(spark, labels), StreamConfig(checkpoint, every)
    ).awaitTermination()


def _stream_uploads(
    spark: SparkSession, folder: str, output: str, checkpoint: str, every: str
) -> None:
    """Watch a folder of CSV files and analyse each submission when all its files have arrived or one is replaced."""
    stream_upload_folder(
        folder, SubmissionTables(spark, output), StreamConfig(checkpoint, every)
    ).awaitTermination()


def _run_sql(
    spark: SparkSession,
    output: str,
    query: str,
    param: _KeyValuePairs,
    beside: _KeyValuePairs,
    back: _KeyValuePairs,
    rows: int,
    to: str,
) -> None:
    """Run a SQL query against a stored analysis."""
    tables = _open_analysis(spark, output)
    other_analyses = {
        name: _open_analysis(spark, location) for name, location in beside
    }
    result_df = tables.sql(
        query,
        **dict(param) | other_analyses | {name: tables.earlier(n) for name, n in back},
    )
    if to:
        result_df.write.parquet(to)
    else:
        result_df.show(rows, truncate=False)


def _publish_reports(spark: SparkSession, output: str) -> None:
    """Write the reports and result pages of a stored analysis."""
    publish_analysis(AnalysisStore(spark, output))


def _print_result_page(spark: SparkSession, output: str, run_id: int) -> None:
    """Print one run's published result page as HTML."""
    page = read_run_report(spark, f"{output}/reports", PAGES_TABLE, run_id).first()
    if page is None:
        raise TableError(f"no page has been published for run {run_id}")
    print(page["html"])


def _open_analysis(spark: SparkSession, output: str) -> TableSet:
    """Open the analysis at `output`, detecting whether it stores runs, submissions or streamed submissions."""
    for store_cls in (AnalysisStore, SubmissionStore, SubmissionTables):
        if not (tables := store_cls(spark, output)).is_foreign():
            return tables
    raise TableError(f"{output} holds an unknown kind of analysis")


def _parse_key_value(
    read: Callable[[str], object], assignment: str
) -> tuple[str, object]:
    name, value = assignment.split("=", 1)
    return name, read(value)


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _print_metrics(metrics: dict[str, int]) -> None:
    for name, value in metrics.items():
        print(f"{name}: {value}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curvematch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, command: Callable[..., None], **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        return subparser

    csv_args = {
        "train": "series: x, y1..y4",
        "ideal": "candidates: x, y1..y50",
        "test": "points: x, y",
    }
    add("analyse-files", _analyse_files, **csv_args, output=_OUTPUT_HELP)
    tables_cmd = add(
        "analyse-tables",
        _analyse_tables,
        folder="holds the input tables",
        output=_OUTPUT_HELP,
    )
    tables_cmd.add_argument(
        "--job-id", help="give the same id again to resume an interrupted analysis"
    )
    tables_cmd.add_argument(
        "--factor", type=float, default=TOLERANCE_FACTOR, help=_FACTOR_HELP
    )
    add(
        "analyse-folders",
        _analyse_folders,
        folder="holds fit_runs",
        **csv_args,
        output="table of labelled points",
    )
    add(
        "analyse-uploads",
        _analyse_uploads,
        source="holds csv_uploads, or <id>/<kind>.csv files",
        output=_OUTPUT_HELP,
    )
    load_cmd = add(
        "load", _load_batch, output=_OUTPUT_HELP, folder="holds the load's input tables"
    )
    load_cmd.add_argument(
        "number", type=int, help="a load whose number is known changes nothing"
    )
    add("relabel", _relabel, output=_OUTPUT_HELP).add_argument(
        "factor", type=float, help=_FACTOR_HELP
    )
    add(
        "export",
        _export_tables,
        output=_OUTPUT_HELP,
        location="gets one folder per table",
    )
    add(
        "register",
        _register_tables,
        output=_OUTPUT_HELP,
        database="is created if it is absent",
    )
    archive_cmd = add(
        "archive",
        _archive_idle_runs,
        output=_OUTPUT_HELP,
        archive="where the archive keeps its tables",
    )
    archive_cmd.add_argument(
        "cutoff", type=datetime.fromisoformat, help="an ISO time, by default in UTC"
    )
    add("replaced", _list_superseded_folders, output=_OUTPUT_HELP)
    add(
        "label",
        _label_points,
        output=_OUTPUT_HELP,
        folder="holds test_points",
        labels="table of labelled points",
    )
    for watch_cmd in (
        add(
            "watch-points",
            _stream_points,
            output=_OUTPUT_HELP,
            landing="gets the points",
            labels="gets the labels",
        ),
        add(
            "watch-uploads",
            _stream_uploads,
            folder="gets <id>/<kind>.csv files",
            output=_OUTPUT_HELP,
        ),
    ):
        watch_cmd.add_argument(
            "checkpoint",
            help="give the same one again to go on where the stream stopped",
        )
        watch_cmd.add_argument(
            "--every",
            help="an interval such as '1 minute'; without one it stops when it is done",
        )
    sql_cmd = add("sql", _run_sql, output=_OUTPUT_HELP, query="the SQL text")
    for option, parse, help_text in (
        ("--param", _parse_json_or_text, "name=value for the marker :name"),
        (
            "--beside",
            str,
            "name=location of another analysis, whose tables go by name_<table>",
        ),
        (
            "--back",
            int,
            "name=n for the tables as they were n releases ago, which go by name_<table>",
        ),
    ):
        sql_cmd.add_argument(
            option,
            type=partial(_parse_key_value, parse),
            action="append",
            default=[],
            help=help_text,
        )
    sql_cmd.add_argument("--rows", type=int, default=20, help="to show")
    sql_cmd.add_argument(
        "--to",
        default="",
        help="a new folder that gets the whole answer as Parquet instead",
    )
    add("publish", _publish_reports, output=_OUTPUT_HELP)
    add("page", _print_result_page, output=_OUTPUT_HELP).add_argument(
        "--run-id", type=int, default=1
    )
    return parser
