"""Queries that validate, parse and analyse uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from curvematch.plans import submissions
from curvematch.queries.shared import create_scratch_session
from curvematch.runtime import create_scratch_folder
from curvematch.sources.tables import overwrite_table
from curvematch.sources.upload_files import read_uploads
from curvematch.sources.uploads import bad_lines, check_files, read_cells


def validate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's validation status, dimensions and missing columns."""
    return check_files(read_uploads(spark, folder)).drop(
        "submission_id", "received_at", "header"
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all valid files into typed values, resolving columns by name."""
    return read_cells(read_uploads(spark, folder))


def csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines that fail validation to a quarantine table and read them back."""
    return overwrite_table(
        bad_lines(read_uploads(spark, folder)),
        create_scratch_folder(spark, "quarantine"),
    )


def store_csv_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the series and catalogue files into typed tables and return a summary of each submission's stored data."""
    output_path = create_scratch_folder(spark, "inputs")
    submissions.store_csv_inputs(read_uploads(spark, folder), output_path)
    return submissions.describe_stored_inputs(spark, output_path)


def analysis_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis for each submission whose three files are valid and return the labelled points."""
    return submissions.analyse_submissions(
        spark, folder, create_scratch_folder(spark, "submissions")
    )


EXTRAPOLATED_POINTS_QUERY = """
SELECT test_results.*, x NOT BETWEEN x_from AND x_to AS is_extrapolated
FROM test_results
JOIN (SELECT submission_id, min(x) AS x_from, max(x) AS x_to FROM training_data GROUP BY submission_id)
USING (submission_id)"""


def named_submission_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse all submissions, register their tables in the catalog, and query the labelled points in a new session.

    The query also flags points that lie outside the x range of their submission's training data.
    """
    output_path = create_scratch_folder(spark, "submissions")
    submissions.analyse_submissions(spark, folder, output_path)
    session = create_scratch_session(spark)
    submissions.SubmissionStore(spark, output_path).register_tables(
        session.catalog.currentDatabase()
    )
    return session.sql(EXTRAPOLATED_POINTS_QUERY)
