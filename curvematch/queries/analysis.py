"""End-to-end analysis of the typed input tables, and SQL queries over the stored results."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField

from curvematch.functions.numeric import TOLERANCE_FACTOR
from curvematch.operators.corrections import (
    get_valid_corrections,
    apply_corrections,
    drop_withdrawn,
)
from curvematch.operators.ordering import with_row_ids
from curvematch.plans import archiving, exports
from curvematch.plans.analysis import (
    LOAD_TOTALS,
    NUMBERED_TABLES,
    STORED_SCHEMAS,
    AnalysisInputs,
    AnalysisStore,
    analyse_tables,
    run_analysis_stages,
    get_partition_column,
    relabel,
    run_analysis,
)
from curvematch.plans.loads import add_load
from curvematch.queries.maintenance import REFITTED_CTES
from curvematch.queries.shared import (
    FITTED_CTES,
    INPUT_CTES,
    LABELLED_CTES,
    nan_to_null_sql,
    fit_sql,
    labels_sql,
    samples_sql,
    create_scratch_session,
)
from curvematch.runtime import materialize, create_scratch_folder, union_all
from curvematch.schemas import CANDIDATE_COLUMNS, SERIES_COLUMNS, STRING, TRAINING_DATA
from curvematch.sources.inputs import read_input, read_inputs

IDLE_BEFORE = datetime(2025, 3, 24, tzinfo=UTC)
FIRST_LOAD_BEFORE = datetime(2025, 3, 14, tzinfo=UTC)
TIGHTER_TOLERANCE_FACTOR = 0.75
MARGINAL_FRACTION = 0.9


def analysis_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the inputs, model and labelled points, and return the points with IDs assigned in input order."""
    output = create_scratch_folder(spark, "analysis")
    analyse_tables(spark, folder, output)
    return AnalysisStore(spark, output).read("test_results")


ANALYSIS_FROM_TABLES_SQL = f"""
WITH {LABELLED_CTES}
SELECT row_number() OVER (ORDER BY point_id) AS id, run_id, x, y, delta_y, ideal_func_no FROM labelled"""


def resume_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an analysis after its first stage, resume it, and return per-run totals of the stored tables."""
    store = AnalysisStore(spark, create_scratch_folder(spark, "analysis"))
    job_id = "resumable"
    next(run_analysis_stages(AnalysisInputs.read(spark, folder), store, job_id))
    run_analysis(AnalysisInputs.read(spark, folder), store, job_id)
    return store.run_totals()


RESUME_ANALYSIS_SQL = f"""
WITH {LABELLED_CTES}
SELECT run_id, (SELECT count(*) FROM training_data t WHERE t.run_id = r.run_id) AS n_training_rows,
       (SELECT count(*) FROM winners w WHERE w.run_id = r.run_id) AS n_winners,
       count(point_id) AS n_points, count(delta_y) AS n_matched, sum(delta_y) AS sum_delta_y
FROM fit_runs r LEFT JOIN labelled USING (run_id) GROUP BY run_id"""


EXTRAPOLATION_QUERY = """
WITH trained AS (SELECT run_id, min(x) AS x_from, max(x) AS x_to FROM training_data GROUP BY run_id),
tabulated AS (SELECT catalogue_id, count(DISTINCT x) AS n_positions FROM ideal_functions GROUP BY catalogue_id),
matched AS (
    SELECT run_id, x_from, x_to, count(*) AS n_matched, count_if(x < x_from OR x > x_to) AS n_extrapolated
    FROM test_results JOIN trained USING (run_id)
    WHERE ideal_func_no IS NOT NULL
    GROUP BY run_id, x_from, x_to)
SELECT run_id, catalogue_id, n_positions, x_from, x_to, n_matched, n_extrapolated
FROM matched JOIN fit_runs USING (run_id) JOIN tabulated USING (catalogue_id)"""


def sql_query(
    spark: SparkSession,
    folder: str,
    query: str = EXTRAPOLATION_QUERY,
    **parameters: object,
) -> DataFrame:
    """Analyse a folder and run `query` against the stored tables.

    The default query counts each run's matches that fall outside the x range of its training data.
    """
    store = AnalysisStore(spark, create_scratch_folder(spark, "analysis"))
    run_analysis(AnalysisInputs.read(spark, folder), store)
    return store.sql(query, **parameters)


EXTRAPOLATED_MATCHES_SQL = f"""
WITH {LABELLED_CTES}
SELECT run_id, catalogue_id, n_positions, x_from, x_to, count(*) AS n_matched,
       count(*) FILTER (x NOT BETWEEN x_from AND x_to) AS n_extrapolated
FROM labelled JOIN (SELECT run_id, catalogue_id, min(x) AS x_from, max(x) AS x_to FROM samples GROUP BY ALL)
USING (run_id)
JOIN (SELECT catalogue_id, count(*) AS n_positions FROM grid GROUP BY ALL) USING (catalogue_id)
WHERE delta_y IS NOT NULL GROUP BY ALL"""


CURVE_STATISTICS_QUERY = f"""
WITH sheet_rows AS (
    SELECT catalogue_id, x, min_by(struct({", ".join(CANDIDATE_COLUMNS)}), id) AS cells FROM ideal_functions
    GROUP BY catalogue_id, x),
chosen_values AS (
    SELECT * FROM (
        SELECT * FROM (SELECT catalogue_id, x, cells.* FROM sheet_rows)
        UNPIVOT (y_ideal FOR ideal_func_no IN ({", ".join(CANDIDATE_COLUMNS)})))
    LEFT SEMI JOIN (SELECT DISTINCT catalogue_id, ideal_func_no FROM model) USING (catalogue_id, ideal_func_no))
SELECT catalogue_id, ideal_func_no, count(*) AS n_points, count(DISTINCT run_id) AS n_runs,
       avg(delta_y) AS mean_delta_y, max(delta_y) AS max_delta_y, count_if(y > y_ideal) AS n_above
FROM test_results JOIN fit_runs USING (run_id) JOIN chosen_values USING (catalogue_id, ideal_func_no, x)
GROUP BY catalogue_id, ideal_func_no"""


def sql_curve_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Query the matched point count and deviation statistics for each catalogue curve."""
    return sql_query(spark, folder, CURVE_STATISTICS_QUERY)


CURVE_STATISTICS_SQL = f"""
WITH {LABELLED_CTES}
SELECT catalogue_id, ideal_func_no, count(*) AS n_points, count(DISTINCT run_id) AS n_runs,
       avg(delta_y) AS mean_delta_y, max(delta_y) AS max_delta_y, count(*) FILTER (y > y_ideal) AS n_above
FROM labelled JOIN fit_runs USING (run_id) WHERE delta_y IS NOT NULL GROUP BY ALL"""


MARGINAL_MATCHES_QUERY = """
WITH tolerances AS (
    SELECT run_id, ideal_func_no, max(max_dev) * (SELECT factor FROM settings) AS tolerance
    FROM model GROUP BY run_id, ideal_func_no)
SELECT id, run_id, ideal_func_no, delta_y, tolerance
FROM test_results JOIN tolerances USING (run_id, ideal_func_no)
WHERE delta_y > :share * tolerance"""


def sql_marginal_matches(
    spark: SparkSession, folder: str, fraction: float = MARGINAL_FRACTION
) -> DataFrame:
    """Run a parameterized query for matches whose deviation exceeds `fraction` of their curve's maximum tolerance."""
    return sql_query(spark, folder, MARGINAL_MATCHES_QUERY, share=fraction)


MARGINAL_MATCHES_SQL = f"""
WITH {LABELLED_CTES}
SELECT id, run_id, ideal_func_no, delta_y, tolerance
FROM (SELECT *, row_number() OVER (ORDER BY point_id) AS id FROM labelled)
JOIN (SELECT run_id, ideal_func_no, max(max_dev) * sqrt(2) AS tolerance FROM winners GROUP BY ALL)
USING (run_id, ideal_func_no)
WHERE delta_y > {MARGINAL_FRACTION} * tolerance"""


LABEL_CHANGES_QUERY = """
SELECT now.run_id, old.ideal_func_no AS old_func_no, now.ideal_func_no AS new_func_no, count(*) AS n_points,
       min(id) AS first_id
FROM test_results now JOIN before_test_results old USING (id)
WHERE now.ideal_func_no IS DISTINCT FROM old.ideal_func_no
GROUP BY ALL"""


def sql_label_changes(
    spark: SparkSession, folder: str, factor: float = TIGHTER_TOLERANCE_FACTOR
) -> DataFrame:
    """Relabel a stored analysis and query both releases to count the changed points by old and new label."""
    store = AnalysisStore(spark, create_scratch_folder(spark, "analysis"))
    run_analysis(
        AnalysisInputs(*read_inputs(spark, folder, *AnalysisInputs._fields)), store
    )
    relabel(store, factor)
    return store.sql(LABEL_CHANGES_QUERY, before=store.earlier())


LABEL_CHANGES_SQL = f"""
WITH {LABELLED_CTES}, {labels_sql("tight_", "winners", factor=str(TIGHTER_TOLERANCE_FACTOR))}
SELECT a.run_id, a.ideal_func_no AS old_func_no, b.ideal_func_no AS new_func_no, count(*) AS n_points,
       min(id) AS first_id
FROM (SELECT *, row_number() OVER (ORDER BY point_id) AS id FROM labelled) a JOIN tight_labelled b USING (point_id)
WHERE a.ideal_func_no IS DISTINCT FROM b.ideal_func_no GROUP BY ALL"""


CURVE_USAGE_QUERY = """
WITH used AS (
    SELECT run_id, ideal_func_no, count(*) AS n_live, 0L AS n_archived FROM test_results GROUP BY ALL
    UNION ALL SELECT run_id, ideal_func_no, 0L, count(*) FROM archive_test_results GROUP BY ALL)
SELECT catalogue_id, ideal_func_no, count(*) AS n_runs, sum(n_live) AS n_live, sum(n_archived) AS n_archived
FROM used JOIN (TABLE fit_runs UNION ALL TABLE archive_fit_runs) USING (run_id)
WHERE ideal_func_no IS NOT NULL
GROUP BY ALL"""


def sql_across_archive(
    spark: SparkSession, folder: str, cutoff: datetime = IDLE_BEFORE
) -> DataFrame:
    """Archive idle runs, then count the live and archived points per catalogue curve in a single query."""
    live, archive = (
        AnalysisStore(spark, create_scratch_folder(spark, store_name))
        for store_name in ("live", "archive")
    )
    run_analysis(
        AnalysisInputs(*read_inputs(spark, folder, *AnalysisInputs._fields)), live
    )
    archiving.archive_idle_runs(spark, live.output, archive.output, cutoff)
    return live.sql(CURVE_USAGE_QUERY, archive=archive)


_ARCHIVE_STATUS_CTES = f"""
activity(run_id, active_at) AS (
    SELECT run_id, opened_at FROM fit_runs UNION ALL SELECT run_id, received_at FROM training_data
    UNION ALL SELECT run_id, received_at FROM test_points),
placed AS (
    SELECT run_id, catalogue_id, if(epoch(max(active_at)) < {IDLE_BEFORE.timestamp()}, 'archive', 'live') AS place
    FROM fit_runs JOIN activity USING (run_id) GROUP BY run_id, catalogue_id)"""

CURVE_USAGE_BY_ARCHIVE_STATUS_SQL = f"""
WITH {LABELLED_CTES}, {_ARCHIVE_STATUS_CTES}
SELECT catalogue_id, ideal_func_no, count(DISTINCT run_id) AS n_runs, count(*) FILTER (place = 'live') AS n_live,
       count(*) FILTER (place = 'archive') AS n_archived
FROM labelled JOIN placed USING (run_id) WHERE delta_y IS NOT NULL GROUP BY ALL"""


def publish_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite an analysis using the corrected training data, and profile its columns through the Spark catalog."""
    inputs = AnalysisInputs.read(spark, folder)
    store = AnalysisStore(spark, create_scratch_folder(spark, "analysis"))
    run_analysis(inputs, store)
    session = create_scratch_session(spark)
    AnalysisStore(session, store.output).register_tables()
    corrections = get_valid_corrections(
        read_input(spark, folder, "training_corrections")
    )
    corrected = materialize(
        drop_withdrawn(apply_corrections(inputs.training_data, corrections))
    )
    renumbered = with_row_ids(corrected, "correction_id", "row_id").withColumn(
        "row_id", col("id")
    )
    run_analysis(
        inputs._replace(
            training_data=materialize(renumbered.select(*TRAINING_DATA.names))
        ),
        store,
    )
    store.retire()
    return session.sql(" UNION ALL ".join(map(_column_listing_sql, NUMBERED_TABLES)))


def _column_listing_sql(table: str) -> str:
    stats_exprs = []
    for field in STORED_SCHEMAS[table]:
        numeric_expr = (
            "double(NULL)" if field.dataType == STRING else f"{field.name} + 0D"
        )
        stats_exprs.append(
            f"struct('{table}' AS table_name, '{field.name}' AS column_name, typeof(max({field.name})) AS data_type, "
            f"count(*) AS n_rows, count(*) - count({field.name}) AS n_null, "
            f"min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value)"
        )
    return f"SELECT inline(entries) FROM (SELECT array({', '.join(stats_exprs)}) AS entries FROM {table})"


def _column_stats_sql(table: str, field: StructField) -> str:
    value_expr = nan_to_null_sql(field.name)
    numeric_expr = (
        "NULL::DOUBLE" if field.dataType == STRING else f"{value_expr}::DOUBLE + 0"
    )
    return f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
       count(*) AS n_rows, count(*) - count({value_expr}) AS n_null, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
FROM (SELECT *, row_number() OVER () AS id FROM named_{table})"""


CATALOG_COLUMNS_SQL = f"""
WITH {INPUT_CTES}, {REFITTED_CTES}, {labels_sql("new_", "new_winners")},
named_training_data AS (FROM corrected), named_ideal_functions AS (FROM ideal_functions),
named_test_results AS MATERIALIZED (FROM new_labelled)
{" UNION ALL ".join(_column_stats_sql(name, field) for name in NUMBERED_TABLES for field in STORED_SCHEMAS[name])}"""


def archive_idle_runs(
    spark: SparkSession, folder: str, cutoff: datetime = IDLE_BEFORE
) -> DataFrame:
    """Persist an analysis, archive runs last active before `cutoff`, and summarize the live and archived tables."""
    inputs = AnalysisInputs.read(spark, folder)
    stores = {
        store_name: AnalysisStore(spark, create_scratch_folder(spark, store_name))
        for store_name in ("live", "archive")
    }
    run_analysis(inputs, stores["live"])
    archiving.archive_idle_runs(
        spark, stores["live"].output, stores["archive"].output, cutoff
    )
    tables = [
        (name, store.read(name).withColumn("place", lit(store_name)))
        for store_name, store in stores.items()
        for name in ("fit_runs", *NUMBERED_TABLES)
    ]
    return _aggregate_by_owner(tables, ["place"])


ROWS_BY_ARCHIVE_STATUS_SQL = f"""
WITH {_ARCHIVE_STATUS_CTES},
of_runs(table_name, run_id, id) AS (
    SELECT 'fit_runs', run_id, NULL FROM fit_runs
    UNION ALL SELECT 'training_data', run_id, row_number() OVER (ORDER BY row_id) FROM training_data
    UNION ALL SELECT 'test_results', run_id, row_number() OVER (ORDER BY point_id) FROM test_points),
stored(place, table_name, owner_id, id) AS (
    SELECT place, table_name, run_id, id FROM of_runs LEFT JOIN placed USING (run_id)
    UNION ALL SELECT place, 'ideal_functions', catalogue_id, id
    FROM (SELECT catalogue_id, row_number() OVER (ORDER BY row_id) AS id FROM ideal_functions)
    LEFT JOIN (SELECT DISTINCT catalogue_id, place FROM placed) USING (catalogue_id))
SELECT coalesce(place, 'live') AS place, table_name, owner_id, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM stored GROUP BY ALL"""


def export_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Export an analysis with tolerance factor 1, overwrite it using the default factor, and summarize the export."""
    store = AnalysisStore(spark, create_scratch_folder(spark, "analysis"))
    location = create_scratch_folder(spark, "export")
    run_analysis(AnalysisInputs.read(spark, folder), store, factor=1.0)
    exports.export_analysis(store, location)
    relabel(store, TOLERANCE_FACTOR)
    exports.export_analysis(AnalysisStore(spark.newSession(), store.output), location)
    tables = []
    for name in store.exported:
        df = spark.read.parquet(f"{location}/{name}")
        tables.append(
            (
                name,
                df.selectExpr(
                    "*",
                    f"{' + '.join(f'int({c} IS NULL)' for c in df.columns)} AS nulls",
                ),
            )
        )
    match_count_expr = (
        "if(table_name = 'test_results', count(ideal_func_no), NULL) AS n_matched"
    )
    return _aggregate_by_owner(tables, [], "sum(nulls) AS n_null", match_count_expr)


def _aggregate_by_owner(
    tables: Iterable[tuple[str, DataFrame]], keys: list[str], *extra_agg_exprs: str
) -> DataFrame:
    combined_df = union_all(
        df.withColumns(
            {"table_name": lit(name), "owner_id": col(get_partition_column(name))}
        )
        for name, df in tables
    )
    agg_exprs = (
        "count(*) AS n_rows",
        "min(id) AS min_id",
        "max(id) AS max_id",
        *extra_agg_exprs,
    )
    return combined_df.groupBy(*keys, "table_name", "owner_id").agg(
        *map(expr, agg_exprs)
    )


def _null_count_sql(*columns: str) -> str:
    return " + ".join(f"({nan_to_null_sql(column)} IS NULL)::INT" for column in columns)


EXPORTED_ROWS_SQL = f"""
WITH {LABELLED_CTES},
exported(table_name, owner_id, id, n_null, is_matched) AS (
    SELECT 'fit_runs', run_id, NULL, {_null_count_sql("run_id", "catalogue_id", "opened_at")}, NULL FROM fit_runs
    UNION ALL SELECT 'training_data', run_id, row_number() OVER (ORDER BY row_id),
                     {_null_count_sql("run_id", "x", *SERIES_COLUMNS)}, NULL FROM training_data
    UNION ALL SELECT 'ideal_functions', catalogue_id, row_number() OVER (ORDER BY row_id),
                     {_null_count_sql("catalogue_id", "x", *CANDIDATE_COLUMNS)}, NULL FROM ideal_functions
    UNION ALL SELECT 'test_results', run_id, row_number() OVER (ORDER BY point_id),
                     {_null_count_sql("run_id", "x", "y", "delta_y", "ideal_func_no")}, delta_y IS NOT NULL FROM labelled)
SELECT table_name, owner_id, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id, sum(n_null)::BIGINT AS n_null,
       sum(is_matched::INT)::BIGINT AS n_matched
FROM exported GROUP BY ALL"""


def update_analysis(
    spark: SparkSession, folder: str, cutoff: datetime = FIRST_LOAD_BEFORE
) -> DataFrame:
    """Build an analysis from three incremental loads and return the logged cumulative totals for each load's runs.

    Load 1 adds the data received before `cutoff`, load 2 the remaining points, and load 3 the remaining training rows.
    """
    inputs = AnalysisInputs(*read_inputs(spark, folder, *AnalysisInputs._fields))
    store = AnalysisStore(spark, create_scratch_folder(spark, "analysis"))
    before_cutoff = col("received_at") < cutoff
    for load_no, (training_filter, points_filter) in enumerate(
        [
            (before_cutoff, before_cutoff),
            (lit(False), ~before_cutoff),
            (~before_cutoff, lit(False)),
        ],
        1,
    ):
        batch = {
            "training_data": inputs.training_data.where(training_filter),
            "test_points": inputs.test_points.where(points_filter),
        }
        add_load(inputs._replace(**batch), store, load_no)
    return store.read("load_log").select("load_no", "run_id", *LOAD_TOTALS)


def _load_totals_sql(
    load_no: int,
    batch: str,
    training: str,
    winners: str,
    labelled: str,
    previous_labels: str,
) -> str:
    """Build SQL that recomputes each total from all rows loaded so far; `previous_labels` covers the earlier loads."""
    run_filter = "WHERE t.run_id IS NOT DISTINCT FROM r.run_id"
    return f"""
SELECT {load_no} AS load_no, run_id, (SELECT count(*) FROM {training} t {run_filter}) AS n_training_rows,
       (SELECT count(*) FROM {winners} t {run_filter}) AS n_winners,
       (SELECT count(*) FROM {labelled} t {run_filter}) AS n_points,
       (SELECT count(delta_y) FROM {labelled} t {run_filter}) AS n_matched,
       (SELECT count(*) FROM {labelled} t JOIN {previous_labels} b USING (point_id)
        {run_filter} AND t.ideal_func_no IS DISTINCT FROM b.ideal_func_no) AS n_relabelled
FROM (SELECT DISTINCT run_id FROM {batch}) r"""


_FIRST_LOAD_PREDICATE = f"epoch(received_at) < {FIRST_LOAD_BEFORE.timestamp()}"

LOAD_LOG_SQL = f"""
WITH {INPUT_CTES},
early_rows AS (FROM training_data WHERE {_FIRST_LOAD_PREDICATE}), late_rows AS (FROM training_data WHERE NOT {_FIRST_LOAD_PREDICATE}),
late_points AS (FROM points WHERE NOT {_FIRST_LOAD_PREDICATE}),
{samples_sql("early_samples", "early_rows")}, {fit_sql("early_", "early_samples")},
{labels_sql("early_", "early_winners")}, {fit_sql("", "samples")}, {labels_sql("", "winners")},
first_labelled AS (FROM early_labelled WHERE {_FIRST_LOAD_PREDICATE}),
first_arrivals AS (SELECT run_id FROM early_rows UNION SELECT run_id FROM first_labelled)
{_load_totals_sql(1, "first_arrivals", "early_rows", "early_winners", "first_labelled", "first_labelled")}
UNION ALL {_load_totals_sql(2, "late_points", "early_rows", "early_winners", "early_labelled", "first_labelled")}
UNION ALL {_load_totals_sql(3, "late_rows", "training_data", "winners", "labelled", "early_labelled")}"""


def relabel_analysis(
    spark: SparkSession, folder: str, cutoff: datetime = FIRST_LOAD_BEFORE
) -> DataFrame:
    """Tighten the tolerance of a stored analysis, load the points received from `cutoff` on, and return all labels.

    The incremental load inherits the stored tolerance factor, so existing and new points are labelled consistently.
    """
    inputs = AnalysisInputs(*read_inputs(spark, folder, *AnalysisInputs._fields))
    store = AnalysisStore(spark, create_scratch_folder(spark, "analysis"))
    before_cutoff = col("received_at") < cutoff
    run_analysis(
        inputs._replace(test_points=inputs.test_points.where(before_cutoff)), store
    )
    relabel(store, TIGHTER_TOLERANCE_FACTOR)
    batch = {
        "training_data": inputs.training_data.where("false"),
        "test_points": inputs.test_points.where(~before_cutoff),
    }
    add_load(inputs._replace(**batch), store, 1)
    return store.read("test_results")


TIGHTER_LABELS_SQL = f"""
WITH {FITTED_CTES}, {labels_sql("", "winners", factor=str(TIGHTER_TOLERANCE_FACTOR))}
SELECT row_number() OVER (ORDER BY NOT {_FIRST_LOAD_PREDICATE}, point_id) AS id, run_id, x, y, delta_y, ideal_func_no
FROM labelled"""
