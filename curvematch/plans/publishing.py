"""Write the report tables for each run's result page, partitioned for efficient single-run lookups."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from curvematch.operators import reports
from curvematch.operators.model import Model
from curvematch.operators.pages import result_pages
from curvematch.operators.selection import FitInputs
from curvematch.plans.analysis import AnalysisStore
from curvematch.runtime import run_concurrently, union_all
from curvematch.schemas import BIGINT, DOUBLE, STRING, double_fields, schema
from curvematch.sources.tables import PartitionLayout, Table

_SERIES_KEY_TYPES = {"run_id": BIGINT, "series_name": STRING}
REPORT_SCHEMAS = {
    "fit_report": schema(
        **_SERIES_KEY_TYPES,
        ideal_func_no=STRING,
        **double_fields("sse", "max_dev"),
        title=STRING,
        sse_text=STRING,
        max_dev_text=STRING,
    ),
    "fit_overlay": schema(
        **_SERIES_KEY_TYPES,
        x=DOUBLE,
        row_id=BIGINT,
        ideal_func_no=STRING,
        **double_fields("y_series", "y_candidate"),
    ),
    "run_summary": schema(
        **_SERIES_KEY_TYPES,
        ideal_func_no=STRING,
        n_points=BIGINT,
        n_matched=BIGINT,
        n_unmatched=BIGINT,
    ),
    "assignment_layers": schema(
        layer=STRING,
        run_id=BIGINT,
        ideal_func_no=STRING,
        point_id=BIGINT,
        **double_fields("x", "y", "delta_y"),
    ),
}
PAGES_TABLE = "result_pages"

# The partition count grows with the number of runs, capped where directory listing would cost more than it saves.
RUNS_PER_PARTITION = 64
MAX_PARTITIONS = 65_536


class ReportPublisher:
    """Overwrites a model's reports under `output`. Fit reports can be published before the labels are ready."""

    def __init__(self, model: Model, output: str):
        self._model = model
        self._output = output
        self._layout = _build_run_layout(model.runs().count())

    def publish_fit(self, inputs: FitInputs) -> None:
        run_concurrently(
            inputs.runs.sparkSession,
            lambda: self.publish(
                "fit_overlay", reports.fit_overlay(inputs, self._model)
            ),
            lambda: self.publish("fit_report", reports.fit_report(self._model)),
        )

    def publish_labels(self, labelled: DataFrame) -> None:
        """Publish the assignment layers, then build the summary from the written table to avoid recomputing labels."""
        layers_table = self.publish(
            "assignment_layers", reports.assignment_layers(self._model, labelled)
        )
        self.publish(
            "run_summary",
            reports.run_summary(
                self._model, layers_table.read().where("layer <> 'curve'")
            ),
        )

    def publish(self, name: str, report: DataFrame) -> Table:
        table = Table(
            report.sparkSession,
            f"{self._output}/{name}",
            REPORT_SCHEMAS.get(name, report.schema),
            self._layout,
        )
        table.replace(report)
        return table


def publish_reports(
    inputs: FitInputs, model: Model, labelled: DataFrame, output: str
) -> None:
    """Overwrite the reports in `REPORT_SCHEMAS` under `output`. All share the same model and labels, read once."""
    spark = labelled.sparkSession
    publisher = ReportPublisher(model, output)
    run_concurrently(
        spark,
        lambda: publisher.publish_labels(labelled),
        lambda: publisher.publish_fit(inputs),
    )


def publish_analysis(store: AnalysisStore) -> None:
    """Write a stored analysis' reports and `PAGES_TABLE` to the `reports` directory alongside its tables."""
    store = store.pinned()
    inputs = store.fit_inputs().with_large_catalogue_materialized()
    labelled = store.labelled()
    model = replace(store.model(), catalogue=inputs.catalogue)
    output = f"{store.output}/reports"
    publish_reports(inputs, model, labelled, output)
    ReportPublisher(model, output).publish(
        PAGES_TABLE, result_pages(inputs, model, labelled)
    )


def read_run_report(
    spark: SparkSession, output: str, report_name: str, run_id: int
) -> DataFrame:
    """Read one run's rows from a published report, scanning only its partition, which is sorted by `run_id`."""
    lookup_keys = spark.range(run_id, run_id + 1, numPartitions=1).toDF("run_id")
    return (
        Table(spark, f"{output}/{report_name}", layout=_build_run_layout())
        .read_near(lookup_keys)
        .where(col("run_id") == run_id)
    )


def list_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count per run for each published report."""
    report_dfs = [
        Table(spark, f"{output}/{name}")
        .read()
        .select(lit(name).alias("report"), "run_id")
        for name in REPORT_SCHEMAS
    ]
    return (
        union_all(report_dfs)
        .groupBy("report", "run_id")
        .agg(count("*").alias("n_rows"))
    )


def _build_run_layout(n_runs: int = 0) -> PartitionLayout:
    n_partitions = min(n_runs // RUNS_PER_PARTITION + 1, MAX_PARTITIONS)
    return PartitionLayout(expr("xxhash64(bigint(run_id))"), ("run_id",), n_partitions)
