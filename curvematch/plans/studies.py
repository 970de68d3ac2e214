"""Study jobs that persist their results to tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from curvematch.sources.tables import Table, overwrite_table
from curvematch.studies.assignment import STUDY_RESULTS_SCHEMA, study_assign_points
from curvematch.studies.clustering import LEARNED_CURVES_SCHEMA, learn_candidate_curves
from curvematch.studies.curves import CANDIDATE_KEY, filter_by_curves
from curvematch.studies.families import (
    classify_series_family,
    compute_held_out_accuracy,
)
from curvematch.studies.history import (
    HISTORY_SCHEMA,
    find_best_per_edition,
    build_validity_periods,
)
from curvematch.studies.pruning import SERVING_FACTOR, prune_catalogue
from curvematch.studies.selection import STUDY_MODEL_SCHEMA, study_best_fit

logger = logging.getLogger(__name__)


def fit_studies(series: DataFrame, candidates: DataFrame, location: str) -> DataFrame:
    """Select the best-fit candidate for each series and overwrite the study model at `location`."""
    return overwrite_table(
        study_best_fit(series, candidates), location, STUDY_MODEL_SCHEMA
    )


def label_study_points(
    points: DataFrame, model: DataFrame, candidates: DataFrame, location: str
) -> DataFrame:
    """Label points against a saved study model and overwrite the results table at `location`."""
    labelled = study_assign_points(points, model, candidates)
    return overwrite_table(
        labelled.select(*STUDY_RESULTS_SCHEMA.names), location, STUDY_RESULTS_SCHEMA
    )


def add_editions(
    series: DataFrame, new_candidates: DataFrame, location: str
) -> DataFrame:
    """Incrementally update the best-fit history at `location`, scoring only `new_candidates`."""
    history = Table(series.sparkSession, location, HISTORY_SCHEMA)
    history.replace(
        build_validity_periods(
            history.read()
            .drop("to_edition")
            .unionByName(find_best_per_edition(series, new_candidates))
        )
    )
    return history.read()


def store_pruned_catalogue(
    series: DataFrame,
    candidates: DataFrame,
    output: str,
    factor: float = SERVING_FACTOR,
) -> DataFrame:
    """Write the pruned `candidates` and their `model` under `output`; return each one's win count and total SSE."""
    selected, model = prune_catalogue(series, candidates, factor)
    overwrite_table(
        filter_by_curves(candidates, selected, CANDIDATE_KEY),
        f"{output}/candidates",
        candidates.schema,
    )
    by_candidate = overwrite_table(
        model, f"{output}/model", STUDY_MODEL_SCHEMA
    ).groupBy(*CANDIDATE_KEY)
    candidate_stats = by_candidate.agg(
        count("*").alias("n_wins"), F.sum("sse").alias("total_sse")
    )
    return selected.join(candidate_stats, CANDIDATE_KEY, "left").fillna(
        0, ["n_wins", "total_sse"]
    )


def learn_and_store_curves(series: DataFrame, location: str) -> DataFrame:
    """Write each study's learned curves to a candidate table at `location`; return the series' cluster assignments."""
    clustering = learn_candidate_curves(series)
    overwrite_table(clustering.curves, location, LEARNED_CURVES_SCHEMA)
    return clustering.members


def train_family_classifier(
    series: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Write the `classifier`, its `predictions` and its held-out `accuracy` to the new folder `output`."""
    predictions, classifier = classify_series_family(series, labels)
    if classifier is not None:
        classifier.save(f"{output}/classifier")
    predictions = overwrite_table(predictions, f"{output}/predictions")
    n_held_out, accuracy = overwrite_table(
        compute_held_out_accuracy(predictions), f"{output}/accuracy"
    ).first()
    logger.info("accuracy on %d held-out series: %s", n_held_out, accuracy)
    return predictions
