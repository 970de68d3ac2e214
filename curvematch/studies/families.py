"""Predict the shape family of each series with a classifier trained on manual labels."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr, lit, struct

from curvematch.functions.numeric import is_finite
from curvematch.operators.ordering import with_row_ids
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize
from curvematch.schemas import SERIES_LABELS, require_columns
from curvematch.studies.curves import get_series_samples
from curvematch.studies.kernels.shapes import N_BINS, describe

MIN_SAMPLES = 8

# Every fifth labelled series, ordered by id, is held out from training for evaluation.
HOLD_OUT_EVERY = 5


class Classification(NamedTuple):
    """Per-series predictions and the fitted classifier, which is None if there were no training labels."""

    predictions: DataFrame
    classifier: PipelineModel | None


def classify_series_family(series: DataFrame, labels: DataFrame) -> Classification:
    """Train on the labels that are not held out, and return a `predicted_family` for all series."""
    require_columns(labels, SERIES_LABELS.names, "series_labels")
    features = materialize(
        extract_shape_features(series).join(
            labels.select(*SERIES_LABELS.names), "series_id", "left"
        )
    )
    labelled = with_row_ids(
        features.where("family IS NOT NULL"), "series_id", name="held_out"
    )
    labelled = materialize(
        labelled.withColumn("held_out", col("held_out") % HOLD_OUT_EVERY == 0)
    )
    examples = labelled.unionByName(
        features.where("family IS NULL").withColumn("held_out", lit(False))
    )
    classifier = train_classifier(labelled.where("NOT held_out"))
    predictions = predict_families(examples, classifier)
    return Classification(
        predictions.select("series_id", "family", "held_out", "predicted_family"),
        classifier,
    )


def extract_shape_features(series: DataFrame) -> DataFrame:
    """Compute `shape` features for each series with enough finite samples, after averaging into fixed bins."""
    samples = get_series_samples(series).where(is_finite("x") & is_finite("y"))
    extents = samples.groupBy("series_id").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), count("*").alias("n")
    )
    bin_index = expr(
        f"rint(ifnull(try_divide(x / 2 - low / 2, high / 2 - low / 2), 0) * {N_BINS - 1}) AS bin"
    )
    return (
        join_per_key(
            samples,
            extents.where(col("n") >= MIN_SAMPLES),
            ["series_id"],
            spread_by=["x", "y"],
        )
        .groupBy("series_id", bin_index)
        .agg(avg("y").alias("y"))
        .groupBy("series_id")
        .agg(collect_list(struct("bin", "y")).alias("bins"))
        .selectExpr("series_id", "bins.bin AS xs", "bins.y AS ys")
        .mapInArrow(describe, "series_id bigint, shape array<double>")
    )


def train_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression that predicts `family` from `shape`."""
    if examples.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="family", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    regression = LogisticRegression(family="multinomial", regParam=0.01, maxIter=20)
    model = regression.fit(
        indexer.transform(examples).withColumn("features", array_to_vector("shape"))
    )
    # With two families or fewer, the training summary references the session, which is not always serializable.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_family",
        labels=indexer.labelsArray[0],
    )
    return PipelineModel([model, label_decoder])


def predict_families(
    features: DataFrame, classifier: PipelineModel | None
) -> DataFrame:
    """Add `predicted_family` to the output of `extract_shape_features`."""
    if classifier is None:
        return features.withColumn("predicted_family", lit(None).cast("string"))
    predictions = classifier.transform(
        features.withColumn("features", array_to_vector("shape"))
    )
    return predictions.select(*features.columns, "predicted_family")


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of held-out series and the classification accuracy on them."""
    accuracy = expr("avg(int(family <=> predicted_family)) AS accuracy")
    return predictions.where("held_out").agg(count("*").alias("n_held_out"), accuracy)
