"""Track each series' best-fit candidate across the editions of its study's candidate catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ifnull, lead, lit, struct

from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize
from curvematch.schemas import BIGINT, DOUBLE, INT, require_columns, schema
from curvematch.studies.curves import CANDIDATE_KEY, SERIES_KEY
from curvematch.studies.search import SearchConfig, find_best_candidates, with_tied_sse
from curvematch.studies.selection import pack_studies

HISTORY_SCHEMA = schema(
    study_id=BIGINT,
    series_id=BIGINT,
    from_edition=INT,
    to_edition=INT,
    candidate_id=BIGINT,
    sse=DOUBLE,
    max_dev=DOUBLE,
)


def get_first_editions(candidates: DataFrame) -> DataFrame:
    """Return each candidate's earliest edition. All of its rows take effect from that edition."""
    require_columns(candidates, [*CANDIDATE_KEY, "edition"], "study_candidates")
    return candidates.groupBy(*CANDIDATE_KEY).agg(
        F.min("edition").alias("from_edition")
    )


def find_best_per_edition(series: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the best newly added candidate per series and edition, scoring each series-candidate pair once."""
    first_editions = materialize(get_first_editions(candidates))
    editions = first_editions.select("study_id", "from_edition").distinct()
    studies = first_editions.select("study_id").distinct()
    affected_series = join_per_key(
        series, studies, ["study_id"], "left_semi", spread_by=["series_id"]
    )
    packed_series, packed_candidates = pack_studies(affected_series, candidates)
    best = find_best_candidates(
        packed_series.transform(
            lambda curves: join_per_key(
                curves, editions, ["study_id"], spread_by=["series_id"]
            )
        ),
        packed_candidates.transform(
            lambda curves: curves.join(first_editions, CANDIDATE_KEY)
        ),
        SearchConfig(keys=("study_id", "from_edition")),
    )
    return best.drop("place", "n_overlap")


def build_validity_periods(fits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the fits that are best as of their edition, each valid until superseded.

    A stored history contains every fit that can still affect the result, so it can be updated incrementally:
    union it with the new fits and call this function again.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy(
        "from_edition", "tied_sse", "candidate_id"
    )
    rank_key = struct("tied_sse", "candidate_id")
    previous_best = F.min(rank_key).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_tied_sse(fits, SERIES_KEY)
        .withColumn("_wins", ifnull(rank_key < previous_best, lit(True)))
        .where("_wins")
        .withColumn("to_edition", lead("from_edition").over(window))
        .select(*HISTORY_SCHEMA.names)
    )
