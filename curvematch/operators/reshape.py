"""Convert between wide sheets (one column per curve) and long tables (one row per curve and position)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curvematch.functions.sql_text import quoted, string_array
from curvematch.operators.ordering import with_window_columns, row_number
from curvematch.operators.skew import join_per_key
from curvematch.runtime import materialize
from curvematch.schemas import CANDIDATE_COLUMNS, require_columns
from curvematch.studies.curves import get_candidate_samples


def to_long(sheet: DataFrame, owner_col: str, curve_cols: Sequence[str]) -> DataFrame:
    """Unpivot the `curve_cols` of `sheet` to long format. `curve_ord` preserves the column order for tie-breaking."""
    require_columns(sheet, ["row_id", owner_col, "x", *curve_cols], "the sheet")
    exploded = sheet.selectExpr(
        "row_id",
        owner_col,
        "x",
        f"posexplode(array({', '.join(map(quoted, curve_cols))})) AS (slot, y)",
    )
    return exploded.selectExpr(
        "row_id",
        f"get({string_array(curve_cols)}, slot) AS curve_name",
        f"{owner_col} AS owner_id",
        "slot + 1 AS curve_ord",
        "nanvl(x, NULL) AS x",
        "nanvl(y, NULL) AS y",
    )


def to_sheets(
    candidates: DataFrame, curve_cols: Sequence[str] = CANDIDATE_COLUMNS
) -> DataFrame:
    """Pivot each study's candidates, in ID order, into wide sheets with the columns `x` and `curve_cols`."""
    candidate_keys = ["study_id", "candidate_id"]
    candidate_ids = materialize(candidates.select(*candidate_keys).distinct())
    slots = with_window_columns(
        candidate_ids, ["study_id"], ["candidate_id"], place=row_number()
    ).selectExpr(
        *candidate_keys,
        f"int((place - 1) DIV {len(curve_cols)}) + 1 AS sheet_no",
        f"int((place - 1) % {len(curve_cols)}) AS slot",
    )
    pivot_aggs = [
        expr(f"max(if(slot = {slot}, y, NULL)) AS {quoted(name)}")
        for slot, name in enumerate(curve_cols)
    ]
    row_keys = ["study_id", "sheet_no", "x"]
    with_slots = join_per_key(
        get_candidate_samples(candidates),
        materialize(slots),
        candidate_keys,
        spread_by=["x"],
    )
    # Repartition while the rows are still narrow; aggregating first would shuffle wide, mostly null rows.
    return with_slots.repartition(*row_keys).groupBy(*row_keys).agg(*pivot_aggs)
