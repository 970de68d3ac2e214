"""A self-contained HTML result page for every run: its fits, its totals and its labelled points.

Every mark is reduced to a pixel before anything is collected, so the size of a page, and of the work to
assemble it, is bounded by its area however many readings and points its run has.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from curvematch.functions.numeric import is_finite
from curvematch.functions.sql_text import string, string_array
from curvematch.operators import reports
from curvematch.operators.model import Model
from curvematch.operators.selection import FitInputs
from curvematch.operators.skew import COPIES_PER_KEY, join_per_key
from curvematch.runtime import materialize

WIDTH = 240
HEIGHT = 120

# A task lists the pixels of this many Arrow batches of marks at a time.
BATCHES_PER_STEP = 50

# One colour for each of the first series and a dark grey for any others; readings and unmatched points are grey.
COLOURS = ("#2a78d6", "#eb6834", "#1baf7a", "#4a3aa7")
DARK_GREY = "#52514e"
GREY = "#898781"

_STYLE = (
    "body{font:14px system-ui,sans-serif;color:#0b0b0b;background:#fcfcfb;max-width:1000px;margin:2em auto}"
    "figure{display:inline-block;width:47%;margin:1%}figure.points{width:97%}"
    "svg{display:block;border:1px solid #e1e0d9;margin:4px 0}small{color:#52514e}"
    "th,td{padding:2px 12px;text-align:right}"
    "path{fill:none;stroke-linecap:round;stroke-linejoin:round;stroke-width:2;vector-effect:non-scaling-stroke}"
    "text{font-size:7px;fill:#52514e;dominant-baseline:middle}.points text{font-size:3.5px}"
    "path.matched{stroke-width:8}path.series,path.unmatched{stroke-width:5}path.unmatched{stroke-linecap:square}"
)
_PAGE_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"/><title>Run %1$d</title><style>%2$s</style></head><body>'
    "<h1>Run %1$d</h1><p>%3$d points: %4$d matched, %5$d unmatched. Readings and unmatched points are grey.</p>"
    "<table><tr><th></th><th>Series</th><th>Curve</th><th>Squared error</th><th>Largest deviation</th></tr>%6$s</table>"
    "%7$s</body></html>"
)
_FIT_TABLE_COLUMNS = ("series_name", "ideal_func_no", "sse_text", "max_dev_text")
_FIT_ROW_TEMPLATE = '<tr><td style="color:%s">&#9679;</td><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>'
_FIGURE_TEMPLATE = (
    f'<figure class="%s"><figcaption>%s</figcaption><svg viewBox="-3 -3 {WIDTH + 20} {HEIGHT + 6}">%s</svg>'
    "<small>x from %.4g to %.4g, y from %.4g to %.4g</small></figure>"
)
_PATH_TEMPLATE = '<path class="%s" stroke="%s" d="M%s"><title>%s</title></path>'
_LABEL_TEMPLATE = f'<text x="{WIDTH + 3}" y="%d">%s</text>'

# The chart of points comes after those of the series, which are numbered by rank.
_POINTS_PANEL_ID = 2**31 - 1
_PANEL_KEYS = ["run_id", "panel"]
_TRACE_KEYS = [*_PANEL_KEYS, "layer", "ideal_func_no"]


def result_pages(inputs: FitInputs, model: Model, labelled: DataFrame) -> DataFrame:
    """One row per run with its page, `html`. Points beyond the range of the chosen curves sit on the border."""
    fits = materialize(_build_coloured_fit_report(model))
    marks = materialize(_build_plot_data(inputs, model, labelled))
    cells = ", ".join(
        _escape_html_sql(f"ifnull({name}, '-')") for name in _FIT_TABLE_COLUMNS
    )
    fit_row = f"format_string({string(_FIT_ROW_TEMPLATE)}, if(ideal_func_no IS NULL, 'transparent', colour), {cells})"
    tables = fits.groupBy("run_id").agg(
        expr(f"{_ordered_concat_sql(fit_row, 'series_rank')} AS fits")
    )
    counts = marks.groupBy("run_id").agg(
        expr("count_if(layer = 'matched') AS n_matched"),
        expr("count_if(layer = 'unmatched') AS n_unmatched"),
    )
    figures = (
        "n_matched + n_unmatched, n_matched, n_unmatched, fits, ifnull(charts, '')"
    )
    return (
        tables.join(counts, "run_id", "left")
        .join(_render_charts(marks, fits), "run_id", "left")
        .fillna(0, ["n_matched", "n_unmatched"])
        .selectExpr(
            "run_id",
            f"format_string({string(_PAGE_TEMPLATE)}, run_id, {string(_STYLE)}, {figures}) AS html",
        )
    )


def _build_coloured_fit_report(model: Model) -> DataFrame:
    """The fit report with a `colour` per series. Series that share a curve share the first one's colour."""
    return (
        reports.fit_report(model)
        .join(
            model.rows.select("run_id", "series_name", "series_rank"),
            ["run_id", "series_name"],
        )
        .selectExpr(
            "*",
            "min(series_rank) OVER (PARTITION BY run_id, ideal_func_no) AS first_rank",
        )
        .selectExpr(
            "*",
            f"ifnull(get({string_array(COLOURS)}, first_rank - 1), {string(DARK_GREY)}) AS colour",
        )
    )


def _build_plot_data(inputs: FitInputs, model: Model, labelled: DataFrame) -> DataFrame:
    """Everything to be drawn, as the `x` and `y` of a layer in a panel."""
    panels = model.rows.selectExpr("run_id", "series_name", "series_rank AS panel")
    overlays = join_per_key(
        reports.fit_overlay(inputs, model),
        panels,
        ["run_id", "series_name"],
        spread_by=["x"],
    )
    fits = overlays.selectExpr(
        "*", "stack(2, 'series', y_series, 'curve', y_candidate) AS (layer, y)"
    )
    points = reports.assignment_layers(model, labelled).withColumn(
        "panel", lit(_POINTS_PANEL_ID)
    )
    return fits.select(*_TRACE_KEYS, "x", "y").unionByName(
        points.select(*_TRACE_KEYS, "x", "y")
    )


def _render_charts(marks: DataFrame, fits: DataFrame) -> DataFrame:
    """All figures of each run, as one string."""
    marks = marks.where(is_finite("x") & is_finite("y")).withColumn(
        "is_line", expr("layer IN ('series', 'curve')")
    )
    ends = [
        expr(f"ifnull({end}(if(is_line, {axis}, NULL)), {end}({axis})) AS {end}_{axis}")
        for axis in "xy"
        for end in ("min", "max")
    ]
    extents = materialize(marks.groupBy(*_PANEL_KEYS).agg(*ends))

    is_coloured = "layer IN ('curve', 'matched')"
    hint = _escape_html_sql(
        "if(layer = 'series', 'readings', concat_ws(' ', layer, ideal_func_no))"
    )
    path = f"format_string({string(_PATH_TEMPLATE)}, layer, if({is_coloured}, colour, {string(GREY)}), steps, {hint})"
    label = f"if(layer = 'curve', format_string({string(_LABEL_TEMPLATE)}, end_height, {_escape_html_sql('ideal_func_no')}), '')"
    caption = _escape_html_sql("ifnull(title, 'Points and the curves that take them')")
    kind = f"if(panel = {_POINTS_PANEL_ID}, 'points', 'fit')"
    figure = f"format_string({string(_FIGURE_TEMPLATE)}, {kind}, {caption}, paths, min_x, max_x, min_y, max_y)"
    colours = fits.where("series_rank = first_rank").select(
        "run_id", "ideal_func_no", "colour"
    )
    return (
        _build_traces(marks, extents)
        .join(colours, ["run_id", "ideal_func_no"], "left")
        .groupBy(*_PANEL_KEYS)
        .agg(
            expr(_ordered_concat_sql(f"concat({path}, {label})", is_coloured)).alias(
                "paths"
            )
        )
        .join(extents, _PANEL_KEYS)
        .join(
            fits.selectExpr("run_id", "series_rank AS panel", "title"),
            _PANEL_KEYS,
            "left",
        )
        .groupBy("run_id")
        .agg(expr(_ordered_concat_sql(figure, "panel")).alias("charts"))
    )


def _build_traces(marks: DataFrame, extents: DataFrame) -> DataFrame:
    """The `steps` of each layer's path. A line keeps its range in every pixel column, points each pixel hit."""
    size = HEIGHT + 1
    pixel = f"smallint({_pixel_coordinate_sql('x', WIDTH)} * {size} + {HEIGHT} - {_pixel_coordinate_sql('y', HEIGHT)}) AS pixel"
    px, py = f"p DIV {size}", f"p % {size}"
    line = f"""transform(pixels, (p, i) -> CASE
        WHEN NOT get(pixels, i - 1) DIV {size} <=> {px} THEN concat(if(i > 0, 'L', ''), {px}, ' ', {py})
        WHEN NOT get(pixels, i + 1) DIV {size} <=> {px} THEN concat(' V', {py}) END)"""
    dots = f"sort_array(transform(pixels, p -> struct({px} AS px, concat({px}, ' ', {py}, ' h0') AS step))).step"
    hits = join_per_key(marks, extents, _PANEL_KEYS, spread_by=["x", "y"]).selectExpr(
        *_TRACE_KEYS, "is_line", pixel
    )
    return _collect_distinct_pixels(hits, [*_TRACE_KEYS, "is_line"]).selectExpr(
        *_TRACE_KEYS,
        f"if(is_line, array_join({line}, ''), array_join({dots}, 'M')) AS steps",
        f"array_min(filter(pixels, p -> {px} = element_at(pixels, -1) DIV {size})) % {size} AS end_height",
    )


def _collect_distinct_pixels(hits: DataFrame, trace: list[str]) -> DataFrame:
    """Each trace's distinct `pixels` in ascending order, partitioned by run.

    They travel as lists of two bytes to a pixel, and become text only where their page is assembled. Each task makes
    its lists in bounded steps, since a collecting aggregate would first sort all its marks.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in batched(batches, BATCHES_PER_STEP):
            lists = (
                pa.Table.from_batches(step)
                .group_by(trace, use_threads=False)
                .aggregate([("pixel", "distinct")])
            )
            yield from lists.select([*trace, "pixel_distinct"]).rename_columns(
                [*trace, "pixels"]
            ).to_batches()

    columns = ", ".join(map(" ".join, hits.select(*trace).dtypes))
    merged = expr("sort_array(array_distinct(flatten(collect_list(pixels)))) AS pixels")
    return (
        hits.mapInArrow(listed, f"{columns}, pixels array<smallint>")
        # The many lists of a heavy run are merged in parts first.
        .groupBy(*trace, pmod(F.hash("pixels"), lit(COPIES_PER_KEY)))
        .agg(merged)
        .repartition("run_id")
        .groupBy(*trace)
        .agg(merged)
    )


def _pixel_coordinate_sql(axis: str, size: int) -> str:
    share = f"ifnull(try_divide({axis} / 2 - min_{axis} / 2, max_{axis} / 2 - min_{axis} / 2), 0.5)"
    return f"int(rint(least(greatest({share}, 0), 1) * {size}))"


def _ordered_concat_sql(text: str, order: str) -> str:
    """An aggregate that concatenates `text` in ascending `order`."""
    return f"array_join(sort_array(collect_list(struct({order} AS place, {text} AS text))).text, '')"


def _escape_html_sql(text: str) -> str:
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
