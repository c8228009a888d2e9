"""Render the running mean and moving average of each series as an SVG line chart.

Points are first downsampled to the min and max of each pixel column. This bounds the number of
rows per chart regardless of series length while preserving peaks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import micros_between
from tickloom.plans.grouping import join_lookup

PLOT_WIDTH, PLOT_HEIGHT = 640, 320

SVG_TEMPLATE = (
    "<svg xmlns='http://www.w3.org/2000/svg' viewBox='-90 -40 750 410' font-family='sans-serif'"
    " font-size='12' style='background:white'>"
    "<text x='320' y='-16' text-anchor='middle' font-size='15'>%s</text>"
    f"<rect width='{PLOT_WIDTH}' height='{PLOT_HEIGHT}' fill='none' stroke='silver'/>"
    "<text x='-6' y='4' text-anchor='end'>%.7g</text>"
    "<text x='-6' y='324' text-anchor='end'>%.7g</text>"
    "<text x='0' y='338'>%.19s</text><text x='640' y='338' text-anchor='end'>%.19s</text>"
    "<polyline id='moving_average' points='%s' fill='none' stroke='darkorange'/>"
    "<polyline id='mean_price' points='%s' fill='none' stroke='steelblue' stroke-width='2'/>"
    "<path d='M220 354h20' stroke='steelblue' stroke-width='2'/><text x='246' y='358'>mean</text>"
    "<path d='M310 354h20' stroke='darkorange'/><text x='336' y='358'>moving average</text>"
    "</svg>"
)


def render_line_charts(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``keys`` group, with ``n_points`` and the rendered chart in ``svg``.

    ``points`` must contain ``time_stamp``, ``mean_price`` and a nullable ``moving_average``.
    """
    chart_bounds = points.groupBy(*keys).agg(
        F.expr("count(*) AS n_points"),
        F.expr("min(time_stamp) AS first_time"),
        F.expr("max(time_stamp) AS last_time"),
        F.expr("min(least(mean_price, moving_average)) AS low"),
        F.expr("max(greatest(mean_price, moving_average)) AS high"),
    )
    elapsed = micros_between(F.col("first_time"), F.col("time_stamp"))
    duration = micros_between(F.col("first_time"), F.col("last_time")) + 1
    svg = F.format_string(
        SVG_TEMPLATE,
        _escape_xml(F.concat_ws(", ", *keys)),
        "high",
        "low",
        F.col("first_time").cast("string"),
        F.col("last_time").cast("string"),
        _build_polyline_points("averages"),
        _build_polyline_points("means"),
    )
    return (
        join_lookup(points, chart_bounds, keys)
        .groupBy(
            *chart_bounds.columns, F.ceil(elapsed / duration * PLOT_WIDTH).alias("x")
        )
        .agg(
            F.expr("array(min(mean_price), max(mean_price)) AS means"),
            F.expr("array(min(moving_average), max(moving_average)) AS averages"),
        )
        .groupBy(*chart_bounds.columns)
        .agg(F.expr("sort_array(collect_list(struct(x, means, averages))) AS pixels"))
        .select(*keys, "n_points", svg.alias("svg"))
    )


def _build_polyline_points(extrema_field: str) -> Column:
    """Build the ``x,y`` points of one polyline. A chart with a zero y-range plots at mid-height."""
    y_sql = f"round({PLOT_HEIGHT} * nvl(try_divide(high - value, high - low), 0.5), 1)"
    values_sql = f"array_distinct(array_compact(pixel.{extrema_field}))"
    points_sql = f"transform(pixels, pixel -> transform({values_sql}, value -> pixel.x || ',' || {y_sql}))"
    return F.expr(f"array_join(flatten({points_sql}), ' ')")


def _escape_xml(text: Column) -> Column:
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return F.regexp_replace(text, r"\p{Cntrl}", " ")
