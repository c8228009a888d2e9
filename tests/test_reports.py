"""Test result log lines, the charts rendered from them, and persisted daily sketches."""

from datetime import datetime
from xml.etree import ElementTree

from tests.captures import make_tick, make_ticks_df
from tests.comparison import assert_same_rows, run_sql
from tickloom.jobs.reports import write_level_sketches
from tickloom.operators import drawing, result_log
from tickloom.operators.sketches import estimate_distinct_levels
from tickloom.queries import result_logs

LINE = "(ETH-USD-sell,1202.5,2022-12-29 10:00:00.123456,3,(-1.0,1201.0,1204.0),-1.0,12.500)"


def line_points(svg: str, element_id: str) -> list[tuple[float, ...]]:
    points = ElementTree.fromstring(svg).find(f"*[@id='{element_id}']").get("points")
    return [tuple(map(float, point.split(","))) for point in points.split()]


def test_log_line_round_trips(spark):
    log_df = result_log.decode_log(spark.createDataFrame([(LINE,)], "line string"))
    timestamp = datetime(2022, 12, 29, 10, 0, 0, 123456)
    assert result_log.extract_chart_points(log_df).collect() == [
        ("ETH-USD-sell", timestamp, 3, 1202.5, None)
    ]
    assert result_log.format_log_lines(log_df, time="time_stamp").collect() == [(LINE,)]


def test_time_per_record_uses_explicit_record_count(spark):
    log_df = spark.range(3).selectExpr(
        "'file' AS run_mode", "'a' AS category", "id AS clock_seconds"
    )
    assert result_log.summarize_runs(log_df, records=500).first().ms_per_record == 4


def test_renders_well_formed_svg_per_category_and_mode(spark, capture):
    charts = result_logs.result_log_charts(spark, capture).toArrow()
    lines_sql = result_logs.STREAMED_LINES
    count_sql = f"SELECT category, run_mode, count(*) AS n_points FROM {lines_sql} GROUP BY 1, 2"
    assert_same_rows(charts.drop_columns("svg"), run_sql(count_sql, capture))
    for chart in charts.to_pylist():
        assert ElementTree.fromstring(chart["svg"])[0].text.startswith(
            chart["category"]
        )
        for x, y in line_points(chart["svg"], "mean_price"):
            assert 0 <= x <= drawing.PLOT_WIDTH and 0 <= y <= drawing.PLOT_HEIGHT


def test_chart_downsamples_long_series_and_preserves_peak(spark):
    points_df = spark.range(100_000).selectExpr(
        "'a' AS category",
        "TIMESTAMP_NTZ '2024-03-09' + INTERVAL 1 SECOND * id AS time_stamp",
        "IF(id = 49999, 9D, 1D) AS mean_price",
        "IF(id < 99999, NULL, 5D) AS moving_average",
    )
    svg = drawing.render_line_charts(points_df, ["category"]).first().svg
    width = drawing.PLOT_WIDTH
    height = drawing.PLOT_HEIGHT
    baseline = [(x, height) for x in range(width + 1)]
    assert sorted(line_points(svg, "mean_price")) == sorted([*baseline, (width / 2, 0)])
    assert line_points(svg, "moving_average") == [(width, height / 2)]


def test_daily_sketches_merge_without_raw_ticks(spark, folder):
    for day in (0, 1, 1):
        ticks = [make_tick(n, 20 * day + n, second=86_400 * day) for n in range(30)]
        sketches_df = write_level_sketches(make_ticks_df(spark, ticks), folder)
    level_counts = dict(
        estimate_distinct_levels(sketches_df).select("time_span", "n_levels").collect()
    )
    assert level_counts == {"2024-03-09": 30, "2024-03-10": 30, "all": 50}
