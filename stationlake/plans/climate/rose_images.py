"""Wind and wave rose charts rendered as SVG files.

Each petal is a row, and each chart aggregates at most 24 roses of 37 petals. Spark's string
functions can therefore render all stations in parallel without a plotting library.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.angles import SECTOR_DEGREES
from stationlake.functions.paths import safe_partition_name
from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.merges import union_batches
from stationlake.plans.climate import roses
from stationlake.plans.registry.lookups import display_name
from stationlake.schemas import WEATHER_RAW
from stationlake.session import run_concurrently
from stationlake.sources.registry import BUOY, PERSONAL, read_registry, station_key
from stationlake.sources.tables import read_table
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake

# Sequential single-hue palette; darker colors indicate a higher sector median.
PETAL_COLORS = ("#9ecae1", "#6baed6", "#3182bd", "#08519c", "#08306b")
TEXT_COLOR = "#333333"
GRID_COLOR = "#d9d9d9"

PAGE_WIDTH = 960
PANELS_HEIGHT = 680
LINE_HEIGHT = 20
FOOTER_LINES = 4


class RoseChartSpec(NamedTuple):
    """Chart configuration: the panel grid and the upper bounds of all but the last color bin."""

    subject: str
    network: str
    columns: int
    rows: int
    quantity: str
    limits: Sequence[float]

    @property
    def radius(self) -> float:
        return (
            min(PAGE_WIDTH / self.columns, PANELS_HEIGHT / self.rows) / 2
            - 1.2 * LINE_HEIGHT
        )


WIND_CHART_SPEC = RoseChartSpec(
    "wind", PERSONAL, 6, 4, "Median speed (mph)", (3, 7, 12, 20)
)
WAVE_CHART_SPEC = RoseChartSpec("wave", BUOY, 1, 1, "Median height (m)", (0.5, 1, 2, 3))


def _sanitize_xml_text(text: Column) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, r"[\p{Cntrl}\uFFFE\uFFFF]", " ")


def _render_petal(spec: RoseChartSpec) -> Column:
    """Render a wedge whose length encodes the sector's share and whose color encodes its median."""
    length = spec.radius * F.col("share") / F.col("top_share")
    edge_angles = [
        F.radians(F.col("sector") + offset) for offset in (0.5, SECTOR_DEGREES - 0.5)
    ]
    coords = [
        coord
        for angle in edge_angles
        for coord in (length * F.sin(angle), -length * F.cos(angle))
    ]
    color_index = sum((F.col("median") >= limit).cast("int") for limit in spec.limits)
    color = F.get(F.lit(list(PETAL_COLORS)), color_index)
    return F.format_string(
        '<path d="M0 0L%.1f %.1fL%.1f %.1fZ" fill="%s"/>', *coords, color
    )


def _render_panel(spec: RoseChartSpec) -> Column:
    """Render one rose with its rings, north marker and caption at its position in the grid."""
    x = (F.col("panel") % spec.columns + 0.5) * PAGE_WIDTH / spec.columns
    y = (F.floor(F.col("panel") / spec.columns) + 0.5) * PANELS_HEIGHT / spec.rows
    rings = [
        f'<circle r="{spec.radius / n:.1f}" fill="none" stroke="{GRID_COLOR}"/>'
        for n in (1, 2)
    ]
    template = (
        f'<g transform="translate(%.1f %.1f)" text-anchor="middle">{"".join(rings)}%s'
        f'<text y="{-spec.radius - 4:.1f}" font-size="9">N</text>'
        f'<text y="{spec.radius + 15:.1f}">%s</text></g>'
    )
    return F.format_string(template, x, y, "petals", "caption")


def _concat_in_order(order_by: str, markup: Column) -> Column:
    parts = F.collect_list(F.struct(order_by, markup.alias("markup")))
    return F.array_join(F.sort_array(parts)["markup"], "")


def _render_station_panels(
    sectors_df: DataFrame, spec: RoseChartSpec, caption: Column
) -> DataFrame:
    """Render all of each station's roses on a common scale set by ``top_share``."""
    is_calm = F.col("sector") == roses.CALM_SECTOR
    top_share = F.max(F.when(~is_calm, F.col("share"))).over(
        Window.partitionBy("station_id")
    )
    return (
        sectors_df.withColumn("top_share", F.coalesce(top_share, F.lit(1.0)))
        .groupBy("station_id", "top_share", "panel")
        .agg(
            _concat_in_order("sector", F.when(~is_calm, _render_petal(spec))).alias(
                "petals"
            ),
            F.sum(F.when(is_calm, F.col("share")).otherwise(0)).alias("calm_share"),
        )
        .withColumn("caption", caption)
        .groupBy("station_id", "top_share")
        .agg(
            F.count("*").alias("roses"),
            _concat_in_order("panel", _render_panel(spec)).alias("panels"),
        )
    )


def _render_legend(spec: RoseChartSpec, y: int) -> str:
    labels = [f"under {limit}" for limit in spec.limits] + [
        f"{spec.limits[-1]} or more"
    ]
    swatches = [
        f'<rect x="{170 + 110 * n}" y="{y - 11}" width="14" height="14" fill="{color}"/>'
        f'<text x="{190 + 110 * n}" y="{y}">{label}</text>'
        for n, (color, label) in enumerate(zip(PETAL_COLORS, labels, strict=True))
    ]
    return f'<text x="16" y="{y}">{spec.quantity}</text>{"".join(swatches)}'


def _render_page(spec: RoseChartSpec, as_of: datetime) -> Column:
    """Render the full SVG document: the panels and a footer summarizing the source data."""
    height = PANELS_HEIGHT + FOOTER_LINES * LINE_HEIGHT
    legend_y, title_y, summary_y = (PANELS_HEIGHT + n * LINE_HEIGHT for n in (1, 2, 3))
    location = F.when(
        F.isnotnull(F.col("lat") + F.col("lon")), F.concat_ws(", ", "lat", "lon")
    )
    title = _sanitize_xml_text(
        F.concat_ws(" · ", "station_key", "display_name", location)
    )
    summary = F.format_string(
        f"%d readings from %s to %s · outer ring: %.1f%% of a rose's readings"
        f" · as of {as_of:%Y-%m-%d %H:%M} UTC",
        "readings",
        F.col("first_day").cast("string"),
        F.col("last_day").cast("string"),
        100 * F.col("top_share"),
    )
    template = (
        f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {PAGE_WIDTH} {height}"'
        f' font-family="sans-serif" font-size="12" fill="{TEXT_COLOR}"><title>%s</title>'
        f'<rect width="{PAGE_WIDTH}" height="{height}" fill="white"/>%s{_render_legend(spec, legend_y)}'
        f'<text x="16" y="{title_y}" font-weight="bold">%s</text>'
        f'<text x="16" y="{summary_y}">%s</text></svg>'
    )
    return F.format_string(template, title, "panels", title, summary)


def render_rose_charts(
    spec: RoseChartSpec,
    sectors_df: DataFrame,
    caption: Column,
    readings_df: DataFrame,
    registry_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Render one chart per station from ``sectors_df`` and the ``day`` of each source reading."""
    coverage_df = readings_df.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    stations_df = registry_df.select(
        "station_key", display_name().alias("display_name"), "lat", "lon"
    )
    return (
        _render_station_panels(sectors_df, spec, caption)
        .join(coverage_df, "station_id")
        .withColumn("station_key", station_key(spec.network, "station_id"))
        .join(stations_df, "station_key", "left")
        .withColumns({"subject": F.lit(spec.subject), "svg": _render_page(spec, as_of)})
        .select(
            "subject",
            "station_key",
            "display_name",
            "roses",
            *coverage_df.columns,
            "svg",
        )
    )


def wind_rose_images(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Render each station's 24 wind roses and each buoy's wave rose, and export them as SVG files.

    The report is partitioned as ``subject=<wind or wave>/station=<key>``. Returns one row per
    chart, with the markup in ``svg``.
    """
    registry_df = read_registry(spark, data_dir)

    def render_wind_charts() -> DataFrame:
        wind_df = roses.prepare_wind_rose_readings(
            read_table(spark, data_dir, WEATHER_RAW)
        )
        renames = {"hour_of_day": "panel", "median_speed": "median"}
        sectors_df = roses.build_wind_roses(wind_df).withColumnsRenamed(renames)
        caption = F.format_string(
            "%02d:00 · calm %.0f%%", "panel", 100 * F.col("calm_share")
        )
        readings_df = wind_df.withColumn("day", F.to_date("local_time"))
        return checkpoint(
            render_rose_charts(
                WIND_CHART_SPEC, sectors_df, caption, readings_df, registry_df, as_of
            )
        )

    def render_wave_charts() -> DataFrame:
        wave_df = roses.read_wave_rose_readings(spark, data_dir)
        sectors_df = roses.build_wave_roses(wave_df).withColumns(
            {"panel": F.lit(0), "median": F.col("median_height")}
        )
        readings_df = wave_df.withColumn("day", F.to_date("time_utc"))
        caption = F.lit("all hours")
        return checkpoint(
            render_rose_charts(
                WAVE_CHART_SPEC, sectors_df, caption, readings_df, registry_df, as_of
            )
        )

    images_df = union_batches(
        run_concurrently(spark, render_wind_charts, render_wave_charts)
    )
    path = open_lake(spark, lake_dir).new_report_path("rose_images")
    partition_cols = ["subject", "station"]
    labeled_df = images_df.withColumn("station", safe_partition_name("station_key"))
    output_df = labeled_df.select(*partition_cols, "svg").repartition(
        spark.sparkContext.defaultParallelism
    )
    # Only Spark's CSV writer supports a custom file extension. With quoting off, it writes plain text.
    output_df.write.partitionBy(*partition_cols).options(
        extension="svg", quote="", sep="\t"
    ).csv(path)
    return images_df
