"""Summaries, chart series and table views over the hourly and daily rollups."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.numbers import round_half_even
from stationlake.functions.times import timestamp_ntz_lit
from stationlake.operators.merges import union_batches
from stationlake.operators.rollups import DAILY_MEASURES, HOURLY_MEASURES

ROLLING_DAYS = {"1d": 1, "7d": 7, "30d": 30}
SUMMARY_PERIODS = (*ROLLING_DAYS, "ytd", "all")

# Maps each summary column to its aggregate function and source hourly measure.
SUMMARY_AGGREGATES = {
    "temp_avg": (F.avg, "temp_avg"),
    "temp_low": (F.min, "temp_avg"),
    "temp_high": (F.max, "temp_avg"),
    "humidity_avg": (F.avg, "humidity_avg"),
    "wind_speed_high": (F.max, "wind_speed_avg"),
    "wind_speed_low": (F.min, "wind_speed_avg"),
    "wind_speed_avg": (F.avg, "wind_speed_avg"),
    "wind_gust_max": (F.max, "wind_gust_max"),
    "dew_point_avg": (F.avg, "dew_point_avg"),
    "windchill_avg": (F.avg, "windchill_avg"),
    "heatindex_avg": (F.avg, "heatindex_avg"),
    "pressure_trend": (F.avg, "pressure_avg"),
    "solar_rad_max": (F.max, "solar_rad_max"),
    "uv_max": (F.max, "uv_max"),
}


class ChartPeriod(NamedTuple):
    grain: str
    days: int


# Short periods use the hourly grain and long ones the daily grain. Unlike in summaries, ``ytd`` is
# a trailing 365-day window.
CHART_PERIODS = {
    "1d": ChartPeriod("hourly", 1),
    "7d": ChartPeriod("hourly", 7),
    "30d": ChartPeriod("daily", 30),
    "ytd": ChartPeriod("daily", 365),
}
CHART_METRICS = {"hourly": HOURLY_MEASURES, "daily": DAILY_MEASURES}

# Columns of the hourly table view, in display order.
DISPLAY_COLUMNS = (
    "station_id",
    "local_time",
    "temp_avg",
    "humidity_avg",
    "dew_point_avg",
    "wind_speed_avg",
    "wind_gust_max",
    "windchill_avg",
    "heatindex_avg",
    "precip_total",
    "pressure_avg",
)


def in_summary_period(time: Column, period: str, as_of: datetime) -> Column:
    """Return a predicate for whether ``time`` falls in the summary period.

    Rolling periods have no upper bound, ``ytd`` is the calendar year, and any other period matches
    all rows.
    """
    if period in ROLLING_DAYS:
        return time >= timestamp_ntz_lit(as_of - timedelta(days=ROLLING_DAYS[period]))
    if period == "ytd":
        this_year, next_year = (
            timestamp_ntz_lit(datetime(as_of.year + offset, 1, 1)) for offset in (0, 1)
        )
        return (time >= this_year) & (time < next_year)
    return F.lit(True)


def summary_start(periods: Sequence[str], as_of: datetime) -> datetime | None:
    """Return the earliest start of the summary periods, or ``None`` if any is unbounded."""
    starts = {
        period: as_of - timedelta(days=days) for period, days in ROLLING_DAYS.items()
    }
    starts["ytd"] = datetime(as_of.year, 1, 1, tzinfo=as_of.tzinfo)
    return (
        min(starts[period] for period in periods)
        if set(periods) <= set(starts)
        else None
    )


def summarise_periods(
    hourly: DataFrame,
    periods: Sequence[str],
    as_of: datetime,
    with_coverage: bool = False,
) -> DataFrame:
    """Aggregate hourly rows per station and period, rounding to two decimal places.

    A station gets a row even for a period with no data. Solar metrics are null unless the input
    has those columns. ``with_coverage`` adds the count of ``hours`` and the ``last_hour``.
    """
    period_flags = [
        F.struct(
            F.lit(period).alias("period"),
            in_summary_period(F.col("local_time"), period, as_of).alias("inside"),
        )
        for period in dict.fromkeys(periods)
    ]

    def value_in_period(measure: str) -> Column:
        value = (
            F.col(measure) if measure in hourly.columns else F.lit(None).cast("double")
        )
        return F.when(F.col("inside"), value)

    aggregates = {
        name: agg_fn(value_in_period(measure))
        for name, (agg_fn, measure) in SUMMARY_AGGREGATES.items()
    }
    aggregates["precip_rate"] = F.lit(0.0)
    aggregates["precip_total"] = F.coalesce(
        F.sum(value_in_period("precip_total")), F.lit(0.0)
    )
    rounded = F.transform(
        F.array(*aggregates.values()), lambda x: round_half_even(x, 2)
    )
    metric_cols = [
        F.get("figures", index).alias(name) for index, name in enumerate(aggregates)
    ]
    coverage = {"hours": F.count, "last_hour": F.max} if with_coverage else {}
    coverage_cols = [
        agg_fn(value_in_period("hour")).alias(name) for name, agg_fn in coverage.items()
    ]
    return (
        hourly.select("*", F.inline(F.array(*period_flags)))
        .groupBy("station_id", "period")
        .agg(*coverage_cols, rounded.alias("figures"))
        .select("station_id", "period", *coverage, *metric_cols)
    )


def chart_start(period: str, as_of: datetime) -> datetime:
    """Return the earliest bucket start included in a chart period."""
    if period not in CHART_PERIODS:
        raise ValueError(
            f"unknown period {period!r}; choose from {', '.join(CHART_PERIODS)}"
        )
    return as_of - timedelta(days=CHART_PERIODS[period].days)


def chart_starts(
    periods: Sequence[str], as_of: datetime
) -> dict[str, dict[str, datetime]]:
    """Return the start time of each chart period, grouped by grain."""
    starts: dict[str, dict[str, datetime]] = {}
    for period in periods:
        start = chart_start(period, as_of)
        starts.setdefault(CHART_PERIODS[period].grain, {})[period] = start
    return starts


def chart_points(
    rollups: Mapping[str, DataFrame],
    metrics: Sequence[str],
    periods: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Select ``station_id``, ``period``, ``ts`` and the metrics from each period's rollup."""
    series = []
    for grain, starts in chart_starts(periods, as_of).items():
        if unknown := [
            metric for metric in metrics if metric not in CHART_METRICS[grain]
        ]:
            raise ValueError(f"the {grain} rollup has no metric {unknown[0]!r}")
        ts = F.col("local_time")
        matching_periods = [
            F.when(ts >= timestamp_ntz_lit(start), period)
            for period, start in starts.items()
        ]
        period = F.explode(F.array(*matching_periods)).alias("period")
        points = rollups[grain].select("station_id", period, ts.alias("ts"), *metrics)
        series.append(points.dropna(subset="period"))
    return union_batches(series)


def mean_across_stations(points: DataFrame, metric: str) -> DataFrame:
    """Return the unweighted mean and count of station values per period and timestamp."""
    return points.groupBy("period", "ts").agg(
        F.avg(metric).alias("value"), F.count(metric).alias("stations")
    )


def pivot_by_station(
    points: DataFrame, metric: str, stations: Sequence[str | None]
) -> DataFrame:
    """Pivot one period's series to a column per station, on the first station's timestamps."""
    station_ids = {
        n: F.lit(station).cast("string") for n, station in enumerate(stations, start=1)
    }
    values = [
        F.max(F.when(F.col("station_id") == station, F.col(metric))).alias(f"value_{n}")
        for n, station in station_ids.items()
    ]
    return (
        points.groupBy("ts")
        .agg(F.bool_or(F.col("station_id") == station_ids[1]).alias("on_axis"), *values)
        .filter("on_axis")
        .select(
            "ts",
            *[station.alias(f"station_{n}") for n, station in station_ids.items()],
            *[f"value_{n}" for n in station_ids],
        )
    )


def cross_join_periods(stations: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Return one row for each combination of distinct ``station_id`` and period."""
    ids = stations.select("station_id").distinct()
    return ids.withColumn("period", F.explode(F.lit(list(periods))))


def pack_series(
    points: DataFrame,
    metrics: Sequence[str],
    stations: DataFrame,
    periods: Sequence[str],
) -> DataFrame:
    """Collect points per station and period into a ``timestamps`` array and one array per metric.

    Each of the ``stations`` gets empty arrays for a period with no points. Arrays have one entry
    per hour or day of the period, regardless of the number of underlying readings.
    """
    point = F.when(F.isnotnull("ts"), F.struct("ts", *metrics))
    labels = F.transform("points.ts", lambda ts: F.date_format(ts, "yyyy-MM-dd HH:mm"))
    return (
        union_batches([points, cross_join_periods(stations, periods)])
        .groupBy("station_id", "period")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .withColumn("timestamps", labels)
        .select(
            "station_id",
            "period",
            "timestamps",
            *[f"points.{metric}" for metric in metrics],
        )
    )


def select_display_columns(hourly: DataFrame) -> DataFrame:
    """Select the display columns present in the input, in display order."""
    return hourly.select(*[name for name in DISPLAY_COLUMNS if name in hourly.columns])


def newest_first() -> list[Column]:
    return [F.desc("local_time"), F.asc("station_id")]


def filter_recent_rows(hourly: DataFrame, hours: int, as_of: datetime) -> DataFrame:
    """Return the hourly rows from ``hours`` before ``as_of`` onwards, with no upper bound."""
    return hourly.filter(
        F.col("local_time") >= timestamp_ntz_lit(as_of - timedelta(hours=hours))
    )


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with their row number as ``position``.

    Each task keeps a local top N, so only the final rows pass through the unpartitioned window.
    """
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")
