"""Current conditions parsed from polls of the ``current`` endpoint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.numbers import round_half_away
from stationlake.functions.times import parse_wall_time
from stationlake.operators.dedupe import last_per_key
from stationlake.schemas import LIVE_RESPONSES, WEATHER_RAW
from stationlake.sources.field_maps import CURRENT_FIELDS
from stationlake.sources.payloads import parse_first_observations
from stationlake.sources.readings import filter_keyed_readings, get_latest_readings
from stationlake.sources.registry import (
    PERSONAL,
    filter_stations_by_kind,
    read_registry,
)
from stationlake.sources.tables import StationFilter, read_as_stored, read_table

# Maps each measure on the current-conditions cards to its fallback raw column.
MEASURE_TO_RAW_COLUMN = {
    "temp": "avg_temp",
    "humidity": "avg_humidity",
    "wind_speed": "avg_wnd_spd",
    "precip": "precip_rate",
}
CARD_MEASURES = tuple(MEASURE_TO_RAW_COLUMN)
POLL_ORDER = ("fetched_at", "response_id")


def filter_current_polls(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter(F.col("endpoint") == "current").drop("endpoint", "alias")


def _read_latest_conditions(
    spark: SparkSession, data_dir: str, stations: StationFilter
) -> DataFrame:
    """Return the conditions from each station's latest poll. Older polls are not parsed."""
    polls_df = filter_current_polls(
        read_as_stored(spark, data_dir, LIVE_RESPONSES, stations)
    )
    latest_df = last_per_key(polls_df, ["station_id"], POLL_ORDER)
    return parse_first_observations(
        latest_df, CURRENT_FIELDS.only("timestamp_local", *CARD_MEASURES)
    )


def current_conditions(
    spark: SparkSession, data_dir: str, *, stations: StationFilter = None
) -> DataFrame:
    """Parse every current-conditions response into a flat record.

    The provider returns no observation once a station's latest one is over an hour old. Both these
    responses and failed ones are marked ``expired``.
    """
    polls_df = filter_current_polls(
        read_as_stored(spark, data_dir, LIVE_RESPONSES, stations)
    )
    return parse_first_observations(polls_df.select("response_id", "status", "body"))


def aggregate_conditions(conditions_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate station conditions per group. Nulls count as 0, matching the dashboard cards."""

    def sum_or_zero(measure: str) -> Column:
        return F.coalesce(F.sum(measure), F.lit(0.0))

    avg_measures = ("temp", "humidity", "wind_speed")
    return conditions_df.groupBy(group_col).agg(
        F.count("*").alias("stations"),
        *[
            round_half_away(sum_or_zero(measure) / F.count("*"), 1).alias(measure)
            for measure in avg_measures
        ],
        round_half_away(sum_or_zero("precip"), 2).alias("precip"),
        F.max_by("timestamp_local", "station_id").alias("timestamp_local"),
    )


def current_composite(
    spark: SparkSession, data_dir: str, *, stations: StationFilter = None
) -> DataFrame:
    """Aggregate the latest station conditions into one composite reading per state."""
    personal_stations_df = filter_stations_by_kind(
        read_registry(spark, data_dir), PERSONAL
    )
    states_df = personal_stations_df.select(
        "station_id", F.col("meta")["state"].alias("state")
    ).dropna()
    conditions_df = _read_latest_conditions(spark, data_dir, stations)
    return aggregate_conditions(conditions_df.join(states_df, "station_id"), "state")


def current_with_fallback(
    spark: SparkSession, data_dir: str, *, stations: StationFilter = None
) -> DataFrame:
    """Return each polled station's live conditions, or its latest stored reading if they expired."""
    raw_df = filter_keyed_readings(read_table(spark, data_dir, WEATHER_RAW, stations))
    fallback_cols = [
        F.col(column).alias(name) for name, column in MEASURE_TO_RAW_COLUMN.items()
    ]
    latest_df = get_latest_readings(
        raw_df.select("station_id", "local_time", "load_seq", *fallback_cols)
    )
    stored_df = latest_df.select(
        "station_id", F.struct("local_time", *CARD_MEASURES).alias("stored")
    )
    live_reading = F.struct(
        parse_wall_time(F.col("timestamp_local")).alias("local_time"), *CARD_MEASURES
    )
    is_expired = F.col("expired")
    uses_fallback = (is_expired & F.isnotnull("stored")).alias("fallback")
    return (
        _read_latest_conditions(spark, data_dir, stations)
        .join(stored_df, "station_id", "left")
        .withColumn(
            "shown", F.when(is_expired, F.col("stored")).otherwise(live_reading)
        )
        .select("station_id", is_expired, uses_fallback, "shown.*")
    )
