"""Filters and views over raw personal station readings, shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.dedupe import first_per_key, last_per_key

# Inclusive bounds for a working sensor, in degrees Fahrenheit, percent and mph respectively.
PLAUSIBLE_RANGES = {
    "avg_temp": (-80, 140),
    "avg_humidity": (1, 100),
    "avg_wnd_spd": (0, 200),
}


def filter_keyed_readings(raw_df: DataFrame) -> DataFrame:
    """Return readings with a non-null station and local time."""
    return raw_df.filter(F.isnotnull("station_id") & F.isnotnull("local_time"))


def filter_readings_with_epoch(raw_df: DataFrame) -> DataFrame:
    """Return readings with a non-null station and epoch. The epoch is not range-checked."""
    return raw_df.filter(F.isnotnull("station_id") & F.isnotnull("epoch"))


def filter_plausible_readings(raw_df: DataFrame, measure: str) -> DataFrame:
    """Return readings whose ``measure`` is non-null and within its plausible range."""
    return raw_df.filter(F.col(measure).between(*PLAUSIBLE_RANGES[measure]))


def get_latest_readings(raw_df: DataFrame) -> DataFrame:
    """Return each station's latest reading by local time; ties go to the first loaded."""
    return last_per_key(raw_df, ["station_id"], ["local_time", -F.col("load_seq")])


def build_measure_series(raw_df: DataFrame, measure: str) -> DataFrame:
    """Return the first loaded reading with a non-null ``measure`` per station and epoch."""
    points_df = filter_readings_with_epoch(raw_df).filter(F.isnotnull(measure))
    return first_per_key(
        points_df.select("station_id", "epoch", "load_seq", measure),
        ["station_id", "epoch"],
        ["load_seq"],
    )
