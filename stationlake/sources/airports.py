"""Read and normalise airport weather reports (METAR), delivered as one JSON object each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.numbers import NUMERIC_PATTERN, parse_number
from stationlake.functions.times import parse_instant
from stationlake.functions.units import convert
from stationlake.schemas import AIRPORT_REPORTS, TableSpec, ddl
from stationlake.sources.json_text import prevent_inlining, parse_documents
from stationlake.sources.tables import read_repartitioned

# JSON field names that feeds use for each column, in priority order.
FIELD_ALIASES = {
    "station_id": ("icaoId", "station", "siteId"),
    "time_utc": ("obsTime", "dateTime", "valid"),
    "temp_c": ("tempC",),
    "dewpoint_c": ("dewpointC",),
    "wind_mps": ("windSpeedKt", "windSpeed"),
    "gust_mps": ("windGustKt", "windGust"),
    "pressure_hpa": ("altimInHg", "altimeter"),
}

# Source and target unit of each measure.
UNIT_CONVERSIONS = {
    "temp_c": ("C", "C"),
    "dewpoint_c": ("C", "C"),
    "wind_mps": ("kt", "m/s"),
    "gust_mps": ("kt", "m/s"),
    "pressure_hpa": ("inHg", "hPa"),
}
AIRPORT_MEASURES = tuple(UNIT_CONVERSIONS)

BLANK_JSON = ("null", '""')
ZERO_JSON = ("0", "0.0", "-0.0")


def _coalesce_fields(aliases: Sequence[str], keep_zero: bool) -> Column:
    """Return the first non-placeholder field as a string, falling back to the last field as is.

    Blank values are placeholders, as are zeros unless ``keep_zero`` is set.
    """
    placeholders = BLANK_JSON if keep_zero else BLANK_JSON + ZERO_JSON
    *preferred, fallback = (F.col("document")[name] for name in aliases)
    candidates = [
        F.when(~F.to_json(v).isin(*placeholders), v.cast("string")) for v in preferred
    ]
    return F.coalesce(*candidates, fallback)


def normalize_reports(
    reports: DataFrame,
    measures: Sequence[str] = AIRPORT_MEASURES,
    keep_zero: bool = False,
) -> DataFrame:
    """Parse each ``payload`` into ``station_id``, ``time_utc`` and the measures in metric units.

    No rows are dropped: ``reason`` explains why a report is invalid, and is null for valid ones.
    Feeds fill unused fields with zero, so a zero falls through to the field's next alias
    unless ``keep_zero`` is set.
    """
    aliases_by_column = {
        column: FIELD_ALIASES[column]
        for column in ("station_id", "time_utc", *measures)
    }
    json_types = {
        name: "string" if name == aliases[-1] else "variant"
        for aliases in aliases_by_column.values()
        for name in aliases
    }
    parsed_df = parse_documents(
        reports, F.col("payload"), f"struct<{ddl(json_types)}>"
    ).withColumns(
        {
            column: _coalesce_fields(aliases, keep_zero)
            for column, aliases in aliases_by_column.items()
        }
    )
    typed_df = parsed_df.withColumns(
        {
            "station_id": F.nullif(F.upper("station_id"), F.lit("")),
            "time_utc": parse_instant(F.col("time_utc")),
            **{
                m: convert(
                    parse_number(F.col(m), NUMERIC_PATTERN), *UNIT_CONVERSIONS[m]
                )
                for m in measures
            },
        }
    )
    report = prevent_inlining(F.struct("valid_json", *aliases_by_column)).alias(
        "report"
    )
    reason = (
        F.when(~F.col("report.valid_json"), "unreadable_payload")
        .when(F.isnull("report.station_id"), "no_station")
        .when(F.isnull("report.time_utc"), "no_valid_time")
    )
    return typed_df.select(*reports.columns, report).select(
        *reports.columns,
        *[f"report.{column}" for column in aliases_by_column],
        reason.alias("reason"),
    )


def read_airport_reports(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = AIRPORT_MEASURES,
    table: TableSpec = AIRPORT_REPORTS,
) -> DataFrame:
    """Read and normalise every row of a reports table, parsing only the requested measures."""
    reports = read_repartitioned(spark, data_dir, table.only("report_id", "payload"))
    return normalize_reports(reports, measures)


def read_airport_observations(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = AIRPORT_MEASURES
) -> DataFrame:
    """Read the reports that have a station id and a valid timestamp, including duplicates."""
    reports = read_airport_reports(spark, data_dir, measures)
    return reports.filter(F.isnull("reason")).drop("payload", "reason")
