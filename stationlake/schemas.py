"""Schemas of the tables shared by multiple jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, columns with their SQL types, key and date partitioning column.

    Tables with a ``dated_by`` column are partitioned by date; the others are hash-partitioned on
    the first key column. In a keyed table the key must determine the date. Files use the session's
    codec unless ``compression`` is set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    compression: str | None = None

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    def only(self, *columns: str) -> "TableSpec":
        """Return a copy of this spec projected to the given columns."""
        return replace(self, columns={name: self.columns[name] for name in columns})

    def extended(self, name: str, **extra_columns: str) -> "TableSpec":
        """Return a copy of this spec with a new name and any added or overridden columns."""
        return replace(self, name=name, columns={**self.columns, **extra_columns})


def ddl(columns: Mapping[str, str]) -> str:
    """Render columns as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


STRING_MAP_TYPE = "map<string,string>"
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

BUOY_AIR_MEASURES = ("wdir", "wspd", "gst", "pres", "atmp", "dewp")
BUOY_OCEAN_MEASURES = ("wvht", "dpd", "apd", "mwd", "wtmp", "vis", "ptdy", "tide")

WEATHER_RAW = TableSpec(
    "weather_raw",
    {
        "load_seq": "bigint",
        "station_id": "string",
        "local_time": "timestamp_ntz",
        "utc_time": "string",
        "epoch": "bigint",
        "tz": "string",
        **double_columns("lat", "lon"),
        "qcstatus": "string",
        **double_columns("avg_temp", "temp_max", "temp_min"),
        **double_columns("avg_humidity", "humidity_max", "humidity_min"),
        **double_columns("avg_dewpt", "dewpt_max", "dewpt_min"),
        **double_columns("avg_heat_indx", "heat_index_max", "heat_index_min"),
        **double_columns("avg_wnd_chill", "wnd_chill_max", "wnd_chill_min"),
        **double_columns("avg_wnd_spd", "wnd_spd_max", "wnd_spd_min"),
        **double_columns("avg_wnd_gust", "wnd_gust_max", "wnd_gust_min", "avg_wnd_dir"),
        **double_columns("pressure_max", "pressure_min", "pressure_trend"),
        **double_columns("precip_rate", "total_precip", "solar_rad_max", "uv_max"),
    },
    key=("station_id", "local_time"),
    dated_by="local_time",
)

# Pre-migration hourly schema: ``hour`` is a string and there is no ``day`` column.
STORED_HOURLY = TableSpec(
    "stored_hourly",
    {
        **string_columns("station_id", "hour"),
        "local_time": "timestamp_ntz",
        **double_columns("temp_avg", "temp_min", "temp_max"),
        **double_columns("humidity_avg", "humidity_min", "humidity_max"),
        **double_columns(
            "wind_speed_avg", "wind_speed_min", "wind_speed_max", "wind_gust_max"
        ),
        **double_columns("dew_point_avg", "windchill_avg", "heatindex_avg"),
        **double_columns("pressure_avg", "pressure_min", "pressure_max"),
        **double_columns("precip_total", "solar_rad_max", "uv_max"),
    },
    key=("station_id", "hour"),
    dated_by="hour",
)

WEATHER_HOURLY = TableSpec(
    "weather_hourly",
    {
        "station_id": "string",
        "hour": "timestamp_ntz",
        "local_time": "timestamp_ntz",
        "day": "date",
        **double_columns("temp_avg", "temp_min", "temp_max"),
        **double_columns("humidity_avg", "humidity_min", "humidity_max"),
        **double_columns(
            "wind_speed_avg", "wind_speed_min", "wind_speed_max", "wind_gust_max"
        ),
        **double_columns("dew_point_avg", "windchill_avg", "heatindex_avg"),
        **double_columns(
            "pressure_max", "pressure_min", "pressure_avg", "precip_total"
        ),
    },
    key=("station_id", "hour"),
    dated_by="hour",
)

WEATHER_DAILY = TableSpec(
    "weather_daily",
    {
        "station_id": "string",
        "date": "date",
        "local_time": "timestamp_ntz",
        "day": "date",
        **double_columns("temp_avg", "temp_low", "temp_high"),
        **double_columns("humidity_avg", "humidity_min", "humidity_max"),
        **double_columns(
            "wind_speed_avg", "wind_speed_low", "wind_speed_high", "wind_gust_max"
        ),
        **double_columns("dew_point_avg", "windchill_avg", "heatindex_avg"),
        **double_columns("pressure_trend", "pressure_max", "pressure_min"),
        **double_columns("precip_total", "solar_rad_max", "uv_max"),
    },
    key=("station_id", "date"),
    dated_by="date",
)

# Pre-migration daily schema: ``date`` is a string and there is no ``day`` column.
STORED_DAILY = WEATHER_DAILY.only(
    *[name for name in WEATHER_DAILY.columns if name != "day"]
)
STORED_DAILY = STORED_DAILY.extended("stored_daily", date="string")

# The two measures omitted from the hourly table, stored for every hour that has raw rows.
SOLAR_MEASURES = ("solar_rad_max", "uv_max")
HOURLY_SOLAR = WEATHER_HOURLY.only(*WEATHER_HOURLY.key).extended(
    "weather_hourly_solar", **double_columns(*SOLAR_MEASURES)
)

LOAD_MARKS = TableSpec(
    "load_marks", {"station_id": "string", "mark": "bigint"}, ("station_id",)
)

CACHE_KEY = ("station_id", "endpoint", "period", "metric")
RESPONSE_CACHE = TableSpec(
    "response_cache",
    {**string_columns(*CACHE_KEY, "body", "etag"), "generation": "bigint"},
    CACHE_KEY,
    compression="zstd",
)

HISTORY_RESPONSES = TableSpec(
    "history_responses",
    {
        "response_id": "bigint",
        **string_columns("station_id", "alias", "file_name"),
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    key=("response_id",),
)

LIVE_RESPONSES = TableSpec(
    "live_responses",
    {
        "response_id": "bigint",
        **string_columns("endpoint", "station_id", "alias"),
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    key=("response_id",),
)

DAY_FILES = TableSpec(
    "day_files", string_columns("file_path", "content"), key=("file_path",)
)

BUOY_READINGS = TableSpec(
    "buoy_readings",
    {
        "reading_id": "bigint",
        **string_columns("station_id", "feed"),
        "time_utc": "timestamp",
        **string_columns(*BUOY_AIR_MEASURES, *BUOY_OCEAN_MEASURES),
    },
    key=("reading_id",),
)

BUOY_FILES = TableSpec(
    "buoy_files",
    {
        "file_id": "bigint",
        **string_columns("station_id", "feed"),
        "fetched_at": "timestamp",
        "content": "string",
    },
    key=("file_id",),
)

BUOY_ARCHIVE = TableSpec(
    "buoy_archive",
    {
        "record_id": "bigint",
        **string_columns("station_id", "date_time", "obs_time"),
        **dict.fromkeys(("year", "month", "day", "hour", "minute"), "int"),
        **string_columns(*BUOY_AIR_MEASURES, "wtmp"),
    },
    key=("record_id",),
)

AIRPORT_REPORTS = TableSpec(
    "airport_reports",
    {"report_id": "bigint", "fetched_at": "timestamp", "payload": "string"},
    key=("report_id",),
)

AIRPORT_ARCHIVE = AIRPORT_REPORTS.extended("airport_archive")

STATION_REGISTRY = TableSpec(
    "station_registry",
    {
        **string_columns("station_key", "kind"),
        "ids": STRING_MAP_TYPE,
        "names": STRING_MAP_TYPE,
        "location": "struct<lat:double,lon:double>",
        "meta": STRING_MAP_TYPE,
        "preferred_name_order": "array<string>",
    },
    key=("station_key",),
)

STATION_UPDATES = TableSpec(
    "station_updates",
    {
        "seq": "bigint",
        **string_columns("action", "kind", "code"),
        "name_by_provider": STRING_MAP_TYPE,
        "ids_by_provider": STRING_MAP_TYPE,
        **double_columns("lat", "lon"),
        "meta": STRING_MAP_TYPE,
        "preferred_name_order": "array<string>",
        **string_columns("canonical_key", "provider", "provider_id"),
    },
    key=("seq",),
)

EQUIPMENT_SALES = TableSpec(
    "equipment_sales",
    {
        "order_id": "bigint",
        "sale_timestamp": "timestamp",
        "sale_date": "date",
        **string_columns("sales_rep", "region", "product_type"),
        "units_sold": "int",
        "unit_price": MONEY_TYPE,
        "total_sale": MONEY_TYPE,
    },
    dated_by="sale_date",
)

SALE_ENTRIES = TableSpec(
    "sale_entries",
    {
        "entry_id": "bigint",
        "sale_timestamp": "timestamp",
        **string_columns("sales_rep", "region", "product_type"),
        "units_sold": "int",
        "unit_price": MONEY_TYPE,
    },
    key=("entry_id",),
)
