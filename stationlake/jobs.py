"""Re-exports all jobs in one namespace. Each is called as ``job(spark, data_dir, **options)``."""

from stationlake.plans.climate.derived import (
    derive_dewpoint,
    derive_humidity,
    raw_unit_conversion,
)
from stationlake.plans.climate.rose_images import wind_rose_images
from stationlake.plans.climate.roses import (
    wave_rose,
    wind_direction_series,
    wind_rose_by_hour,
    wind_rose_qa,
)
from stationlake.plans.climate.trends import temperature_trend
from stationlake.plans.dashboard.charts import (
    compare_stations,
    metric_series,
    network_mean_series,
    packed_series,
    series_decimation,
)
from stationlake.plans.dashboard.current import (
    current_composite,
    current_conditions,
    current_with_fallback,
)
from stationlake.plans.dashboard.hourly_rows import last_hourly_rows, recent_hourly_rows
from stationlake.plans.dashboard.response_cache import response_cache_refresh
from stationlake.plans.dashboard.summary import period_summary, stored_period_summary
from stationlake.plans.ingest.audit import load_run_audit
from stationlake.plans.ingest.history import history_load, history_refresh
from stationlake.plans.ingest.incremental import incremental_delta_load
from stationlake.plans.ingest.landing import history_backfill_pending, history_land
from stationlake.plans.ingest.polls import five_minute_load, one_day_load
from stationlake.plans.ingest.recent_files import recent_files_load
from stationlake.plans.ingest.scheduled_run import scheduled_run_all
from stationlake.plans.learning.day_types import weather_day_types
from stationlake.plans.learning.quality_score import qc_failure_score
from stationlake.plans.learning.regional_forecast import (
    archive_regional_backtest,
    offshore_regional_forecast,
)
from stationlake.plans.learning.station_forecasts import (
    rain_forecast,
    temperature_forecast,
)
from stationlake.plans.learning.wave_heights import wave_height_estimate
from stationlake.plans.marine.airport_table import airport_table_merge
from stationlake.plans.marine.buoy_tables import (
    buoy_air_merge,
    buoy_archive_load,
    buoy_column_merge,
    buoy_text_load,
    buoy_water_merge,
)
from stationlake.plans.marine.reports import (
    buoy_airport_summary,
    buoy_coverage_report,
    recent_si_observations,
)
from stationlake.plans.quality.baselines import (
    approx_station_percentiles,
    sensor_baseline_clipping,
)
from stationlake.plans.quality.cleaning import clean_observations
from stationlake.plans.quality.clocks import clock_audit
from stationlake.plans.quality.coverage import approx_network_coverage, sensor_inventory
from stationlake.plans.quality.rejects import feed_reject_rates
from stationlake.plans.quality.reporting import reporting_gaps, station_status
from stationlake.plans.quality.sensors import stuck_sensor_runs, temperature_spikes
from stationlake.plans.quality.validation import raw_validation_quarantine
from stationlake.plans.registry.lookups import (
    provider_id_index,
    resolve_station_ids,
    station_directory,
    station_identity_groups,
)
from stationlake.plans.registry.updates import registry_apply_updates
from stationlake.plans.rollups.drift import rollup_drift_check
from stationlake.plans.rollups.upserts import (
    daily_from_hourly,
    daily_rollup_upsert,
    hourly_rollup_upsert,
)
from stationlake.plans.sales.booking import sales_append
from stationlake.plans.sales.reports import (
    sales_by_region,
    sales_summary,
    sales_window_summary,
    top_reps_export,
)
from stationlake.plans.spatial.clusters import station_map_layer, station_site_clusters
from stationlake.plans.spatial.comparisons import nearest_airport_bias, neighbour_check
from stationlake.plans.upkeep.inspection import (
    column_profile_report,
    distinct_stations,
    latest_observation,
    table_freshness,
)
from stationlake.plans.upkeep.maintenance import lake_upkeep_run
from stationlake.plans.upkeep.migrations import (
    hourly_schema_migration,
    raw_time_backfill,
)
from stationlake.plans.upkeep.repairs import (
    raw_deduplicate,
    station_purge,
    tables_reset_rebuild,
)
from stationlake.streaming.current_board import stream_current_board
from stationlake.streaming.dashboard import stream_dashboard_refresh
from stationlake.streaming.marine import stream_airport_windows, stream_buoy_merge
from stationlake.streaming.readings import stream_history_ingest, stream_rollups
from stationlake.streaming.sales import stream_sales_totals
from stationlake.streaming.staleness import stream_staleness_alerts

__all__ = [
    "airport_table_merge",
    "approx_network_coverage",
    "approx_station_percentiles",
    "archive_regional_backtest",
    "buoy_air_merge",
    "buoy_airport_summary",
    "buoy_archive_load",
    "buoy_column_merge",
    "buoy_coverage_report",
    "buoy_text_load",
    "buoy_water_merge",
    "clean_observations",
    "clock_audit",
    "column_profile_report",
    "compare_stations",
    "current_composite",
    "current_conditions",
    "current_with_fallback",
    "daily_from_hourly",
    "daily_rollup_upsert",
    "derive_dewpoint",
    "derive_humidity",
    "distinct_stations",
    "feed_reject_rates",
    "five_minute_load",
    "history_backfill_pending",
    "history_land",
    "history_load",
    "history_refresh",
    "hourly_rollup_upsert",
    "hourly_schema_migration",
    "incremental_delta_load",
    "lake_upkeep_run",
    "last_hourly_rows",
    "latest_observation",
    "load_run_audit",
    "metric_series",
    "nearest_airport_bias",
    "neighbour_check",
    "network_mean_series",
    "offshore_regional_forecast",
    "one_day_load",
    "packed_series",
    "period_summary",
    "provider_id_index",
    "qc_failure_score",
    "rain_forecast",
    "raw_deduplicate",
    "raw_time_backfill",
    "raw_unit_conversion",
    "raw_validation_quarantine",
    "recent_files_load",
    "recent_hourly_rows",
    "recent_si_observations",
    "registry_apply_updates",
    "reporting_gaps",
    "resolve_station_ids",
    "response_cache_refresh",
    "rollup_drift_check",
    "sales_append",
    "sales_by_region",
    "sales_summary",
    "sales_window_summary",
    "scheduled_run_all",
    "sensor_baseline_clipping",
    "sensor_inventory",
    "series_decimation",
    "station_directory",
    "station_identity_groups",
    "station_map_layer",
    "station_purge",
    "station_site_clusters",
    "station_status",
    "stored_period_summary",
    "stream_airport_windows",
    "stream_buoy_merge",
    "stream_current_board",
    "stream_dashboard_refresh",
    "stream_history_ingest",
    "stream_rollups",
    "stream_sales_totals",
    "stream_staleness_alerts",
    "stuck_sensor_runs",
    "table_freshness",
    "tables_reset_rebuild",
    "temperature_forecast",
    "temperature_spikes",
    "temperature_trend",
    "top_reps_export",
    "wave_height_estimate",
    "wave_rose",
    "weather_day_types",
    "wind_direction_series",
    "wind_rose_by_hour",
    "wind_rose_images",
    "wind_rose_qa",
]
