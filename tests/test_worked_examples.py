"""Test jobs on small inputs against hand-calculated expected results."""

import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationlake import jobs
from tests.support import (
    make_history_response,
    to_epoch,
    make_observation,
    read_parquet_report,
    make_reading,
    collect_dicts,
    tuples,
    parse_utc,
    wall,
)

TEN = "2024-03-12 10:00:00"
ELEVEN = "2024-03-12 11:00:00"
LAST_YEAR = "2023-03-05 08:00:00"
NOW = to_epoch("2024-03-12 20:00")
HOUR = 3600


def test_daily_upsert_replaces_matched_days_and_preserves_others(spark, tables, lake):
    initial_dir = tables(
        weather_raw=[make_reading("S", TEN, 10.0), make_reading("S", LAST_YEAR, 1.0)]
    )
    update_dir = tables(
        weather_raw=[make_reading("S", TEN, 20.0), make_reading("S", ELEVEN, 50.0)]
    )
    jobs.daily_rollup_upsert(spark, initial_dir, lake_dir=lake.root)
    for _ in range(2):
        daily_df = jobs.daily_rollup_upsert(spark, update_dir, lake_dir=lake.root)
        assert tuples(
            daily_df, "date", "temp_avg", "temp_low", "temp_high", "precip_total"
        ) == [
            (date(2023, 3, 5), 1, 1, 1, 0),
            (date(2024, 3, 12), 35, 20, 50, 0),
        ]


def test_daily_from_hourly_weights_hours_equally_and_upserts(spark, tables, lake):
    def run_daily_rollup(*hourly_temps):
        rows = [
            {"station_id": "S", "hour": hour, "temp_avg": temp}
            for hour, temp in hourly_temps
        ]
        daily_df = jobs.daily_from_hourly(
            spark, tables(stored_hourly=rows), lake_dir=lake.root
        )
        return tuples(daily_df, "hours", "temp_avg")

    assert run_daily_rollup((LAST_YEAR, 1.0), (TEN, 2.0)) == [(1, 1), (1, 2)]
    assert run_daily_rollup((TEN, 10.0), (ELEVEN, 20.0)) == [(1, 1), (2, 15)]


def test_rebuild_keeps_only_rows_from_history_responses(spark, tables):
    times = [TEN, "2024-03-12 10:30:00", ELEVEN, ELEVEN, LAST_YEAR]
    data_dir = tables(
        weather_raw=[make_reading("lost", TEN)],
        history_responses=[
            make_history_response(*[make_observation("S", time) for time in times])
        ],
    )
    assert tuples(jobs.tables_reset_rebuild(spark, data_dir)) == [
        ("S", 4, 3, 2, wall(LAST_YEAR), wall(ELEVEN))
    ]


def test_station_status_classifies_freshness_and_writes_report(spark, tables, lake):
    ages = [("edge", 4 * HOUR), ("edge", 9 * HOUR), ("late", 4 * HOUR + 1)]
    data_dir = tables(
        weather_raw=[
            {"station_id": station, "epoch": NOW - age} for station, age in ages
        ],
        station_registry=[
            {"station_key": key} for key in ("pws:edge", "icao:Q", "other:X")
        ],
    )
    status_df = jobs.station_status(spark, data_dir, lake_dir=lake.root)
    assert tuples(status_df) == tuples(
        read_parquet_report(lake, "station_status").drop("run")
    )
    assert tuples(status_df.drop("last_obs_utc")) == [
        ("icao:Q", True, 0, None, "silent"),
        ("pws:edge", True, 2, 14_400, "fresh"),
        ("pws:late", False, 1, 14_401, "stale"),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_latest_observation_breaks_ties_by_lowest_load_seq(
    spark, tables, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rows = [
        ("S", TEN),
        ("S", ELEVEN),
        ("S", ELEVEN),
        ("S", None),
        ("T", None),
        (None, TEN),
    ]
    latest_df = jobs.latest_observation(
        spark, tables(weather_raw=[make_reading(*row) for row in rows])
    )
    assert [row[:2] for row in tuples(latest_df)] == [(2, "S"), (5, "T")]


def test_reporting_gap_must_exceed_three_typical_intervals_and_one_hour(spark, tables):
    half_hour_offsets = [0, 1, 1, 2, 3, 6, 10]
    rows = [{"station_id": "S", "epoch": 1800 * offset} for offset in half_hour_offsets]
    assert tuples(jobs.reporting_gaps(spark, tables(weather_raw=rows))) == [
        ("S", parse_utc("1970-01-01 03:00"), parse_utc("1970-01-01 05:00"), 7200, 1800)
    ]


def test_airport_bias_uses_as_of_join_to_nearest_airport(spark, tables):
    latitudes = {"pws:S": 0.0, "icao:NEAR": 0.1, "icao:FAR": 0.2, "pws:alone": 5.0}
    reports = [("NEAR", NOW, 10), ("NEAR", NOW + HOUR, 20), ("FAR", NOW, 99)]
    readings = [
        (NOW - 1, 0.0),
        (NOW + 60, 53.0),
        (NOW + HOUR, 67.0),
        (NOW + 3 * HOUR, 0.0),
    ]
    data_dir = tables(
        station_registry=[
            {"station_key": key, "kind": key.partition(":")[0], "location": (lat, 0.0)}
            for key, lat in latitudes.items()
        ],
        airport_reports=[
            {
                "payload": json.dumps(
                    {"icaoId": icao_id, "obsTime": time, "tempC": celsius}
                )
            }
            for icao_id, time, celsius in reports
        ],
        weather_raw=[
            make_reading("S", None, temp, epoch=time) for time, temp in readings
        ],
    )
    assert tuples(jobs.nearest_airport_bias(spark, data_dir)) == [
        ("S", "NEAR", pytest.approx(11.1195, abs=1e-4), 2, 1, 2),
        ("alone", None, None, 0, None, None),
    ]


def test_period_summary_includes_station_with_no_readings_in_requested_period(
    spark, tables
):
    data_dir = tables(
        weather_raw=[make_reading("S", LAST_YEAR, 5.0)],
        stored_hourly=[{"station_id": "S", "hour": LAST_YEAR, "temp_avg": 5.0}],
    )
    for job in (jobs.period_summary, jobs.stored_period_summary):
        summary_df = job(spark, data_dir, periods=["1d"])
        assert tuples(summary_df, "station_id", "temp_avg", "precip_total") == [
            ("S", None, 0)
        ]


def test_readings_with_millisecond_epochs_are_not_dropped(spark, tables):
    epochs = [NOW - 9 * HOUR, 1000 * NOW]
    data_dir = tables(
        weather_raw=[
            make_reading("S", ELEVEN, epoch=epoch, avg_wnd_spd=1.0, tz="UTC")
            for epoch in epochs
        ]
    )
    assert tuples(jobs.series_decimation(spark, data_dir), "bucket") == [(0,), (99,)]
    assert tuples(jobs.station_status(spark, data_dir)) == [
        ("pws:S", False, 2, None, -999 * NOW, "fresh")
    ]
    assert tuples(jobs.incremental_delta_load(spark, data_dir), "mark_after") == [
        (1000 * NOW,)
    ]
    (audit,) = collect_dicts(jobs.clock_audit(spark, data_dir))
    assert (audit["mismatched"], audit["max_error_seconds"]) == (
        1,
        epochs[1] - epochs[0],
    )
    alerts_df = jobs.stream_staleness_alerts(spark, data_dir)
    assert tuples(alerts_df, "last_seen_utc", "recovered_utc") == [
        (parse_utc(ELEVEN), None)
    ]


def test_buoy_archive_load_resolves_timestamp_source_per_row(spark, tables, lake):
    date_parts = {"year": 24, "month": 3, "day": 1}
    archive_rows = [
        {"date_time": "2024-03-01T02:00:00+02:00", "atmp": "1"},
        {**date_parts, "atmp": "nan", "wdir": " 90 "},
        {"obs_time": "2024-03-02 00:00:00Z", **date_parts},
        {**date_parts, "year": 70, "hour": 5},
        {"date_time": "", "obs_time": "2024-03-03 00:00:00"},
        {"date_time": "2024-03-03 00:00"},
        {**date_parts, "month": 2, "day": 30},
    ]
    data_dir = tables(
        buoy_archive=[{"station_id": "007", **row} for row in archive_rows]
    )
    for _ in range(2):
        loaded_df = jobs.buoy_archive_load(spark, data_dir, lake_dir=lake.root)
        assert tuples(
            loaded_df, "record_id", "time_utc", "time_source", "temp_c", "wind_dir"
        ) == [
            (2, parse_utc("2024-03-01"), "parts", None, 90),
            (3, parse_utc("2024-03-02"), "obs_time", None, None),
            (4, parse_utc("1970-03-01 05:00"), "parts", None, None),
        ]


def test_buoy_archive_load_tolerates_missing_columns(spark, tmp_path):
    archive_data = {
        "record_id": [1],
        "station_id": ["007"],
        "obs_time": [TEN],
        "gst": ["2.5"],
    }
    pq.write_table(pa.table(archive_data), tmp_path / "buoy_archive.parquet")
    loaded_df = jobs.buoy_archive_load(spark, str(tmp_path))
    assert tuples(loaded_df, "time_utc", "gust_mps", "temp_c") == [
        (parse_utc(TEN), 2.5, None)
    ]


def test_converts_units_and_derives_humidity_and_dew_point(spark, tables):
    reading = make_reading(
        "S", TEN, 68.0, avg_dewpt=50.0, avg_humidity=50.0, avg_wnd_spd=22.36936
    )
    data_dir = tables(
        weather_raw=[
            reading,
            reading | {"avg_humidity": None},
            make_reading("T", TEN, 68.0, avg_dewpt=50.0),
        ]
    )
    converted_rows = tuples(
        jobs.raw_unit_conversion(spark, data_dir), "temp_c", "dewpoint_c", "wind_mps"
    )
    assert converted_rows[-1] == pytest.approx((20, 10, 10))
    dew_points = tuples(jobs.derive_dewpoint(spark, data_dir), "load_seq", "dewpoint_c")
    assert dew_points == [(1, pytest.approx(9.26, abs=0.01)), (2, None), (3, None)]
    assert tuples(
        jobs.derive_humidity(spark, data_dir), "load_seq", "humidity", "derived"
    ) == [
        (1, 50, False),
        (2, None, False),
        (3, pytest.approx(52.54, abs=0.01), True),
    ]


def test_detects_stuck_sensor_runs_and_temperature_spikes(spark, tables):
    temps = [50.0] * 7 + [66.0, 50.0, 65.0] + [50.0] * 6
    data_dir = tables(
        weather_raw=[
            make_reading("S", None, temp, epoch=i * HOUR)
            for i, temp in enumerate(temps)
        ]
    )
    runs_df = jobs.stuck_sensor_runs(spark, data_dir)
    spikes_df = jobs.temperature_spikes(spark, data_dir)
    assert tuples(runs_df) == [
        ("S", parse_utc("1970-01-01"), parse_utc("1970-01-01 06:00"), 7, 50)
    ]
    assert tuples(spikes_df) == [(8, "S", parse_utc("1970-01-01 07:00"), 66, 50, 50)]


def test_trend_weights_days_equally_and_baseline_excludes_outlier(spark, tables):
    rows = [make_reading("S", "2024-03-01", 10.0)] * 15 + [
        make_reading("S", "2024-03-05", 18.0)
    ] * 5
    data_dir = tables(weather_raw=[*rows, make_reading("S", "2024-03-06", -999.0)])
    march = date(2024, 3, 1)
    assert tuples(jobs.temperature_trend(spark, data_dir)) == [("S", march, 2, 14, 2)]
    (baseline,) = tuples(jobs.sensor_baseline_clipping(spark, data_dir))
    assert baseline[2:] == pytest.approx((21, 20, 1, 12, 12**0.5, 10, 18))


def test_wind_and_wave_roses_normalize_directions_and_count_calm_winds(spark, tables):
    winds = [(0.0, None), (2.0, 360.0), (5.0, 9.9), (7.0, -5.0), (1.0, None)]
    waves = [
        (TEN, "10", "9"),
        (TEN, "360", "1"),
        (ELEVEN, "5", "2"),
        (LAST_YEAR, "nan", "3"),
    ]
    data_dir = tables(
        weather_raw=[
            make_reading("S", TEN, avg_wnd_spd=mph, avg_wnd_dir=angle)
            for mph, angle in winds
        ],
        buoy_readings=[
            {
                "station_id": "1",
                "feed": "stdmet",
                "time_utc": parse_utc(time),
                "mwd": mwd,
                "wvht": wvht,
            }
            for time, mwd, wvht in waves
        ],
    )
    sectors = [row[2:] for row in tuples(jobs.wind_rose_by_hour(spark, data_dir))]
    assert sectors == [(-1, 1, 0.25, 0), (0, 2, 0.5, 3.5), (350, 1, 0.25, 7)]
    assert tuples(jobs.wave_rose(spark, data_dir)) == [("1", 0, 2, 1, 1.5, 2)]


def test_site_clusters_identity_groups_and_neighbour_check_for_collinear_stations(
    spark, tables
):
    # A hundredth of a degree of latitude is 1.1 km.
    stations = {
        "A": (0.0, "x", 50.0),
        "B": (0.01, "X", 52.0),
        "C": (0.02, "", 60.0),
        "D": (1.0, "", 0.0),
    }
    data_dir = tables(
        station_registry=[
            {
                "station_key": f"pws:{name}",
                "location": (lat, 0.0),
                "ids": {"twc": twc_id},
            }
            for name, (lat, twc_id, _) in stations.items()
        ],
        weather_raw=[
            make_reading(name, TEN, attrs[-1], epoch=NOW)
            for name, attrs in stations.items()
        ],
    )
    sites = tuples(jobs.station_site_clusters(spark, data_dir), "site_key", "site_size")
    assert sites == [("pws:A", 3)] * 3 + [("pws:D", 1)]
    groups = tuples(jobs.station_identity_groups(spark, data_dir), "group_key")
    assert groups == [("pws:A",), ("pws:A",), ("pws:C",), ("pws:D",)]
    deviations = tuples(
        jobs.neighbour_check(spark, data_dir), "station_id", "mean_deviation"
    )
    assert deviations == [("A", -6), ("B", -3), ("C", 9)]


def test_sensor_inventory_classifies_working_lapsed_and_absent(spark, tables):
    data_dir = tables(
        weather_raw=[
            make_reading("S", LAST_YEAR, 1.0, uv_max=2.0),
            make_reading("S", TEN, 1.0),
        ]
    )
    status_by_sensor = dict(
        tuples(jobs.sensor_inventory(spark, data_dir), "sensor", "status")
    )
    assert [status_by_sensor[name] for name in ("thermometer", "uv", "solar")] == [
        "working",
        "lapsed",
        "absent",
    ]


def test_rejected_records_are_counted_by_reason(spark, tables):
    responses = [
        make_history_response(
            make_observation("S", TEN), make_observation("S", ELEVEN)
        ),
        make_history_response(make_observation("S", "noon"), None),
    ]
    assert tuples(
        jobs.feed_reject_rates(spark, tables(history_responses=responses))
    ) == [
        ("history", "accepted", 2, 1, 0.5),
        ("history", "no_valid_time", 1, 2, 0.25),
        ("history", "not_an_object", 1, 2, 0.25),
    ]


def test_current_conditions_uses_only_first_observation_of_successful_poll(
    spark, tables
):
    poll = make_history_response(
        make_observation("S", TEN, 50), make_observation("T", TEN, 60)
    ) | {"endpoint": "current"}
    data_dir = tables(
        live_responses=[poll, poll | {"status": 503}, poll | {"endpoint": "day"}]
    )
    current_df = jobs.current_conditions(spark, data_dir)
    assert tuples(current_df, "expired", "station_id", "temp") == [
        (False, "S", 50),
        (True, None, None),
    ]


def test_backfill_chunk_is_pending_until_response_has_observations(spark, tables):
    data_dir = tables(
        station_registry=[{"station_key": "pws:S"}],
        history_responses=[
            make_history_response(make_observation("S", TEN))
            | {"file_name": "S_20230313_20230412.json"},
            make_history_response() | {"file_name": "S_20230413_20230513.json"},
        ],
    )
    pending = tuples(
        jobs.history_backfill_pending(spark, data_dir), "chunk_end", "attempts"
    )
    assert (len(pending), pending[0], pending[-1]) == (
        11,
        (date(2023, 5, 13), 1),
        (date(2024, 3, 12), 0),
    )


def test_recent_observations_use_inclusive_six_hour_lookback(spark, tables):
    reports = [
        {"icaoId": "q", "obsTime": NOW - age, "windSpeedKt": 10}
        for age in (21_600, 21_601)
    ]
    data_dir = tables(
        airport_reports=[{"payload": json.dumps(report)} for report in reports]
    )
    recent_df = jobs.recent_si_observations(spark, data_dir)
    assert tuples(recent_df, "row_id", "station_id", "wind_mps") == [
        (1, "Q", pytest.approx(5.14444))
    ]


def test_regions_are_ranked_by_revenue_then_name(spark, tables):
    sales = [
        (None, 2),
        ("west", 1),
        ("west", 1),
        ("West", 2),
        ("East", None),
        ("North", 3),
    ]
    rows = [
        {"region": region, "total_sale": total and Decimal(total)}
        for region, total in sales
    ]
    ranking = tuples(jobs.sales_by_region(spark, tables(equipment_sales=rows)))
    assert [region for _, region, _ in ranking] == [
        "North",
        "West",
        "west",
        None,
        "East",
    ]
