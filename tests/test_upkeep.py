from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationlake import jobs
from stationlake.plans.upkeep.migrations import RAW_WITH_BUCKETS, migrate_hourly
from stationlake.plans.upkeep.repairs import purge_station, reset_tables
from stationlake.schemas import WEATHER_DAILY, WEATHER_HOURLY, WEATHER_RAW
from stationlake.sources.tables import read_as_stored
from stationlake.storage.lake import ScratchLake
from tests.support import (
    list_data_files,
    read_json_report,
    read_parquet_report,
    make_reading,
    list_report_files,
    read_lake_table,
    tuples,
    wall,
)

DST_GAP_TIME = "2024-03-10 02:00:00"


@pytest.fixture
def mixed_stations(tables):
    rows = [make_reading(station, "2024-03-01") for station in ("S", "s", None, None)]
    return tables(weather_raw=[*rows, make_reading("S", "2023-03-01")])


def lake_with_raw_copy(spark, data_dir):
    lake = ScratchLake(spark)
    lake.seeded_table(WEATHER_RAW, lambda: read_as_stored(spark, data_dir, WEATHER_RAW))
    return lake


def test_wall_clock_times_are_independent_of_session_time_zone(
    spark, tables, configure
):
    data_dir = tables(weather_raw=[make_reading("S", "2024-03-10 02:30")])
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    backfilled_df = jobs.raw_time_backfill(spark, data_dir)
    assert tuples(backfilled_df, "hour", "day") == [
        (wall(DST_GAP_TIME), date(2024, 3, 10))
    ]


def test_backfill_rerun_fills_only_nulls(spark, tables, lake):
    data_dir = tables(
        weather_raw=[make_reading("S", "2024-03-01 10:30", avg_temp=float("nan"))]
    )
    partial_buckets = {"hour": F.lit("1999-01-01 00:00:00"), "day": F.lit(None)}
    raw_df = read_as_stored(spark, data_dir, WEATHER_RAW)
    table = lake.seeded_table(
        RAW_WITH_BUCKETS, lambda: raw_df.withColumns(partial_buckets)
    )
    backfilled_df = jobs.raw_time_backfill(spark, data_dir, lake_dir=lake.root)
    assert tuples(backfilled_df, "hour", "day") == [
        (wall("1999-01-01"), date(2024, 3, 1))
    ]
    assert table.read().filter(F.isnan("avg_temp")).count() == 1


def test_hourly_migration_is_idempotent(spark, tables):
    rows = [
        {
            "station_id": "S",
            "hour": DST_GAP_TIME,
            "temp_avg": float("nan"),
            "uv_max": 1.0,
        },
        {
            "station_id": "T",
            "hour": DST_GAP_TIME,
            "local_time": wall("2024-03-10 02:07"),
        },
    ]
    migrated_df = jobs.hourly_schema_migration(spark, tables(stored_hourly=rows))
    assert tuples(migrated_df, "hour", "local_time", "temp_avg") == [
        (wall(DST_GAP_TIME), wall(DST_GAP_TIME), None),
        (wall(DST_GAP_TIME), wall("2024-03-10 02:07"), None),
    ]
    assert tuples(migrate_hourly(migrated_df)) == tuples(migrated_df)


def test_migration_fails_on_unparseable_hour_and_preserves_source_table(
    spark, tables, lake
):
    rows = [{"station_id": "S", "hour": hour} for hour in (DST_GAP_TIME, "noon")]
    with pytest.raises(Exception, match="cannot read hour as timestamp_ntz: noon"):
        jobs.hourly_schema_migration(
            spark, tables(stored_hourly=rows), lake_dir=lake.root
        )
    assert tuples(read_lake_table(lake, "stored_hourly"), "hour") == [
        (DST_GAP_TIME,),
        ("noon",),
    ]
    assert not lake.table(WEATHER_HOURLY).exists()


def test_hourly_upsert_fully_replaces_matched_rows_and_preserves_others(
    spark, tables, lake
):
    hourly_rows = [
        {"station_id": s, "hour": DST_GAP_TIME, "temp_avg": 1.0, "temp_max": 2.0}
        for s in "ST"
    ]
    raw_rows = [
        make_reading("S", DST_GAP_TIME, temp_max=99.0, pressure_trend=trend)
        for trend in (0.25, 0.75)
    ]
    columns = ("station_id", "temp_max", "pressure_avg", "precip_total")
    initial_df = jobs.hourly_rollup_upsert(
        spark, tables(stored_hourly=hourly_rows), lake_dir=lake.root
    )
    assert tuples(initial_df, *columns) == [("S", 2, None, None), ("T", 2, None, None)]
    for _ in range(2):
        upserted_df = jobs.hourly_rollup_upsert(
            spark, tables(weather_raw=raw_rows), lake_dir=lake.root
        )
        assert tuples(upserted_df, *columns) == [
            ("S", None, 0.5, 0),
            ("T", 2, None, None),
        ]
        assert tuples(upserted_df, "station_id", "local_time") == [
            ("S", wall(DST_GAP_TIME)),
            ("T", None),
        ]


@pytest.mark.parametrize(("stored_temp", "verdict"), [(100.0, "pass"), (99.9, "fail")])
def test_drift_check_writes_verdict_report(spark, tables, lake, stored_temp, verdict):
    data_dir = tables(
        stored_hourly=[
            {"station_id": "S", "hour": DST_GAP_TIME, "temp_avg": stored_temp}
        ],
        weather_raw=[make_reading("S", DST_GAP_TIME, avg_temp=100.5)],
    )
    jobs.rollup_drift_check(spark, data_dir, lake_dir=lake.root)
    assert [
        row["verdict"] for row in read_json_report(lake, "rollup_drift_verdict")
    ] == [verdict]


def test_purge_removes_station_from_all_data_files(spark, mixed_stations, caplog):
    lake = lake_with_raw_copy(spark, mixed_stations)
    counts_df = purge_station(lake, [WEATHER_RAW, WEATHER_DAILY], "S").drop(
        "table_name"
    )
    assert tuples(counts_df) == [(None, 2, 2), ("S", 2, 0), ("s", 1, 1)]
    assert "weather_daily does not exist" in caplog.text
    all_files_df = spark.read.parquet(lake.root, recursiveFileLookup=True)
    assert tuples(all_files_df, "station_id") == [(None,), (None,), ("s",)]
    rerun_counts_df = purge_station(lake, [WEATHER_RAW], "S").drop("table_name")
    assert tuples(rerun_counts_df) == [(None, 2, 2), ("s", 1, 1)]


def test_purge_does_not_modify_source_tables(spark, mixed_stations):
    source_dir = lake_with_raw_copy(spark, mixed_stations).root
    files_before = list_data_files(source_dir)
    counts_df = jobs.station_purge(spark, source_dir, station_id="S")
    assert ("weather_raw", "S", 2, 0) in tuples(counts_df)
    assert list_data_files(source_dir) == files_before


def test_reset_leaves_empty_tables_with_expected_schema(spark, mixed_stations):
    lake = lake_with_raw_copy(spark, mixed_stations)
    reset_tables(lake, [WEATHER_RAW, WEATHER_DAILY])
    for spec in (WEATHER_RAW, WEATHER_DAILY):
        df = read_lake_table(lake, spec.name)
        assert df.isEmpty() and df.dtypes[:-1] == list(spec.columns.items())


def test_freshness_check_skips_unreadable_table(spark, mixed_stations, caplog):
    # Simulate a corrupt Parquet file.
    Path(mixed_stations, "buoy_readings.parquet").write_text("this is not Parquet")
    freshness_df = jobs.table_freshness(spark, mixed_stations)
    assert set(tuples(freshness_df, "table_name")) == {("weather_raw",)}
    assert "buoy_readings cannot be read" in caplog.text


def test_column_profile_writes_one_report_per_table(spark, mixed_stations, lake):
    jobs.column_profile_report(spark, mixed_stations, lake_dir=lake.root)
    for table_name, column_count in (("weather_raw", 38), ("stored_hourly", 22)):
        (file,) = list_report_files(lake, f"{table_name}_profile", "csv")
        header, *lines = file.read_text().splitlines()
        assert header.startswith("column_name,position,data_type")
        assert [int(line.split(",")[1]) for line in lines] == list(
            range(1, column_count + 1)
        )


def test_deduplication_keeps_first_row_and_quarantines_null_keys(spark, tables, lake):
    temps = {"agree": [None, float("nan")], "differ": [None, 1.0], None: [5.0]}
    rows = [
        make_reading(s, "2024-03-01", avg_temp=t, uv_max=3.0)
        for s in temps
        for t in temps[s]
    ]
    deduplicated_df = jobs.raw_deduplicate(
        spark, tables(weather_raw=rows), lake_dir=lake.root
    )
    assert tuples(deduplicated_df, "load_seq", "avg_temp", "copies", "conflicting") == [
        (1, None, 2, False),
        (3, None, 2, True),
    ]
    assert tuples(read_lake_table(lake, "weather_raw_deduplicated"), "uv_max") == [
        (3,),
        (3,),
    ]
    assert tuples(read_parquet_report(lake, "raw_without_key"), "avg_temp") == [(5,)]
