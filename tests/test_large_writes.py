"""Test that large tables are copied and updated without shuffling their wide rows."""

import pytest
from pyspark.sql import functions as F

from stationlake import jobs
from stationlake.schemas import TableSpec
from stationlake.sources.payloads import as_json_files
from stationlake.storage import table as storage
from tests.event_log import EventLog
from tests.support import (
    make_history_response,
    create_df,
    make_observation,
    make_reading,
    tuples,
    wall,
)

NOTES = TableSpec("notes", {"id": "bigint", "note": "string"}, key=("id",))


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that zeroes the size thresholds so all tables and files count as large."""

    def zero_size_thresholds():
        monkeypatch.setattr(storage, "SMALL_REWRITE_BYTES", 0, raising=False)
        monkeypatch.setattr(storage, "MIN_ROWS_PER_FILE", 0, raising=False)

    return zero_size_thresholds


def get_shuffled_columns(log):
    return set().union(*log.exchanged("Exchange"))


def make_notes_df(spark, count):
    return spark.range(count, numPartitions=1).withColumn(
        "note", F.col("id").cast("string")
    )


@pytest.mark.parametrize(("count", "gathered"), [(100, True), (100_000, False)])
def test_table_copy_shuffles_only_to_avoid_small_files(
    spark, lake, tmp_path, count, gathered
):
    with EventLog(spark, tmp_path) as log:
        table = lake.seeded_table(NOTES, lambda: make_notes_df(spark, count))
    assert ("note" in get_shuffled_columns(log), table.read().count()) == (
        gathered,
        count,
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_large_upsert_replaces_only_matching_keys(
    spark, lake, tmp_path, as_if_large, request, broadcasts
):
    as_if_large()
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    edge_cases_df = create_df(
        spark, NOTES.ddl, [(None, "old"), (None, "old"), (7, "7"), (8, "8")]
    )
    table = lake.seeded_table(
        NOTES, lambda: make_notes_df(spark, 300_000).union(edge_cases_df)
    )
    upsert_rows = [(None, "new"), *[(key, "new") for key in range(0, 300_100, 7)]]
    with EventLog(spark, tmp_path) as log:
        assert table.upsert(create_df(spark, NOTES.ddl, upsert_rows)) == len(
            upsert_rows
        )
    unchanged_rows = [(key, str(key)) for key in [*range(300_000), 8] if key % 7]
    assert tuples(table.read()) == [
        upsert_rows[0],
        *sorted(upsert_rows[1:] + unchanged_rows),
    ]
    assert not (broadcasts and "note" in get_shuffled_columns(log))


def test_large_cache_refresh_does_not_shuffle_response_bodies(
    spark, tables, tmp_path, as_if_large
):
    data_dir = tables(
        weather_raw=[
            make_reading(station, "2024-03-01 10:00", 1.0) for station in "ST"
        ],
        history_responses=[
            make_history_response(make_observation("S", "2024-03-01 10:30:00", 3))
        ],
    )
    expected = tuples(
        jobs.response_cache_refresh(spark, data_dir, as_of=wall("2024-03-02"))
    )
    as_if_large()
    with EventLog(spark, tmp_path) as log:
        actual = tuples(
            jobs.response_cache_refresh(spark, data_dir, as_of=wall("2024-03-02"))
        )
    assert actual == expected
    assert {row[0] for row in actual if row[-1]} == {"S"}
    assert "body" not in get_shuffled_columns(log)


def test_payloads_are_staged_as_small_compressed_files(spark):
    responses_df = spark.range(500, numPartitions=1).selectExpr(
        "id as response_id", "200 as status", "'{}' as body"
    )
    with as_json_files(responses_df) as staged_df:
        assert [file.endswith(".json.gz") for file in staged_df.inputFiles()] == [
            True
        ] * 3
        assert tuples(staged_df) == tuples(responses_df)


def test_maintenance_deduplicates_without_shuffling_readings(
    spark, tables, lake, tmp_path, as_if_large
):
    first_row = make_reading("S", "2024-03-01 10:00", 1.0, load_seq=1)
    other_rows = [
        make_reading("S", "2024-03-01 10:00", 2.0, load_seq=2),
        make_reading("S", "2024-03-01 11:00", 3.0, load_seq=3),
        make_reading("GONE", "2024-02-01 10:00", 4.0, load_seq=4),
        make_reading(None, "2024-03-01 10:00", 5.0, load_seq=5),
    ]
    data_dir = tables(weather_raw=[*other_rows, first_row, first_row])
    as_if_large()
    with EventLog(spark, tmp_path) as log:
        jobs.lake_upkeep_run(spark, data_dir, station_id="GONE", lake_dir=lake.root)
    raw_df = spark.read.parquet(f"{lake.root}/weather_raw.parquet")
    assert tuples(raw_df, "load_seq", "avg_temp", "hour") == [
        (1, 1.0, wall("2024-03-01 10:00")),
        (3, 3.0, wall("2024-03-01 11:00")),
    ]
    # Only null-key rows are shuffled with all their columns, into the buckets of their side table.
    full_row_shuffles = [
        columns for columns in log.exchanged("Exchange") if "wnd_gust_min" in columns
    ]
    assert full_row_shuffles and all(
        "part_of_8" in columns for columns in full_row_shuffles
    )
