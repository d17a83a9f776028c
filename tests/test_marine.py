import json
from datetime import date

import pytest

from stationlake import jobs
from tests.support import read_json_report, read_lake_table, tuples, parse_utc

OBSERVATION_TIME = parse_utc("2024-03-01 10:10")


def make_buoy_record(feed, time=OBSERVATION_TIME, **measures):
    return {"station_id": "007", "feed": feed, "time_utc": time, **measures}


@pytest.fixture
def two_feeds(tables):
    return tables(
        buoy_readings=[
            make_buoy_record("stdmet", wspd="1", gst="1", wvht="1"),
            make_buoy_record("stdmet", wspd="2", gst="MM", pres="1000", wtmp="9"),
            make_buoy_record("cwind", wspd="nan", gst="3"),
            make_buoy_record("cwind", parse_utc("2024-03-01 10:10:01"), wspd="4"),
            make_buoy_record("ocean", parse_utc("2024-03-01 11:10"), wspd="5"),
            make_buoy_record("stdmet", None, wspd="6"),
        ]
    )


def test_buoy_merge_prefers_non_null_stdmet_values(spark, two_feeds, lake):
    for _ in range(2):
        air_df = jobs.buoy_air_merge(spark, two_feeds, lake_dir=lake.root)
        assert tuples(air_df, "wspd", "gst", "pres") == [(2, 3, 1000), (4, None, None)]
        water_df = jobs.buoy_water_merge(spark, two_feeds, lake_dir=lake.root)
        assert tuples(water_df, "time_utc", "wvht", "wtmp") == [
            (OBSERVATION_TIME, None, 9)
        ]


def test_column_merge_writes_nulls_and_preserves_other_columns(spark, two_feeds, lake):
    for second_row_outcome in ("inserted", "updated"):
        merged_df = jobs.buoy_column_merge(spark, two_feeds, lake_dir=lake.root)
        assert tuples(merged_df, "wspd", "gst", "pres", "outcome") == [
            (None, 3, 1000, "updated"),
            (4, None, None, second_row_outcome),
        ]


def test_stale_airport_report_does_not_overwrite_correction(spark, tables, lake):
    def make_report(report_id, station="QA", time="2024-03-01T10:10:00Z", **values):
        payload = json.dumps({"icaoId": station, "obsTime": time, **values})
        return {"report_id": report_id, "payload": payload}

    original_report = make_report(1, tempC=1, dewpointC=1)
    later_reports = [
        make_report(2, "qa", int(OBSERVATION_TIME.timestamp()), tempC=0),
        make_report(3, "QB"),
        make_report(4, ""),
    ]
    registry = [{"station_key": "icao:QA", "kind": "icao"}]
    for reports in (
        [original_report, *later_reports],
        [original_report],
        later_reports,
    ):
        data_dir = tables(airport_reports=reports, station_registry=registry)
        merged_df = jobs.airport_table_merge(spark, data_dir, lake_dir=lake.root)
        assert tuples(merged_df, "station_id", "temp_c", "dewpoint_c") == [
            ("QA", 0, None)
        ]
    assert tuples(
        read_lake_table(lake, "airport_quarantine"), "report_id", "reason"
    ) == [(4, "no_station")]


def test_buoy_coverage_is_relative_to_available_sensors(spark, tables):
    def make_record(station, minute, **measures):
        time = parse_utc(f"2024-03-01 10:{minute}")
        return {"station_id": station, "feed": "stdmet", "time_utc": time, **measures}

    all_measures = dict.fromkeys(["wdir", "wspd", "gst", "pres", "atmp", "dewp"], "1")
    rows = [
        make_record("1", 10, **all_measures),
        make_record("1", 20, wspd="1"),
        make_record("1", 30, wspd="1", gst="1"),
    ]
    rows += [
        make_record("2", 13, wspd="1", wvht="1"),
        make_record("2", 14, wspd="nan", wvht="1"),
    ]
    registry = [{"station_key": f"ndbc:{code}", "kind": "ndbc"} for code in "123"]
    report_df = jobs.buoy_coverage_report(
        spark, tables(buoy_readings=rows, station_registry=registry)
    )
    assert tuples(report_df) == [("1", 2, 0), ("2", 1, 1), ("3", 0, 0)]


def test_buoy_airport_summary_applies_hours_and_units_options(spark, tables, lake):
    payload = {
        "icaoId": "QA",
        "obsTime": "2024-03-12 09:00:00",
        "tempC": 20,
        "dewpointC": 10,
    }
    data_dir = tables(
        airport_reports=[{"payload": json.dumps(payload)}],
        station_registry=[
            {"station_key": key, "kind": key[:4]} for key in ("icao:QA", "ndbc:1")
        ],
    )
    jobs.buoy_airport_summary(spark, data_dir, hours=11, units="si", lake_dir=lake.root)
    rows_by_source = {
        row["source"]: row for row in read_json_report(lake, "buoy_airport_summary")
    }
    buoy = rows_by_source["BUOY"]
    airport = rows_by_source["METAR"]
    assert (buoy["count"], buoy["temp_avg"], buoy["period_hours"]) == (0, None, 11)
    assert (airport["temp_avg"], airport["time_end_utc"]) == (
        20,
        "2024-03-12T09:00:00+00:00",
    )
    assert airport["humidity_avg"] == pytest.approx(52.541326)


def test_buoy_text_load_filters_by_feed_station_date_and_column(spark, tables):
    content = "#YY MM DD hh WSPD GST\n" + "\n".join(
        f"24 03 0{day} 23 {day} 9" for day in (1, 2, 3)
    )
    files = [
        {"station_id": station, "feed": feed, "content": content}
        for station in ("007", "7")
        for feed in ("stdmet", "cwind")
    ]
    lines_df = jobs.buoy_text_load(
        spark,
        tables(buoy_files=files),
        feed="cwind",
        stations=["007"],
        first_date=date(2024, 3, 2),
        last_date=date(2024, 3, 2),
        measures=["wspd"],
    )
    assert tuples(lines_df) == [
        (2, 3, "007", "cwind", parse_utc("2024-03-02 23:00"), 2)
    ]
