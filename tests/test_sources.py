"""Test the source parsers on edge cases. All malformed payloads and files here are synthetic."""

import json

import pytest

from stationlake.sources.airports import normalize_reports
from stationlake.sources.buoy_text import parse_buoy_files
from stationlake.sources.buoys import assemble_buoy_times
from stationlake.sources.field_maps import HISTORY_FIELDS, FieldMap
from stationlake.sources.payloads import (
    parse_first_observations,
    parse_observations,
    parse_response_bodies,
)
from tests.support import (
    make_response_body,
    create_df,
    make_observation,
    collect_dicts,
    tuples,
    parse_utc,
    wall,
)

VALID_OBSERVATION = make_observation("S", "2024-03-01 10:00:00", 50)


def make_responses_df(spark, *bodies):
    rows = [(response_id, 200, body) for response_id, body in enumerate(bodies)]
    return create_df(spark, "response_id bigint, status int, body string", rows)


def test_body_must_be_single_complete_json_value(spark):
    valid = [
        make_response_body(VALID_OBSERVATION),
        "{}",
        '{"observations": null}',
        '{"observations": "none"}',
        "[1]",
        "7",
    ]
    invalid = [
        None,
        "",
        "<html>",
        make_response_body(VALID_OBSERVATION)[:-1],
        make_response_body(VALID_OBSERVATION) + " x",
        make_response_body(VALID_OBSERVATION) + "}",
    ]
    invalid += [
        make_response_body(VALID_OBSERVATION) * 2,
        "{'observations': [1]}",
        '{"observations": [NaN]}',
        '{"a": 1,}',
    ]
    invalid += [
        make_response_body(VALID_OBSERVATION) + suffix
        for suffix in (',"x":1', ',"complete":true}', ",1", "]", '],"x":[')
    ]
    result_rows = tuples(
        parse_response_bodies(make_responses_df(spark, *valid, *invalid)),
        "response_id",
        "valid_json",
    )
    assert [is_valid for _, is_valid in result_rows] == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_malformed_element_does_not_affect_other_elements(spark):
    elements = [
        None,
        "offline",
        json.dumps(VALID_OBSERVATION),
        [VALID_OBSERVATION],
        VALID_OBSERVATION | {"stationID": None},
    ]
    elements += [
        VALID_OBSERVATION | {"obsTimeLocal": "2024-02-30 10:00:00"},
        VALID_OBSERVATION,
    ]
    parsed_df = parse_observations(
        make_responses_df(spark, make_response_body(*elements), "{", "{}"),
        HISTORY_FIELDS,
        "response_id",
    )
    assert tuples(parsed_df, "response_id", "position", "reason") == [
        *[(0, position, "not_an_object") for position in range(4)],
        (0, 4, "no_station"),
        (0, 5, "no_valid_time"),
        (0, 6, None),
        (1, -1, "unreadable_file"),
    ]


def test_invalid_value_nulls_only_its_column(spark):
    imperial = {"tempAvg": "--", "tempHigh": [1], "tempLow": "NaN", "dewptAvg": 3}
    malformed_observation = VALID_OBSERVATION | {
        "lat": True,
        "epoch": 1.5,
        "imperial": imperial,
        "qcStatus": -1,
        "uvHigh": 2,
    }
    (row,) = collect_dicts(
        parse_observations(
            make_responses_df(spark, make_response_body(malformed_observation)),
            HISTORY_FIELDS,
        )
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "position": 0,
        "station_id": "S",
        "local_time": wall("2024-03-01 10:00"),
        "qcstatus": "-1",
        "avg_dewpt": 3,
        "uv_max": 2,
    }


def test_only_first_observation_is_parsed_as_current(spark):
    bodies = [
        make_response_body(VALID_OBSERVATION, None),
        make_response_body(None, VALID_OBSERVATION),
        make_response_body(),
        make_response_body({"imperial": None}),
    ]
    result_rows = tuples(
        parse_first_observations(make_responses_df(spark, *bodies)),
        "response_id",
        "expired",
        "temp",
    )
    assert result_rows == [
        (0, False, 50),
        (1, True, None),
        (2, True, None),
        (3, False, None),
    ]


def test_field_map_rejects_unknown_types():
    with pytest.raises(ValueError, match="colour"):
        FieldMap.from_csv("parent,field,column,type\n,sky,sky,colour")


def parse_airport_values(spark, column, payloads, **options):
    rows = [
        (n, p if isinstance(p, str) else json.dumps(p)) for n, p in enumerate(payloads)
    ]
    reports_df = normalize_reports(
        create_df(spark, "report_id int, payload string", rows), **options
    )
    return [value for _, value in tuples(reports_df, "report_id", column)]


def test_zero_value_falls_back_to_next_field_alias(spark):
    payloads = [
        {"windSpeedKt": 0},
        {"windSpeed": 0},
        {"windSpeedKt": 0.0, "windSpeed": "10"},
        {"windSpeedKt": "", "windSpeed": 10},
        {"windSpeedKt": None, "windSpeed": 10},
        {"windSpeedKt": "0", "windSpeed": 10},
        {"windSpeedKt": "calm", "windSpeed": 10},
        {"windSpeedKt": True},
    ]
    ten_knots_mps = pytest.approx(5.14444)
    expected = [None, 0, ten_knots_mps, ten_knots_mps, ten_knots_mps, 0, None, None]
    assert parse_airport_values(spark, "wind_mps", payloads) == expected
    assert parse_airport_values(spark, "wind_mps", payloads[:3], keep_zero=True) == [
        0,
        0,
        0,
    ]


def test_invalid_airport_reports_have_rejection_reason(spark):
    payloads = [
        '{"icaoId": "QAAA", "obsTime": 17',
        {"icaoId": "", "obsTime": 17},
        {"station": "qaaa", "obsTime": "soon", "valid": "2024-03-01 10:00:00"},
        {"icaoId": "", "siteId": "qaaa ", "obsTime": 0, "valid": "2024-03-01 10:00:00"},
    ]
    expected_reasons = ["unreadable_payload", "no_station", "no_valid_time", None]
    assert parse_airport_values(spark, "reason", payloads) == expected_reasons
    assert parse_airport_values(spark, "station_id", payloads) == [
        None,
        None,
        "QAAA",
        "QAAA ",
    ]


def test_each_buoy_file_is_parsed_using_its_own_header(spark):
    modern_content = (
        "#YY MM DD hh mm WDIR WSPD PRES\r\n#yr mo dy hr mn degT m/s hPa\r\n\r\n"
        "2024 03 01 10 20   99 99.0  999.0\r\n"
        "2024 02 30 10 20  100  1.0 1000.0\r\n"
        "2024 03 01 10 MM  100  1.0 1000.0\r\n"
        "2024 03 01 10 30  100"
    )
    legacy_content = (
        "YY MM DD hh BAR\tWD\n99 12 31 23 9999.0 MM\n 00 01 01 00 1010 999 \n"
    )
    files_df = create_df(
        spark,
        "file_id int, content string",
        enumerate([modern_content, legacy_content, "", "#YY"], 1),
    )
    lines_df = parse_buoy_files(files_df, ["wdir", "wspd", "pres"])
    assert tuples(lines_df.filter("reason is null").drop("reason", "evidence")) == [
        (1, 4, parse_utc("2024-03-01 10:20"), 99, None, 999),
        (2, 2, parse_utc("1999-12-31 23:00"), None, None, None),
        (2, 3, parse_utc("2000-01-01 00:00"), None, None, 1010),
    ]
    assert tuples(lines_df.filter("reason is not null"), "line_no", "reason") == [
        (5, "no_valid_time"),
        (6, "no_valid_time"),
        (7, "wrong_field_count"),
    ]


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (
            "24 as YY, 3 as MM, 1 as DD, 10 as hh, 20 as mm",
            parse_utc("2024-03-01 10:20"),
        ),
        ("'1999' as Year, '3' as Month, '1' as Day", parse_utc("1999-03-01")),
        (
            "'2024-03-01T10:00:00+01:00' as obs_time, 1999 as YYYY",
            parse_utc("2024-03-01 09:00"),
        ),
        ("2024 as YYYY", None),
    ],
)
def test_buoy_timestamp_is_assembled_from_varying_schemas(spark, columns, expected):
    assembled_df = assemble_buoy_times(spark.sql(f"select {columns}, 5 as WSPD"))
    assert collect_dicts(assembled_df.drop("time_source")) == [
        {"time_utc": expected, "WSPD": 5}
    ]
