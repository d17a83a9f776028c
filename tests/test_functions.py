from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stationlake.functions import angles, geo, moisture, money, numbers, times, units
from tests.support import create_df, collect_dicts, parse_utc, wall


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on argument tuples or single values."""

    def evaluate(function, sql_type, arguments):
        rows = [row if isinstance(row, tuple) else (row,) for row in arguments]
        columns = [f"c{i}" for i in range(len(rows[0]))]
        input_df = create_df(
            spark, ", ".join(f"{name} {sql_type}" for name in columns), rows
        )
        result_df = input_df.select(function(*map(F.col, columns)).alias("result"))
        return [row["result"] for row in collect_dicts(result_df)]

    return evaluate


def test_parse_number_accepts_only_plain_decimals(apply):
    cases = {" -3.5 ": -3.5, "+7": 7.0, ".5": 0.5, "5.": 5.0}
    cases |= dict.fromkeys(["MM", "nan", "Infinity", "", "1d", "1e3", "1 2", None])
    assert apply(numbers.parse_number, "string", cases) == list(cases.values())


def test_round_half_even_tolerates_floating_point_error(apply):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        0.125 + 5e-10: 0.12,
        0.125001: 0.13,
        2.675: 2.68,
        None: None,
    }
    assert apply(lambda v: numbers.round_half_even(v, 2), "double", cases) == list(
        cases.values()
    )


def test_round_half_away_tolerates_floating_point_error(apply):
    cases = {0.25: 0.3, -0.25: -0.3, 0.25 - 5e-10: 0.3, 0.2499: 0.2}
    assert apply(lambda v: numbers.round_half_away(v, 1), "double", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("source", "target", "value", "expected"),
    [
        ("C", "F", 100.0, 212),
        ("F", "C", -40.0, -40),
        ("kt", "m/s", 10.0, 5.14444),
        ("m/s", "mph", 5.14444, 11.507783),
        ("mph", "kt", 1.15078, 1),
        ("inHg", "hPa", 29.92, 1013.207888),
        ("hPa", "inHg", 33.8639, 1),
    ],
)
def test_converts_units_and_preserves_nulls(apply, source, target, value, expected):
    converted = apply(
        lambda v: units.convert(v, source, target), "double", [value, None]
    )
    assert converted == [pytest.approx(expected), None]


def test_convert_rejects_incompatible_units(spark):
    with pytest.raises(ValueError, match="cannot convert"):
        units.convert(F.lit(1), "C", "hPa")


def test_relative_humidity_is_capped_and_propagates_nulls(apply):
    actual = apply(
        moisture.relative_humidity, "double", [(20.0, 10.0), (10.0, 20.0), (20.0, None)]
    )
    assert actual == [pytest.approx(52.541326), 100, None]


def test_dewpoint_inverts_relative_humidity(apply):
    def round_trip(temp, dewpoint):
        return moisture.dewpoint(temp, moisture.relative_humidity(temp, dewpoint))

    assert apply(round_trip, "double", [(30.0, -5.0), (0.0, -1.0)]) == pytest.approx(
        [-5, -1]
    )
    invalid_inputs = [(20.0, 0.0), (20.0, -1.0), (-243.04, 50.0), (None, 50.0)]
    assert apply(moisture.dewpoint, "double", invalid_inputs) == [None] * 4


def test_parse_instant_accepts_epoch_seconds_and_iso_formats(apply):
    valid_inputs = [
        "1756731180",
        "1756731180.0",
        "2025-09-01T12:53:00Z",
        "2025-09-01 12:53:00",
        "2025-09-01T12:53Z",
        "2025-09-01T05:53:00-07:00",
        "2025-09-01T18:23:00.000+0530",
    ]
    assert set(apply(times.parse_instant, "string", valid_inputs)) == {
        parse_utc("2025-09-01 12:53")
    }
    invalid_inputs = [
        "junk",
        "",
        "now",
        "2025-09-01",
        "2025-02-30T00:00:00Z",
        "1756731180000",
        "1e400",
        None,
    ]
    assert set(apply(times.parse_instant, "string", invalid_inputs)) == {None}


def test_parse_wall_time_requires_exact_format(apply):
    cases = {"2024-03-10 02:30:00": wall("2024-03-10 02:30")}
    cases |= dict.fromkeys(
        ["2024-03-10T02:30:00", "2023-02-29 00:00:00", "2024-3-1 02:30:00"]
    )
    assert apply(times.parse_wall_time, "string", cases) == list(cases.values())


def test_instant_from_parts_infers_century_per_row(apply):
    parts = [
        (69, 1, 1, 0, 0),
        (70, 1, 1, 0, 0),
        (2024, 2, 29, 23, 59),
        (2024, 2, 30, 0, 0),
    ]
    expected = [
        parse_utc("2069-01-01"),
        parse_utc("1970-01-01"),
        parse_utc("2024-02-29 23:59"),
        None,
    ]
    assert apply(times.instant_from_parts, "int", parts) == expected


def test_minute_tolerance_is_inclusive_and_does_not_cross_hour_boundary(apply):
    timestamps = [
        parse_utc(f"2024-01-01 05:{time}")
        for time in ("06:59", "07:00", "13:00", "13:01")
    ]
    near_ten = apply(
        lambda time: times.is_near_minute(time, 10, 3), "timestamp", timestamps
    )
    assert near_ten == [False, True, True, False]
    end_of_hour = [parse_utc("2024-01-01 05:59")]
    assert apply(lambda t: times.is_near_minute(t, 0, 3), "timestamp", end_of_hour) == [
        False
    ]


def test_sector_normalizes_and_bins_directions(apply):
    cases = {
        360.0: 0,
        -5.0: 350,
        370.0: 10,
        9.99: 0,
        -1e-20: 350,
        float("inf"): None,
        None: None,
    }
    assert apply(angles.sector, "double", cases) == list(cases.values())


def test_compass_point_rounds_to_nearest_direction(apply):
    cases = {22: "N", 23: "NE", 337: "NW", 338: "N", None: None}
    assert apply(angles.compass_point, "int", cases) == list(cases.values())


def test_great_circle_distance_handles_date_line_and_antipodes(apply):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    assert apply(geo.great_circle_km, "double", pairs) == pytest.approx(
        [111.19493, 20015.087, 0]
    )


@pytest.mark.parametrize(
    ("cents", "count", "expected"),
    [(1, 2, "0.01"), (-1, 2, "-0.01"), (50_000, 100_001, "0.00")],
)
def test_mean_amount_avoids_double_rounding(spark, cents, count, expected):
    amount = (
        F.when(F.col("id") == 0, Decimal(cents) / 100)
        .otherwise(0)
        .cast("decimal(18,2)")
    )
    assert spark.range(count).agg(money.mean_amount(amount)).first()[0] == Decimal(
        expected
    )
