from xml.etree import ElementTree

from stationlake import jobs
from tests.support import list_report_files, tuples, parse_utc, wall

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


def make_wind_reading(station, hour, speed, direction):
    key = {"station_id": station, "local_time": wall(f"2024-03-01 {hour:02}:00")}
    return key | {"avg_wnd_spd": speed, "avg_wnd_dir": direction}


def test_wind_direction_uses_circular_mean(spark, tables):
    rows = [
        make_wind_reading("S", 1, 5.0, 350.0),
        make_wind_reading("S", 1, 9.0, 370.0),
        make_wind_reading("S", 1, 0.0, 90.0),
    ]
    rows += [
        make_wind_reading("S", 2, 5.0, 90.0),
        make_wind_reading("S", 2, 5.0, 270.0),
    ]
    rows += [
        make_wind_reading("S", 3, 5.0, 359.0),
        make_wind_reading("S", 3, 5.0, 0.0),
        make_wind_reading("S", 4, 5.0, 202.5),
    ]
    series_df = jobs.wind_direction_series(spark, tables(weather_raw=rows))
    assert [row[-2:] for row in tuples(series_df)] == [
        (0, "N"),
        (None, None),
        (0, "N"),
        (203, "SW"),
    ]


def test_wind_rose_qa_retains_output_of_each_run(spark, tables, lake):
    rows = [
        make_wind_reading("jammed", 1, 5.0, d)
        for d in (15.0, 25.0, 35.0, *[185.0] * 4, None)
    ]
    data_dir = tables(weather_raw=[*rows, make_wind_reading("still", 1, 0.0, 10.0)])
    for _ in range(2):
        assert tuples(jobs.wind_rose_qa(spark, data_dir, lake_dir=lake.root)) == [
            ("jammed", 8, 0, 1, 7, 180, 4, 1, False, True),
            ("still", 1, 1, 0, 0, None, 0, 0, True, False),
        ]
    assert (
        len(
            {file.parent for file in list_report_files(lake, "wind_rose_qa", "parquet")}
        )
        == 2
    )


def test_renders_well_formed_svg_per_station(spark, tables, lake):
    station_name = 'Mast <1> & "100%"\n\\ Ørsted'
    wave_reading = {
        "station_id": "7",
        "feed": "stdmet",
        "time_utc": parse_utc("2024-03-01"),
        "mwd": "185",
    }
    data_dir = tables(
        weather_raw=[
            make_wind_reading("S", 1, 5.0, 95.0),
            make_wind_reading("S", 1, 0.0, None),
            make_wind_reading("S", 23, 0.0, None),
        ],
        buoy_readings=[wave_reading | {"wvht": "1.5"}],
        station_registry=[
            {"station_key": "pws:S", "kind": "pws", "names": {"twc": station_name}}
        ],
    )
    images_df = jobs.wind_rose_images(spark, data_dir, lake_dir=lake.root)
    assert tuples(images_df, "station_key", "roses", "readings") == [
        ("ndbc:7", 1, 1),
        ("pws:S", 2, 3),
    ]

    wave_svg, wind_svg = (
        ElementTree.parse(file)
        for file in list_report_files(lake, "rose_images", "svg")
    )
    labels = [element.text for element in wind_svg.iter(f"{SVG_NAMESPACE}text")]
    assert {"01:00 · calm 50%", "23:00 · calm 100%"} < set(labels)
    assert "pws:S · " + station_name.replace("\n", " ") in labels
    assert labels[-1].startswith("3 readings from 2024-03-01 to 2024-03-01")

    def get_petal_tip(svg):
        (petal,) = svg.iter(f"{SVG_NAMESPACE}path")
        return [
            float(coordinate) for coordinate in petal.get("d").split("L")[1].split()
        ]

    (wind_x, wind_y), (wave_x, wave_y) = get_petal_tip(wind_svg), get_petal_tip(
        wave_svg
    )
    assert wind_x > 10 * abs(wind_y) and wave_y > 10 * abs(wave_x)
