from datetime import date

from stationlake import cli
from tests.support import tuples, wall


def test_job_keyword_arguments_become_cli_options():
    command = (
        "buoy_text_load data --stations 007 7 --first-date 2024-03-01 --feed cwind"
    )
    args = cli.build_parser().parse_args(command.split())
    assert (args.stations, args.first_date) == (["007", "7"], date(2024, 3, 1))
    assert (args.feed, args.last_date) == ("cwind", None)


def test_job_writes_result_to_output_path(spark, tables, tmp_path):
    rows = [
        {"station_id": "S", "local_time": wall("2020-01-01 10:00"), "avg_temp": 5.0}
    ]
    output_path = str(tmp_path / "result")
    options = ["--periods", "1d", "--as-of", "2020-01-02", "--output", output_path]
    cli.main(["period_summary", tables(weather_raw=rows), *options])
    assert tuples(spark.read.parquet(output_path), "period", "temp_avg") == [("1d", 5)]
