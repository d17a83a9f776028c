"""Evaluate the ML jobs on held-out data and check that future data does not leak into them."""

import math
import random
from datetime import timedelta

import pytest

from stationlake import jobs
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    sample_dir,
    tuples,
    parse_utc,
    wall,
)

START = wall("2024-02-24")

HOURLY_EXAMPLES_SQL = """
    WITH hours AS (
        SELECT station_id, date_trunc('hour', local_time) AS hour, {outcome} AS outcome
        FROM weather_raw WHERE {usable} GROUP BY 1, 2
    )
    SELECT station_id, target.hour, target.outcome
    FROM hours target JOIN hours origin USING (station_id)
    WHERE target.hour = origin.hour + INTERVAL 6 HOUR AND target.hour >= DATE '2024-03-01'
"""


def query_sample_rows(sql):
    return [
        tuple(row.values())
        for row in run_duckdb_query(sql, sample_dir("sf0.01")).to_pylist()
    ]


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def mean_absolute_error(predicted, actual):
    return (predicted - actual).abs().mean()


def test_temperature_forecast_beats_persistence_baseline(spark):
    result_df = jobs.temperature_forecast(spark, sample_dir("sf0.01"))
    sql = HOURLY_EXAMPLES_SQL.format(
        outcome="avg(avg_temp)", usable="avg_temp BETWEEN -80 AND 140"
    )
    assert_same_rows(
        tuples(result_df, "station_id", "target_hour", "actual"), query_sample_rows(sql)
    )
    pdf = result_df.toPandas()
    assert pdf.forecast.map(math.isfinite).all()
    assert mean_absolute_error(pdf.forecast, pdf.actual) <= 0.6 * mean_absolute_error(
        pdf.persistence, pdf.actual
    )


def test_rain_forecast_meets_auc_threshold(spark):
    result_df = jobs.rain_forecast(spark, sample_dir("sf0.01"))
    sql = HOURLY_EXAMPLES_SQL.format(
        outcome="max(precip_rate) > 0", usable="NOT isnan(precip_rate)"
    )
    assert_same_rows(tuples(result_df.drop("probability")), query_sample_rows(sql))
    pdf = result_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    assert area_under_roc(pdf.rained, pdf.probability) >= 0.8


def test_qc_failure_score_meets_auc_threshold(spark):
    pdf = jobs.qc_failure_score(spark, sample_dir("sf0.01")).toPandas()
    holdout_keys = query_sample_rows(
        "SELECT load_seq FROM weather_raw WHERE local_time >= '2024-03-01'"
    )
    assert_same_rows(zip(pdf.load_seq), holdout_keys)
    assert pdf.score.between(0, 1).all()
    labeled_pdf = pdf.dropna(subset="failed")
    assert area_under_roc(labeled_pdf.failed, labeled_pdf.score) >= 0.8


def test_wave_height_estimate_beats_mean_baseline(spark):
    pdf = jobs.wave_height_estimate(spark, sample_dir("sf0.01")).toPandas()
    ((mean_height,),) = query_sample_rows(
        "SELECT avg(TRY_CAST(nullif(wvht, 'nan') AS DOUBLE)) FROM buoy_readings"
        " WHERE time_utc < '2024-03-11 12:00:00+00'"
    )
    assert pdf.estimate.between(0, 30).all()
    assert mean_absolute_error(pdf.estimate, pdf.wvht) <= 0.8 * mean_absolute_error(
        mean_height, pdf.wvht
    )


def test_day_type_clusters_explain_most_of_the_variance(spark, lake):
    result_df = jobs.weather_day_types(spark, sample_dir("sf0.01"), lake_dir=lake.root)
    measures = ("avg_temp", "avg_humidity", "avg_wnd_spd", "pressure_max")
    medians_sql = ", ".join(
        f"median({name}) FILTER (NOT isnan({name}))" for name in measures
    )
    daily_rows = query_sample_rows(
        f"SELECT station_id, local_time::DATE, {medians_sql} FROM weather_raw GROUP BY ALL"
    )
    assert_same_rows(
        tuples(result_df.drop("day_type")),
        [row for row in daily_rows if None not in row],
    )

    pdf = result_df.toPandas()
    features = pdf[["temp", "humidity", "wind_speed", "pressure"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(pdf.day_type).transform("mean")
    assert (residuals**2).sum().sum() <= 0.5 * (scaled**2).sum().sum()
    centroids_df = spark.read.parquet(f"{lake.root}/reports/day_type_centres")
    expected = features.groupby(pdf.day_type).mean().itertuples(name=None)
    assert_same_rows(tuples(centroids_df, "day_type", *features.columns), expected)
    assert set(pdf.day_type) == set(range(6))


@pytest.mark.parametrize(
    "job", [jobs.offshore_regional_forecast, jobs.archive_regional_backtest]
)
def test_regional_forecast_beats_persistence_baseline(spark, job):
    pdf = job(spark, sample_dir("sf0.1")).toPandas()
    assert pdf.forecast.map(math.isfinite).all() and pdf.actual.isna().any()
    for _, lead_pdf in pdf.groupby("lead_days"):
        assert mean_absolute_error(
            lead_pdf.forecast, lead_pdf.actual
        ) < mean_absolute_error(lead_pdf.persistence, lead_pdf.actual)


def test_regional_forecast_learns_lagged_signal_from_upwind_buoy(spark, tables):
    rng = random.Random(1)
    days = [
        parse_utc("2024-03-12 12:00") - timedelta(days=days_ago)
        for days_ago in range(150, -1, -1)
    ]
    buoy_temps = [0.0]
    for _ in days:
        buoy_temps.append(0.95 * buoy_temps[-1] + rng.gauss(0, 3))
    data_dir = tables(
        buoy_readings=[
            {
                "station_id": "1",
                "feed": "stdmet",
                "time_utc": day,
                "atmp": f"{temp:.2f}",
            }
            for day, temp in zip(days, buoy_temps[1:], strict=True)
        ],
        weather_raw=[
            {
                "station_id": "S",
                "epoch": int(day.timestamp()),
                "avg_temp": temp * 1.8 + 32,
            }
            for day, temp in zip(days, buoy_temps[:-1], strict=True)
        ],
        station_registry=[
            {"station_key": "ndbc:1", "kind": "ndbc", "location": (45.0, -133.0)},
            {"station_key": "pws:S", "kind": "pws", "location": (45.0, -122.0)},
        ],
    )
    pdf = jobs.offshore_regional_forecast(
        spark, data_dir, days_ahead=1, test_days=20
    ).toPandas()
    assert (pdf.upwind_sources == 1).all()
    assert mean_absolute_error(pdf.forecast, pdf.actual) < 0.3 * mean_absolute_error(
        pdf.persistence, pdf.actual
    )


def generate_hourly_readings(seed, start_hour, end_hour):
    rng = random.Random(seed)
    for hour in range(start_hour, end_hour):
        yield {
            "station_id": "S",
            "local_time": START + timedelta(hours=hour, minutes=59),
            "avg_temp": rng.uniform(30, 60),
            "avg_humidity": rng.choice(
                [rng.uniform(40, 100), None, float("nan"), 255.0]
            ),
            "pressure_max": rng.choice([rng.uniform(29, 31), float("inf")]),
            "precip_rate": rng.choice([0.0, 0.1]),
            "qcstatus": rng.choice(["0", "1", "-1", None]),
        }


@pytest.mark.parametrize("job", [jobs.temperature_forecast, jobs.rain_forecast])
def test_forecasts_do_not_leak_readings_after_forecast_origin(spark, tables, job):
    history_hours = 8 * 24
    forecasts = []
    for future_seed in (2, 3):
        rows = [
            *generate_hourly_readings(1, 0, history_hours),
            *generate_hourly_readings(future_seed, history_hours, 9 * 24),
        ]
        last_target_hour = START + timedelta(hours=history_hours + 5)
        result_rows = tuples(job(spark, tables(weather_raw=rows)))
        forecasts.append(
            [(row[1], row[-1]) for row in result_rows if row[1] <= last_target_hour]
        )
    assert forecasts[0][-1][0] == last_target_hour
    assert_same_rows(*forecasts)


def test_qc_failure_scores_do_not_leak_holdout_labels(spark, tables):
    rows = list(generate_hourly_readings(1, 0, 9 * 24))
    masked_rows = [
        r | {"qcstatus": None} if r["local_time"].month == 3 else r for r in rows
    ]
    score_dfs = [
        jobs.qc_failure_score(spark, tables(weather_raw=r)) for r in (rows, masked_rows)
    ]
    assert_same_rows(*[tuples(df, "load_seq", "score") for df in score_dfs])


def test_wave_estimates_do_not_leak_holdout_measurements(spark, tables):
    estimates = []
    for holdout_height in ("9", "MM"):
        rows = [
            {
                "station_id": "1",
                "feed": "stdmet",
                "time_utc": parse_utc("2024-03-11 12:00") + timedelta(hours=hour),
                "wspd": str(hour % 7),
                "wvht": str(hour % 7 / 4) if hour < 0 else holdout_height,
            }
            for hour in range(-50, 10)
        ]
        result_df = jobs.wave_height_estimate(spark, tables(buoy_readings=rows))
        estimates.append(tuples(result_df, "time_utc", "estimate"))
    assert len(estimates[0]) == 10
    assert_same_rows(*estimates)


def test_models_learn_simple_patterns_despite_invalid_rows(spark, tables):
    rows = [
        {
            "station_id": "S",
            "local_time": START + timedelta(hours=hour),
            "avg_temp": 50 + 10 * math.sin(hour * math.pi / 12),
            "precip_rate": 0.1 if hour % 24 < 8 else 0.0,
            "avg_humidity": 255.0 if hour % 11 == 0 else 60.0,
            "qcstatus": "0" if hour % 11 == 0 else "1",
        }
        for hour in range(-30 * 24, 9 * 24)
    ]
    rows += [{}, {"station_id": "S"}, rows[-1] | {"avg_temp": -999.0, "qcstatus": None}]
    data_dir = tables(weather_raw=rows)
    temperature_pdf = jobs.temperature_forecast(spark, data_dir).toPandas()
    assert mean_absolute_error(temperature_pdf.forecast, temperature_pdf.actual) < 0.1
    rain_pdf = jobs.rain_forecast(spark, data_dir).toPandas()
    assert ((rain_pdf.probability > 0.5) == rain_pdf.rained).all()
    scores_pdf = (
        jobs.qc_failure_score(spark, data_dir).toPandas().dropna(subset="failed")
    )
    assert ((scores_pdf.score > 0.5) == scores_pdf.failed).all()


def test_identical_days_share_a_cluster_despite_constant_feature(spark, tables):
    rows = [
        {
            "station_id": "S",
            "local_time": START + timedelta(days=day),
            "avg_temp": temp,
            "avg_humidity": 50.0 + day % 3,
            "avg_wnd_spd": None if day == 0 else 5.0,
            "pressure_max": 30.0,
        }
        for day in range(13)
        for temp in (20.0 * (day % 3), 20.0 * (day % 3), -999.0, float("nan"))
    ]
    assignments = tuples(
        jobs.weather_day_types(spark, tables(weather_raw=rows)), "temp", "day_type"
    )
    assert len(assignments) == 12
    assert [temp for temp, _ in sorted(set(assignments))] == [0, 20, 40]
    assert len({day_type for _, day_type in assignments}) == 3
