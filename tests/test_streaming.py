"""Test streaming jobs with late data and failures. Malformed payloads and lines are synthetic."""

import itertools
import json
import os
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from stationlake import jobs, schemas
from stationlake.crosscheck import duckdb_sql
from stationlake.storage.table import Table
from stationlake.streaming import staleness
from tests.support import (
    Stopped,
    assert_same_table,
    make_response_body,
    run_duckdb_query,
    to_epoch,
    create_df,
    make_observation,
    stop,
    read_lake_table,
    tuples,
    parse_utc,
    wall,
    write_rows,
)

NOW = to_epoch("2024-03-12 20:00")
HOUR = 3600


def history_responses(rng):
    times = [f"{day} 10:00:00" for day in ("2023-03-05", "2024-03-01", "2024-03-02")]
    for response_id in range(12):
        observations = [
            make_observation(rng.choice("STU"), rng.choice(times), rng.random())
            for _ in "ab"
        ]
        body = make_response_body(*observations, "offline")
        yield {
            "response_id": response_id,
            "status": 200,
            "body": rng.choice([body, body, "{"]),
        }


def readings(rng):
    for load_seq in range(120):
        age = timedelta(
            days=rng.choice([0, 0, 370]), minutes=20 * rng.randrange(-3, 150)
        )
        yield {
            "load_seq": load_seq,
            "station_id": rng.choice(["S", "S", "S", "T", None]),
            "local_time": wall("2024-03-12 12:00") - age,
            "epoch": NOW - int(age.total_seconds()),
            "avg_temp": rng.choice([rng.random(), rng.random(), float("nan"), None]),
        }


def polls(rng):
    for response_id in range(90):
        station = rng.choice("STUVWX")
        yield {
            "response_id": response_id,
            "endpoint": rng.choice(["current"] * 9 + ["day"]),
            "station_id": station,
            "fetched_at": parse_utc("2024-03-12")
            - timedelta(days=9 * rng.randrange(8)),
            "status": 204 if station == "X" or rng.random() < 0.7 else 200,
            "body": make_response_body(
                make_observation(station, "", rng.choice([response_id, "--"]))
            ),
        }


def buoy_files(rng):
    for file_id in range(12):
        lines = [
            f"{rng.choice([99, 24])} 03 01 0{rng.randrange(4)} {n}.5" for n in range(3)
        ]
        header = rng.choice(["#YY MM DD hh WSPD", "YY MM DD hh H0"])
        content = "\n".join([header, *lines, "24 03"])
        yield {
            "file_id": file_id,
            "station_id": "007",
            "feed": "stdmet",
            "content": content,
        }


def airport_reports(rng):
    for report_id in range(40):
        obs_time = to_epoch("2024-03-01") + 2400 * rng.randrange(-9, 9)
        payload = {
            "icaoId": rng.choice(["qa", "QA", ""]),
            "obsTime": obs_time,
            "tempC": rng.random(),
        }
        yield {"report_id": report_id, "payload": json.dumps(payload)}


def sales(rng):
    for _ in range(60):
        price = rng.choice([Decimal("0.01"), Decimal("10.00"), None])
        yield {
            "order_id": 1,
            "sale_date": rng.choice([date(2023, 3, 1), date(2024, 3, 1), None]),
            "region": rng.choice(["West", "west", None]),
            "units_sold": 1,
            "unit_price": price,
            "total_sale": price,
        }


def write_inbox_file(inbox: Path, spec, rows):
    file_index = len(list(inbox.glob("*")))
    if spec is schemas.HISTORY_RESPONSES:
        inbox.mkdir(exist_ok=True)
        (inbox / f"{file_index}.json").write_text("\n".join(map(json.dumps, rows)))
    else:
        write_rows(inbox / f"{file_index}.parquet", spec, rows)


def inject_failure_before_commit(patch):
    """Patch foreachBatch to fail after a micro-batch finishes writing but before it commits."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        return original_foreach_batch(
            writer, lambda df, batch_id: stop(write_batch(df, batch_id))
        )

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(
    ("job", "spec", "make_rows"),
    [
        (jobs.stream_history_ingest, schemas.HISTORY_RESPONSES, history_responses),
        (jobs.stream_rollups, schemas.WEATHER_RAW, readings),
        (jobs.stream_staleness_alerts, schemas.WEATHER_RAW, readings),
        (jobs.stream_current_board, schemas.LIVE_RESPONSES, polls),
        (jobs.stream_buoy_merge, schemas.BUOY_FILES, buoy_files),
        (jobs.stream_airport_windows, schemas.AIRPORT_REPORTS, airport_reports),
        (jobs.stream_sales_totals, schemas.EQUIPMENT_SALES, sales),
    ],
)
def test_out_of_order_data_and_restart_do_not_change_result(
    spark, tables, lake, tmp_path, job, spec, make_rows
):
    rng = random.Random(1)
    rows = list(make_rows(rng))
    data_dir = tables(**{spec.name: rows})
    inbox = tmp_path / "inbox"
    rng.shuffle(rows)

    def ingest_batch(batch_index):
        write_inbox_file(inbox, spec, rows[batch_index::3])
        return job(spark, data_dir, inbox_dir=str(inbox), lake_dir=lake.root)

    ingest_batch(0)
    with pytest.MonkeyPatch.context() as patch:
        inject_failure_before_commit(patch)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            ingest_batch(1)
    assert_same_table(
        ingest_batch(2).toArrow(), run_duckdb_query(duckdb_sql(job), data_dir)
    )


def test_history_ingest_is_idempotent_for_redelivered_file(
    spark, tables, lake, tmp_path
):
    body = make_response_body(make_observation("S", "2024-03-01 10:00:00"), "offline")
    inbox = tmp_path / "inbox"
    for _ in range(2):
        write_inbox_file(
            inbox,
            schemas.HISTORY_RESPONSES,
            [{"response_id": 1, "status": 200, "body": body}],
        )
        jobs.stream_history_ingest(
            spark, tables(), inbox_dir=str(inbox), lake_dir=lake.root
        )
        raw_df = read_lake_table(lake, "streamed_raw")
        quarantine_df = read_lake_table(lake, "history_quarantine")
        assert (raw_df.count(), quarantine_df.count()) == (1, 1)
    assert set(schemas.WEATHER_RAW.columns) - set(raw_df.columns) == {"load_seq"}


def test_repeated_replay_does_not_double_count_sales(spark, tables, lake):
    data_dir = tables(equipment_sales=[{"sale_date": date(2024, 3, 1)}] * 5)
    for _ in range(2):
        totals_df = jobs.stream_sales_totals(spark, data_dir, lake_dir=lake.root)
        assert tuples(totals_df, "transactions") == [(5,)]


def test_file_with_old_modification_time_is_processed(spark, tables, lake, tmp_path):
    inbox = tmp_path / "inbox"
    for file_index, mtime in enumerate([NOW, to_epoch("2001-01-01")]):
        write_inbox_file(
            inbox, schemas.EQUIPMENT_SALES, [{"sale_date": date(2024, 3, 1)}]
        )
        os.utime(inbox / f"{file_index}.parquet", (mtime, mtime))
        totals_df = jobs.stream_sales_totals(
            spark, tables(), inbox_dir=str(inbox), lake_dir=lake.root
        )
    assert tuples(totals_df, "transactions") == [(2,)]


def test_late_readings_split_and_retract_alerts(spark, tables, lake, tmp_path):
    inbox, data_dir = tmp_path / "inbox", tables()

    def ingest_and_get_alert_bounds(*hours_ago, as_of="2024-03-12 20:00"):
        if hours_ago:
            rows = [
                {"station_id": "S", "epoch": NOW - hours * HOUR} for hours in hours_ago
            ]
            write_inbox_file(inbox, schemas.WEATHER_RAW, rows)
        alerts_df = jobs.stream_staleness_alerts(
            spark,
            data_dir,
            inbox_dir=str(inbox),
            lake_dir=lake.root,
            as_of=parse_utc(as_of),
        )
        bounds = itertools.chain(*tuples(alerts_df, "last_seen_utc", "recovered_utc"))
        return [time and (NOW - time.timestamp()) / HOUR for time in bounds]

    assert ingest_and_get_alert_bounds(30) == [30, None]
    assert ingest_and_get_alert_bounds(4) == [30, 4]
    assert ingest_and_get_alert_bounds(12) == [30, 12, 12, 4]
    assert ingest_and_get_alert_bounds(8) == [30, 12]
    assert ingest_and_get_alert_bounds(as_of="2024-03-12 20:00:01") == [30, 12, 4, None]


def test_alerts_recover_from_failure_between_table_writes(spark, tables, lake):
    def make_readings_df(*hours_ago):
        rows = [("S", NOW - hours * HOUR) for hours in hours_ago]
        return create_df(spark, "station_id string, epoch bigint", rows)

    def upsert_alert_log_or_fail(table, df, upsert=Table.upsert):
        return upsert(table, df) if table.spec is staleness.ALERT_LOG else stop()

    staleness.update_alerts(lake, make_readings_df(40, 20))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "upsert", upsert_alert_log_or_fail)
        staleness.update_alerts(lake, make_readings_df(50, 30, 10))
    staleness.update_alerts(lake, make_readings_df(50, 30, 10))
    alerts_df = jobs.stream_staleness_alerts(spark, tables(), lake_dir=lake.root)
    bounds = itertools.chain(*tuples(alerts_df, "last_seen_utc", "recovered_utc"))
    hours_ago = [time and (NOW - time.timestamp()) / HOUR for time in bounds]
    assert hours_ago == [50, 40, 40, 30, 30, 20, 20, 10, 10, None]
