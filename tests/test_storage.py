from pathlib import Path
from types import SimpleNamespace

import pytest

from stationlake.operators.columns import conform_to_table
from stationlake.schemas import WEATHER_RAW, TableSpec
from stationlake.sources.tables import read_table
from stationlake.storage import folders
from stationlake.storage.lake import PARTITION_SETTING, Lake, ScratchLake
from stationlake.storage.layout import DAILY, MONTHLY, YEARLY
from tests.support import (
    list_data_files,
    create_df,
    get_physical_plan,
    collect_dicts,
    tuples,
    parse_utc,
    wall,
    write_rows,
)

SPEC = TableSpec(
    "example",
    {"station_id": "string", "time_utc": "timestamp", "a": "double", "b": "double"},
    key=("station_id", "time_utc"),
    dated_by="time_utc",
)
JANUARY = parse_utc("2024-01-05")
MARCH = parse_utc("2024-03-05")
EXISTING_ROWS = [("s", JANUARY, 7.0, 8.0), ("s", MARCH, 1.0, 2.0)]


@pytest.fixture(params=[MONTHLY, DAILY], ids=lambda layout: layout.period)
def table(spark, tmp_path, request):
    lake = Lake(spark, str(tmp_path), request.param)
    return lake.seeded_table(SPEC, lambda: create_df(spark, SPEC.ddl, EXISTING_ROWS))


@pytest.fixture
def batch(spark):
    return create_df(spark, SPEC.ddl, [("s", MARCH, None, 5.0), ("t", MARCH, 3.0, 4.0)])


def test_insert_absent_preserves_existing_rows(table, batch):
    assert [table.insert_absent(batch), table.insert_absent(batch)] == [1, 0]
    assert tuples(table.read()) == [*EXISTING_ROWS, ("t", MARCH, 3.0, 4.0)]


def test_upsert_replaces_rows_and_rewrites_only_affected_partitions(table, batch):
    january_files = {
        file for file in list_data_files(table.path) if "=202401" in str(file)
    }
    assert [table.upsert(batch), table.upsert(batch)] == [2, 2]
    assert tuples(table.read()) == [EXISTING_ROWS[0], *tuples(batch)]
    assert january_files and january_files <= list_data_files(table.path)


def test_merge_columns_updates_only_batch_columns(table, batch):
    for _ in range(2):
        table.merge_columns(batch.drop("b"))
        assert tuples(table.read(), "a", "b") == [(None, 2.0), (3.0, None), (7.0, 8.0)]


def test_merge_columns_with_key_only_batch_inserts_new_keys(table, batch):
    table.merge_columns(batch.select(*SPEC.key))
    assert tuples(table.read()) == [*EXISTING_ROWS, ("t", MARCH, None, None)]


def test_merge_columns_appends_when_key_column_is_missing(table, batch):
    table.merge_columns(batch.drop("time_utc"))
    assert tuples(table.read()) == [
        ("s", None, None, 5.0),
        *EXISTING_ROWS,
        ("t", None, 3.0, 4.0),
    ]


def test_empty_batch_writes_no_files(table, batch):
    files_before = list_data_files(table.path)
    for write in (table.insert_absent, table.upsert, table.merge_columns):
        assert write(batch.limit(0)) == 0
    assert list_data_files(table.path) == files_before


def test_staging_files_are_cleaned_up_on_failure(table, batch):
    with pytest.raises(ZeroDivisionError), table.staged(batch) as staged:
        files = staged.rows.inputFiles()
        assert folders.glob_exists(table.spark, files[0])
        raise ZeroDivisionError
    assert not folders.glob_exists(table.spark, files[0])


def test_orphaned_files_from_interrupted_write_are_not_committed(table, batch):
    committed_task_dir = Path(
        table.path, "_temporary/0/task_202401010000_0001_m_000000"
    )
    orphaned_file = committed_task_dir / f"{table.partition_name}=0" / "part-0.parquet"
    write_rows(orphaned_file, SPEC, [{"station_id": "ghost"}])
    table.append(batch)
    assert ("ghost",) not in tuples(table.read(), "station_id")


def test_existing_table_keeps_its_partition_layout(spark, table, tmp_path):
    assert Lake(spark, str(tmp_path), YEARLY).table(SPEC).layout == table.layout


def test_progress_returns_last_recorded_value(table):
    for load_seq in (None, 5, -3, None, 0):
        table.record_progress(load_seq)
        assert table.progress() == load_seq
    assert tuples(table.read()) == EXISTING_ROWS


def test_read_lists_only_requested_partitions(table, batch):
    files = table.read(table.partitions_of(batch) | {1}).inputFiles()
    assert files and all("=202403" in file for file in files)


def test_partition_layout_defaults_to_monthly_and_is_configurable(spark, configure):
    assert ScratchLake(spark).table(SPEC).layout == MONTHLY
    configure(PARTITION_SETTING, "day")
    assert ScratchLake(spark).table(SPEC).layout == DAILY


def test_read_table_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, lake, tables
):
    data_dir = tables(
        weather_raw=[{"station_id": "s", "local_time": wall("2024-03-02")}]
    )
    lake.seeded_table(WEATHER_RAW, lambda: read_table(spark, data_dir, WEATHER_RAW))
    df = read_table(spark, lake.root, WEATHER_RAW, ["s"], since=wall("2024-03-01"))
    assert (df.columns, df.count()) == (list(WEATHER_RAW.columns), 1)
    plan = get_physical_plan(df.select("avg_temp"))
    assert ">= 202403)" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "EqualTo(station_id,s)" in plan
    assert "uv_max" not in plan


def test_batch_is_conformed_to_target_schema(spark):
    target_spec = SPEC.extended("stamped", ingested_at="timestamp")
    batch = create_df(
        spark, "station_id string, A string, b string, c int", [("007", "MM", "nan", 1)]
    )
    assert collect_dicts(conform_to_table(batch, target_spec, MARCH)) == [
        {"station_id": "007", "a": None, "b": None, "ingested_at": MARCH}
    ]
    with pytest.raises(ValueError, match="shares no column"):
        conform_to_table(batch.select("c"), target_spec, MARCH)


def test_scratch_folder_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="plain folder names"):
        folders.ScratchFolder(spark).discard("..", "no-such-folder")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
