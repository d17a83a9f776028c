import json

from stationlake import jobs
from stationlake.schemas import STATION_REGISTRY
from tests.support import read_json_report, collect_dicts, read_lake_table, tuples


def make_registry_entry(key, **fields):
    return {"station_key": key, "kind": key.split(":")[0], **fields}


def entries_to_dict(entries):
    return {entry["key"]: entry["value"] for entry in entries}


def test_updates_apply_per_field_and_are_idempotent(spark, tables, lake):
    initial_entry = make_registry_entry(
        "icao:QA", ids={"twc": "x"}, meta={"a": "1", "b": "2"}, location=(1.0, 2.0)
    )
    upsert = {"action": "upsert", "kind": "ICAO", "code": "qa"}
    link = {
        "action": "link",
        "canonical_key": "Road:a:b",
        "provider": "WMO",
        "provider_id": "",
    }
    updates = [
        upsert
        | {
            "ids_by_provider": [("FAA", "old"), ("faa", "mmv"), ("twc", "")],
            "lat": 9.0,
        },
        upsert
        | {"meta": {"a": None}, "name_by_provider": {"AWC": " Field ", "twc": None}},
        upsert | {"preferred_name_order": ["AWC"]},
        upsert | {"preferred_name_order": []},
        upsert | {"code": None},
        upsert | {"action": "delete", "code": "other"},
        link,
        link | {"canonical_key": "road:none", "provider_id": None},
    ]
    data_dir = tables(station_registry=[initial_entry], station_updates=updates)
    for _ in range(2):
        registry_df = jobs.registry_apply_updates(spark, data_dir, lake_dir=lake.root)
        inserted, updated = collect_dicts(registry_df.orderBy("station_key"))
        assert [
            entries_to_dict(updated[column]) for column in ("ids", "names", "meta")
        ] == [
            {"faa": "MMV", "twc": "x"},
            {"awc": " Field "},
            {"a": None, "b": "2"},
        ]
        assert (updated["lat"], updated["lon"], updated["preferred_name_order"]) == (
            1,
            2,
            ["awc"],
        )
        assert (
            inserted["kind"],
            entries_to_dict(inserted["ids"]),
            inserted["names"],
        ) == ("Road", {"wmo": ""}, [])
        assert inserted["preferred_name_order"] == ["twc", "awc", "ndbc"]
    assert read_lake_table(lake, "station_registry").dtypes[:-1] == list(
        STATION_REGISTRY.columns.items()
    )


def test_display_name_uses_preferred_order_then_provider_order(spark, tables):
    names = {"twc": "", "ndbc": "Buoy", "awc": "Airport"}
    registry = [
        make_registry_entry(
            "a:1",
            names=names,
            preferred_name_order=["twc", None, "NDBC", "ndbc", "awc"],
        ),
        make_registry_entry("a:2", names=names),
        make_registry_entry("a:3", preferred_name_order=["twc"]),
    ]
    directory_df = jobs.station_directory(spark, tables(station_registry=registry))
    expected = [("a:1", "Buoy"), ("a:2", "Airport"), ("a:3", None)]
    assert tuples(directory_df, "station_key", "display_name") == expected


def test_station_id_resolution_is_case_insensitive_and_keeps_unmatched_rows(
    spark, tables, without_broadcasts
):
    registry = [
        make_registry_entry("pws:B", ids={"TWC": "s", "twc": "S"}),
        make_registry_entry("pws:A", ids={"twc": "S"}),
    ]
    data_dir = tables(
        station_registry=[*registry, make_registry_entry("pws:C", ids={"twc": ""})],
        weather_raw=[{"station_id": code} for code in ("s", "S ", "", None)],
        airport_reports=[{"payload": json.dumps({"icaoId": "S"})}],
    )
    assert tuples(jobs.provider_id_index(spark, data_dir)) == [("twc", "S", "pws:A", 2)]
    assert tuples(jobs.resolve_station_ids(spark, data_dir)) == [
        ("awc", 1, "S", None),
        ("twc", 1, "S", "pws:A"),
        ("twc", 2, "S ", None),
        ("twc", 3, None, None),
        ("twc", 4, None, None),
    ]


def test_map_layer_is_exported_as_geojson(spark, tables, lake):
    locations = [(1.0, -1.0), (3.0, -3.0), (float("nan"), 1.0), (1.0, None)]
    registry = [
        make_registry_entry(f"pws:{n}", location=location)
        for n, location in enumerate(locations)
    ]
    data_dir = tables(station_registry=registry)
    jobs.station_map_layer(spark, data_dir, cell_sizes=[4], lake_dir=lake.root)
    cell = {"cell_degrees": 4, "cell_x": -1, "cell_y": 0}
    assert read_json_report(lake, "station_map_layer") == [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [-2, 2]},
            "properties": cell | {"kind": "pws", "stations": 2, "last_obs_utc": None},
        }
    ]
