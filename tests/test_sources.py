"""Tests for parsing JSON documents and reading raw files. Malformed payloads are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hazeline.jobs import readings
from hazeline.jobs.feed_health import feed_file_validation
from hazeline.sources import documents
from hazeline.sources.tables import Tables
from hazeline.streaming import ingest
from tests.support import feed_time, make_feature_collection, monitor, values

SCHEMA = "struct<properties: map<string, string>>"


def read(spark, expression, bodies):
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("lenient", [False, True])
def test_document_truncated_at_any_offset_parses_to_null(spark, lenient):
    body = make_feature_collection(monitor("a"), monitor("b"))
    features = documents.features(
        "body", SCHEMA, ("monitorID",), ignore_trailing_text=lenient, optional=True
    )
    sizes = read(
        spark, F.array_size(features), [body[:end] for end in range(len(body) + 1)]
    )
    assert sizes == [None] * len(body) + [2]


def test_trailing_text_invalidates_document_unless_ignored(spark):
    body = make_feature_collection(monitor("a"))
    bodies = [
        body + suffix for suffix in (" \n", "x", "]}", f",{body}", ',{"_seal":"0"}]}')
    ]
    assert read(spark, F.array_size(documents.features("body", SCHEMA)), bodies) == [
        1,
        None,
        None,
        None,
        None,
    ]
    assert (
        read(
            spark,
            F.array_size(documents.features("body", SCHEMA, ignore_trailing_text=True)),
            bodies,
        )
        == [1] * 5
    )


def test_optional_features_default_to_empty_only_when_key_is_missing(spark):
    bodies = ["{}", '{"features": null}', '{"features": 3}', "[]"]
    assert read(
        spark, F.array_size(documents.features("body", SCHEMA, optional=True)), bodies
    ) == [0, None, None, None]


def test_numbers_read_as_strings_preserve_original_formatting(spark):
    literals = ["1.50", "1e3", "-2.0E-5", "12345678901234567890123", "7"]
    bodies = [
        '{"features": [{"properties": {"id" : ' + literal + "}}]}"
        for literal in literals
    ]
    assert (
        read(
            spark,
            documents.features("body", SCHEMA, ("id",))[0]["properties"]["id"],
            bodies,
        )
        == literals
    )
    assert read(
        spark, documents.array_elements("body"), [f'[{",".join(literals)}, "0012"]']
    ) == [[*literals, "0012"]]


def test_malformed_feature_keeps_its_position_without_affecting_others(spark):
    body = make_feature_collection(7, {"properties": "text"}, None, monitor("a"))
    ids = F.transform(
        documents.features("body", SCHEMA),
        lambda feature: feature["properties"]["monitorID"],
    )
    assert read(spark, ids, [body]) == [[None, None, None, "a"]]


def test_long_strings_and_arrays_are_not_truncated(spark):
    body = '["' + "x\\n" * 200_000 + '", ' + '"a", ' * 100_000 + "1]"
    (elements,) = read(spark, documents.array_elements("body"), [body])
    assert (len(elements), len(elements[0]), elements[-1]) == (100_002, 400_000, "1")


def test_loads_sensor_snapshots_from_csv_files(spark, tmp_path, settings, warehouse):
    header = "sensor_index,latitude,longitude,utc_ts,epa_pm25,epa_nowcast,timezone,raw_pm25\n"
    folder = tmp_path / "sensor_readings"
    folder.mkdir()
    (folder / "sensors_20251103_002000Z.csv").write_text(
        header + "1,40,-120,2025-11-03 00:00:00,5,9.05,UTC,NaN\n"
    )
    (folder / "sensors_20251103_030000Z.csv").write_text(
        header + "1,40,-120,2025-11-03T00:00:00Z,,,,8\n2,0,0,,,,,\n"
    )
    loaded_df = readings.purple_air_load(spark, str(tmp_path), settings)
    assert values(loaded_df, "latency_mins", "aqi", "raw_pm25", "status") == [
        (20, 51, None, 0),
        (180, None, 8.0, 1),
    ]
    assert values(warehouse.table("purple_air"), "fetched_at") == [feed_time(3)]
    assert values(warehouse.table("purple_air_quarantine"), "unit_id", "reason") == [
        (2, "unreadable_time")
    ]


def test_csv_columns_resolve_by_name_and_invalid_files_are_quarantined(
    spark, inputs, tmp_path, settings, warehouse
):
    header = (
        "sensor_index,latitude,longitude,utc_ts,epa_pm25,epa_nowcast,timezone,raw_pm25"
    )
    reversed_header = ",".join(reversed(header.split(",")))
    batches = [
        {
            "a": f'\ufeff{header}\r\n1,40,-120,2025-11-03 00:00:00,5,6,"",7\r\n3,,,soon,,,5" tube,\r\n',
            "empty": "",
            "error page": "Bad gateway",
            "short": header.replace("utc_ts,", ""),
        },
        {
            "b": f'note,{reversed_header}\n"two\nlines, ""quoted""",8,"A,""B""",6,5,2025-11-03 00:00:00,-121,41,2',
            "none": header,
        },
        {},
    ]
    (folder := tmp_path / "sensor_readings" / "fetched_at=20251103_010000Z").mkdir(
        parents=True
    )
    for files in batches:
        for name, body in files.items():
            (folder / name).write_bytes(body.encode())
        loaded_df = readings.purple_air_load(spark, str(tmp_path), settings)
    for df in (loaded_df, warehouse.table("purple_air")):
        rows = values(df, "unit_id", "fetched_at", "latitude", "timezone", "raw_pm25")
        assert rows == [(1, feed_time(1), 40, "", 7), (2, feed_time(1), 41, 'A,"B"', 8)]
    log_df = warehouse.table(readings.SENSOR_FILE_LOG).withColumn(
        "name", F.url_decode(F.substring_index("path", "/", -1))
    )
    assert values(log_df, "name", "verdict", "rows_read", "rows_loaded") == [
        ("a", "ok", 2, 1),
        ("b", "ok", 1, 1),
        ("empty", "empty", 0, 0),
        ("error page", "missing_columns", 0, 0),
        ("none", "ok", 0, 0),
        ("short", "missing_columns", 0, 0),
    ]
    quarantine_df = warehouse.table(readings.SENSOR_FILE_QUARANTINE)
    assert values(quarantine_df, "body") == ["", "Bad gateway", batches[0]["short"]]
    settings = replace(settings, sources={"sensor_readings": str(folder.parent)})
    assert values(
        ingest.stream_history_upsert(spark, inputs.path, settings), "unit_id"
    ) == ["1", "2"]


def test_zero_byte_file_is_reported_as_broken(spark, inputs, tmp_path, settings):
    (folder := tmp_path / "fetched").mkdir()
    (folder / "smoke_20251103_010000Z.geojson").touch()
    (folder / "smoke_20251103_020000Z.geojson").write_text(make_feature_collection())
    validation_df = feed_file_validation(
        spark, inputs.path, replace(settings, sources={"smoke_files": str(folder)})
    )
    assert values(validation_df, "fetched_at", "verdict") == [
        (feed_time(1), "broken"),
        (feed_time(2), "empty"),
    ]


def test_loads_monitor_geojson_snapshots_from_custom_source_path(
    spark, tmp_path, settings
):
    folder = tmp_path / "fetched" / "feed=clarity" / "sector_id=7"
    folder.mkdir(parents=True)
    (folder / "latest_20251103_013000Z.geojson").write_text(
        make_feature_collection(monitor("a", siteName="Cañón")), "utf-8"
    )
    settings = replace(settings, sources={"monitor_files": str(tmp_path / "fetched")})
    loaded_df = readings.clarity_load(spark, "unused", settings)
    assert values(loaded_df, "sector_id", "site_name", "latency_mins") == [
        (7, "Cañón", 30)
    ]
    assert values(
        ingest.stream_monitor_ingest(spark, "unused", settings), "feed", "unit_id"
    ) == [("clarity", "a")]


def test_unknown_input_table_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown input tables: fires"):
        Tables(spark, "unused", {"fires": "elsewhere"})
