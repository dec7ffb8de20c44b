"""Test publishing to fixed paths and bulk-load exports. The unusual names are synthetic and exercise escaping."""

import json
import re
import struct
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazeline.functions.geometry import GEOMETRY
from hazeline.jobs.exports import map_database_export, map_documents_publish
from hazeline.sinks import bulk_load
from tests.support import (
    feed_time,
    make_feature_collection,
    fetched,
    monitor,
    plume,
    ring,
    make_sensor_row,
    values,
)


def read_exported_rows(export_dir, script):
    escapes = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}
    contents = [
        Path(export_dir, name).read_bytes().decode()
        for name in re.findall("FROM '(.*?)'", script)
    ]
    return [
        [
            None if field == r"\N" else re.sub(r"\\(.)", lambda m: escapes[m[1]], field)
            for field in line.split("\t")
        ]
        for line in "".join(contents).split("\n")[:-1]
    ]


def test_publish_overwrites_documents_and_isolates_write_failures(
    spark, inputs, settings, tmp_path, caplog
):
    settings = replace(settings, published=str(site_dir := tmp_path / "site"))
    inputs.deliver("smoke_files", fetched(make_feature_collection(), 12))
    map_documents_publish(spark, inputs.path, settings)
    assert (
        json.loads((site_dir / "outlooks/published_outlooks.geojson").read_text())[
            "features"
        ]
        == []
    )
    assert (
        json.loads((site_dir / "1/status/hms_status.json").read_text())["last_scan"]
        is None
    )

    (site_dir / "2").touch()
    inputs.deliver(
        "smoke_files",
        *[fetched(make_feature_collection(plume()), 3, sector) for sector in (1, 2)],
        fetched("", 13),
    )
    inputs.deliver(
        "outlook_forecasts",
        {"objectid": 1, "forecast_date": "20251105", "publication_time": feed_time()},
    )
    published_df = map_documents_publish(spark, inputs.path, settings)
    assert values(
        published_df, "path", "sector_id", "features", "is_fallback", "staleness_hours"
    ) == [
        ("1/status/hms_status.json", 1, 1, True, 10.0),
        ("outlooks/published_outlooks.geojson", None, 1, None, None),
    ]
    assert all(
        (site_dir / path).read_text() == body
        for path, body in values(published_df, "path", "body")
    )
    status = json.loads((site_dir / "1/status/hms_status.json").read_text())
    assert (status["end_utc_max"], status["counts_by_satellite"], len(status)) == (
        None,
        {},
        15,
    )
    assert "1 status documents could not be published" in caplog.text


def test_export_round_trips_values_and_preserves_previous_export_on_failure(
    spark, tmp_path
):
    rows = [
        (
            "a\tb\r\n\\N ü",
            feed_time(0.5),
            0.1,
            True,
            [[ring((0, 0), (1.5, 0), (0, 2))]],
        ),
        ("", None, -1e-7, None, []),
    ]
    df = spark.createDataFrame(
        rows,
        f"name string, time timestamp_ntz, share double, flag boolean, geom {GEOMETRY}",
    )
    result = bulk_load.export(df, str(tmp_path), "map", "things")
    ewkb_hex = (
        struct.pack(
            "<BIIIBIII8d", 1, 0x20000006, 4326, 1, 1, 3, 1, 4, 0, 0, 1.5, 0, 0, 2, 0, 0
        )
        .hex()
        .upper()
    )
    assert read_exported_rows(tmp_path, result["script"]) == [
        [rows[0][0], "2025-11-03 00:30:00", "0.1", "true", ewkb_hex],
        ["", None, "-1.0E-7", None, None],
    ]
    assert (result["row_count"], result["null_fields"], result["geometries"]) == (
        2,
        3,
        1,
    )
    assert re.search(
        r'BEGIN;\nTRUNCATE "map"."things";\n(\\copy .*\n)+COMMIT;', result["script"]
    )

    with pytest.raises(Exception, match="out of order"):
        bulk_load.export(
            df.withColumn("name", F.raise_error("out of order")),
            str(tmp_path),
            "map",
            "things",
        )
    assert (tmp_path / "things.sql").read_text() == result["script"]
    with pytest.raises(ValueError, match="not a plain identifier"):
        bulk_load.export(df, str(tmp_path), "map", "things; --")


def test_exports_current_rows_of_all_tables(spark, inputs, settings):
    payloads = [
        make_feature_collection(monitor("old")),
        make_feature_collection(monitor("a"), monitor("b")),
        "Bad gateway",
    ]
    inputs.deliver(
        "monitor_files",
        *[fetched(body, hour, feed="wrcc") for hour, body in enumerate(payloads)],
    )
    inputs.deliver(
        "sensor_readings", make_sensor_row(1, 0, 1), make_sensor_row(2, 0, 2)
    )
    inputs.deliver(
        "smoke_files",
        fetched(make_feature_collection(plume())),
        fetched(make_feature_collection(), 12),
    )
    for hour, ids in enumerate(("[1]", "[2, 3, 4]")):
        inputs.deliver("exclusion_files", fetched(ids, hour, list_name="purple_air"))
    exports_df = map_database_export(
        spark, inputs.path, replace(settings, tables={"wrcc": "fleet"})
    )
    tables = {row.table_name: row for row in exports_df.collect()}
    row_counts = {name: row.row_count for name, row in tables.items() if row.row_count}
    assert (len(tables), row_counts) == (
        13,
        {"wrcc": 2, "purple_air": 1, "smoke_plumes": 1, "purple_air_exclusion": 3},
    )
    assert 'TRUNCATE "map"."fleet"' in tables["wrcc"].script
    (plume_row,) = read_exported_rows(
        f"{settings.warehouse}/exports", tables["smoke_plumes"].script
    )
    assert plume_row[:5] + plume_row[-1:] == [
        "1",
        "4",
        "0",
        "GEO-WEST",
        "Light",
        "true",
    ]
