"""Tests for warehouse state across successive runs of the load jobs. Malformed payloads are synthetic."""

import json
import logging
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazeline.__main__ import main
from hazeline.jobs import feed_health, fires, outlooks, readings, runner
from hazeline.plans import monitors, snapshots
from hazeline.reports.fires import detect_tile_pyramid
from hazeline.sources.tables import Tables
from tests.support import (
    assert_matches_reference_sql,
    feed_time,
    box,
    make_feature_collection,
    fetched,
    monitor,
    read_sample_table,
    make_sensor_row,
    make_detection,
    values,
)


def test_airnow_rows_are_retained_until_newer_nonempty_file_arrives(
    spark, inputs, settings, warehouse, caplog
):
    def run_load(*files):
        inputs.deliver("monitor_files", *[file | {"feed": "airnow"} for file in files])
        return readings.airnow_load(spark, inputs.path, settings)

    caplog.set_level(logging.INFO, "hazeline")
    body_with_missing_ts = make_feature_collection(
        monitor("a"), monitor("b", lastValidUTCTime="")
    )
    run_load(
        fetched(body_with_missing_ts, 2),
        fetched(make_feature_collection(monitor("c")), 2, 2),
    )
    assert (
        "read 2 files with 3 rows" in caplog.text
        and "2 rows to airnow_snapshots" in caplog.text
    )

    late_file = fetched(make_feature_collection(monitor("late")), 1)
    newer_file = fetched(make_feature_collection(monitor("d")), 3, 2)
    run_load(
        fetched('{"features": [', 3),
        fetched(make_feature_collection(), 4),
        late_file,
        newer_file,
    )
    assert_matches_reference_sql(run_load(), "airnow_load", inputs.path)
    assert values(warehouse.table("airnow_monitors"), "sector_id", "unit_id") == [
        (1, "a"),
        (2, "d"),
    ]
    broken, empty, missing_ts = values(
        warehouse.table("airnow_quarantine"), "reason", "pos", "content"
    )
    assert (broken, empty) == (
        ("broken", None, '{"features": ['),
        ("empty", None, make_feature_collection()),
    )
    assert (
        missing_ts[:2] == ("unreadable_time", 1)
        and json.loads(missing_ts[2])["properties"]["monitorID"] == "b"
    )


def test_empty_file_clears_only_its_own_feed_and_sector(
    spark, inputs, settings, warehouse
):
    feed_sectors = [("airsis", 1), ("airsis", 2), ("wrcc", 1)]
    inputs.deliver(
        "monitor_files",
        *[
            fetched(make_feature_collection(monitor("m")), 1, sector, feed=f)
            for f, sector in feed_sectors
        ],
    )
    readings.monitor_current_tables(spark, inputs.path, settings)
    inputs.deliver(
        "monitor_files", fetched(make_feature_collection(), 2, feed="airsis")
    )
    assert readings.mobile_monitors_load(spark, inputs.path, settings).count() == 3
    assert values(
        warehouse.table("airsis_monitors"), "sector_id", "deployment_type"
    ) == [(2, "Temporary")]
    assert values(warehouse.table("wrcc_monitors"), "sector_id", "provider") == [
        (1, "WRCC")
    ]


def test_late_sensor_snapshot_is_stored_without_replacing_current_table(
    spark, inputs, settings, warehouse
):
    for batch in ([make_sensor_row(1, 0, 2)], [make_sensor_row(2, 0, 1)], []):
        inputs.deliver("sensor_readings", *batch)
        loaded_df = readings.purple_air_load(spark, inputs.path, settings)
    assert values(loaded_df, "unit_id") == [1, 2]
    assert values(warehouse.table("purple_air"), "unit_id") == [1]


def test_sensor_snapshot_split_across_batches_is_fully_loaded_and_counted(
    spark, inputs, settings, warehouse
):
    invalid_ts_row = make_sensor_row(9, 0, 1, utc_ts="noon")
    for batch in (
        [make_sensor_row(1, 0, 1), invalid_ts_row],
        [make_sensor_row(1, 0, 1), make_sensor_row(2, 0, 1), invalid_ts_row],
        [],
    ):
        inputs.deliver("sensor_readings", *batch)
        loaded_df = readings.purple_air_load(spark, inputs.path, settings)
        activity_df = feed_health.active_sensors_approx(spark, inputs.path, settings)
    assert (
        values(loaded_df, "unit_id")
        == values(warehouse.table("purple_air"), "unit_id")
        == [1, 1, 2]
    )
    assert values(warehouse.table("purple_air_quarantine"), "unit_id") == [9, 9]
    assert values(activity_df, "level", "row_count", "sensors") == [
        (level, 3, 2) for level in range(3)
    ]


def test_latest_valid_file_lookup_per_sector_skips_parsing_older_files(spark, inputs):
    def find_latest_valid():
        parsed_counts = []

        def count_and_validate(files_df):
            parsed_counts.append(files_df.count())
            return monitors.check(files_df)

        latest_df = snapshots.in_force(
            Tables(spark, inputs.path).read("monitor_files"), count_and_validate
        )
        return values(latest_df, "sector_id", "fetched_at"), sum(parsed_counts)

    def deliver_files(body, hours, sectors):
        files = [
            fetched(body, hour, sector, feed="clarity")
            for hour in hours
            for sector in sectors
        ]
        inputs.deliver("monitor_files", *files)

    deliver_files(make_feature_collection(monitor("a")), range(-300, 1), [1, 2])
    deliver_files("Bad gateway", range(1, 51), [2, 3])
    latest_files, parsed_count = find_latest_valid()
    assert latest_files == [(1, feed_time(0)), (2, feed_time(0))]
    deliver_files(make_feature_collection(monitor("a")), range(-900, -300), [1, 2])
    assert find_latest_valid() == (latest_files, parsed_count)


def test_empty_list_clears_id_exclusions_but_not_qc_exclusions(
    spark, inputs, settings, warehouse
):
    for hour, ids, records in [
        (0, '["0012"]', '[{"unit_id": 34, "unit_type": "sensor"}]'),
        (1, "[]", "[]"),
    ]:
        inputs.deliver("exclusion_files", fetched(ids, hour, list_name="purple_air"))
        inputs.deliver("exclusion_files", fetched(records, hour, list_name="qc"))
        exclusions_df = readings.exclusion_lists_load(spark, inputs.path, settings)
    assert values(exclusions_df, "unit_id", "is_current") == [
        ("0012", False),
        ("34", True),
    ]
    assert warehouse.table("purple_air_exclusions").isEmpty()
    assert values(warehouse.table("qc_exclusions"), "unit_id", "unit_type") == [
        ("34", "sensor")
    ]
    assert values(warehouse.table("qc_exclusion_quarantine"), "reason") == ["empty"]


def test_detection_load_handles_trailing_text_invalid_times_and_empty_files(
    spark, inputs, settings, warehouse, caplog
):
    inputs.deliver(
        "detect_files",
        fetched(
            make_feature_collection(
                make_detection(), make_detection(time="noon"), make_detection(time=900)
            )
            + '{"type"'
        ),
    )
    fires.fire_detects_load(spark, inputs.path, settings)
    assert "ignored text after the document in 1 files" in caplog.text
    assert values(warehouse.table("fire_detects"), "pos", "utc_ts") == [
        (0, feed_time(12))
    ]
    assert values(warehouse.table("fire_detect_quarantine"), "pos", "reason") == [
        (1, "unreadable_time")
    ]

    inputs.deliver("detect_files", fetched(make_feature_collection(), 6))
    assert fires.fire_detects_load(spark, inputs.path, settings).count() == 1
    assert warehouse.table("fire_detects").isEmpty()


def test_detection_archive_counts_each_file_once(spark, inputs, settings):
    first = fetched(
        make_feature_collection(make_detection(), make_detection(day=2025306)), 20
    )
    second = fetched(make_feature_collection(make_detection(FRP=9)), 14)
    for batch in ([first], [second], []):
        inputs.deliver("detect_files", *batch)
        archive_df = fires.detect_archive(spark, inputs.path, settings)
    assert_matches_reference_sql(archive_df, "detect_archive", inputs.path)

    inputs.deliver(
        "detect_files",
        fetched(make_feature_collection(make_detection(), make_detection(41.0)), 26),
    )
    report_df = detect_tile_pyramid(spark, inputs.path, settings)
    assert set(archive_df.inputFiles()) < set(report_df.inputFiles())
    assert_matches_reference_sql(report_df, "detect_tile_pyramid", inputs.path)


def test_validation_detects_redelivery_across_runs(spark, inputs, settings, warehouse):
    for _ in range(2):
        inputs.deliver("smoke_files", fetched("<html>"))
        validation_df = feed_health.feed_file_validation(spark, inputs.path, settings)
    assert values(validation_df, "file_id", "redelivered") == [(1, False), (2, True)]
    assert (
        values(warehouse.table("file_quarantine"), "verdict", "body")
        == [("broken", "<html>")] * 2
    )


def test_perimeters_without_id_or_geometry_are_quarantined(
    spark, inputs, settings, warehouse
):
    square = [[box(0, 0, 1, 1)]]
    inputs.deliver(
        "fire_perimeters",
        {"geom": square},
        {"fire_id": 1, "incident_name": "Unmapped", "geom": []},
    )
    perimeters_df = fires.fire_perimeters_load(spark, inputs.path, settings)
    assert values(perimeters_df, "fire_id", "minx", "geom") == [(1, None, None)]
    assert (
        warehouse.table("fire_perimeters").schema["geom"].metadata["crs"] == "EPSG:4326"
    )
    assert values(warehouse.table("fire_perimeter_quarantine"), "reason") == [
        "no_fire_id",
        "unusable_geometry",
    ]


def test_outlooks_export_as_single_geojson_without_expired_features(
    spark, sample_dir, settings, warehouse
):
    outlooks_df = outlooks.outlooks_load(spark, sample_dir, settings)
    text = Path(warehouse.file(outlooks.DOCUMENT)).read_text("utf-8")
    assert len(json.loads(text)["features"]) == outlooks_df.count() > 0
    assert not text.isascii() and "\\u" not in text

    assert outlooks.outlooks_load(
        spark, sample_dir, replace(settings, clock=datetime(2100, 1, 1))
    ).isEmpty()
    document = json.loads(Path(warehouse.file(outlooks.DOCUMENT)).read_text("utf-8"))
    assert document == {"type": "FeatureCollection", "features": []}


def test_failed_job_preserves_its_table_and_other_jobs_still_run(
    spark, inputs, settings, warehouse, tmp_path, capsys
):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    inputs.deliver("fire_points", {"fire_id": 1, "incident_name": "DRY CREEK"})
    pq.write_table(
        read_sample_table("fire_points").drop_columns("fire_cause"),
        tmp_path / "short.parquet",
    )
    cli_args = [
        "fire_points_load",
        "detect_grid_load",
        "--data",
        inputs.path,
        "--warehouse",
        settings.warehouse,
    ]
    assert main(cli_args) == 0
    assert (
        main([*cli_args, "--source", f"fire_points={tmp_path / 'short.parquet'}"]) == 1
    )
    spark.conf.set("spark.sql.session.timeZone", original_timezone)
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "fire_points_load: failed",
        "detect_grid_load: ok, 0 rows",
    ]
    assert values(warehouse.table("fire_points"), "incident_name") == ["Dry Creek"]


def test_unknown_job_names_are_rejected(spark, inputs):
    with pytest.raises(ValueError, match="unknown jobs"):
        runner.run_named_jobs(spark, inputs.path, names=["airnow"])
