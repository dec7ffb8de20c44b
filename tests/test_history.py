"""Test incremental history merges and failure recovery."""

import json
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from hazeline import Warehouse, crosscheck
from hazeline.jobs import history
from hazeline.jobs.context import Run
from hazeline.jobs.history_tables import (
    CHANGE_LOG,
    QUARANTINE,
    read_change_log,
    read_history,
)
from hazeline.plans import monitors
from hazeline.plans.history import PURPLE_AIR, SOURCES
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_matches_reference_sql,
    feed_time,
    make_feature_collection,
    run_duckdb_query,
    fetched,
    monitor,
    make_sensor_row,
    make_stored_row,
    values,
)

VERSIONS_QUERY = "history_purple_air_versions"


def test_row_is_updated_only_when_tracked_column_changes(
    spark, inputs, settings, warehouse
):
    inputs.deliver(
        "reading_history", make_stored_row("1", 0), make_stored_row("1", -48)
    )
    inputs.deliver("sensor_readings", make_sensor_row(1, 0, 1, latitude=41.0))
    merged_df = history.history_sync_purple_air(spark, inputs.path, settings)
    assert values(merged_df, "created_at", "latitude") == [
        (feed_time(-48), 40.0),
        (feed_time(0), 40.0),
    ]
    untouched_files = warehouse.table(
        VERSIONS_QUERY, [feed_time(-48).date()]
    ).inputFiles()

    inputs.deliver(
        "sensor_readings",
        make_sensor_row(1, 0, 1.5, raw_pm25=None),
        make_sensor_row(1, 0, 2, latitude=40.000005),
    )
    merged_df = history.history_sync_purple_air(spark, inputs.path, settings)
    assert values(merged_df, "created_at", "latitude") == [
        (feed_time(-48), 40.0),
        (feed_time(2), 40.00001),
    ]
    changes = values(
        read_change_log(warehouse), "change_no", "old_raw_pm25", "new_raw_pm25"
    )
    assert changes == [(1, 10.0, None), (2, None, 10.0)]
    assert (
        warehouse.table(VERSIONS_QUERY, [feed_time(-48).date()]).inputFiles()
        == untouched_files
    )
    # Half of the rows in the other day's partition were superseded, so it was compacted.
    assert warehouse.table(VERSIONS_QUERY).count() == 2


def test_late_row_in_large_partition_writes_only_affected_key(
    spark, inputs, settings, warehouse
):
    inputs.deliver(
        "sensor_readings",
        *[make_sensor_row(sensor, 0, 2, 20) for sensor in range(3_000)],
    )
    history.history_sync_purple_air(spark, inputs.path, settings)
    files_before = set(warehouse.table(VERSIONS_QUERY).inputFiles())
    inputs.deliver("sensor_readings", make_sensor_row(7, 0, 1, 10))
    merged_df = history.history_sync_purple_air(spark, inputs.path, settings)
    assert values(merged_df.filter("unit_id = '7'"), "raw_pm25", "created_at") == [
        (20, feed_time(2))
    ]
    assert values(
        read_change_log(warehouse), "old_raw_pm25", "new_raw_pm25", "changed_at"
    ) == [(10, 20, feed_time(2))]
    assert files_before < set(warehouse.table(VERSIONS_QUERY).inputFiles())
    assert (merged_df.count(), warehouse.table(VERSIONS_QUERY).count()) == (
        3_000,
        3_001,
    )


def test_out_of_order_incremental_loads_match_full_load(
    spark, inputs, settings, warehouse
):
    tables = EdgeCaseTables(seed=4)
    for name in ("reading_history", "unit_outliers", "sensor_names"):
        inputs.deliver(name, *getattr(tables, name)())
    feeds = {
        name: getattr(tables, name)() for name in ("sensor_readings", "monitor_files")
    }
    for rows in feeds.values():
        random.Random(0).shuffle(rows)
    logged_changes = set()
    for batch_no in range(3):
        for name, rows in feeds.items():
            inputs.deliver(name, *rows[batch_no::3])
        summary_df = history.history_sync_all(spark, inputs.path, settings)
        assert logged_changes <= (
            logged_changes := set(warehouse.table(CHANGE_LOG).collect())
        )

    names = [
        f"history_sync_{name}"
        for name in ("purple_air", "permanent", "airnow_sensors", "clarity", "mobile")
    ]
    results = {
        name: read_history(warehouse, source).select(*source.columns)
        for name, source in zip(names, SOURCES)
    }
    results |= {
        "history_sync_all": summary_df,
        "history_changelog": read_change_log(warehouse),
    }
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda name: assert_matches_reference_sql(
                    results[name], name, inputs.path
                ),
                results,
            )
        )
    conflicts = run_duckdb_query(
        inputs.path, crosscheck.build_statement("history_key_conflicts")
    )
    assert warehouse.table(QUARANTINE).count() == sum(conflicts["variants"].to_pylist())


def test_conflicts_across_batches_of_same_snapshot_are_quarantined(
    spark, inputs, settings, warehouse
):
    for batch in (
        [make_sensor_row(1, 0, 1, 10), make_sensor_row(2, 0, 1)],
        [make_sensor_row(1, 0, 1, 11), make_sensor_row(3, 0, 1)],
    ):
        inputs.deliver("sensor_readings", *batch)
        history.history_sync_purple_air(spark, inputs.path, settings)
    assert values(read_history(warehouse, PURPLE_AIR), "unit_id") == ["2", "3"]
    assert (
        values(warehouse.table(QUARANTINE), "unit_id", "reason")
        == [("1", "conflict")] * 2
    )


def test_repair_reports_outcome_of_each_late_reading(spark, inputs, settings):
    def make_file(hour, **readings):
        return fetched(
            make_feature_collection(
                *[monitor(unit, pm25=pm25) for unit, pm25 in readings.items()]
            ),
            hour,
            feed="clarity",
        )

    inputs.deliver(
        "monitor_files",
        make_file(1, same=5),
        make_file(3, same=5, revised=20),
        make_file(2, same=5, revised=10, new=7),
    )
    ctx = Run(spark, inputs.path, settings)
    files_df = ctx.inputs.read("monitor_files")
    history.merge_monitor_files(ctx, files_df.filter("file_id < 3"))
    repairs_df = history.repair_monitor_histories(ctx, files_df.filter("file_id = 3"))
    columns = (
        "unit_id",
        "outcome",
        "old_raw_pm25",
        "raw_pm25",
        "created_at",
        "old_changes",
        "changes",
    )
    assert values(repairs_df, *columns) == [
        ("new", "inserted", None, 7, feed_time(2), None, 0),
        ("revised", "corrected", 20, 20, feed_time(3), 0, 1),
        ("same", "unchanged", 5, 5, feed_time(1), 0, 0),
    ]


def test_feed_shared_by_two_new_histories_is_parsed_once(
    spark, inputs, settings, warehouse, monkeypatch
):
    parse_readings, parsed_ids = monitors.readings, []
    monkeypatch.setattr(
        monitors,
        "readings",
        lambda df: parsed_ids.extend(values(df, "file_id")) or parse_readings(df),
    )
    EdgeCaseTables(seed=3).deliver_to(inputs)
    ctx = Run(spark, inputs.path, settings)
    history.merge_monitor_files(ctx, ctx.inputs.read("monitor_files"))
    assert len(parsed_ids) == len(set(parsed_ids)) > 0
    for name, source in zip(
        ("history_sync_permanent", "history_sync_airnow_sensors"), SOURCES[1:]
    ):
        assert_matches_reference_sql(
            read_history(warehouse, source).select(*source.columns), name, inputs.path
        )


def test_all_variants_of_rejected_key_are_in_both_quarantine_tables(
    spark, inputs, settings, warehouse
):
    readings = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 5),
        (4, 6),
        (None, 3),
        (None, 4),
    ]
    inputs.deliver(
        "sensor_readings",
        *[make_sensor_row(sensor, 0, 1, pm25) for sensor, pm25 in readings],
    )
    inputs.deliver(
        "sensor_names", *[{"unit_id": "3", "location_name": name} for name in "ABB"]
    )
    inputs.deliver(
        "unit_outliers", *[{"unit_id": "4", "unit_status": code} for code in (0, 7, 8)]
    )
    assert values(
        history.history_sync_purple_air(spark, inputs.path, settings), "unit_id"
    ) == ["1"]
    conflicts_df = history.history_key_conflicts(spark, inputs.path, settings)
    assert set(values(conflicts_df, "unit_id", "reason", "variants")) == {
        ("2", "conflict", 3),
        ("3", "conflict", 2),
        ("4", "conflict", 3),
        (None, "no_unit", 2),
    }
    expected = {("2", pm25, None, 0) for pm25 in (1, 2, 3)} | {
        (None, pm25, None, 0) for pm25 in (3, 4)
    }
    expected |= {("3", 5, name, 0) for name in "AB"} | {
        ("4", 6, None, code) for code in (0, 7, 8)
    }
    columns = "nowcast", "site_name", "status"
    quarantined_rows = values(warehouse.table(QUARANTINE), "unit_id", "content")
    parsed_rows = [
        (unit, *map(json.loads(content).get, columns))
        for unit, content in quarantined_rows
    ]
    for actual in (
        parsed_rows,
        values(warehouse.table("history_refused_rows"), "unit_id", *columns),
    ):
        assert (set(actual), len(actual)) == (expected, len(expected))


def test_interrupted_sync_keeps_committed_sources_and_resumes_idempotently(
    spark, inputs, settings, warehouse, monkeypatch
):
    inputs.deliver(
        "sensor_readings", make_sensor_row(1, 0, 1), make_sensor_row(1, 0, 2, 20)
    )
    files = [
        fetched(make_feature_collection(monitor("a", pm25=hour)), hour, feed="clarity")
        for hour in (1, 2)
    ]
    inputs.deliver("monitor_files", *files)
    original_publish, failing_prefix = Warehouse._publish, "history_clarity_sensors"

    def publish_or_fail(self, writer, manifest):
        if writer.startswith(failing_prefix):
            raise InterruptedError(writer)
        original_publish(self, writer, manifest)

    monkeypatch.setattr(Warehouse, "_publish", publish_or_fail)
    with pytest.raises(InterruptedError):
        history.history_sync_all(spark, inputs.path, settings)
    assert values(read_change_log(warehouse), "source") == ["purple_air"]

    failing_prefix = "nothing"
    assert_matches_reference_sql(
        history.history_changelog(spark, inputs.path, settings),
        "history_changelog",
        inputs.path,
    )

    failing_prefix = "history"
    assert_matches_reference_sql(
        history.history_sync_all(spark, inputs.path, settings),
        "history_sync_all",
        inputs.path,
    )
