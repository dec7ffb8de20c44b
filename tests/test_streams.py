"""Check that streaming results match batch results across micro-batch boundaries and crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from hazeline import Settings, Warehouse
from tests.awkward import EdgeCaseTables
from tests.support import (
    QUERIES,
    InputFolder,
    assert_matches_reference_sql,
    feed_time,
    make_sensor_row,
    values,
)

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
FEEDS = ("sensor_readings", "monitor_files", "smoke_files", "detect_files")


def remove_last_checkpoint_commit(settings):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for commits_dir in Path(settings.warehouse).glob("*/_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink()


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run all streams on one input batch, simulate a crash, then restart them with two more batches."""
    base_dir = tmp_path_factory.mktemp("streams")
    inputs = InputFolder(base_dir / "inputs")
    tables = EdgeCaseTables(seed=2)
    settings = Settings(warehouse=str(base_dir / "warehouse"))
    for name in ("reading_history", "unit_outliers", "sensor_names"):
        inputs.deliver(name, *getattr(tables, name)())
    feeds = {name: getattr(tables, name)() for name in FEEDS}
    periods = [
        (feed_time(-100), feed_time(4)),
        (feed_time(4), feed_time(25)),
        (feed_time(25), feed_time(100)),
    ]

    def write_input_batch(batch_index):
        for name, rows in feeds.items():
            # Monitor and detection files can arrive out of order, so write their batches in reverse.
            start, end = periods[
                (
                    2 - batch_index
                    if name in ("monitor_files", "detect_files")
                    else batch_index
                )
            ]
            inputs.deliver(
                name, *[row for row in rows if start <= row["fetched_at"] < end]
            )

    def run_streams(run_settings):
        with ThreadPoolExecutor(len(STREAMING_QUERIES)) as pool:
            return dict(
                zip(
                    STREAMING_QUERIES,
                    pool.map(
                        lambda name: QUERIES[name](spark, inputs.path, run_settings),
                        STREAMING_QUERIES,
                    ),
                )
            )

    write_input_batch(0)
    run_streams(settings)
    remove_last_checkpoint_commit(settings)
    write_input_batch(1)
    write_input_batch(2)
    return (
        inputs.path,
        run_streams(replace(settings, files_per_batch=1)),
        Warehouse(spark, settings.warehouse),
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_final_table_matches_batch_result(finished, name):
    data_dir, results, _ = finished
    assert_matches_reference_sql(results[name], name, data_dir)
    assert not results[name].isEmpty()


def test_changes_are_logged_exactly_once(finished):
    _, results, warehouse = finished
    log_df = warehouse.table("history_change_log").select(
        "unit_id", "utc_ts", "change_no"
    )
    assert (
        log_df.count()
        == log_df.distinct().count()
        == sum(values(results["stream_history_upsert"], "changes"))
        > 0
    )


def test_alert_events_and_matches_are_written_exactly_once(finished):
    _, results, warehouse = finished
    alerts_df = results["stream_aqi_alerts"]
    events = values(warehouse.table("aqi_alert_events"), "event")
    assert (
        events
        == ["closed"] * alerts_df.filter("closed_ts IS NOT NULL").count()
        + ["opened"] * alerts_df.count()
    )
    matches_df = warehouse.table("sensor_detect_matches")
    assert matches_df.count() == matches_df.distinct().count()


def test_plume_table_matches_batch_load(finished):
    data_dir, _, warehouse = finished
    assert_matches_reference_sql(
        warehouse.table("smoke_plumes"), "smoke_plumes_load", data_dir
    )


def test_quarantines_late_rows_and_evicts_closed_windows_from_state(spark, finished):
    _, results, warehouse = finished
    assert set(values(warehouse.table("sensor_off_time_rows"), "reason")) == {
        "late",
        "future",
    }
    state_df = spark.read.format("statestore").load(
        f"{warehouse.root}/_checkpoints/sensor_hourly"
    )
    assert 0 < state_df.count() < results["stream_sensor_hourly"].count() / 4


def test_slightly_out_of_order_snapshot_is_aggregated(spark, inputs, settings):
    inputs.deliver("sensor_readings", make_sensor_row(1, 0, 2, pm25=10))
    inputs.deliver(
        "sensor_readings",
        make_sensor_row(1, 0, 1, pm25=10),
        make_sensor_row(1, 0, 1, pm25=20),
    )
    hourly_df = QUERIES["stream_sensor_hourly"](
        spark, inputs.path, replace(settings, files_per_batch=1)
    )
    assert values(hourly_df, "samples", "mean_pm25") == [(2, 15.0)]


def test_snapshot_arriving_hours_late_is_quarantined(
    spark, inputs, settings, warehouse
):
    for hour in (10, 11, 12, 0):
        inputs.deliver("sensor_readings", make_sensor_row(1, hour, hour + 1))
    hourly_df = QUERIES["stream_sensor_hourly"](
        spark, inputs.path, replace(settings, files_per_batch=1)
    )
    assert values(hourly_df, "hour_start") == [
        feed_time(10),
        feed_time(11),
        feed_time(12),
    ]
    assert values(warehouse.table("sensor_off_time_rows"), "utc_ts", "reason") == [
        (feed_time(0), "late")
    ]
