"""Tests for the smoke job: plume retention and expiry, late-arriving files, and side outputs."""

import hashlib
import json
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

from hazeline.jobs import smoke
from hazeline.reports.smoke import smoke_retention_decisions
from tests.support import (
    assert_matches_reference_sql,
    make_feature_collection,
    fetched,
    plume,
    values,
)

# The plume ends two hours after the feed start time.
SMOKY = make_feature_collection(plume())
EMPTY = make_feature_collection()


def read_json_lines(df):
    paths = [Path(urlparse(uri).path) for uri in df.inputFiles()]
    return [
        json.loads(line)
        for path in paths
        for line in path.read_text("utf-8").splitlines()
    ]


def test_staleness_is_rounded_before_comparing_with_retention_threshold(
    spark, inputs, settings
):
    inputs.deliver(
        "smoke_files",
        fetched(SMOKY),
        *[fetched(EMPTY, hours) for hours in (12, 26.005, 26.006, 27)],
    )
    decisions = values(
        smoke_retention_decisions(spark, inputs.path),
        "file_id",
        "action",
        "staleness_hours",
    )
    assert decisions[1:] == [
        (2, "retained", 10.0),
        (3, "retained", 24.0),
        (4, "cleared", 24.01),
        (5, "empty", None),
    ]
    short_retention_df = smoke_retention_decisions(
        spark, inputs.path, replace(settings, smoke_retention_hours=9)
    )
    assert values(short_retention_df, "file_id", "action")[1] == (2, "cleared")


def test_plumes_are_retained_then_cleared_and_late_files_apply_in_fetch_order(
    spark, inputs, settings, warehouse
):
    def run_load(*files):
        inputs.deliver("smoke_files", *files)
        plumes_df = smoke.smoke_plumes_load(spark, inputs.path, settings)
        assert_matches_reference_sql(plumes_df, "smoke_plumes_load", inputs.path)
        return values(
            warehouse.table(smoke.STATUS), "sector_id", "features", "staleness_hours"
        )

    cleared_sector_files = [
        fetched(SMOKY, 0, 2),
        fetched(EMPTY, 30, 2),
        fetched(EMPTY, 31, 2),
    ]
    assert run_load(fetched(SMOKY), fetched(EMPTY, 12), *cleared_sector_files) == [
        (1, 1, 10.0),
        (2, 0, None),
    ]
    assert run_load(fetched(EMPTY, 27), fetched("", 28)) == [(1, 0, 25.0), (2, 0, None)]
    assert run_load(
        fetched(make_feature_collection(plume(end="2025307 2000")), 20)
    ) == [(1, 1, 7.0), (2, 0, None)]
    assert run_load() == [(1, 1, 7.0), (2, 0, None)]
    assert values(warehouse.table(smoke.QUARANTINE), "reason") == ["broken"]
    for table in (smoke.PAYLOADS, smoke.STATUS_ARCHIVE, smoke.METRICS):
        assert values(warehouse.table(table), "file_id") == [1, 2, 3, 4, 5, 6, 8]


def test_failed_side_outputs_do_not_block_load_and_are_backfilled(
    spark, inputs, settings, warehouse
):
    inputs.deliver("smoke_files", fetched(SMOKY), fetched(EMPTY, 12))
    Path(warehouse.root).mkdir(parents=True)
    blocking_files = [
        Path(warehouse.root, table) for table in (smoke.PAYLOADS, smoke.STATUS)
    ]
    for path in blocking_files:
        path.touch()
    assert smoke.smoke_plumes_load(spark, inputs.path, settings).count() == 1
    assert not {smoke.PAYLOADS, smoke.STATUS} & set(warehouse.table_names())

    for path in blocking_files:
        path.unlink()
    smoke.smoke_plumes_load(spark, inputs.path, settings)
    (status,) = read_json_lines(warehouse.table(smoke.STATUS))
    assert (status["is_fallback"], status["last_scan"], status["end_utc_max"]) == (
        True,
        "2025-11-03T02:00:00Z",
        None,
    )
    assert (status["counts_by_density"], status["counts_by_satellite"]) == (
        {"Light": 0, "Medium": 0, "Dense": 0},
        {},
    )
    labels = [
        (record["environment"], record["job"])
        for record in read_json_lines(warehouse.table(smoke.METRICS))
    ]
    assert labels == [("dev", "smoke_plumes_load")] * 2


def test_archived_payload_round_trips_byte_for_byte(spark, inputs, settings, warehouse):
    body = f"\r\n{make_feature_collection(plume(satellite='Météosat'))}\t"
    inputs.deliver("smoke_files", fetched(body, 1), fetched(EMPTY, 1, 2))
    archive_entry = (
        smoke.smoke_payload_archive(spark, inputs.path, settings)
        .filter("sector_id = 1")
        .first()
    )
    assert (
        smoke.archived_payload(warehouse, 1, archive_entry.archived_geojson_key) == body
    )
    assert archive_entry.sha256_hash == hashlib.sha256(body.encode()).hexdigest()


def test_status_and_metrics_reflect_late_arriving_file(spark, inputs, settings):
    for file in (fetched(EMPTY, 12), fetched(SMOKY, 3)):
        inputs.deliver("smoke_files", file)
        status_df = smoke.smoke_status_documents(spark, inputs.path, settings)
        metrics_df = smoke.smoke_run_metrics(spark, inputs.path, settings)
    assert values(status_df, "file_id", "features", "is_fallback") == [
        (1, 1, True),
        (2, 1, False),
    ]
    assert values(metrics_df, "file_id", "feature_count", "age_hours") == [
        (1, 1, 10.0),
        (2, 1, 0.0),
    ]
