"""Check that partition counts scale with input size for stages that buffer a partition in memory."""

import re

import pytest

from hazeline import runtime
from hazeline.plans import sensors
from hazeline.reports import air
from hazeline.sources.tables import Tables
from tests.support import (
    assert_matches_reference_sql,
    make_sensor_row,
    make_stored_row,
    values,
)


@pytest.fixture
def tasks(capsys, monkeypatch):
    """Set ten rows per task and return a helper that finds shuffle partition counts by leading key column."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)

    def get_partition_counts(df, key):
        df.explain()
        return {
            int(n)
            for n in re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\)", capsys.readouterr().out
            )
        }

    return get_partition_counts


def test_file_summary_partitions_scale_with_input(spark, inputs, tasks):
    rows = [make_sensor_row(sensor, 0, 1) for sensor in [None, 3, *range(300)]]
    inputs.deliver(
        "sensor_readings", *rows, make_sensor_row(999, 0, 1) | {"utc_ts": "never"}
    )
    files_df = Tables(spark, inputs.path).read("sensor_readings")
    files_df = files_df.selectExpr(
        "*", "1L AS file_id", "'a.csv' AS path", "'ok' AS verdict", "0 AS pos"
    )
    summary_df = sensors.summarize_files(runtime.materialize(sensors.records(files_df)))
    assert 31 in tasks(summary_df, "file_id")
    assert values(summary_df, "rows_read", "rows_loaded", "sensors") == [
        (303, 302, 300)
    ]


def test_pm25_surface_partitions_scale_with_input(spark, inputs, tasks):
    inputs.deliver(
        "reading_history",
        *[
            make_stored_row(str(unit), hour, unit)
            for unit in range(30)
            for hour in range(10)
        ],
    )
    surface_df = air.pm25_surface(spark, inputs.path)
    assert 31 in tasks(surface_df, "source") and tasks(surface_df, "hour") == {31}
    assert_matches_reference_sql(surface_df, "pm25_surface", inputs.path)
