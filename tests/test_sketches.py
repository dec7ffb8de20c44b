"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest

from hazeline import crosscheck
from hazeline.jobs.feed_health import active_sensors_approx
from hazeline.reports import sensors
from tests.awkward import EdgeCaseTables
from tests.support import run_duckdb_query, read_sample_table


@pytest.fixture
def data_dir(inputs):
    inputs.deliver(
        "sensor_readings", *read_sample_table("sensor_readings", "sf0.01").to_pylist()
    )
    inputs.deliver("sensor_readings", *EdgeCaseTables(seed=4).sensor_readings())
    return inputs.path


def query_exact_results(data_dir, sql, keys):
    table = run_duckdb_query(
        data_dir, f"WITH feed AS ({crosscheck.build_statement('sensor_rows')}) {sql}"
    )
    return {row[:keys]: row[keys:] for row in zip(*table.to_pydict().values())}


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """SELECT floor(longitude), floor(latitude), fetched_at::DATE, list(epa_pm25 ORDER BY epa_pm25)
             FROM feed WHERE located AND epa_pm25 IS NOT NULL GROUP BY ALL"""
    groups = query_exact_results(data_dir, sql, keys=3)
    for row in sensors.pm25_quantiles_approx(spark, data_dir).collect():
        (sorted_values,) = groups.pop(row[:3])
        n = len(sorted_values)
        assert row.readings == n
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n), n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )
    assert not groups


def test_distinct_counts_from_sketches_merged_across_runs_are_within_five_percent(
    spark, inputs, settings
):
    rows = (
        read_sample_table("sensor_readings", "sf0.01").to_pylist()
        + EdgeCaseTables(seed=4).sensor_readings()
    )
    for parity in (0, 1):
        inputs.deliver(
            "sensor_readings",
            *[row for row in rows if row["fetched_at"].hour % 2 == parity],
        )
        estimates_df = active_sensors_approx(spark, inputs.path, settings)
    sql = """SELECT coalesce(timezone, '(none)') AS zone_name, fetched_at::DATE AS fetch_date,
                    count(*), count(DISTINCT sensor_index), count(DISTINCT (sensor_index, utc_ts))
             FROM feed WHERE sensor_index IS NOT NULL AND utc_ts IS NOT NULL GROUP BY ROLLUP (zone_name, fetch_date)"""
    expected = {
        key: (row_count, *[pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts])
        for key, (row_count, *distinct_counts) in query_exact_results(
            inputs.path, sql, keys=2
        ).items()
    }
    assert {row[1:3]: row[3:] for row in estimates_df.collect()} == expected


def test_heavy_hitters_include_all_high_volume_and_no_low_volume_sensors(
    spark, data_dir
):
    sql = """SELECT date_trunc('hour', fetched_at) AS fetch_hour, sensor_index,
                    count(*), (sum(count(*)) OVER (PARTITION BY fetch_hour))::BIGINT
             FROM feed WHERE sensor_index IS NOT NULL GROUP BY fetch_hour, sensor_index"""
    exact_counts = query_exact_results(data_dir, sql, keys=2)
    for row in sensors.chatty_sensors_approx(spark, data_dir).collect():
        count, total = exact_counts.pop(row[:2])
        assert (
            row.hour_rows == total
            and count >= 0.01 * total
            and abs(row.estimated_rows - count) <= 0.005 * total
        )
    assert all(count < 0.02 * total for count, total in exact_counts.values())
