"""Tests for the large-merge code path, triggered by lowering the size thresholds."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazeline import runtime
from hazeline.jobs import history as jobs
from hazeline.operators import joins
from hazeline.plans import history
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_matches_reference_sql,
    make_sensor_row,
    make_stored_row,
    values,
)


@pytest.fixture
def reduced(monkeypatch):
    """Force the large-merge path and capture the DataFrames pre-aggregated in an extra shuffle before the merge."""
    original_offers, captured_dfs = history.offers, []
    monkeypatch.setattr(
        history, "offers", lambda df: captured_dfs.append(df) or original_offers(df)
    )
    monkeypatch.setattr(history, "FEW_ROWS", 0)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 500)
    return captured_dfs


@pytest.mark.parametrize("words", [4, joins.SIEVE_WORDS])
def test_key_prefilter_has_no_false_negatives_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(2_000).select(F.nullif("id", F.lit(7)).alias("id"))
    keys_df = df.filter("id % 20 = 0 OR id IS NULL")
    passed, rejected = (
        values(joins.prefilter_by_keys(df, keys_df, ["id"], how), "id")
        for how in ("left_semi", "left_anti")
    )
    assert {None, *range(0, 2_000, 20)} <= set(passed) and len(passed) < 1_000
    assert len(passed + rejected) == len({*passed, *rejected}) == 2_000


def test_large_merge_matches_reference_sql(spark, inputs, settings, reduced):
    EdgeCaseTables(seed=2).deliver_to(inputs)
    assert_matches_reference_sql(
        jobs.history_sync_all(spark, inputs.path, settings),
        "history_sync_all",
        inputs.path,
    )
    assert len(reduced) == len(history.SOURCES)


def test_changelog_covers_duplicate_and_unique_rows(spark, inputs, settings, reduced):
    readings = [(1, 10), (1.2, 20), (1.2, 20), (1.4, 30), (1.4, 31), (1.6, 10)]
    inputs.deliver(
        "sensor_readings",
        *[make_sensor_row(1, 0, fetch_hour, pm25) for fetch_hour, pm25 in readings],
    )
    changes_df = jobs.history_changelog(spark, inputs.path, settings)
    assert values(changes_df, "change_no", "old_raw_pm25", "new_raw_pm25") == [
        (1, 10, 20),
        (2, 20, 10),
    ]
    assert sum(df.count() for df in reduced) == 4


def test_only_duplicate_sensor_rows_are_shuffled_twice(
    spark, inputs, settings, reduced
):
    inputs.deliver(
        "sensor_readings",
        *[make_sensor_row(sensor, 0, 1) for sensor in [None, *range(1_000), *[7] * 50]],
    )
    merged_df = jobs.history_sync_purple_air(spark, inputs.path, settings)
    assert_matches_reference_sql(merged_df, "history_sync_purple_air", inputs.path)
    assert [values(df, "unit_id") for df in reduced] == [["7"] * 51]


def test_daily_readings_per_unit_are_contiguous_in_one_file(
    spark, inputs, settings, reduced
):
    units = range(100)
    inputs.deliver(
        "reading_history",
        *[make_stored_row(str(unit), hour) for hour in range(4) for unit in units],
    )
    inputs.deliver(
        "sensor_readings",
        *[
            make_sensor_row(unit, hour, hour + 1)
            for hour in range(2, 8)
            for unit in units
        ],
    )
    merged_df = jobs.history_sync_purple_air(spark, inputs.path, settings)
    assert_matches_reference_sql(merged_df, "history_sync_purple_air", inputs.path)
    ids_per_file = [
        pq.ParquetFile(path).read()["unit_id"].to_pylist()
        for path in merged_df.inputFiles()
    ]
    assert len(ids_per_file) > 1 and sorted(
        int(unit) for ids in ids_per_file for unit, _ in groupby(ids)
    ) == list(units)


@pytest.mark.parametrize("step", ["MINUTE", "SECOND", "MICROSECOND"])
def test_high_frequency_unit_is_spread_across_shuffle_keys(spark, step):
    ts_expr = f"timestampadd({step}, id, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS utc_ts"
    assert (
        spark.range(60)
        .selectExpr("'7' AS unit_id", ts_expr)
        .select(history._spread())
        .distinct()
        .count()
        == 60
    )


def test_all_merge_outputs_use_zstd_compression(spark, inputs, settings):
    inputs.deliver(
        "sensor_readings", make_sensor_row(1, 0, 1, 10), make_sensor_row(1, 0, 1.2, 20)
    )
    changes_df = jobs.history_changelog(spark, inputs.path, settings)
    assert values(changes_df, "old_raw_pm25", "new_raw_pm25") == [(10, 20)]
    footers = map(pq.read_metadata, Path(settings.warehouse).rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert spark.conf.get("spark.sql.parquet.compression.codec", None) is None
