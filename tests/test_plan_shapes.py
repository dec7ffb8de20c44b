"""Tests for physical plan properties that results and timings on small datasets cannot reveal."""

import re

import pytest

from hazeline.plans import detections, monitors, smoke
from hazeline.reports import air, history
from hazeline.sources.tables import Tables


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}$", plan_text, re.MULTILINE))


def test_feed_filter_is_pushed_down_and_parsing_avoids_shuffle(spark, inputs, plan):
    files_df = Tables(spark, inputs.path).read("monitor_files")
    plan_text = plan(
        monitors.readings(files_df).filter("feed = 'clarity' AND aqi > 100")
    )
    assert "EqualTo(feed,clarity)" in plan_text and steps(plan_text, "Exchange") == 0
    assert not re.search(r"^Condition : .*from_json", plan_text, re.MULTILINE)


def test_deduplication_within_file_avoids_shuffle(spark, inputs, plan):
    tables = Tables(spark, inputs.path)
    assert steps(plan(smoke.plumes(tables.read("smoke_files"))), "Exchange") == 0
    assert (
        steps(
            plan(detections.distinct_detections(tables.read("detect_files"))),
            "Exchange",
        )
        == 1
    )


def test_reports_prune_unused_columns(spark, inputs, plan):
    read_schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>", plan(air.unit_outages(spark, inputs.path))
        )
    )
    assert read_schemas == {
        "unit_id:string,utc_ts:timestamp_ntz,source:string",
        "utc_ts:timestamp_ntz",
    }


def test_ranking_applies_partial_window_group_limit_before_each_shuffle(
    spark, inputs, plan
):
    assert (
        len(
            re.findall(
                r"row_number\(\), \d+, Partial",
                plan(air.worst_units_daily(spark, inputs.path)),
            )
        )
        == 2
    )


def test_merge_windows_share_one_shuffle_and_sort(spark, inputs, plan):
    operators = re.findall(
        r"(\w+) \(\d+\)", plan(history.history_as_of(spark, inputs.path))
    )
    relevant_operators = [
        op for op in operators if op in ("Window", "Sort", "Exchange")
    ]
    assert relevant_operators[:4] == ["Window", "Window", "Sort", "Exchange"]
