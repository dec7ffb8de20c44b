"""Check that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from hazeline import crosscheck
from hazeline.operators.components import with_component
from hazeline.operators.joins import salted_join, salted_semi_join
from hazeline.operators.ordered import with_preceding
from tests.awkward import EdgeCaseTables
from tests.support import (
    EXACT_QUERIES,
    QUERIES,
    InputFolder,
    assert_same_rows,
    run_duckdb_query,
    run_queries,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    inputs = InputFolder(tmp_path_factory.mktemp(request.param))
    if request.param == "awkward":
        EdgeCaseTables(seed=1).deliver_to(inputs)
    return inputs.path


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run only the queries selected in this pytest session and return their results."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
    }
    return run_queries(spark, data_dir, sorted(selected))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query(request, results, data_dir, name):
    expected = run_duckdb_query(data_dir, crosscheck.build_statement(name))
    assert_same_rows(results[name].result(), expected)
    assert expected.num_rows > 0 or request.node.callspec.params["data_dir"] == "empty"


def test_skew_handling_matches_reference_sql(spark, inputs, monkeypatch):
    """Lower the default thresholds so the edge-case tables are treated as large and skewed."""
    for operator, threshold in [
        (with_preceding, 1),
        (salted_join, 3),
        (salted_semi_join, 1),
        (with_component, 5),
    ]:
        monkeypatch.setattr(operator, "__defaults__", (threshold,))
    EdgeCaseTables(seed=6).deliver_to(inputs)
    query_names = [
        *(
            "smoke_plumes_load",
            "smoke_payload_archive",
            "smoke_retention_decisions",
            "monitor_roster_changes",
        ),
        *(
            "exclusion_list_periods",
            "sensor_relocations",
            "fire_growth",
            "pm25_by_smoke_density",
        ),
        *(
            "neighbour_outlier_check",
            "detect_nearest_fire",
            "nearest_permanent_monitor",
            "outlook_air_quality",
        ),
        *(
            "detect_clusters",
            "fire_identity_groups",
            "smoke_plume_tracks",
            "fire_smoke_impact",
        ),
    ]
    for name, future in run_queries(spark, inputs.path, query_names).items():
        assert_same_rows(
            future.result(),
            run_duckdb_query(inputs.path, crosscheck.build_statement(name)),
        )


def test_non_exact_queries_handle_empty_input(spark, inputs):
    fixed_row_counts = {"map_database_export": 13, "map_documents_publish": 1}
    for name, future in run_queries(
        spark, inputs.path, QUERIES.keys() - EXACT_QUERIES
    ).items():
        assert future.result().num_rows == fixed_row_counts.get(name, 0), name
