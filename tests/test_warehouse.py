"""Tests for atomic warehouse commits."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazeline import Settings, Warehouse
from hazeline.runtime import materialize
from hazeline.sinks.warehouse import MAX_FOLDERS, Commit, Output
from tests.support import options, values


def day():
    return F.make_date(F.lit(2025), F.lit(11), (F.col("id") / 10).cast("int") + 1)


def test_readers_see_previous_snapshot_until_commit_completes(spark, warehouse):
    for row_count in range(1, 7):
        with warehouse.commit("job") as commit:
            commit.replace("numbers", spark.range(row_count))
            assert row_count == 1 or warehouse.table("numbers").count() == row_count - 1
        assert warehouse.table("numbers").count() == row_count
    assert len(warehouse.unused_folders()) == 5


def test_failed_commit_leaves_tables_unchanged(spark, warehouse):
    with warehouse.commit("job") as commit:
        commit.append("log", spark.range(2))
    with pytest.raises(Exception, match="out of order"), warehouse.commit(
        "job"
    ) as commit:
        commit.append("log", spark.range(5))
        commit.replace(
            "other",
            spark.range(1).select(
                F.raise_error("out of order").cast("int").alias("id")
            ),
        )
    assert warehouse.table_names() == ["log"]
    assert values(warehouse.table("log"), "id") == [0, 1]


def test_concurrent_commit_from_stale_snapshot_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.commit("job") as stale_commit:
        stale_commit.append("log", spark.range(1))
        with warehouse.commit("job") as winning_commit:
            winning_commit.append("log", spark.range(2))
    assert values(warehouse.table("log"), "id") == [0, 1]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    with warehouse.commit("job") as commit:
        commit.replace_days("days", spark.range(8, 12), day())
    first_day_files = warehouse.table("days", [date(2025, 11, 1)]).inputFiles()
    with warehouse.commit("job") as commit:
        commit.replace_days("days", spark.range(19, 21), day())
    assert values(warehouse.table("days"), "id") == [8, 9, 19, 20]
    assert warehouse.table("days", [date(2025, 11, 1)]).inputFiles() == first_day_files


def test_reads_partitions_beyond_python_date_range(spark, warehouse):
    df = spark.sql("SELECT DATE '9999-12-31' + 1 AS day")
    with warehouse.commit("job") as commit:
        commit.append("days", df, F.col("day"))
        assert (
            commit.read(
                "days", commit.days_to_read("days", df, F.col("day"), margin=1)
            ).count()
            == 1
        )


def test_split_routes_rows_to_all_matching_outputs(spark, warehouse):
    outputs = [
        Output("even", F.col("id") % 2 == 0, ["id"]),
        Output("squares", F.lit(True), ["square"], day()),
        Output("never", F.lit(False), ["square", "id"]),
    ]
    for df in (spark.range(9, 12), spark.range(12, 13)):
        with warehouse.commit("job") as commit:
            commit.split(df.withColumn("square", F.col("id") * F.col("id")), *outputs)
    assert commit.written == {"even": 1, "squares": 1, "never": 0}
    assert values(warehouse.table("even"), "*") == [10, 12]
    assert values(warehouse.table("squares"), "*") == [81, 100, 121, 144]
    assert values(warehouse.table("squares", [date(2025, 11, 1)]), "*") == [81]
    assert warehouse.table("never").columns == ["square", "id"]


def test_split_uses_concurrent_writers_to_avoid_sorting(spark, warehouse, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = Commit._save
    writer_limits = []
    monkeypatch.setattr(
        Commit,
        "_save",
        lambda *args: writer_limits.append(int(spark.conf.get(conf_key)))
        or original_save(*args),
    )
    df = spark.range(500, numPartitions=1)
    output = Output("days", F.lit(True), ["id"], F.col("id") % 50)
    with warehouse.commit("job") as commit:
        commit.split(df, output)
        assert spark.conf.get(conf_key, None) is None
        with options(spark, {conf_key: 2}):
            commit.split(df, output)
            assert spark.conf.get(conf_key) == "2"
    assert writer_limits[0] > 2 == writer_limits[1]
    assert values(warehouse.table("days"), "id") == sorted([*range(500)] * 2)


def test_unseen_includes_missing_keys_below_high_water_mark(spark, warehouse):
    with warehouse.commit("job") as commit:
        commit.append("log", spark.range(5).filter("id != 1"))
        assert values(commit.unseen("log", spark.range(7), "id", "id"), "id") == [
            1,
            5,
            6,
        ]
        assert commit.unseen("log", spark.range(1), "id", "id").isEmpty()


def test_compacts_small_appends_without_rewriting_large_folder(spark, warehouse):
    with warehouse.commit("job") as commit:
        commit.append("log", spark.range(-200_000, 0))
    initial_files = set(warehouse.table("log").inputFiles())
    for batch_start in range(0, 200, 10):
        with warehouse.commit("job") as commit:
            for row_id in range(batch_start, batch_start + 10):
                commit.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
            for row_id in (0, 1):
                commit.append(
                    "days",
                    spark.range(row_id, row_id + 1, numPartitions=1),
                    day(),
                    "json",
                )
    files = set(warehouse.table("log").inputFiles())
    assert (
        initial_files < files
        and len({path.rpartition("/")[0] for path in files}) <= MAX_FOLDERS
    )
    assert values(warehouse.table("log").filter("id >= 0"), "id") == list(range(200))
    partition_df = warehouse.table("days", [date(2025, 11, 1)])
    assert partition_df.count() == 40 and len(partition_df.inputFiles()) <= MAX_FOLDERS


def test_tables_can_be_renamed(spark, settings):
    aliased_warehouse = Warehouse(
        spark, settings.warehouse, "staging", {"numbers": "figures"}
    )
    with aliased_warehouse.commit("job") as commit:
        commit.replace("numbers", spark.range(1))
    assert Warehouse(spark, settings.warehouse, "staging").table("figures").count() == 1


@pytest.mark.parametrize(
    "name", ["", "a.b", "../up", "two words", "1st", "name\n", "é"]
)
def test_names_must_be_plain_identifiers(name):
    for kwargs in ({"schema": name}, {"tables": {"outlooks": name}}):
        with pytest.raises(ValueError, match="not a plain identifier"):
            Settings(**kwargs)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )
