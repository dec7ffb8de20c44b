"""Load and publish the smoke outlooks that are current as of the configured clock time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.geometry import with_srid
from hazeline.jobs.context import Run
from hazeline.plans import outlooks
from hazeline.settings import DEFAULTS, Settings
from hazeline.sinks import geojson
from hazeline.sinks.warehouse import Commit
from hazeline.storage import Storage

DEFAULT_CLOCK = datetime(2025, 11, 5, 3)

TABLE, DOCUMENT = "outlooks", "published_outlooks"


def outlooks_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the outlook table and the GeoJSON document in one commit and return the table."""
    run = Run(spark, data_dir, settings)
    with run.warehouse.commit(TABLE) as commit:
        commit.replace(TABLE, with_srid(outlooks.rank_by_area(current_outlooks(run))))
        _write_document(commit, commit.read(TABLE))
    _publish(run)
    return commit.read(TABLE)


def outlooks_geojson_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite only the GeoJSON document and return the outlooks read back from it."""
    run = Run(spark, data_dir, settings)
    with run.warehouse.commit(TABLE) as commit:
        _write_document(commit, current_outlooks(run))
    _publish(run)
    return outlooks.from_features(
        geojson.read_collection(
            spark, run.warehouse.file(DOCUMENT), outlooks.FEATURE_SCHEMA
        )
    )


def current_outlooks(run: Run) -> DataFrame:
    return outlooks.get_current_outlooks(
        run.inputs.read("outlook_forecasts"), run.settings.clock or DEFAULT_CLOCK
    )


def _write_document(commit: Commit, outlooks_df: DataFrame) -> None:
    geojson.write_collection(
        outlooks.to_features(outlooks_df),
        commit.new_file(DOCUMENT, f"{DOCUMENT}.geojson"),
    )


def _publish(run: Run) -> None:
    """Copy the committed document to the published path that the map reads."""
    with Storage(run.spark, run.published).replace(
        f"{run.published}/{run.settings.outlooks_path}"
    ) as stream:
        run.warehouse.storage.copy_into(stream, run.warehouse.file(DOCUMENT))
