"""Reports on fire perimeters, reported fires and satellite detections."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.context import Run
from hazeline.jobs.fires import DETECTION_FILE_LOG, DETECTIONS
from hazeline.plans import detections, exposure, fire_events, fires, perimeters, smoke
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.tables import Tables


def _read_perimeters(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Tables(spark, data_dir, settings.sources).read("fire_perimeters")


def _read_fire_points(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Tables(spark, data_dir, settings.sources).read("fire_points")


def _read_detections(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read deduplicated detections. If the warehouse has a detection archive, only unprocessed files are parsed."""
    files = Tables(spark, data_dir, settings.sources).read("detect_files")
    if settings.warehouse and (
        archive := Run(spark, data_dir, settings).warehouse.view(DETECTIONS)
    ).has(DETECTIONS):
        new_detections = detections.distinct_detections(
            archive.unseen(DETECTION_FILE_LOG, files)
        )
        return detections.merge(archive.with_stored(DETECTIONS, new_detections))
    return detections.distinct_detections(files)


def perimeter_dissolve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dissolve each fire's perimeters into one geometry and measure it without double-counting overlaps."""
    return perimeters.shapes(_read_perimeters(spark, data_dir, settings))


def perimeter_simplify(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simplify each perimeter with a tolerance of about one metre, preserving topology."""
    return perimeters.simplify_perimeters(_read_perimeters(spark, data_dir, settings))


def perimeter_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each perimeter and report its size, bounds and area."""
    return perimeters.measure_perimeters(_read_perimeters(spark, data_dir, settings))


def perimeter_name_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fires hidden from the map by name deduplication, along with the fire shown instead."""
    return perimeters.find_fires_hidden_by_name(
        _read_perimeters(spark, data_dir, settings)
    )


def perimeter_overlaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find distinct fires with overlapping perimeters, such as merged fires or one fire with two IDs."""
    return perimeters.find_overlaps(_read_perimeters(spark, data_dir, settings))


def fire_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each fire's reported size and growth rate over time."""
    return perimeters.compute_growth(_read_perimeters(spark, data_dir, settings))


def fire_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group fire IDs into one incident when their perimeters share inter-agency IDs."""
    return perimeters.group_fires_by_shared_ids(
        _read_perimeters(spark, data_dir, settings)
    )


def fire_point_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile reported fires with mapped perimeters."""
    return fires.reconcile_fires(
        _read_fire_points(spark, data_dir, settings),
        _read_perimeters(spark, data_dir, settings),
    )


def detects_in_perimeters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the detections inside each fire's mapped perimeter."""
    return fires.summarize_detections_in_perimeters(
        _read_detections(spark, data_dir, settings),
        _read_perimeters(spark, data_dir, settings),
    )


def detect_nearest_fire(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each detection to the nearest reported fire; unmatched detections may be new fires."""
    return fires.match_nearest_fire(
        _read_detections(spark, data_dir, settings),
        _read_fire_points(spark, data_dir, settings),
    )


def fire_smoke_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Link each reported fire to smoke plumes via its detections and summarize the air quality under them."""
    inputs = Tables(spark, data_dir, settings.sources)
    plumes = smoke.plumes(inputs.read("smoke_files"))
    return exposure.summarize_by_fire(
        inputs.read("reading_history"),
        plumes,
        detect_nearest_fire(spark, data_dir, settings),
    )


def detect_tile_pyramid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate detections per web map tile at every zoom level."""
    return detections.build_tile_pyramid(_read_detections(spark, data_dir, settings))


def detect_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster detections that are close in space and time into fire events."""
    return fire_events.cluster_fire_events(_read_detections(spark, data_dir, settings))
